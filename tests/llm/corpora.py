"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.schemas import create_small_df

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "run",
    "runs",
    "content",
    "count",
    "matches",
    "root",
    "lines",
    "draw",
    "a.b",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, any `extra_columns` and `CLASHING_NAMES`, in up to three partitions."""
    df = create_small_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_columns])),
    )
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES}).coalesce(3)


def assert_input_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that `result_df` starts with the columns of `docs_df` and the `CLASHING_NAMES` columns are unchanged."""
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert {
        tuple(row[name] for name in CLASHING_NAMES) for row in result_df.collect()
    } <= {CLASHING_NAMES}


def generate_words(
    rng: random.Random, num_words: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate a list of random words."""
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
