"""Keyword search over log messages. A *token* is a case-insensitive sequence of ASCII letters and digits."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.text import TOKEN_PATTERN, has_token, tokenize
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdSet
from logkiln.operators.silver import ROW_KEY
from logkiln.operators.skew import repartition_for_write, join_salted


class TokenIndex:
    """An inverted index of the distinct (`token`, `id`) pairs in Silver, stored at `path`.

    The index is partitioned by the token's first character and sorted by token. Partition pruning and Parquet
    statistics therefore limit a lookup to the pages that contain its token.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def build(self, silver: DataFrame) -> TokenIndex:
        """Build and write the index for `silver`. The path must not exist yet."""

        def explode_tokens(df: DataFrame) -> DataFrame:
            return df.select(
                F.explode(F.array_distinct(tokenize("message"))).alias("token"), "id"
            )

        # Only the few ids with multiple rows can produce duplicate pairs, so the rest skip the deduplication shuffle.
        duplicate_ids = IdSet(silver.groupBy("id").count().filter("count > 1"))
        pairs = explode_tokens(duplicate_ids.drop(silver)).union(
            explode_tokens(duplicate_ids.keep(silver)).distinct()
        )
        partitioned = repartition_for_write(
            pairs.withColumn("initial", F.substring("token", 1, 1)), "initial"
        )
        partitioned.sortWithinPartitions("initial", "token", "id").write.partitionBy(
            "initial"
        ).parquet(self._path)
        return self

    def read(self) -> DataFrame:
        """Read the full index."""
        return self._spark.read.schema(
            "token string, id bigint, initial string"
        ).parquet(self._path)

    def lookup(self, words: Sequence[str]) -> DataFrame:
        """Return the ids that match all of `words`."""
        tokens = _normalize_tokens(words)
        matches = self.read().filter(
            F.col("initial").isin([token[0] for token in tokens])
            & F.col("token").isin(tokens)
        )
        return (
            matches.groupBy("id").count().filter(f"count = {len(tokens)}").select("id")
        )

    def vocabulary(self) -> DataFrame:
        """Return the id count and id range for each token."""
        return (
            self.read()
            .groupBy("token")
            .agg(
                F.expr("count(*) AS id_count"),
                F.expr("min(id) AS first_id"),
                F.expr("max(id) AS last_id"),
            )
        )


def search(
    bronze: DataFrame,
    silver: DataFrame,
    required: Sequence[str],
    excluded: Sequence[str] = (),
    index: TokenIndex | None = None,
) -> DataFrame:
    """Return Silver rows with all `required` words and no `excluded` words, joined to their `source` and `raw_text`.

    If given, `index` prefilters the candidate rows. It must have been built from the same Silver data.
    """
    hits = IdSet(index.lookup(required)).keep(silver) if index and required else silver
    for token in _normalize_tokens(required):
        hits = hits.filter(has_token("message", token))
    for token in _normalize_tokens(excluded):
        hits = hits.filter(F.isnull("message") | ~has_token("message", token))
    matches = materialize(hits.select("id", "parsed_at", "level", "service", "message"))
    raw_records = IdSet(matches.frame).narrow(bronze.select("id", "source", "raw_text"))
    if matches.is_small:
        return matches.frame.join(raw_records, "id", "left")
    return join_salted(matches.frame, raw_records, ["id"], ROW_KEY, "left")


def _normalize_tokens(words: Sequence[str]) -> list[str]:
    if invalid_words := [
        word for word in words if not re.fullmatch(TOKEN_PATTERN, word)
    ]:
        raise ValueError(
            f"a search word holds only ASCII letters and digits, unlike {invalid_words}"
        )
    return sorted({word.lower() for word in words})
