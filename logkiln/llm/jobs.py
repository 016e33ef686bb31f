"""Job entry points `(spark, data_dir)` that run each operator on the full corpus tables with production settings."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.bpe import BytePairCodec, encode_and_decode
from logkiln.llm.corpus import in_fold, read_table
from logkiln.llm.decontamination import find_contamination
from logkiln.llm.exact_copies import find_exact_duplicates
from logkiln.llm.jaccard_join import jaccard_join
from logkiln.llm.language import identify_languages, train_language_filters
from logkiln.llm.line_runs import remove_repeated_lines
from logkiln.llm.secret_scan import BASE_KINDS, scan_secrets
from logkiln.llm.toxicity import train_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3

EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, their counts, and a checksum of the base-kind spans.

    The document's source is used as its owner, and each document is treated as a separate repository.
    """
    secrets_df = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    base_kinds = tuple(kind.name for kind in BASE_KINDS)

    def count_sql(condition: str) -> str:
        return f"bigint(size(filter(secrets, one -> one.{condition})))"

    def spans_sql(secrets: str) -> str:
        return f"concat_ws(',', transform({secrets}, one -> concat_ws(':', one.kind, one.start, one.end)))"

    return secrets_df.selectExpr(
        "doc_id",
        *[f"{count_sql(f'kind = {name!r}')} AS n_{name}" for name in base_kinds],
        f"sha2({spans_sql(f'filter(secrets, one -> one.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{spans_sql('secrets')} AS spans",
        *[
            f"{count_sql(f'verdict = {name!r}')} AS n_{name}"
            for name in ("live", "shared", "example", "placeholder")
        ],
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains a benchmark passage and list the matching benchmark items."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_distinct(matches.item_id), ',') AS matched_items",
        "array_min(matches.edits) AS fewest_edits",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BytePairCodec.named(TOKENIZER_FILE)
    digests_df = encode_and_decode(
        docs,
        codec,
        _compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _compute_digests(
    ids: pa.ListArray, decoded: pa.Array
) -> tuple[pa.Array, list[str], list[str]]:
    id_digests = [
        hashlib.sha256(row.astype("<u4")).hexdigest()
        for row in ids.to_numpy(zero_copy_only=False)
    ]
    return ids.value_lengths(), id_digests, text_digests(decoded)


def text_digests(texts: pa.Array) -> list[str]:
    """Return the SHA-256 digest of each UTF-8 encoded text as lowercase hex."""
    return [
        hashlib.sha256(text).hexdigest() for text in texts.cast(pa.binary()).to_pylist()
    ]


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and return each document's text and removal counts."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_runs)) AS n_removed_runs",
        "aggregate(removed_runs, 0L, (lines, run) -> lines + run.last_line - run.first_line + 1) AS n_removed_lines",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the `held_out` fold (one of four) are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (one of three) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1, 3)
    predicted = identify_languages(docs, train_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id is marked as kept."""
    duplicates_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
