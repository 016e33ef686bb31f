"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, decontamination and tokenization."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logkiln.llm.bpe import BytePairCodec, encode_and_decode
from logkiln.llm.corpus import read_table
from logkiln.llm.decontamination import drop_contaminated
from logkiln.llm.exact_copies import drop_exact_duplicates
from logkiln.llm.jaccard_join import drop_near_duplicates
from logkiln.llm.jobs import TOKENIZER_FILE, text_digests
from logkiln.llm.language import keep_known_languages, train_language_filters
from logkiln.operators.evaluation import save
from logkiln.store.folders import Folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents, then drop null, empty and unknown-language texts."""
    return keep_known_languages(docs, train_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` and a checksum of the decoded text for verification. A null text has no ids."""

    def build_output_columns(ids: pa.ListArray, decoded: pa.Array) -> tuple:
        return ids.value_lengths(), ids, text_digests(decoded)

    schema = "n_tokens bigint, ids array<int>, decoded_sha256 string"
    texts_df = docs.select("doc_id", "text")
    return encode_and_decode(
        texts_df, BytePairCodec.named(TOKENIZER_FILE), build_output_columns, schema
    ).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the documents in `sf_dir`, materializing each stage's output in the shared folder.

    Every stage but the last only filters rows, preserving any extra columns and their nulls. Empty input produces
    empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder.temporary(spark, name)
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), stage_dir.uri)
    return docs
