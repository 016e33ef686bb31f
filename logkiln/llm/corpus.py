"""Corpus table schemas and row-level helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize
from logkiln.sources.datasets import dataset_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(dataset_path(data_dir, name))


def sanitise_text(column: str = "text") -> Column:
    """Cast `column` to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build the key for joining results back to documents. Unlike `doc_id` alone, it handles null and duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitise_text()).alias("text_hash"),
    )


def in_fold(key_col: str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `key_col` as a string, modulo `num_folds`, is `fold`. Null keys are in no fold."""
    return (
        F.crc32(F.col(key_col).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_per_label(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return a stratified sample of at most `limit` distinct rows per value of `label_col`.

    The sample is deterministic regardless of how `df` is partitioned. Adds `draw`, a hash that serves as a
    pseudorandom sort key, and `stands_for`, the sampling weight (input rows per sampled row of the label).
    """
    weights = materialize(
        df.groupBy(label_col).agg(
            F.greatest(F.count("*") / limit, F.lit(1.0)).alias("stands_for")
        )
    )
    hashed = df.withColumn("draw", F.xxhash64(*df.columns)).join(
        weights.join_side, label_col
    )
    # Downsample to slightly above the limit on the map side to keep each label's window partition small.
    downsampled = hashed.filter(
        "(draw / pow(2, 64) + 0.5) * stands_for <= 1.1"
    ).dropDuplicates([label_col, "draw"])
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    return (
        downsampled.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )
