"""Consecutive row numbering in a given sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize


def with_ordinal(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `ordinal`, which increases with `order_by` (or the current row order if empty), with gaps between partitions.

    Range partitioning splits even a hot leading key evenly. Its boundaries are sampled and differ between
    evaluations, so materialize the result before reading it more than once.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    return sorted_df.withColumn("ordinal", F.monotonically_increasing_id())


def assign_ids(
    df: DataFrame, order_by: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Add a consecutive `id` starting at `after + 1`, following `order_by` (or the current row order if empty)."""
    stored_df = materialize(
        with_ordinal(df, order_by).withColumn("_part", F.spark_partition_id())
    ).frame
    partition_stats = stored_df.groupBy("_part").agg(
        F.expr("count(*) AS size"), F.expr("min(ordinal) AS first")
    )
    # One row per partition, so neither the window nor the broadcast grows with the number of rows.
    offsets = F.broadcast(
        partition_stats.selectExpr(
            "_part", "sum(size) OVER (ORDER BY _part) - size - first AS _shift"
        )
    )
    other_cols = [name for name in df.columns if name != "id"]
    return stored_df.join(offsets, "_part").select(
        F.expr(f"ordinal + _shift + {after + 1} AS id"), *other_cols
    )
