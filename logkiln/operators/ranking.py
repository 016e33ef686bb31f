"""Top-k rows and exact percentiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup


def top_k_per_group(
    df: DataFrame, key: str, salt_col: str, order: str, k: int, weight: str
) -> DataFrame:
    """Return each key's top `k` rows by the SQL `order`, with their rank (`place`) and the key's `total` of `weight`.

    Each key is first salted by a hash of `salt_col`. Only the top `k` rows of each bucket enter the final ranking.
    """
    num_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    by_bucket = f"PARTITION BY {key}, _heat ORDER BY {order}"
    by_key = f"PARTITION BY {key} ORDER BY {order}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    candidates_df = (
        df.selectExpr("*", f"pmod(xxhash64({salt_col}), {num_buckets}) AS _heat")
        .selectExpr(
            "*",
            f"row_number() OVER ({by_bucket}) AS _place",
            f"sum({weight}) OVER ({by_bucket} {frame}) AS _total",
        )
        .filter(f"_place <= {k}")
    )
    ranked_df = candidates_df.selectExpr(
        *df.columns,
        f"row_number() OVER ({by_key}) AS place",
        f"sum(if(_place = 1, _total, 0)) OVER ({by_key} {frame}) AS total",
    )
    return ranked_df.filter(f"place <= {k}")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int], block_bits: int
) -> DataFrame:
    """Return each group's nearest-rank percentiles: the `value` at position ceil(`percent` * n / 100).

    `df` must have `id`, an integer `value` and non-null `keys`. The group size n is returned as `records`.

    Spark's exact percentiles hold a whole group in memory. Instead, one pass counts the values in blocks of width
    `2 ** block_bits`, and a second ranks only the blocks that contain a target position. Neither pass shuffles the
    input rows.
    """
    partition_by = ", ".join(["percent", *keys])
    blocks_df = df.withColumn("_block", F.shiftright("value", block_bits))
    targets_df = (
        blocks_df.groupBy(*keys, "_block")
        .count()
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {partition_by}) AS records",
            f"sum(count) OVER (PARTITION BY {partition_by} ORDER BY _block) - count AS before",
        )
        .withColumn("position", F.expr("(percent * records + 99) div 100 - before"))
        .filter("position BETWEEN 1 AND count")
        .drop("count", "before")
    )
    return (
        join_lookup(blocks_df, materialize(targets_df), [*keys, "_block"], ["id"])
        .groupBy(*keys, "percent", "records", "position", "value")
        .count()
        .withColumn(
            "reached",
            F.expr(f"sum(count) OVER (PARTITION BY {partition_by} ORDER BY value)"),
        )
        .filter("position BETWEEN reached - count + 1 AND reached")
        .select(*keys, "percent", "records", "value")
    )
