"""Skew handling for joins, ordered groups and partitioned writes, so that a hot key cannot overload one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import Materialized, materialize
from logkiln.operators.numbering import with_ordinal
from logkiln.operators.running import id_block
from logkiln.session import get_tuning_setting

_SAMPLE_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 16


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the keys that have too many rows for one task, with the number of splits each needs (`_pieces`).

    Key sizes are estimated from a sample, drawn by a hash of the `spread_by` columns, which must vary within a key.
    The estimate affects only partitioning, never results.
    """
    threshold = get_tuning_setting(df.sparkSession, "hotKeyRows")
    sampling_factor = math.ceil(threshold / _SAMPLE_ROWS_PER_HOT_KEY)
    sample_df = df.filter(f"pmod(hash({', '.join(spread_by)}), {sampling_factor}) = 0")
    num_splits = F.expr(
        f"int(ceil(count(*) * {sampling_factor} / {threshold})) AS _pieces"
    )
    return sample_df.groupBy(*keys).agg(num_splits).filter("_pieces > 1")


def join_lookup(
    df: DataFrame,
    lookup: Materialized,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join `lookup` to avoid a shuffle if it was measured as small; otherwise use `join_salted`."""
    if lookup.is_small:
        return df.join(lookup.join_side, list(keys), how)
    return join_salted(df, lookup.join_side, keys, spread_by, how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` of any size that has few rows per key.

    Only hot keys are salted: their rows by a hash of the `spread_by` columns, with their lookup rows replicated for
    every salt value.
    """
    keys = list(keys)
    hot_keys = materialize(find_hot_keys(df, keys, spread_by))
    if not hot_keys.rows:
        return df.join(lookup_df, keys, how)

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side_df.join(hot_keys.join_side, keys, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_pieces")
        )

    salted_df = add_salt(
        df, f"int(pmod(xxhash64({', '.join(spread_by)}), coalesce(_pieces, 1)))"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_hot_groups(
    df: DataFrame, key: str, order: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys. The latter is None if no key is hot.

    Hot rows get a chunk number, `stretch`, which increases with `order` and splits each key into chunks of bounded
    size, however skewed the leading `order` columns are.
    """
    hot_keys = materialize(find_hot_keys(df, [key], spread_by).select(key))
    if not hot_keys.rows:
        return df, None
    ranked_df = with_ordinal(
        df.join(hot_keys.join_side, key, "left_semi"), [key, *order]
    )
    chunk_id = F.expr(
        f"ordinal div {get_tuning_setting(df.sparkSession, 'hotKeyRows')}"
    )
    chunks = materialize(ranked_df.withColumn("stretch", chunk_id).drop("ordinal"))
    return df.join(hot_keys.join_side, key, "left_anti"), chunks.frame


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance `df` so that a write partitioned by `partition_col` produces few files, even if one partition is huge.

    Salting by id block spreads a large partition over several tasks. Adaptive execution then coalesces small shuffle
    partitions and splits those that are still large.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(id_block("id"), F.lit(_SALTS_PER_PARTITION))
    )
    return salted_df.hint("rebalance", partition_col, "_salt").drop("_salt")
