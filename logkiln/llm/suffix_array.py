"""Suffix array construction and repeated substring detection over many sequences, using only DataFrame operations.

The input has one row per symbol: its `position`, the `symbol` as a non-negative integer, its `sequence` id and that
sequence's `size`. Positions are consecutive within a sequence, and a sequence's id is its first position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize
from logkiln.operators.numbering import assign_ids, with_ordinal
from logkiln.operators.skew import join_lookup

# Quadrupling the prefix length per iteration instead of doubling it halves the number of sorts.
_PREFIX_GROWTH_FACTOR = 4
_BLOCK_BITS = 6
_END_SENTINEL = -1


def suffix_array(symbols: DataFrame, max_length: int) -> DataFrame:
    """Build a suffix array from materialized `symbols` by prefix doubling. No sequence may exceed `max_length`.

    Returns one row per suffix with its 1-based rank `id`, `position`, `length` and `lcp`, the length of its longest
    common prefix with the preceding suffix. Ties are broken by position.
    """
    ranked = symbols.selectExpr(
        "position", "sequence", "size", "array(symbol) AS ranks"
    )
    levels, finished_dfs, prefix_len = {}, [], 1
    while prefix_len < max_length or not levels:
        window_sql = "OVER (PARTITION BY sequence ORDER BY position)"
        lead_exprs = [
            f"lead(element_at(ranks, -1), {step * prefix_len}, {_END_SENTINEL}L) {window_sql}"
            for step in range(_PREFIX_GROWTH_FACTOR)
        ]
        level_df = levels[prefix_len] = materialize(
            ranked.selectExpr("*", f"array({', '.join(lead_exprs)}) AS ahead")
        ).frame
        # Sequences that fit in the ranked prefix skip later iterations. Their shorter rank arrays sort first.
        finished_dfs.append(level_df.filter(f"size <= {prefix_len}").drop("ahead"))
        active_df = level_df.filter(f"size > {prefix_len}")
        ranks = materialize(
            with_ordinal(active_df.select("ahead").distinct(), ["ahead"])
        )
        ranked = join_lookup(active_df, ranks, ["ahead"], ["position"]).selectExpr(
            "position", "sequence", "size", "array_append(ranks, ordinal) AS ranks"
        )
        prefix_len *= _PREFIX_GROWTH_FACTOR
    suffixes = reduce(DataFrame.union, finished_dfs, ranked)
    suffixes = suffixes.selectExpr(
        "position", "ranks", "int(sequence + size - position) AS length"
    )
    return _with_lcp(assign_ids(suffixes, ["ranks", "position"]).drop("ranks"), levels)


def _with_lcp(suffixes: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent suffixes by skipping equal ranks, from the longest prefix level to the shortest."""
    predecessors = suffixes.selectExpr(
        "id + 1 AS id", "position AS previous", "length AS previous_length"
    )
    neighbours = suffixes.join(predecessors, "id", "left").selectExpr(
        "id",
        "position",
        "length",
        "previous",
        "least(length, coalesce(previous_length, 0)) AS room",
        "0 AS lcp",
    )
    pairs = materialize(neighbours).frame
    mismatch_cases = " ".join(
        f"WHEN (own[{step}] = other[{step}]) IS NOT TRUE THEN {step}"
        for step in range(_PREFIX_GROWTH_FACTOR)
    )
    lcp_df, short_pairs = pairs.filter("false"), pairs
    for prefix_len, level_df in sorted(levels.items(), reverse=True):
        active_df = lcp_df.unionByName(short_pairs.filter(f"room >= {prefix_len}"))
        short_pairs = pairs.filter(f"room < {prefix_len}")
        for start_col, alias in (("position", "own"), ("previous", "other")):
            ranks = level_df.selectExpr("position AS at", f"ahead AS {alias}")
            active_df = active_df.withColumn(
                "at", F.col(start_col) + F.col("lcp")
            ).join(ranks, "at", "left")
        new_lcp = F.expr(
            f"int(least(room, lcp + {prefix_len}L * CASE {mismatch_cases} ELSE {_PREFIX_GROWTH_FACTOR} END))"
        )
        lcp_df = active_df.withColumn("lcp", new_lcp).select(pairs.columns)
    return lcp_df.unionByName(short_pairs).select("id", "position", "length", "lcp")


def longest_previous_factors(suffixes: DataFrame, row_count: int) -> DataFrame:
    """Return the longest previous factor length, `copied`, for each `position` of a `suffix_array` of `row_count` rows.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier position: the minimum `lcp`
    up to the nearest such position, on whichever side gives more. Intervals within a block are resolved locally.
    Only the earliest suffixes of intervals that touch a block boundary carry over to the next, larger block size, so
    an interval of any size leaves one row per block.
    """
    # The LCP of two adjacent rows is the minimum of the first row's `after` and the second row's `before`.
    pending_df = suffixes.selectExpr(
        "id", "position", "lcp AS before", "length AS after", "0 AS copied"
    )
    resolved_dfs = []
    for block_bits in range(
        _BLOCK_BITS, row_count.bit_length() + _BLOCK_BITS, _BLOCK_BITS
    ):
        scanned = materialize(
            _scan_blocks(pending_df, block_bits),
            open="count_if(greatest(before, after) > copied)",
        )
        pending_df = scanned.frame
        if not scanned.metrics["open"]:
            break
        needs_next_pass = F.expr("is_earliest OR greatest(before, after) > copied")
        resolved_dfs.append(pending_df.filter(~needs_next_pass))
        pending_df = pending_df.filter(needs_next_pass)
    return reduce(DataFrame.union, resolved_dfs, pending_df).select(
        "position", "copied"
    )


def _scan_blocks(suffixes: DataFrame, block_bits: int) -> DataFrame:
    """Compute each suffix's LCP up to the nearest earlier position on each side, or to the block boundary if none."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("id", "position", "before", "after", "copied"))
    )
    blocks = suffixes.groupBy(F.shiftright("id", block_bits)).agg(
        sorted_entries.alias("cells")
    )
    blocks_with_lcp = blocks.selectExpr(
        "cells",
        "cells.position AS positions",
        "zip_with(concat(array(NULL), cells.after), cells.before, (one, other) -> least(one, other)) AS gaps",
    )
    exploded_df = blocks_with_lcp.selectExpr(
        "positions", "gaps", "posexplode(cells) AS (place, cell)"
    )

    def distance_to_earlier_sql(positions_sql: str) -> str:
        return f"int(array_position(transform({positions_sql}, other -> other < cell.position), true))"

    preceding_lcps_sql = (
        "if(back > 0, slice(gaps, place + 2 - back, back), slice(gaps, 1, place + 1))"
    )
    return (
        exploded_df.withColumn(
            "back",
            F.expr(distance_to_earlier_sql("reverse(slice(positions, 1, place))")),
        )
        .withColumn(
            "forth",
            F.expr(
                distance_to_earlier_sql("slice(positions, place + 2, size(positions))")
            ),
        )
        .withColumn("before", F.expr(f"array_min({preceding_lcps_sql})"))
        .withColumn(
            "after",
            F.expr(
                "array_min(slice(gaps, place + 2, if(forth > 0, forth, size(gaps))))"
            ),
        )
        .withColumn(
            "copied",
            F.expr(
                "greatest(cell.copied, if(back > 0, before, 0), if(forth > 0, after, 0))"
            ),
        )
        .selectExpr(
            "cell.id",
            "cell.position",
            "before",
            "after",
            "copied",
            "back + forth = 0 AS is_earliest",
        )
    )
