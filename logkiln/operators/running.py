"""Running aggregates and neighbouring rows within keys of any size.

A window partitioned by source or service sorts all rows of the largest key in a single task. These operators split
each key into ordered blocks instead. Windows are evaluated within a block, and state is carried across blocks
through a few summary rows per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BLOCK_BITS = 16


def id_block(id_col: str) -> Column:
    """Return an order-preserving block number for `id_col`. Each block holds at most 65,536 distinct ids."""
    return F.expr(f"shiftright({id_col}, {ID_BLOCK_BITS})")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[str],
    **agg_specs: tuple[str, str],
) -> DataFrame:
    """For each `name=(function, sql)`, add a column that aggregates `sql` over the key's preceding rows, if any.

    The function must be able to merge its own partial results, as `sum`, `min` and `max` can. Rows are ordered by
    `blocks`, coarsest first, and then by `order`, which must break all ties. One level of blocks is enough when both
    the block size and the number of blocks per key are bounded; pass more levels otherwise.
    """
    levels = {f"_block{depth}": block for depth, block in enumerate(blocks)}
    prepared_df = rows.withColumns(
        {**levels, **{name: F.expr(sql) for name, (_, sql) in agg_specs.items()}}
    )
    aggregates = {
        name: f"{function}({name})" for name, (function, _) in agg_specs.items()
    }
    return _scan(prepared_df, list(keys), list(levels), list(order), aggregates).drop(
        *levels
    )


def _scan(
    rows: DataFrame,
    keys: list[str],
    levels: list[str],
    order: list[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    flagged_df = rows.selectExpr("*", "true AS _is_row")
    if levels:
        # Recursively scan the block totals to get each block's starting value, then prepend it as a seed row.
        totals_df = rows.groupBy(*keys, *levels).agg(
            *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        )
        seeds_df = _scan(totals_df, keys, levels[:-1], levels[-1:], aggregates)
        flagged_df = flagged_df.unionByName(
            seeds_df.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
    window = _over_clause(
        [*keys, *levels],
        ["_is_row", *order],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    scanned_df = flagged_df.withColumns(
        {name: F.expr(f"{sql} {window}") for name, sql in aggregates.items()}
    )
    return scanned_df.filter("_is_row").drop("_is_row")


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"


def aggregate_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    ends_with: str,
    begins_with: str,
    min_records: int = 1,
    **aggregates: str,
) -> DataFrame:
    """Aggregate each key's maximal runs of consecutive rows into one row per run (gaps and islands).

    Rows are ordered by the unique column `id`. The result has the keys, `first_id`, `last_id`, `records`, and one
    aggregated column for each `column=function` in `aggregates`. A row or partial run continues the previous one if
    its `begins_with` equals that one's `ends_with`; both are SQL expressions over the result's columns.
    """
    functions = {"first_id": "min", "last_id": "max", "records": "sum", **aggregates}
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}") for name, function in functions.items()
    ]

    single_row_runs_df = rows.selectExpr(
        *keys, *aggregates, "id AS first_id", "id AS last_id", "1L AS records"
    )
    block_window = _over_clause([*keys, "_block"], ["first_id"])
    partial_runs_df = (
        single_row_runs_df.withColumn("_block", id_block("first_id"))
        .selectExpr(
            "*",
            f"lag(first_id) {block_window} IS NULL AS _is_first",
            f"(lag({ends_with}) {block_window} = {begins_with}) IS TRUE AS _joins",
        )
        .selectExpr(
            "*",
            f"count_if(NOT _joins) {block_window} AS _run",
            f"lead(_joins) {block_window} AS _next_joins",
        )
        .selectExpr("*", "_is_first OR _next_joins IS NULL AS _at_edge")
        .filter(f"_at_edge OR _joins OR _next_joins OR records >= {min_records}")
        .groupBy(*keys, "_block", "_run")
        .agg(*agg_exprs, F.expr("bool_or(_at_edge) AS _at_edge"))
    )

    # Only a block's first and last runs can cross its boundaries. Every other run gets its own window partition.
    window = _over_clause([*keys, "_finished"], ["first_id"])
    return (
        partial_runs_df.selectExpr("*", "if(_at_edge, NULL, first_id) AS _finished")
        .selectExpr(
            "*",
            f"lag(_block) {window} != _block AND lag({ends_with}) {window} = {begins_with} AS _joins",
        )
        .withColumn("_run", F.expr(f"count_if(_joins IS NOT TRUE) {window}"))
        .groupBy(*keys, "_finished", "_run")
        .agg(*agg_exprs)
        .filter(f"records >= {min_records}")
        .drop("_finished", "_run")
    )


def get_context_rows(
    rows: DataFrame, keys: Sequence[str], flag_col: str, radius: int
) -> DataFrame:
    """Return the rows of the same key within `radius` rows, in `id` order, of each row where `flag_col` is true.

    The result has `centre_id`, the signed `distance` in rows, and the neighbour's `id`.
    """

    def build_neighbour_ids(block_col: str) -> str:
        window = _over_clause([*keys, block_col], ["id"])
        return f"array({', '.join(f'lead(id, {offset}) {window}' for offset in range(-radius, radius + 1))})"

    within_block_df = (
        rows.withColumn("_block", id_block("id"))
        .selectExpr(*keys, "id", flag_col, f"{build_neighbour_ids('_block')} AS _near")
        .withColumn(
            "_at_edge", F.expr(f"_near[0] IS NULL OR _near[{2 * radius}] IS NULL")
        )
        .filter(f"{flag_col} OR _at_edge")
    )
    # A boundary row's missing neighbours are boundary rows of nearby blocks. Other rows get their own window partition.
    cross_block_df = within_block_df.withColumn(
        "_finished", F.expr("if(_at_edge, NULL, id)")
    ).withColumn("_far", F.expr(build_neighbour_ids("_finished")))
    neighbours_df = cross_block_df.filter(flag_col).selectExpr(
        "id AS centre_id",
        "posexplode(zip_with(_near, _far, (near, far) -> coalesce(near, far))) AS (place, id)",
    )
    return neighbours_df.filter("id IS NOT NULL").selectExpr(
        "centre_id", f"place - {radius} AS distance", "id"
    )
