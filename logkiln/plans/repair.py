"""Repair jobs for Silver. Each job commits atomically, so an interrupted run leaves the previous version in place.

Removed rows are saved to a side table before Silver is modified. A restarted job may find them already saved.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import fingerprint
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdDifference, IdSet
from logkiln.operators.silver import ROW_KEY, get_first_parse, find_duplicate_ids
from logkiln.operators.skew import join_lookup
from logkiln.parsers import Parser, RegexLayout
from logkiln.plans.promote import with_parsed_at
from logkiln.schemas import FIELDS
from logkiln.store.table import Table, VerificationError
from logkiln.store.warehouse import Warehouse

QUARANTINE_TABLE = "structured_logs_quarantine"
HISTORY_TABLE = "structured_logs_history"

log = logging.getLogger(__name__)


def rebuild_silver(
    warehouse: Warehouse, parser: Parser | None = None, *, compare: bool = True
) -> DataFrame | None:
    """Rebuild Silver by reparsing all of Bronze, and return the rows that differ from the previous version.

    `difference` is `new` for an id that was not in Silver, and `changed` if a field differs from the id's first parse.
    The new version is committed only if it has exactly one row per Bronze id. Computing the diff reads both versions
    twice; pass `compare=False` to skip it and return None.
    """
    bronze = warehouse.bronze.read()
    old_silver = warehouse.silver.read()

    def verify_one_row_per_id(rebuilt_df: DataFrame) -> None:
        if IdSet(bronze, without=rebuilt_df) or rebuilt_df.count() != bronze.count():
            raise VerificationError(
                "the rebuilt Silver does not have exactly one row per Bronze id"
            )

    load = warehouse.silver.rewrite(
        with_parsed_at((parser or RegexLayout()).parse(bronze)),
        verify=verify_one_row_per_id,
    )
    log.info("rebuilt Silver with %d rows", load.rows)
    if not compare:
        return None

    row_fingerprint = fingerprint(*FIELDS)
    comparison_df = load.frame.select("id", row_fingerprint.alias("new")).join(
        get_first_parse(old_silver, old=row_fingerprint), "id"
    )
    changed_df = (
        IdSet(comparison_df.filter("old != new"))
        .keep(load.frame)
        .selectExpr("id", "'changed' AS difference", *FIELDS)
    )
    return changed_df.union(
        IdDifference(load.frame, old_silver)
        .missing()
        .selectExpr("id", "'new'", *FIELDS)
    )


def repair_repeats(warehouse: Warehouse) -> DataFrame:
    """Deduplicate Silver to the first parse of each Bronze id, and return the quarantine table of removed rows.

    `reason` is `orphan` if the id is not in Bronze, and `repeat` otherwise. Only the affected ids are joined back to
    Silver, which normally avoids shuffling its text columns.
    """
    silver = warehouse.silver.read()
    orphan_ids = IdSet(silver, without=warehouse.bronze.read())
    duplicate_ids = find_duplicate_ids(silver)
    reason = F.expr(
        "CASE WHEN _orphan THEN 'orphan' WHEN parsed_at > first_parsed_at THEN 'repeat' END AS reason"
    )

    def with_quarantine_reason(df: DataFrame) -> DataFrame:
        flagged_df = join_lookup(
            orphan_ids.flag(df, "_orphan"), duplicate_ids, ["id"], ROW_KEY, "left"
        )
        return flagged_df.select(*df.columns, reason)

    def find_invalid_rows(df: DataFrame) -> DataFrame:
        return with_quarantine_reason(df).filter("reason IS NOT NULL")

    invalid_df = find_invalid_rows(silver)
    quarantine = warehouse.side_table(QUARANTINE_TABLE, invalid_df)
    if orphan_ids or duplicate_ids.rows:
        quarantined_count = append_missing_rows(quarantine, invalid_df)
        affected_slice = warehouse.silver.slice(find_invalid_rows)
        valid_df = with_quarantine_reason(affected_slice.rows).filter("reason IS NULL")
        warehouse.silver.rewrite(
            valid_df, warehouse.silver.day_folders, only=affected_slice
        )
        log.info("moved %d Silver rows to %s", quarantined_count, QUARANTINE_TABLE)
    return quarantine.read()


def reparse_and_merge(warehouse: Warehouse, parser: Parser) -> DataFrame:
    """Run `parser` on records that are pending or have only failed regex parses, and upsert the matches into Silver.

    Returns the merged rows as stored, with `action` set to `inserted` or `updated`. Replaced rows are saved to a
    history table. The merge is idempotent.
    """
    bronze = warehouse.bronze.read()
    silver = warehouse.silver.read()
    finalized_df = silver.filter(
        (F.col("parsed_by") != RegexLayout.name) | F.isnotnull("timestamp")
    )
    candidates = IdSet(bronze, without=finalized_df).keep(bronze)
    reparsed = materialize(
        with_parsed_at(parser.parse(candidates).filter("matched").drop("raw_text"))
    )
    reparsed_ids = IdSet(reparsed.frame)
    replaced_df = reparsed_ids.keep(silver)
    if reparsed_ids:
        append_missing_rows(warehouse.side_table(HISTORY_TABLE, silver), replaced_df)
        affected_slice = warehouse.silver.slice(reparsed_ids.keep)
        merged_df = reparsed_ids.drop(affected_slice.rows).unionByName(
            reparsed.frame, allowMissingColumns=True
        )
        warehouse.silver.rewrite(
            merged_df, warehouse.silver.day_folders, only=affected_slice
        )
    log.info("merged %d readings into Silver", reparsed.rows)
    updated_ids = replaced_df.select("id", F.lit("updated").alias("action")).distinct()
    return (
        reparsed_ids.keep(warehouse.silver.read())
        .join(updated_ids, "id", "left")
        .fillna("inserted", "action")
    )


def append_missing_rows(table: Table, silver_rows: DataFrame) -> int:
    """Append the Silver rows that are not already in a side table, and return the number appended."""
    return table.append(silver_rows.join(table.read(), list(ROW_KEY), "left_anti")).rows
