"""Parsing backlog metrics and consistency checks between Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import fingerprint
from logkiln.functions.times import HOUR, floor_time
from logkiln.operators.id_sets import IdDifference, find_id_gaps
from logkiln.operators.running import aggregate_consecutive_runs
from logkiln.operators.silver import ROW_KEY, repartition_by_id, get_first_parse
from logkiln.operators.skew import join_salted
from logkiln.parsers import RegexLayout
from logkiln.schemas import FIELDS

CHECKS = (
    "id_gaps",
    "pending",
    "orphans",
    "repeated_ids",
    "parsed_before_ingest",
    "regex_drift",
)


def pending_backlog(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each source's row count and backlog: pending rows, holes, pending bytes and oldest pending ingest time."""
    pending = _pending_rows(bronze, silver).selectExpr(
        "source",
        "id < coalesce(highest_parsed, 0) AS is_hole",
        "octet_length(raw_text) AS bytes",
        "ingested_at",
    )
    return (
        bronze.select("source", "id")
        .unionByName(pending, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("count(id) AS bronze_rows"),
            F.expr("max(id) AS max_id"),
            F.expr("count(is_hole) AS pending"),
            F.expr("count_if(is_hole) AS holes"),
            F.expr("coalesce(sum(bytes), 0) AS pending_bytes"),
            F.expr("min(ingested_at) AS oldest_pending_at"),
        )
    )


def pending_id_ranges(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive pending ids, with their size, earliest ingest time and `is_hole` flag."""
    pending = _pending_rows(bronze, silver).selectExpr(
        "id", "ingested_at AS oldest_at", "(id < highest_parsed) IS TRUE AS is_hole"
    )
    return aggregate_consecutive_runs(
        pending,
        [],
        ends_with="last_id",
        begins_with="first_id - 1",
        oldest_at="min",
        is_hole="bool_and",
    )


def _pending_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return Bronze rows missing from Silver, with Silver's `highest_parsed` id. Lower ids are holes that a run skipped."""
    return (
        IdDifference(bronze, silver)
        .missing()
        .withColumn("highest_parsed", silver.agg(F.max("id")).scalar())
    )


def backlog_history(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return hourly counts of rows that `entered` or were `cleared` from the backlog, and the end-of-hour `backlog`.

    A row is cleared at its first parse, but no earlier than its ingest time, because a parse run's clock can lag.
    """
    backlog_events = bronze.join(get_first_parse(silver), "id", "left").selectExpr(
        "stack(2, ingested_at, true, if(parsed_at < ingested_at, ingested_at, parsed_at), false) AS (time, enters)"
    )
    hourly_counts = (
        backlog_events.filter("time IS NOT NULL")
        .groupBy(floor_time("time", HOUR).alias("hour_start"))
        .agg(
            F.expr("count_if(enters) AS entered"),
            F.expr("count_if(NOT enters) AS cleared"),
        )
    )
    # The unpartitioned window has one row per hour, so it scales with the time range rather than the log volume.
    return hourly_counts.withColumn(
        "backlog", F.expr("sum(entered - cleared) OVER (ORDER BY hour_start)")
    )


def audit_findings(
    bronze: DataFrame, silver: DataFrame, archived: DataFrame | None = None
) -> DataFrame:
    """Return all Bronze and Silver invariant violations as a `check_name` and an id range (`first_id` to `last_id`).

    `id_gaps` are ids missing from Bronze, `pending` ids are missing from Silver, and `repeated_ids` are duplicated in
    Silver. The other checks produce one finding per Silver row: `orphans` have no Bronze row, `parsed_before_ingest`
    indicates clock skew, and `regex_drift` rows differ from the default parser's current output. Ids of `archived`
    Bronze rows do not count as gaps.
    """
    row_fingerprint = fingerprint(*FIELDS)
    reparsed_df = (
        RegexLayout()
        .parse(bronze)
        .select("id", "ingested_at", row_fingerprint.alias("fresh"))
    )
    stored_df = silver.select(
        "id",
        "parsed_at",
        F.when(F.col("parsed_by") == RegexLayout.name, row_fingerprint).alias("stored"),
    )
    failed_checks_expr = """array_compact(array(
        if(ingested_at IS NULL, 'orphans', NULL),
        if(parsed_at < ingested_at, 'parsed_before_ingest', NULL),
        if(stored != fresh, 'regex_drift', NULL)))"""
    id_findings = (
        join_salted(stored_df, reparsed_df, ["id"], ROW_KEY, "left")
        .selectExpr(f"explode({failed_checks_expr}) AS check_name", "id")
        .union(
            repartition_by_id(silver)
            .groupBy("id")
            .count()
            .filter("count > 1")
            .selectExpr("'repeated_ids'", "id")
        )
        .union(IdDifference(bronze, silver).missing().selectExpr("'pending'", "id"))
    )
    assigned_ids = (
        bronze if archived is None else bronze.select("id").union(archived.select("id"))
    )
    gaps = find_id_gaps(assigned_ids).selectExpr(
        "'id_gaps' AS check_name", "first_id", "last_id"
    )
    return gaps.union(id_findings.select("check_name", "id", "id"))


def audit_totals(findings: DataFrame) -> DataFrame:
    """Return the number of `violations` per check, including checks with none."""
    totals = [
        f"coalesce(sum(if(check_name = '{name}', last_id - first_id + 1, 0)), 0) AS {name}"
        for name in CHECKS
    ]
    return findings.selectExpr(*totals).unpivot(
        [], list(CHECKS), "check_name", "violations"
    )
