"""Maintenance jobs that repair, reorganize and publish the Bronze and Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.times import DAY, floor_time, timestamp_literal
from logkiln.jobs.workspace import (
    load_bronze,
    open_warehouse,
    resolve_output_dir,
    create_replay_client,
    open_seeded_warehouse,
    load_silver,
)
from logkiln.parsers import ModelParser
from logkiln.plans import repair, retention
from logkiln.plans.promote import promote
from logkiln.plans.publish import DailySummary, DatePartitionedSilver
from logkiln.schemas import FIELDS


def reparse_fallbacks_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the model's usable parse results into Silver, and return the inserted or updated rows."""
    parser = ModelParser(create_replay_client(spark, data_dir))
    merged = repair.reparse_and_merge(
        open_seeded_warehouse(spark, data_dir, output), parser
    )
    return merged.select("id", "action", *FIELDS, "parsed_by")


def rebuild_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild Silver from Bronze with the default pattern, and return the new or changed rows."""
    return repair.rebuild_silver(open_seeded_warehouse(spark, data_dir, output))


def repair_silver_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate Silver to one row per Bronze id, and return the table with a `removed` row count for each id."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    removed_counts = (
        repair.repair_repeats(warehouse)
        .groupBy("id")
        .agg(F.expr("count(*) AS removed"))
    )
    return (
        warehouse.silver.read().join(removed_counts, "id", "left").fillna(0, "removed")
    )


def partition_silver_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver partitioned by event date, and return the size of each partition.

    Earlier parse runs are loaded first. The last day's runs are then loaded twice to simulate a scheduler retry.
    """
    silver = load_silver(spark, data_dir)
    partitioned_table = DatePartitionedSilver(spark, resolve_output_dir(spark, output))
    is_recent = _last_parse_day_predicate(silver)
    for condition in (f"NOT {is_recent}", is_recent, is_recent):
        partitioned_table.load(silver.filter(condition))
    return (
        partitioned_table.read()
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({is_recent}) AS second_load_rows"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a summary per event date, service and level, and return it.

    Earlier parse runs are merged first. The last day's runs are then merged twice to simulate a scheduler retry.
    """
    silver = load_silver(spark, data_dir)
    summary = DailySummary(spark, resolve_output_dir(spark, output))
    is_recent = _last_parse_day_predicate(silver)
    for condition in (f"NOT {is_recent}", is_recent, is_recent):
        summary.merge(silver.filter(condition))
    return summary.read()


def evolve_silver_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote with `source` and `raw_bytes` added to the Silver schema, then aggregate over old and new rows."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    promote(
        warehouse,
        extra_columns={
            "source": F.col("source"),
            "raw_bytes": F.expr("bigint(octet_length(raw_text))"),
        },
    )
    grouped = warehouse.silver.read().groupBy("parsed_by", "source", "level")
    return grouped.agg(
        F.expr("count(*) AS row_count"), F.expr("sum(raw_bytes) AS total_raw_bytes")
    )


def compact_bronze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Bronze in separate files per source, compact it into ingest date partitions, and return their sizes."""
    warehouse = open_warehouse(spark, output)
    by_source = load_bronze(spark, data_dir).hint("rebalance", "source")
    warehouse.bronze.rewrite(by_source, {"source_hash": F.xxhash64("source")})
    retention.compact_bronze(warehouse)
    return (
        warehouse.bronze.read()
        .groupBy(F.expr("to_date(ingested_at) AS ingest_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT source) AS sources"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
            F.expr("sum(octet_length(raw_text)) AS text_bytes"),
        )
    )


def archive_old_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive parsed logs older than a week from both layers, and return retained and archived counts per source."""
    archive = retention.Archive(open_seeded_warehouse(spark, data_dir, output))
    archive.move_old_rows()
    return archive.counts_per_source()


def _last_parse_day_predicate(silver: DataFrame) -> str:
    last_day_start = silver.agg(floor_time("max(parsed_at)", DAY)).first()[0]
    return (
        f"parsed_at >= {timestamp_literal(last_day_start)}"
        if last_day_start
        else "false"
    )
