"""Jobs that replay a dataset through a streaming query, restarting it for each increment, and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.jobs.workspace import (
    load_bronze,
    open_warehouse,
    resolve_output_dir,
    open_seeded_warehouse,
    load_silver,
)
from logkiln.operators.id_sets import IdDifference
from logkiln.schemas import FIELDS
from logkiln.sources.datasets import read_dataset
from logkiln.sources.deliveries import land_deliveries
from logkiln.store.folders import Folder
from logkiln.streaming import live_tables
from logkiln.streaming.layers import FolderWatcher, StreamingPromoter
from logkiln.streaming.redelivery import StreamDeduplicator
from logkiln.streaming.replay import StreamReplay


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move the landing files into a watched directory one day at a time, and ingest them into Bronze on arrival."""
    warehouse = open_warehouse(spark, output)
    landing_dir = Folder.temporary(spark, "landing")
    staging_dir = landing_dir / "waiting"
    watched_dir = (landing_dir / "watched").make()
    files = land_deliveries(read_dataset(spark, data_dir, "log_files"), staging_dir.uri)
    source_labels = files.select(
        F.replace("path", F.lit(staging_dir.uri), F.lit(watched_dir.uri)), "source"
    ).toDF("path", "label")
    watcher = FolderWatcher(warehouse, watched_dir.uri, source_labels)
    for day in staging_dir.names():
        (staging_dir / day).publish_as(watched_dir / day)
        watcher.start().awaitTermination()
    file_id_expr = "bigint(split_part(path, '/', -2)) AS file_id"
    return warehouse.bronze.read().selectExpr(
        file_id_expr, "line_no", "id", "raw_text", "source"
    )


def stream_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse Bronze rows into Silver as they arrive, and return the inserted rows."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    replay = StreamReplay(load_bronze(spark, data_dir), "ingested_at")
    initial_silver = warehouse.silver.read()
    replay.play(StreamingPromoter(warehouse, replay.stream).start)
    return (
        IdDifference(warehouse.silver.read(), initial_silver)
        .missing()
        .select("id", *FIELDS, "parsed_by")
    )


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the Bronze stream by dropping records redelivered by the same source within one day."""
    replay = StreamReplay(load_bronze(spark, data_dir), "ingested_at")
    deduplicator = StreamDeduplicator(replay.stream, resolve_output_dir(spark, output))
    replay.play(deduplicator.start)
    return deduplicator.read()


def stream_level_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain live counts of raw records per service and level in 10-minute windows."""
    records = load_bronze(spark, data_dir).select("raw_text", "ingested_at")
    return _run_streaming_query(
        live_tables.level_windows, StreamReplay(records, "ingested_at"), output
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain live alerts for 15-minute windows in which a service has a high error rate."""
    silver = load_silver(spark, data_dir).select(
        "timestamp", "level", "service", "parsed_at"
    )
    return _run_streaming_query(
        live_tables.error_alerts, StreamReplay(silver, "parsed_at"), output
    )


def stream_job_durations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of background job durations by pairing start and end events."""
    silver = load_silver(spark, data_dir).select("timestamp", "message", "parsed_at")
    return _run_streaming_query(
        live_tables.job_durations, StreamReplay(silver, "parsed_at"), output
    )


def stream_service_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of each service's latest log line and latest error."""
    return _run_streaming_query(
        live_tables.service_status,
        StreamReplay(load_silver(spark, data_dir), "parsed_at"),
        output,
    )


def _run_streaming_query(
    table_factory: Callable[..., live_tables.LiveTable],
    replay: StreamReplay,
    output: str | None,
) -> DataFrame:
    table = table_factory(
        replay.stream, resolve_output_dir(replay.stream.sparkSession, output)
    )
    replay.play(table.start)
    return table.read()
