"""Jobs that initialize a warehouse, ingest records into Bronze and inspect the stored tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.jobs.workspace import (
    load_bronze,
    stage_landing_files,
    open_warehouse,
    open_seeded_warehouse,
    load_silver,
)
from logkiln.plans import ingest
from logkiln.plans.imports import WarehouseImport
from logkiln.plans.promote import promote
from logkiln.schemas import BRONZE_SCHEMA, FIELDS, SILVER_SCHEMA, create_small_df
from logkiln.sources.datasets import read_dataset
from logkiln.sources.deliveries import split_delivery_lines
from logkiln.sources.envelopes import clean_lines, unwrap
from logkiln.store.warehouse import DEFAULT_LIMIT, Warehouse, get_first_rows

_DAILY_LOADS_SCHEMA = (
    "load_date date, files bigint, ingested bigint, first_id bigint, last_id bigint, "
    "promoted bigint, unmatched bigint, promoted_again bigint, silver_rows bigint"
)


def init_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a warehouse, copy Bronze and Silver into it, reopen it, and describe the stored columns."""
    warehouse = open_warehouse(spark, output)
    warehouse.bronze.append(load_bronze(spark, data_dir))
    warehouse.silver.append(load_silver(spark, data_dir))
    # A session catalog may hold several warehouses, so the database name includes a hash of the location.
    database = f"{warehouse.namespace}_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:8]}"
    return Warehouse(spark, warehouse.root).init().register(database).describe()


def ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the landing files into Bronze and return the inserted records."""
    result = ingest.ingest_files(
        open_seeded_warehouse(spark, data_dir, output),
        stage_landing_files(spark, data_dir),
    )
    return result.rows.select("id", "raw_text", "source")


def ingest_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append record batches to Bronze verbatim, skipping batches with a null record, and return the inserted rows."""
    batches = read_dataset(spark, data_dir, "record_batches")
    result = ingest.ingest_batches(
        open_seeded_warehouse(spark, data_dir, output), batches
    )
    return result.rows.select("id", "raw_text", "source")


def import_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate a warehouse from the record batches, import the layers in `data_dir`, and return the imported rows."""
    target = open_warehouse(spark, output)
    ingest.ingest_batches(target, read_dataset(spark, data_dir, "record_batches"))
    promote(target)
    importer = WarehouseImport(target, open_seeded_warehouse(spark, data_dir, None))
    importer.run()
    return importer.rows().select(
        "id", "old_id", *BRONZE_SCHEMA.names[1:], *SILVER_SCHEMA.names[1:]
    )


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files as numbered lines, before any cleaning."""
    lines = ingest.scan_files(stage_landing_files(spark, data_dir)).lines("rank")
    return lines.selectExpr("rank AS file_id", "line_no", "line")


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record extracted from each input line and the envelope key it came from."""
    lines = split_delivery_lines(read_dataset(spark, data_dir, "log_files"))
    return unwrap(clean_lines(lines)).select(
        "file_id", "line_no", "taken_from", "raw_text"
    )


def show_bronze(
    spark: SparkSession, data_dir: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first rows of Bronze."""
    return get_first_rows(load_bronze(spark, data_dir), limit)


def show_silver(
    spark: SparkSession, data_dir: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first rows of Silver."""
    return get_first_rows(load_silver(spark, data_dir), limit)


def files_to_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on an empty warehouse: ingest the landing files, parse them, and return Silver."""
    warehouse = open_warehouse(spark, output)
    ingest.ingest_files(warehouse, stage_landing_files(spark, data_dir))
    # Store the source in Silver to avoid joining back to Bronze.
    promote(warehouse, extra_columns={"source": F.col("source")})
    return warehouse.show("silver", limit=None).select(
        "id", "source", *FIELDS, "parsed_by"
    )


def incremental_daily_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and parse the landing files in daily batches, and return each day's counts.

    Each day is promoted twice to simulate a scheduler retry. The second run must be a no-op.
    """
    warehouse = open_warehouse(spark, output)
    files = stage_landing_files(spark, data_dir)
    daily_stats = []
    for (day,) in sorted(files.select(F.to_date("landed_at")).distinct().collect()):
        ingest_result = ingest.ingest_files(
            warehouse, files.filter(F.to_date("landed_at") == day)
        )
        promote_result = promote(warehouse)
        retry_result = promote(warehouse)
        id_range = (
            (ingest_result.after_id + 1, ingest_result.after_id + ingest_result.added)
            if ingest_result.added
            else (None, None)
        )
        promote_counts = (
            promote_result.added,
            promote_result.unmatched,
            retry_result.added,
        )
        daily_stats.append(
            (
                day,
                ingest_result.scan.file_count,
                ingest_result.added,
                *id_range,
                *promote_counts,
                warehouse.silver.read().count(),
            )
        )
    return create_small_df(spark, daily_stats, _DAILY_LOADS_SCHEMA)
