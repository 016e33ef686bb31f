"""Recovery drills: jobs that inject failures, interrupt writes or rewrite tables, then report the table state."""

from __future__ import annotations

import logging
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.jobs.workspace import (
    stage_landing_files,
    open_warehouse,
    open_seeded_warehouse,
)
from logkiln.operators.id_sets import IdDifference
from logkiln.operators.ranking import exact_percentiles
from logkiln.parsers import RegexLayout
from logkiln.plans import repair, retention
from logkiln.plans.file_ledger import FileLedger
from logkiln.plans.ingest import ingest_batches
from logkiln.plans.promote import promote, promote_records
from logkiln.schemas import SILVER_SCHEMA, SchemaError, create_small_df
from logkiln.sources.datasets import read_dataset
from logkiln.store.table import Table
from logkiln.store.warehouse import BRONZE_TABLE, SILVER_TABLE, Warehouse

# Scans each layer once. As in `IdSet`, each block of 64 consecutive ids is shuffled as a single bitmap row.
_CONSUMER_SQL = """
WITH layers AS (
    SELECT true AS in_bronze, id, NULL AS level FROM logging.raw_logs
    UNION ALL SELECT false, id, level FROM logging.structured_logs
), words AS (
    SELECT count_if(in_bronze) AS bronze_rows, count_if(NOT in_bronze) AS silver_rows,
           max(if(in_bronze, id, NULL)) AS max_id, count_if(level IN ('ERROR', 'FATAL')) AS errors,
           bit_or(if(in_bronze, shiftleft(1L, int(id & 63)), 0)) AS held,
           bit_or(if(in_bronze, 0, shiftleft(1L, int(id & 63)))) AS parsed
    FROM layers GROUP BY shiftright(id, 6)
)
SELECT coalesce(sum(bronze_rows), 0) AS bronze_rows, coalesce(sum(silver_rows), 0) AS silver_rows,
       max(max_id) AS max_id, coalesce(sum(errors), 0) AS errors,
       coalesce(sum(bit_count(held)), 0) AS bronze_ids, coalesce(sum(bit_count(held & ~parsed)), 0) AS pending_ids
FROM words
"""
_PENDING_ROWS_SQL = (
    "SELECT count(*) FROM logging.raw_logs ANTI JOIN logging.structured_logs USING (id)"
)
_STAGE_STATS_SCHEMA = "stage_no int, stage string, bronze_rows long, silver_rows long, max_id long, pending long, errors long"
_RECLAIM_STATS_SCHEMA = (
    "table_name string, row_count long, first_id long, last_id long, stored_rows long, "
    "bytes_freed long, bytes_freed_again long"
)

log = logging.getLogger(__name__)


class _FailOnRecordParser(RegexLayout):
    def __init__(self, record: str | None) -> None:
        self._record = record

    def parse(self, records: DataFrame) -> DataFrame:
        failure = F.when(
            F.col("raw_text") == self._record,
            F.raise_error("the drill's parser refuses this record"),
        )
        return (
            super()
            .parse(records)
            .withColumn("message", failure.otherwise(F.col("message")))
        )


class _MissingMessageParser(RegexLayout):
    def parse(self, records: DataFrame) -> DataFrame:
        return super().parse(records).drop("message")


class _FailBeforePublishWarehouse(Table):
    def _publish(self, *staged: object) -> None:
        raise InterruptedError(
            "the drill stops this write before its rows become readable"
        )


def promote_after_failure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote with two faulty parsers and then twice with the default, and return the table state after each attempt.

    The first parser fails only on the last pending record, after most rows have already been written.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    bronze_df = warehouse.bronze.read()
    silver_df = warehouse.silver.read()
    last_pending = (
        IdDifference(bronze_df, silver_df).missing().orderBy(F.desc("id")).first()
    )
    parsers = [
        _FailOnRecordParser(last_pending and last_pending.raw_text),
        _MissingMessageParser(),
        None,
        None,
    ]

    attempts, previous_count = [], silver_df.count()
    for attempt, parser in enumerate(parsers, start=1):
        reopened_warehouse = Warehouse(spark, warehouse.root)
        failed = False
        try:
            promote(reopened_warehouse, parser)
        except (PySparkException, Py4JJavaError, SchemaError) as error:
            log.info("attempt %d failed with %s", attempt, type(error).__name__)
            failed = True
        silver_df = reopened_warehouse.silver.read()
        count = silver_df.count()
        attempts.append(
            (
                attempt,
                failed,
                count - previous_count,
                count,
                IdDifference(bronze_df, silver_df).missing_ids,
            )
        )
        previous_count = count
    return create_small_df(
        spark,
        attempts,
        "attempt int, failed boolean, added bigint, silver_rows bigint, pending bigint",
    )


def ingest_files_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an interrupted file ingestion, restart it twice, and return Bronze statistics per file.

    The interruption is the worst case: rows from half of the files are written but not yet recorded in the ledger.
    """
    warehouse = open_warehouse(spark, output)
    files_df = stage_landing_files(spark, data_dir)
    median = exact_percentiles(
        files_df.selectExpr("rank AS id", "rank AS value"), [], [50], block_bits=16
    ).first()
    FileLedger(warehouse).store(
        files_df.filter(F.col("rank") <= (median and median.value))
    )

    for _ in range(2):
        ledger = FileLedger(Warehouse(spark, warehouse.root))
        ledger.ingest(files_df)

    file_stats_df = (
        warehouse.bronze.read()
        .groupBy("path")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )
    result_df = files_df.join(ledger.read().select("path", "status"), "path").join(
        file_stats_df, "path", "left"
    )
    return result_df.selectExpr(
        "rank AS file_id",
        "status",
        "coalesce(records, 0) AS records",
        "first_id",
        "last_id",
    )


def query_in_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each write operation on a registered warehouse, and return statistics queried by table name after each.

    Each write reopens the warehouse, as a separate command would. The table names must be unused in the session
    catalog, and are unregistered at the end unless the warehouse is persisted at `output`.
    """
    stages = {
        "start": Warehouse.register,
        "compact_bronze": retention.compact_bronze,
        "repair_silver_repeats": repair.repair_repeats,
        "archive_old_logs": lambda wh: retention.Archive(wh).move_old_rows(),
        "rebuild_silver": lambda wh: repair.rebuild_silver(wh, compare=False),
        "ingest_records": lambda wh: ingest_batches(
            wh, read_dataset(spark, data_dir, "record_batches")
        ),
        "promote_regex": promote,
    }
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    stage_stats = []
    try:
        for stage_no, (name, stage) in enumerate(stages.items(), start=1):
            stage(Warehouse(spark, warehouse.root))
            stage_stats.append((stage_no, name, *_query_consumer_stats(spark)))
    finally:
        if output is None:
            warehouse.unregister()
    return create_small_df(spark, stage_stats, _STAGE_STATS_SCHEMA)


def _query_consumer_stats(spark: SparkSession) -> tuple:
    """Query the Bronze and Silver row counts, max id, pending row count and error count using plain SQL."""
    stats = spark.sql(_CONSUMER_SQL).first()
    # Distinct id counts equal row counts unless Bronze has duplicate or null ids; then fall back to an anti join.
    pending = (
        stats.pending_ids
        if stats.bronze_ids == stats.bronze_rows
        else spark.sql(_PENDING_ROWS_SQL).first()[0]
    )
    return stats.bronze_rows, stats.silver_rows, stats.max_id, pending, stats.errors


def reclaim_storage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vacuum twice after compaction, repair, archival and an interrupted promotion, and return per-table statistics.

    `stored_rows` counts the rows in the remaining files, so it exceeds `row_count` if stale files are left. This
    happens when an earlier process wrote to `output`, because only the current process's files are deleted.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    bronze = warehouse.bronze
    silver = warehouse.silver
    retention.compact_bronze(warehouse)
    repair.repair_repeats(warehouse)
    archive = retention.Archive(warehouse)
    archive.move_old_rows()
    with suppress(InterruptedError):
        failing_table = _FailBeforePublishWarehouse(spark, silver.folder, SILVER_SCHEMA)
        promote_records(bronze.read(), silver.read(), failing_table, RegexLayout())

    first_pass, second_pass = (
        Warehouse(spark, warehouse.root).reclaim() for _ in range(2)
    )

    def collect_table_stats(label: str, name: str, table: Table) -> tuple:
        log.info(
            "freed %d files with %d bytes of %s",
            first_pass[name].files,
            first_pass[name].bytes,
            name,
        )
        row_stats = table.read().selectExpr("count(*)", "min(id)", "max(id)").first()
        return (
            label,
            *row_stats,
            table.stored_rows(),
            first_pass[name].bytes,
            second_pass[name].bytes,
        )

    table_stats = [
        collect_table_stats("bronze", BRONZE_TABLE, bronze),
        collect_table_stats("silver", SILVER_TABLE, silver),
        collect_table_stats(
            "bronze_archive", retention.BRONZE_ARCHIVE_TABLE, archive.bronze
        ),
        collect_table_stats(
            "silver_archive", retention.SILVER_ARCHIVE_TABLE, archive.silver
        ),
    ]
    return create_small_df(spark, table_stats, _RECLAIM_STATS_SCHEMA)
