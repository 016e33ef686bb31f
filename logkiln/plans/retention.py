"""Compaction and retention for Bronze and Silver. Only the affected date partitions are rewritten."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logkiln.operators.id_sets import IdDifference, IdSet
from logkiln.plans.repair import append_missing_rows
from logkiln.store.folders import Folder
from logkiln.store.table import Table, VerificationError
from logkiln.store.warehouse import BRONZE_TABLE, SILVER_TABLE, Warehouse

TARGET_FILE_BYTES = 256 * 2**20
RETENTION_DAYS = 7
BRONZE_ARCHIVE_TABLE = f"{BRONZE_TABLE}_archive"
SILVER_ARCHIVE_TABLE = f"{SILVER_TABLE}_archive"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """The number of rows compacted, and their file counts before and after compaction."""

    rows: int
    files_before: int
    files_after: int


def compact_bronze(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the fragmented days of Bronze into files of about the target size, partitioned by `ingest_date`."""
    return _compact(warehouse.bronze, target_file_bytes)


def compact_silver(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the fragmented days of Silver into files of about the target size, partitioned by `parse_date`."""
    return _compact(warehouse.silver, target_file_bytes)


def _find_fragmented_days(table: Table, target_file_bytes: int) -> list[date]:
    """Return the days that are not yet stored in a single date partition with files of roughly the target size."""
    ((partition_name, day),) = table.day_folders.items()
    files = (
        table.read()
        .select(day.alias("day"), "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    is_compacted = F.expr(
        f"bool_and(contains(file_path, '/{partition_name}=')) AND max(file_size) <= {2 * target_file_bytes} "
        f"AND count(DISTINCT regexp_replace(file_path, '[^/]*$', '')) = 1 "
        f"AND count(*) <= 2 + 2 * sum(file_size) / {target_file_bytes}"
    )
    return [
        row.day
        for row in files.groupBy("day")
        .agg(is_compacted.alias("finished"))
        .filter("NOT finished")
        .collect()
    ]


def _dealt_by_day(
    rows: DataFrame, day: Column, row_counts: Mapping[date, int], files: float
) -> DataFrame:
    """Repartition `rows` to write days in parallel, given per-day `row_counts` and the estimated number of `files`.

    A small day is written to one file. A large day is range-partitioned by id into several, so readers can skip files by id.
    """
    rows_per_file = sum(row_counts.values()) / files
    large_days = {
        partition_date: count
        for partition_date, count in row_counts.items()
        if count > rows_per_file
    }
    if not large_days:
        return rows.repartition(len(row_counts), day)
    is_large_day = day.isin(list(large_days)).eqNullSafe(True)
    range_partitioned_df = rows.filter(is_large_day).repartitionByRange(
        math.ceil(sum(large_days.values()) / rows_per_file), day, "id"
    )
    return range_partitioned_df.union(
        rows.filter(~is_large_day).repartition(len(row_counts), day)
    )


def _compact(table: Table, target_file_bytes: int) -> CompactionResult:
    (day,) = table.day_folders.values()
    if not (days := _find_fragmented_days(table, target_file_bytes)):
        return CompactionResult(0, 0, 0)
    affected_slice = table.slice(lambda rows: rows.filter(day.isin(days)))

    def compute_daily_checksums(rows: DataFrame) -> set[Row]:
        checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
        return set(rows.groupBy(day).agg(F.count("*"), checksum).collect())

    expected_checksums = compute_daily_checksums(affected_slice.rows)
    row_counts = {
        partition_date: count for partition_date, count, _ in expected_checksums
    }

    def verify_rows_unchanged(compacted_df: DataFrame) -> None:
        if compute_daily_checksums(compacted_df) != expected_checksums:
            raise VerificationError(
                f"the compacted copy of {table.folder.uri} differs from the table"
            )

    input_folders = [
        Folder(table.spark, location) for location in affected_slice.locations
    ]
    repartitioned_df = _dealt_by_day(
        affected_slice.rows,
        day,
        row_counts,
        sum(map(Folder.size, input_folders)) / target_file_bytes,
    )
    load = table.rewrite(
        repartitioned_df,
        table.day_folders,
        verify=verify_rows_unchanged,
        only=affected_slice,
    )
    output_folder = Folder(table.spark, table.locations[0])
    result = CompactionResult(
        load.rows,
        sum(map(Folder.count_files, input_folders)),
        output_folder.count_files(),
    )
    log.info(
        "compacted %d rows from %d files into %d",
        result.rows,
        result.files_before,
        result.files_after,
    )
    return result


class Archive:
    """Archive tables for Bronze and Silver rows that are past the retention period."""

    def __init__(self, warehouse: Warehouse, keep_days: int = RETENTION_DAYS) -> None:
        self._warehouse = warehouse
        bronze = warehouse.bronze.read()
        self.bronze = warehouse.side_table(BRONZE_ARCHIVE_TABLE, bronze)
        self.silver = warehouse.side_table(
            SILVER_ARCHIVE_TABLE, warehouse.silver.read()
        )
        last_ingest_date = bronze.agg(F.to_date(F.max("ingested_at"))).first()[0]
        self.cutoff: date | None = last_ingest_date and last_ingest_date - timedelta(
            days=keep_days
        )
        self._is_old = F.col("ingested_at") < F.lit(self.cutoff).cast("timestamp_ntz")

    def move_old_rows(self) -> None:
        """Archive parsed Bronze rows ingested before the cutoff, along with their Silver rows. Pending rows are retained.

        Each step derives its remaining work from the stored tables, so the job can be restarted after a failure at
        any point. Rows are copied before they are deleted, and are deleted from Bronze before Silver so that they never
        appear pending. Bronze keeps its id high-water mark, so archived ids are not reused.
        """
        bronze = self._warehouse.bronze
        silver = self._warehouse.silver
        expired_bronze_ids = IdSet(
            bronze.read().filter(self._is_old), within=silver.read()
        )
        # Rows above the archive's max id cannot have been copied yet, so only the remaining rows need a lookup.
        expired_df = expired_bronze_ids.keep(bronze.read())
        is_above_max_id = F.col("id") > self.bronze.highest_id()
        missing_df = IdDifference(
            expired_df.filter(~is_above_max_id), self.bronze.read()
        ).missing()
        load = self.bronze.append(expired_df.filter(is_above_max_id).union(missing_df))
        expired_silver_ids = IdSet(silver.read(), within=self.bronze.read())
        append_missing_rows(self.silver, expired_silver_ids.keep(silver.read()))

        for layer, archived_ids in (
            (bronze, expired_bronze_ids),
            (silver, expired_silver_ids),
        ):
            if archived_ids:
                affected_slice = layer.slice(archived_ids.keep)
                layer.rewrite(
                    archived_ids.drop(affected_slice.rows),
                    layer.day_folders,
                    only=affected_slice,
                )
        log.info("archived %d Bronze rows from before %s", load.rows, self.cutoff)

    def counts_per_source(self) -> DataFrame:
        """Count each layer's retained and archived rows per source. `old_pending` counts retained rows before the cutoff."""
        retained_bronze = self._warehouse.bronze.read().select(
            "id", "source", self._is_old.alias("old"), F.expr("true AS kept")
        )
        all_bronze = retained_bronze.union(
            self.bronze.read().selectExpr("id", "source", "true", "false")
        )
        retained_silver = self._warehouse.silver.read().selectExpr(
            "id", "1 AS here", "0 AS gone"
        )
        all_silver = retained_silver.union(
            self.silver.read().selectExpr("id", "0", "1")
        )
        silver_counts = all_silver.groupBy("id").agg(
            F.sum("here").alias("here"), F.sum("gone").alias("gone")
        )
        return (
            all_bronze.join(silver_counts, "id", "left")
            .groupBy("source")
            .agg(
                F.expr("count_if(kept) AS bronze_kept"),
                F.expr("count_if(NOT kept) AS bronze_archived"),
                F.expr("coalesce(sum(here), 0) AS silver_kept"),
                F.expr("coalesce(sum(gone), 0) AS silver_archived"),
                F.expr("count_if(kept AND old) AS old_pending"),
            )
        )
