"""Exactly-once file ingestion across interrupted and repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.plans.ingest import FileIngestResult, ingest_files
from logkiln.sources.files import copy_files
from logkiln.store.warehouse import Warehouse

LEDGER_TABLE = "loaded_files"
QUARANTINE_FOLDER = "quarantined_files"

ORIGIN_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("file_version", "string")
    .add("line_no", "long")
)
LEDGER_SCHEMA = (
    StructType()
    .add("path", "string", nullable=False)
    .add("file_version", "string")
    .add("status", "string", nullable=False)
    .add("records", "long", nullable=False)
    .add("first_id", "long")
    .add("last_id", "long")
    .add("quarantined_as", "string")
)

_HIGH_WATER_MARK_KEY = "accounted_id"
_DELIVERY_KEY = ["path", "file_version"]


class FileLedger:
    """Tracks the file deliveries that a warehouse has processed.

    A delivery is identified by its path, size and modification time, so a new file at an existing path is loaded. A
    file that has grown or been renamed also counts as a new delivery and is reloaded in full.

    Rows and ledger entries are written separately, and a job can fail between the two writes. The `ORIGIN_SCHEMA`
    columns are therefore added to Bronze and used to restore missing entries before anything else is loaded.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.init()
        self._entries = warehouse.table(LEDGER_TABLE, LEDGER_SCHEMA).create()
        self._entries.add_columns(LEDGER_SCHEMA)
        warehouse.bronze.add_columns(ORIGIN_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per processed file."""
        return self._entries.read()

    def ingest(self, files: DataFrame) -> FileIngestResult:
        """Load the listed files that have not been loaded before, and record them in the ledger."""
        result = self.store(files)
        self.record(result)
        return result

    def store(self, files: DataFrame) -> FileIngestResult:
        """Append the records of new files to Bronze. This is the first step of `ingest`."""
        self._restore_entries()
        deduplicated_files = files.groupBy(*_DELIVERY_KEY).agg(
            F.min("rank").alias("rank"),
            *[F.min_by(name, "rank").alias(name) for name in ("size", "source")],
        )
        # Legacy entries have no version and match any file at the same path.
        join_condition = F.expr(
            "path = known_path AND (file_version = known_version) IS NOT FALSE"
        )
        known_files = self.read().selectExpr(
            "path AS known_path", "file_version AS known_version"
        )
        return ingest_files(
            self._warehouse,
            deduplicated_files.join(known_files, join_condition, "left_anti"),
        )

    def record(self, result: FileIngestResult) -> None:
        """Copy rejected files to quarantine and mark all files as processed. This is the second step of `ingest`."""
        if not result.scan.file_count:
            return
        entries = result.per_file()
        if result.rejected:
            file_name = F.sha2(F.concat_ws(" ", *_DELIVERY_KEY), 256)
            quarantine_path = F.concat_ws(
                "/", F.lit((self._warehouse.folder / QUARANTINE_FOLDER).uri), file_name
            )
            entries = entries.withColumn(
                "quarantined_as", F.when(F.expr("status = 'rejected'"), quarantine_path)
            )
            entries = copy_files(entries, "quarantined_as")
        self._entries.append(
            entries, {_HIGH_WATER_MARK_KEY: result.after_id + result.added}
        )

    def _restore_entries(self) -> None:
        bronze = self._warehouse.bronze
        high_water_mark = self._entries.mark(_HIGH_WATER_MARK_KEY) or 0
        max_id = bronze.highest_id()
        if max_id > high_water_mark:
            unrecorded_df = bronze.read().filter(
                f"id > {high_water_mark} AND path IS NOT NULL"
            )
            entries = unrecorded_df.groupBy(*_DELIVERY_KEY).agg(
                F.lit("loaded").alias("status"),
                F.count("id").alias("records"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
            self._entries.append(entries, {_HIGH_WATER_MARK_KEY: max_id})
