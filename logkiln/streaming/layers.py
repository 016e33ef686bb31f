"""Streaming ingestion into Bronze and streaming promotion to Silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.parsers import Parser, RegexLayout
from logkiln.plans.file_ledger import FileLedger
from logkiln.plans.promote import promote_records
from logkiln.sources.files import list_files
from logkiln.store.warehouse import Warehouse
from logkiln.streaming.sink import start_query

log = logging.getLogger(__name__)


class FolderWatcher:
    """Ingests each file that lands in `folder` or its subfolders into Bronze exactly once; see `FileLedger`.

    Files must be moved in atomically, or have a name matching the `unfinished` regex while they are being written.
    `labels` is either one source label for all files or a DataFrame with `path` and `label` columns. Unlabelled files
    default to their file name.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        labels: DataFrame | str | None = None,
        unfinished: str | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._ledger = FileLedger(warehouse)
        self._folder = folder
        self._labels = labels
        self._unfinished = unfinished

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume watching the folder.

        Spark's file source identifies files by path only and ignores some file names. A rate source therefore just
        triggers the micro-batches. Each one runs a distributed listing of the folder, and the ledger tracks progress.
        """
        rate_df = self._warehouse.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return start_query(
            rate_df,
            (self._warehouse.folder / "checkpoints/folder_watcher").uri,
            self._load,
            every,
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        if isinstance(self._labels, DataFrame):
            files_df = list_files(self._warehouse.spark, self._folder).join(
                self._labels, "path", "left"
            )
            files_df = files_df.withColumn("source", F.coalesce("label", "source"))
        else:
            files_df = list_files(self._warehouse.spark, self._folder, self._labels)
        if self._unfinished:
            files_df = files_df.filter(
                ~F.substring_index("path", "/", -1).rlike(self._unfinished)
            )
        result = self._ledger.ingest(files_df)
        log.info(
            "increment %d added %d records and quarantined %d files",
            batch_id,
            result.added,
            result.rejected,
        )


class StreamingPromoter:
    """Parses a stream of Bronze `records` into Silver. Ids already in Silver are skipped, so replays are idempotent."""

    def __init__(
        self, warehouse: Warehouse, records: DataFrame, parser: Parser | None = None
    ) -> None:
        self._warehouse = warehouse.init()
        self._records = records
        self._parser = parser or RegexLayout()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the promotion query."""
        return start_query(
            self._records,
            (self._warehouse.folder / "checkpoints/promoter").uri,
            self._promote,
            every,
        )

    def _promote(self, batch_df: DataFrame, batch_id: int) -> None:
        silver = self._warehouse.silver
        min_id, max_id = batch_df.agg(F.min("id"), F.max("id")).first()
        # Filtering on the id range lets the scan skip all but the latest Silver files.
        promoted_df = silver.read().filter(F.col("id").between(min_id, max_id))
        result = promote_records(batch_df, promoted_df, silver, self._parser)
        log.info("increment %d added %d rows", batch_id, result.added)
