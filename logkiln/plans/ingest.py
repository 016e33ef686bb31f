"""Ingest records and files into Bronze. Ids are consecutive, and nothing is deduplicated."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.times import timestamp_literal, utc_now
from logkiln.operators.evaluation import materialize
from logkiln.operators.numbering import assign_ids
from logkiln.operators.skew import join_lookup
from logkiln.schemas import BRONZE_SCHEMA, conform_to_schema, create_small_df
from logkiln.sources.envelopes import clean_lines, unwrap
from logkiln.sources.files import list_files
from logkiln.sources.lines import LineScan
from logkiln.store.warehouse import Warehouse

# Source label for records ingested without one.
DEFAULT_SOURCE = "manual"
REJECTED_RECORDS_TABLE = "rejected_records"

_RECORD_KEY = ("batch_id", "seq")
_MAX_WARNING_ITEMS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The number of records `added`, the stored `rows`, and the number of files or batches `rejected`."""

    added: int
    rows: DataFrame
    rejected: int = 0


@dataclass(frozen=True, kw_only=True)
class FileIngestResult(IngestResult):
    """The result of a file ingest. Its records were assigned ids greater than `after_id`."""

    scan: LineScan
    after_id: int

    def per_file(self) -> DataFrame:
        """Return one row per file with its `status` (rejected, empty or loaded), `records`, `first_id` and `last_id`."""
        id_exprs = [
            f"{bound}_record_no + {self.after_id} AS {bound}_id"
            for bound in ("first", "last")
        ]
        return self.scan.outcomes().selectExpr(
            "rank", "path", "file_version", "status", "records", *id_exprs
        )


def with_ingest_metadata(records: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add one UTC `ingested_at` timestamp per batch, and fill in `source` where it is missing.

    Together these columns identify a batch. If `records` contains multiple batches, its `batches_after` column gives
    the number of later batches, and each batch's timestamp is shifted back by that many microseconds.
    """
    source_col = (
        F.coalesce("source", F.lit(source))
        if "source" in records.columns
        else F.lit(source)
    )
    offset_micros = "batches_after" if "batches_after" in records.columns else "0"
    ingested_at = F.expr(
        f"{timestamp_literal(utc_now())} - {offset_micros} * INTERVAL '0.000001' SECOND"
    )
    return records.withColumns({"source": source_col, "ingested_at": ingested_at})


def ingest_records(
    warehouse: Warehouse,
    records: DataFrame | Iterable[str],
    source: str = DEFAULT_SOURCE,
    order: Sequence[str] = (),
) -> IngestResult:
    """Append one batch of records to Bronze verbatim, assigning ids by the `order` columns or in input order.

    `records` is a DataFrame with `raw_text` and optionally `source`, a string, or a small iterable of strings. A null
    record fails the batch and leaves Bronze unchanged.
    """
    if isinstance(records, str):
        records = [records]
    if not isinstance(records, DataFrame):
        records = create_small_df(
            warehouse.spark, [(text,) for text in records], "raw_text string"
        )
    bronze = warehouse.init().bronze
    load = bronze.append(
        with_ingest_metadata(assign_ids(records, order, bronze.highest_id()), source)
    )
    log.info("ingested %d records", load.rows)
    return IngestResult(load.rows, load.frame)


def ingest_batches(warehouse: Warehouse, batches: DataFrame) -> IngestResult:
    """Append multiple batches of records at once, ordered by `batch_id` and `seq`.

    If a batch contains a null record, the whole batch is written to `rejected_records` with the reason and consumes
    no ids. Columns incompatible with the Bronze schema raise `SchemaError` before anything is written.
    """
    conform_to_schema(
        with_ingest_metadata(batches).withColumn("id", F.col("seq")), BRONZE_SCHEMA
    )
    reason = F.expr(
        "'required column raw_text is null at seq ' || min(if(raw_text IS NULL, seq, NULL)) AS reason"
    )
    batches_desc = assign_ids(
        batches.groupBy("batch_id").agg(reason).withColumn("back", F.expr("~batch_id")),
        ["back"],
    )
    batch_status = materialize(
        batches_desc.selectExpr("batch_id", "reason", "id - 1 AS batches_after"),
        broken="count(reason)",
    )
    records = join_lookup(batches, batch_status, ["batch_id"], _RECORD_KEY)
    rejected_count = batch_status.metrics["broken"]
    if rejected_count:
        rejected_df = records.filter("reason IS NOT NULL").drop("batches_after")
        rejected_df = rejected_df.withColumn(
            "rejected_at", F.expr(timestamp_literal(utc_now()))
        )
        warehouse.side_table(REJECTED_RECORDS_TABLE, rejected_df).append(rejected_df)
        log.warning(
            "set %d batches aside in %s", rejected_count, REJECTED_RECORDS_TABLE
        )
    result = ingest_records(
        warehouse, records.filter("reason IS NULL").drop("reason"), order=_RECORD_KEY
    )
    return IngestResult(result.added, result.rows, rejected_count)


def scan_files(files: DataFrame) -> LineScan:
    """Count and validate the listed files, logging a warning if any are not valid UTF-8."""
    scan = LineScan(files)
    if scan.rejected_count:
        examples = ", ".join(
            row.path for row in scan.rejected().head(_MAX_WARNING_ITEMS)
        )
        log.warning(
            "rejected %d files as invalid UTF-8, among them %s",
            scan.rejected_count,
            examples,
        )
    return scan


def ingest_paths(
    warehouse: Warehouse, paths: str | Sequence[str], source: str | None = None
) -> FileIngestResult:
    """Load files, directories or glob patterns in the order given. `source` defaults to each file's name."""
    return ingest_files(warehouse, list_files(warehouse.spark, paths, source))


def ingest_files(warehouse: Warehouse, files: DataFrame) -> FileIngestResult:
    """Load the listed files: trim lines, drop blank ones, and unwrap records from JSON envelopes.

    Ids are assigned in file order, then line order, and each file is a separate batch. Files that are not valid UTF-8
    add no rows. The `path`, `file_version` and `line_no` columns are also populated if Bronze has them.
    """
    bronze = warehouse.init().bronze
    scan = scan_files(files)
    after_id = bronze.highest_id()
    if scan.record_count:
        bronze_columns = bronze.schema.names
        lines = scan.lines(
            "files_before",
            *[
                name
                for name in ("source", "path", "file_version")
                if name in bronze_columns
            ],
        )
        derived_columns = {
            "id": F.col("record_no") + after_id,
            "batches_after": scan.file_count - 1 - F.col("files_before"),
        }
        load = bronze.append(
            with_ingest_metadata(
                unwrap(clean_lines(lines)).withColumns(derived_columns)
            )
        )
    else:
        load = bronze.empty_load()
    log.info("ingested %d records from %d files", load.rows, scan.file_count)
    return FileIngestResult(
        load.rows, load.frame, scan.rejected_count, scan=scan, after_id=after_id
    )
