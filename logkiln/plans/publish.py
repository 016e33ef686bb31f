"""Consumer-facing tables derived from Silver and updated incrementally from newly parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.functions.times import timestamp_literal
from logkiln.operators.silver import filter_with_event_time, with_event_time
from logkiln.operators.skew import repartition_for_write
from logkiln.schemas import SILVER_SCHEMA
from logkiln.store.folders import Folder
from logkiln.store.keyed import UpsertTable
from logkiln.store.table import Table

SUMMARY_KEYS = ["event_date", "service", "level"]
SUMMARY_SCHEMA = (
    StructType()
    .add("event_date", "date")
    .add("service", "string")
    .add("level", "string")
    .add("row_count", "long")
    .add("first_at", "timestamp_ntz")
    .add("last_at", "timestamp_ntz")
)


class DatePartitionedSilver:
    """Silver with an `event_time` column, partitioned by `event_date`. Null event times get a separate partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SILVER_SCHEMA
    ) -> None:
        self._spark = spark
        self._path = Folder(spark, path).make().uri
        self._schema = (
            StructType(schema.fields[:])
            .add("event_time", "timestamp_ntz")
            .add("event_date", "date")
        )

    def read(self) -> DataFrame:
        """Return all published rows. Filtering on `event_date` enables partition pruning."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def load(self, silver_rows: DataFrame) -> None:
        """Append unpublished rows to their date partitions, regardless of how late they arrive.

        Writes are append-only, so other partitions are untouched. Rerunning a completed or interrupted load adds only
        the missing rows. The input is compared only with published rows within its `id` and `parsed_at` ranges, and
        files outside the id range are skipped.
        """
        bounds = silver_rows.selectExpr(
            "min(id)", "max(id)", "min(parsed_at)", "max(parsed_at)"
        )
        min_id, max_id, min_ts, max_ts = bounds.first()
        if min_id is None:
            return
        in_range_df = self.read().filter(F.col("id").between(min_id, max_id))
        published_df = in_range_df.filter(
            f"parsed_at >= {timestamp_literal(min_ts)} AND parsed_at <= {timestamp_literal(max_ts)}"
        )
        missing_df = with_event_time(
            silver_rows.join(published_df, ["id", "parsed_at"], "left_anti")
        )
        output_df = missing_df.withColumn("event_date", F.to_date("event_time")).select(
            *self._schema.names
        )
        repartition_for_write(output_df, "event_date").write.mode("append").partitionBy(
            "event_date"
        ).parquet(self._path)


class DailySummary:
    """Row counts and first and last event times per event date, service and level.

    Data is merged in whole parse runs, which are written to Silver atomically and identified by `parsed_at`. Each
    run's aggregates are first written to a journal, which is used to skip runs that are submitted again and to resume
    an interrupted merge.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        journal_schema = (
            StructType(SUMMARY_SCHEMA.fields[:])
            .add("parsed_at", "timestamp_ntz")
            .add("entry", "long")
        )
        self._journal = Table(spark, folder / "merged_runs", journal_schema).create()
        self._summary = UpsertTable(
            spark, folder / "summary", SUMMARY_SCHEMA, SUMMARY_KEYS
        )

    def read(self) -> DataFrame:
        """Return the summary of all runs merged so far."""
        return self._summary.read()

    def merge(self, silver_rows: DataFrame) -> int:
        """Merge the rows of complete parse runs, and return the number of summary rows inserted or updated."""
        self.record(silver_rows)
        return self.apply()

    def record(self, silver_rows: DataFrame) -> None:
        """Write the aggregates of unrecorded runs to the journal. This is the first step of `merge`."""
        events = filter_with_event_time(silver_rows).withColumn(
            "event_date", F.to_date("event_time")
        )
        run_aggregates = events.groupBy(*SUMMARY_KEYS, "parsed_at").agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(event_time) AS first_at"),
            F.expr("max(event_time) AS last_at"),
        )
        new_aggregates = run_aggregates.join(
            self._journal.read().select("parsed_at").distinct(),
            "parsed_at",
            "left_anti",
        )
        next_entry = (self._journal.mark("entry") or 0) + 1
        self._journal.append(
            new_aggregates.withColumn("entry", F.lit(next_entry)), {"entry": next_entry}
        )

    def apply(self) -> int:
        """Apply new journal entries by upserting the affected summary keys. This is the second step of `merge`."""
        last_applied = self._summary.revisions.mark("entry") or 0
        last_recorded = self._journal.mark("entry") or 0
        if last_applied == last_recorded:
            return 0
        changes = self._journal.read().filter(f"entry > {last_applied}")
        merged_df = (
            changes.unionByName(self.read(), allowMissingColumns=True)
            .groupBy(*SUMMARY_KEYS)
            .agg(
                F.expr("sum(row_count) AS row_count"),
                F.expr("min(first_at) AS first_at"),
                F.expr("max(last_at) AS last_at"),
                F.expr("count(entry) > 0 AS touched"),
            )
        )
        return self._summary.upsert(
            merged_df.filter("touched"), marks={"entry": last_recorded}
        )
