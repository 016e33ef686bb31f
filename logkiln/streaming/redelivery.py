"""Streaming deduplication of Bronze records redelivered by their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.text import digest
from logkiln.functions.times import DAY, to_zoned_timestamp
from logkiln.operators.evaluation import materialize, measure_stored
from logkiln.operators.skew import join_lookup
from logkiln.schemas import BRONZE_SCHEMA
from logkiln.session import default_settings
from logkiln.store.folders import Folder
from logkiln.store.table import Table
from logkiln.streaming.sink import CHANGELOG_SETTING, start_query


class StreamDeduplicator:
    """Writes `stream_df` to a table at `path`, dropping redeliveries. Rows must arrive in `ingested_at` order.

    A row is a redelivery if its source sent the same text in an earlier ingestion batch at most `lookback_seconds`
    before, whether or not that row was kept. `dropDuplicatesWithinWatermark` is unsuitable: it would drop duplicates
    within a batch, and a dropped row would not extend the state's TTL.

    Time is bucketed into periods of `lookback_seconds`. Only a text's first delivery in a period can be kept, and only
    if its last delivery in the previous period is outside the lookback. A windowed aggregation tracks those timestamps
    per content hash, and its watermark lets Spark evict the state that can no longer match.
    """

    def __init__(
        self, stream_df: DataFrame, path: str, lookback_seconds: int = DAY
    ) -> None:
        self._folder = Folder(stream_df.sparkSession, path)
        self._table = Table(
            stream_df.sparkSession, self._folder / "table", BRONZE_SCHEMA
        ).create()
        self._feed = stream_df
        self._memory_seconds = lookback_seconds

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start appending the deduplicated rows of each micro-batch.

        Without `every`, the query stops before Spark compacts the state changelog into a snapshot, so each restart
        would replay the changelog, including evicted keys. Such runs therefore disable changelog checkpointing.
        """
        # Deduplication decisions share a micro-batch with the rows they apply to, and are identified by a null id.
        combined_df = self._feed.unionByName(
            self._verdicts(self._keyed(self._feed)), allowMissingColumns=True
        )
        with default_settings(
            combined_df.sparkSession, {} if every else {CHANGELOG_SETTING: "false"}
        ):
            return start_query(
                combined_df, (self._folder / "checkpoint").uri, self._append_kept, every
            )

    def read(self) -> DataFrame:
        """Read the deduplicated rows written so far."""
        return self._table.read()

    def _keyed(self, df: DataFrame) -> DataFrame:
        content_hash = digest(
            F.expr("concat_ws(':', octet_length(source), source, raw_text)")
        )
        hashed_df = df.withColumns(
            {"content": content_hash, "instant": to_zoned_timestamp("ingested_at")}
        )
        return hashed_df.selectExpr(
            "*", f"floor(unix_seconds(instant) / {self._memory_seconds}) AS period"
        )

    def _verdicts(self, df: DataFrame) -> DataFrame:
        """For each `content` and `period` with a redelivery, return the timestamp of the delivery to keep, if any."""
        lookback = self._memory_seconds
        sliding_window = F.window(
            "instant", f"{2 * lookback} seconds", f"{lookback} seconds"
        )
        windowed_df = df.withWatermark("instant", "0 seconds").select(
            sliding_window, "content", "period", "ingested_at"
        )
        in_second_period = f"period * {lookback} > unix_seconds(window.start)"
        deliveries_df = windowed_df.groupBy("window", "content").agg(
            F.expr(f"max(if({in_second_period}, NULL, ingested_at)) AS before"),
            F.expr(f"min(if({in_second_period}, ingested_at, NULL)) AS first_at"),
            F.expr("max(ingested_at) AS last_at"),
        )
        first_is_duplicate = f"before >= first_at - INTERVAL '{lookback}' SECOND"
        return deliveries_df.filter(
            f"last_at > first_at OR {first_is_duplicate}"
        ).selectExpr(
            "content",
            f"unix_seconds(window.start) div {lookback} + 1 AS period",
            f"if({first_is_duplicate}, NULL, first_at) AS kept_at",
            "true AS judged",
        )

    def _append_kept(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed micro-batches too, since evaluating them rebuilds the aggregation state.
        batch = materialize(batch_df)
        if not batch.rows or self._table.mark("increment") == batch_id:
            return
        decisions = measure_stored(
            batch.frame.filter("id IS NULL").select(
                "content", "period", "kept_at", "judged"
            )
        )
        records_df = self._keyed(
            batch.frame.filter("id IS NOT NULL").select(*BRONZE_SCHEMA.names)
        )
        joined_df = join_lookup(
            records_df, decisions, ["content", "period"], ["id"], "left"
        )
        self._table.append(
            joined_df.filter("judged IS NULL OR ingested_at = kept_at"),
            {"increment": batch_id},
        )
