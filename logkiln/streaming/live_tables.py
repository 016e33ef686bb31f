"""Streaming log aggregations, materialized as tables that are updated on every micro-batch.

No watermark is set, so late rows are never dropped: log clocks are often wrong, and a single line dated 2038 would
permanently close every window. State is one small row per key, partitioned by key after map-side partial aggregation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.logs import IS_ERROR, JOB_PATTERN
from logkiln.functions.times import seconds_between
from logkiln.operators.evaluation import with_column_evaluated_once
from logkiln.operators.silver import filter_with_event_time
from logkiln.parsers import RegexLayout
from logkiln.store.folders import Folder
from logkiln.store.keyed import UpsertTable
from logkiln.streaming.sink import start_query

ALERT_MIN_ERRORS = 3
ALERT_ERROR_SHARE = 0.25

log = logging.getLogger(__name__)


class LiveTable:
    """Upserts the streaming aggregate `agg_df` by `keys` into a table at `path`, deleting rows matching `withdrawn`."""

    def __init__(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        path: str,
        withdrawn: Column | None = None,
    ) -> None:
        self._folder = Folder(agg_df.sparkSession, path)
        self._table = UpsertTable(
            agg_df.sparkSession, self._folder / "table", agg_df.schema, keys
        )
        self._aggregate = agg_df
        self._withdrawn = withdrawn

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start upserting changed keys. Updates carry full totals rather than deltas, so writes are idempotent."""
        checkpoint = (self._folder / "checkpoint").uri
        return start_query(self._aggregate, checkpoint, self._upsert, every)

    def _upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        log.info(
            "increment %d changed %d rows",
            batch_id,
            self._table.upsert(changes_df, self._withdrawn),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table.read()


def level_windows(bronze: DataFrame, path: str, width: str = "10 minutes") -> LiveTable:
    """Parse a stream of raw records and count them per event-time window, service and level."""
    windowed_df = (
        filter_with_event_time(RegexLayout().parse(bronze))
        .groupBy(F.window("event_time", width), "service", "level")
        .count()
    )
    counts_df = windowed_df.selectExpr(
        "window.start AS window_start", "service", "level", "count AS row_count"
    )
    return LiveTable(counts_df, ["window_start", "service", "level"], path)


def error_alerts(
    silver: DataFrame, path: str, width: str = "15 minutes", slide: str = "5 minutes"
) -> LiveTable:
    """Track the sliding windows in which a service has a high error rate. Later rows can retract an alert."""
    windowed_df = (
        filter_with_event_time(silver)
        .groupBy("service", F.window("event_time", width, slide))
        .agg(F.expr("count(*) AS row_count"), F.expr(f"count_if({IS_ERROR}) AS errors"))
    )
    # Error counts only increase, so a window below the minimum has never raised an alert and needs no retraction.
    candidates_df = windowed_df.filter(f"errors >= {ALERT_MIN_ERRORS}")
    return LiveTable(
        candidates_df.selectExpr(
            "service", "window.start AS window_start", "row_count", "errors"
        ),
        ["service", "window_start"],
        path,
        withdrawn=F.expr(f"errors < {ALERT_ERROR_SHARE} * row_count"),
    )


def job_durations(silver: DataFrame, path: str) -> LiveTable:
    """Track each background job's first start, last end, `outcome` and duration. Jobs with no end are `running`."""
    candidates_df = silver.filter("contains(message, 'job=')")
    job_logs_df = with_column_evaluated_once(
        candidates_df, "job_id", F.regexp_extract("message", JOB_PATTERN, 1)
    ).filter("job_id != ''")
    events_df = filter_with_event_time(job_logs_df).withColumn(
        "state", F.regexp_extract("message", JOB_PATTERN, 2)
    )
    jobs_df = events_df.groupBy("job_id").agg(
        F.expr("min(if(state = 'started', event_time, NULL)) AS started_at"),
        F.expr("max(if(state != 'started', event_time, NULL)) AS ended_at"),
        F.expr("max(if(state = 'failed', event_time, NULL)) AS failed_at"),
    )
    outcome = "CASE WHEN ended_at IS NULL THEN 'running' WHEN failed_at = ended_at THEN 'failed' ELSE 'finished' END"
    duration = seconds_between("started_at", "ended_at")
    summary_df = jobs_df.withColumns(
        {"outcome": F.expr(outcome), "duration_seconds": duration}
    )
    return LiveTable(summary_df.drop("failed_at"), ["job_id"], path)


def service_status(silver: DataFrame, path: str) -> LiveTable:
    """Track each service's latest log line, last error time and row count. Rows dated after `parsed_at` are ignored."""
    valid_df = filter_with_event_time(silver.filter("service IS NOT NULL")).filter(
        "event_time <= parsed_at"
    )
    services_df = valid_df.groupBy("service").agg(
        F.expr("max(struct(event_time, id, parsed_at, level, message)) AS latest"),
        F.expr(f"max(if({IS_ERROR}, event_time, NULL)) AS last_error_at"),
        F.expr("count(*) AS row_count"),
    )
    status_df = services_df.selectExpr(
        "service",
        "latest.event_time AS last_seen_at",
        "latest.level AS last_level",
        "latest.message AS last_message",
        "last_error_at",
        "row_count",
    )
    return LiveTable(status_df, ["service"], path)
