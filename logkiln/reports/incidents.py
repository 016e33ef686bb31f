"""Reports on service failures: error spikes, bursts, logging gaps and correlated incidents.

Rows are pre-aggregated into clock-aligned time buckets. Each service's window partition then holds one row per
bucket, so its size depends on the time range rather than on the traffic of the busiest service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_ERROR, PEER_PATTERN, RELEASE_PATTERN
from logkiln.functions.times import HOUR, MINUTE, floor_time, seconds_between
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.graphs import connected_components, shortest_path_lengths
from logkiln.operators.running import with_running_aggregates
from logkiln.operators.silver import ROW_KEY, filter_errors, filter_with_event_time
from logkiln.operators.skew import join_lookup
from logkiln.schemas import UNKNOWN_SERVICE

MIN_ERRORS = 3
BASELINE_HOURS = 24
SPIKE_FACTOR = 4
BURST_GAP_SECONDS = 300
SILENCE_SECONDS = 7200
CLOCK_TOLERANCE_DAYS = 7
FOLLOW_SECONDS = 10

_HAS_KNOWN_SERVICE = f"service NOT IN ('', '{UNKNOWN_SERVICE}')"


def hourly_error_spikes(
    silver: DataFrame, factor: int = SPIKE_FACTOR, min_errors: int = MIN_ERRORS
) -> DataFrame:
    """Compute hourly error rates per service, setting `is_spike` where errors exceed `factor` times the `baseline`.

    The baseline is the mean error count over the preceding 24 clock hours. Hours without rows count as zero.
    """
    hourly = (
        filter_with_event_time(silver)
        .groupBy("service", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.expr("count(*) AS row_count"), F.expr(f"count_if({IS_ERROR}) AS errors"))
    )
    trailing_window = (
        "PARTITION BY service ORDER BY hour_start "
        f"RANGE BETWEEN INTERVAL '{BASELINE_HOURS}' HOUR PRECEDING AND CURRENT ROW"
    )
    return hourly.withColumn(
        "earlier", F.expr(f"sum(errors) OVER ({trailing_window}) - errors")
    ).selectExpr(
        *hourly.columns,
        "errors / row_count AS error_rate",
        f"earlier / {BASELINE_HOURS} AS baseline",
        f"errors >= {min_errors:d} AND errors * {BASELINE_HOURS} > {factor:d} * earlier AS is_spike",
    )


def error_bursts(
    silver: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_errors: int = MIN_ERRORS,
) -> DataFrame:
    """Sessionize each service's errors into bursts of at least `min_errors`, splitting on gaps over `gap_seconds`."""

    def aggregate_by(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy("service", group_col).agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(errors) AS errors"),
            F.expr("min(first_id) AS first_id"),
        )

    errors = filter_with_event_time(filter_errors(silver)).selectExpr(
        "service",
        "event_time AS started_at",
        "event_time AS ended_at",
        "1L AS errors",
        "id AS first_id",
    )
    # A bucket as wide as the maximum gap cannot contain errors from two bursts.
    buckets = aggregate_by(
        errors.withColumn("span", floor_time("started_at", gap_seconds)), "span"
    )
    window = "OVER (PARTITION BY service ORDER BY span)"
    is_new_burst = F.expr(
        f"started_at - lag(ended_at) {window} > INTERVAL '{gap_seconds:d}' SECOND"
    )
    sessionized = buckets.withColumn("opens", is_new_burst).withColumn(
        "burst", F.expr(f"count_if(opens) {window}")
    )
    return (
        aggregate_by(sessionized, "burst")
        .filter(f"errors >= {min_errors:d}")
        .drop("burst")
    )


def service_silences(
    silver: DataFrame, min_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find gaps longer than `min_seconds` in which a service logged nothing.

    An ongoing gap has a null `resumed_at` and is measured up to the latest event of any service. Rows with an event
    time after `parsed_at`, or more than a week before it, are treated as clock skew and ignored.
    """
    valid_events = filter_with_event_time(silver.filter("service IS NOT NULL")).filter(
        f"event_time <= parsed_at AND event_time >= parsed_at - INTERVAL '{CLOCK_TOLERANCE_DAYS}' DAY"
    )
    # A reportable gap cannot fit in a bucket `min_seconds` wide, so only its first and last event times are needed.
    buckets = materialize(
        valid_events.groupBy(
            "service", floor_time("event_time", min_seconds).alias("span")
        ).agg(
            F.expr("min(event_time) AS first_at"), F.expr("max(event_time) AS last_at")
        )
    ).frame
    gaps = buckets.select(
        "service",
        F.expr("last_at AS silent_from"),
        F.expr(
            "lead(first_at) OVER (PARTITION BY service ORDER BY span) AS resumed_at"
        ),
        buckets.agg(F.max("last_at")).scalar().alias("latest"),
    )
    with_duration = gaps.withColumn(
        "silent_seconds", seconds_between("silent_from", "coalesce(resumed_at, latest)")
    )
    return with_duration.filter(f"silent_seconds > {min_seconds:d}").drop("latest")


def cofailing_services(
    silver: DataFrame, within_seconds: int = FOLLOW_SECONDS
) -> DataFrame:
    """Count, per service pair, the `errors` in one that are `followed` by an error in the other within `within_seconds`.

    This avoids a self-join of individual errors. With time buckets `within_seconds` wide, another service follows an
    error if and only if its last error in the same bucket is later, or its first in the next bucket is within the
    limit. Each error is therefore compared with only two timestamps per service failing at that time.
    """
    max_lag = f"INTERVAL '{within_seconds:d}' SECOND"
    errors = filter_with_event_time(filter_errors(silver).filter("service IS NOT NULL"))
    error_counts = errors.groupBy("service", "event_time").agg(
        F.expr("count(*) AS errors")
    )
    bucketed = materialize(
        error_counts.withColumn("span", floor_time("event_time", within_seconds))
    ).frame
    bucket_bounds = (
        bucketed.selectExpr(
            "service AS other_service",
            f"stack(2, span, event_time, NULL, span - {max_lag}, NULL, event_time) AS (span, here, next)",
        )
        .groupBy("span", "other_service")
        .agg(F.expr("max(here) AS last_here"), F.expr("min(next) AS first_next"))
    )
    pairs = (
        join_lookup(
            bucketed, materialize(bucket_bounds), ["span"], ["service", "event_time"]
        )
        .filter(
            f"service != other_service AND (last_here > event_time OR first_next <= event_time + {max_lag})"
        )
        .groupBy("service", "other_service")
        .agg(F.expr("sum(errors) AS followed"))
    )
    totals = bucketed.groupBy("service").agg(F.expr("sum(errors) AS errors"))
    return pairs.join(totals, "service").withColumn(
        "share", F.expr("followed / errors")
    )


def errors_by_release(silver: DataFrame) -> DataFrame:
    """Compute row count, errors and error rate per service and `release_tag`, its latest release as of each event.

    This is an as-of join with most rows pre-aggregated. Rows before their hour's first release event are counted at
    the start of the hour, and rows after its last release event are counted at the time of that event.
    """
    tagged = with_column_evaluated_once(
        silver.filter("contains(message, 'release=')"),
        "tag",
        F.regexp_extract("message", RELEASE_PATTERN, 1),
    )
    release_events = materialize(
        filter_with_event_time(tagged.filter("tag != ''")).select(
            "service", "event_time", "tag"
        )
    ).frame

    # A struct join key makes the comparison on `service` null-safe.
    service_hour = F.struct(
        "service", floor_time("event_time", HOUR).alias("start")
    ).alias("hour")
    release_bounds = release_events.groupBy(service_hour).agg(
        F.expr("min(event_time) AS first_change"),
        F.expr("max(event_time) AS last_change"),
    )
    events = filter_with_event_time(silver).select(
        service_hour, "id", "parsed_at", "event_time", "level"
    )
    event_counts = (
        join_lookup(events, materialize(release_bounds), ["hour"], ROW_KEY, "left")
        .groupBy(
            F.expr("hour.service AS service"),
            F.expr(
                "if(event_time >= first_change, least(event_time, last_change), hour.start) AS event_time"
            ),
        )
        .agg(F.expr("count(*) AS row_count"), F.expr(f"count_if({IS_ERROR}) AS errors"))
    )

    # Release events have a null `row_count` and nulls sort first, so they precede rows with the same timestamp.
    deduplicated_releases = release_events.groupBy("service", "event_time").agg(
        F.expr("max(tag) AS tag")
    )
    timeline = with_running_aggregates(
        materialize(
            event_counts.unionByName(deduplicated_releases, allowMissingColumns=True)
        ).frame,
        ["service"],
        [floor_time("event_time", 10 * MINUTE)],
        ["event_time", "row_count"],
        running=("max", "if(tag IS NULL, NULL, struct(event_time, tag))"),
    )
    by_release = timeline.filter("tag IS NULL").groupBy(
        "service", F.expr("running.tag AS release_tag")
    )
    totals = by_release.agg(
        F.expr("sum(row_count) AS row_count"), F.expr("sum(errors) AS errors")
    )
    return totals.withColumn("error_rate", F.expr("errors / row_count"))


def service_blast_radius(silver: DataFrame) -> DataFrame:
    """Find every `affected_service` that calls a `failed_service`, directly or transitively, based on `peer=`.

    `hops` is the shortest path length, and `direct_calls` is the number of rows that log a direct call for the pair.
    """
    calls = materialize(_count_direct_calls(silver)).frame
    paths = shortest_path_lengths(calls).join(calls, ["origin", "target"], "left")
    return paths.selectExpr(
        "target AS failed_service",
        "origin AS affected_service",
        "hops",
        "coalesce(count, 0) AS direct_calls",
    )


def correlate_incidents(silver: DataFrame) -> DataFrame:
    """Group `error_bursts` into incidents when they overlap in time and one service calls the other.

    `origin_service` is the service of the incident's earliest burst. No self-join of bursts is needed: when two
    overlap, one starts during the other, so each only looks up the latest burst of every neighbouring service.
    """
    with_node_id = error_bursts(silver.filter(_HAS_KNOWN_SERVICE)).withColumn(
        "node", F.monotonically_increasing_id()
    )
    bursts = materialize(with_node_id).frame
    undirected_edges = _count_direct_calls(silver).selectExpr(
        "stack(2, origin, target, target, origin) AS (service, neighbour)"
    )
    services_with_bursts = bursts.selectExpr("service AS neighbour").distinct()
    neighbours = materialize(
        undirected_edges.distinct().join(services_with_bursts, "neighbour")
    )
    probes = join_lookup(bursts, neighbours, ["service"], ["node"]).selectExpr(
        "neighbour AS service", "started_at", "node AS onlooker"
    )
    # Bursts have a null `onlooker` and nulls sort first, so they precede probe rows with the same timestamp.
    timeline = with_running_aggregates(
        materialize(bursts.unionByName(probes, allowMissingColumns=True)).frame,
        ["service"],
        [floor_time("started_at", HOUR)],
        ["started_at", "onlooker"],
        latest=("max", "if(node IS NULL, NULL, struct(ended_at, node))"),
    )
    overlaps = timeline.filter("latest.ended_at >= started_at").selectExpr(
        "onlooker AS a", "latest.node AS b"
    )
    incidents = bursts.join(connected_components(overlaps), "node", "left").groupBy(
        F.expr("coalesce(root, node) AS root")
    )
    return incidents.agg(
        F.expr("min(struct(started_at, service)).service AS origin_service"),
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("count(*) AS bursts"),
        F.expr("count(DISTINCT service) AS services"),
        F.expr("sum(errors) AS errors"),
    ).drop("root")


def _count_direct_calls(silver: DataFrame) -> DataFrame:
    """Count the rows in which service `origin` logs `target` as its peer."""
    callers = silver.filter(f"{_HAS_KNOWN_SERVICE} AND contains(message, 'peer=')")
    calls = with_column_evaluated_once(
        callers, "target", F.regexp_extract("message", PEER_PATTERN, 1)
    ).filter("target != ''")
    return calls.groupBy(F.expr("service AS origin"), "target").count()
