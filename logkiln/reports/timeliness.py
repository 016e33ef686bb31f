"""Reports on event times, pipeline latency and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.times import MINUTE, floor_time, micros_between, seconds_between
from logkiln.operators.evaluation import materialize
from logkiln.operators.ranking import exact_percentiles
from logkiln.operators.running import id_block, with_running_aggregates
from logkiln.operators.silver import get_first_parse, with_event_time
from logkiln.operators.skew import join_lookup
from logkiln.reports.loads import BATCH_KEY

PERCENTILES = (50, 95)
LATE_SECONDS = 600

# Delays are ranked in blocks of 2 ** 25 microseconds, about half a minute.
_DELAY_BLOCK_BITS = 25


def typed_event_time(silver: DataFrame) -> DataFrame:
    """Add a UTC `event_time` and a timestamp `status` (`ok`, `missing` or `invalid`) to Silver."""
    status = "CASE WHEN event_time IS NOT NULL THEN 'ok' WHEN timestamp != '' THEN 'invalid' ELSE 'missing' END"
    return with_event_time(silver).withColumn("status", F.expr(status))


def source_freshness(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return exact latency percentiles per source, in seconds.

    `ingest_p*` measures event time to Bronze, and `parse_p*` measures Bronze to Silver.
    """
    delays = {
        "ingest": micros_between("event_time", "ingested_at"),
        "parse": micros_between("ingested_at", "parsed_at"),
    }
    latencies = materialize(
        _join_first_parse_times(bronze, silver)
        .withColumns(delays)
        .select("source", "id", *delays)
    ).frame
    unpivoted = latencies.unpivot(["source", "id"], list(delays), "stage", "value")
    agg_exprs = [
        F.expr(
            f"max(value) FILTER (WHERE stage = '{stage}' AND percent = {percent}) / 1e6 AS {stage}_p{percent}"
        )
        for stage in delays
        for percent in PERCENTILES
    ]
    percentiles = exact_percentiles(
        unpivoted, ["source", "stage"], PERCENTILES, _DELAY_BLOCK_BITS
    )
    return percentiles.groupBy("source", "records").agg(*agg_exprs)


def late_records(
    bronze: DataFrame, silver: DataFrame, late_seconds: float = LATE_SECONDS
) -> DataFrame:
    """Return records more than `late_seconds` behind the latest event time previously ingested from their source.

    Records dated after their ingestion time indicate clock skew. They are excluded because they would make
    subsequent records look late.
    """
    arrivals = materialize(
        _join_first_parse_times(bronze, silver)
        .filter("event_time <= ingested_at")
        .drop("parsed_at")
    ).frame
    blocks = [
        floor_time("ingested_at", 10 * MINUTE),
        F.struct("ingested_at", id_block("id")),
    ]
    with_running_max = with_running_aggregates(
        arrivals, ["source"], blocks, ["id"], newest=("max", "event_time")
    )
    with_lag = with_running_max.withColumn(
        "behind_seconds", seconds_between("event_time", "newest")
    )
    return with_lag.filter(F.col("behind_seconds") > late_seconds).select(
        "id", "source", "event_time", "behind_seconds"
    )


def fill_event_times(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return an `event_time` for every parsed record, with its `basis` and the record that supplied it (`from_id`).

    In order of precedence, use the record's `own` time, forward-fill from the `previous` timestamped record in its
    batch, backfill from the `next` one, or fall back to the time it was `ingested`.
    """
    first_parses = get_first_parse(
        with_event_time(silver), event_time=F.col("event_time")
    )
    own_time = F.expr("if(event_time IS NULL, NULL, struct(id, event_time)) AS own")
    records = materialize(
        bronze.join(first_parses, "id").select(*BATCH_KEY, "id", own_time)
    ).frame
    # Only records before the batch's first timestamped record need a backfill, so one value per batch is enough.
    first_times = materialize(
        records.groupBy(*BATCH_KEY).agg(F.min("own").alias("next"))
    )
    forward_filled = with_running_aggregates(
        records, BATCH_KEY, [id_block("id")], ["id"], previous=("max", "own")
    )
    basis_cases = " ".join(
        f"WHEN {basis} IS NOT NULL THEN '{basis}'"
        for basis in ("own", "previous", "next")
    )
    return join_lookup(forward_filled, first_times, BATCH_KEY, ["id"]).selectExpr(
        "id",
        "coalesce(coalesce(own, previous, next).event_time, ingested_at) AS event_time",
        f"CASE {basis_cases} ELSE 'ingested' END AS basis",
        "coalesce(own, previous, next).id AS from_id",
    )


def _join_first_parse_times(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Join Bronze metadata to the first parse's `event_time` and `parsed_at`, dropping rows with no event time."""
    parses = get_first_parse(
        with_event_time(silver), event_time=F.col("event_time")
    ).filter("event_time IS NOT NULL")
    return bronze.select("id", "source", "ingested_at").join(parses, "id")
