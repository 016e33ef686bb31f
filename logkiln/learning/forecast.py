"""Hourly record volume forecasting per source."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize


def forecast_volume(bronze: DataFrame, target_date: date | None = None) -> DataFrame:
    """Return `forecast` and `actual` record counts for all 24 hours of `target_date`, for each source seen before it.

    `target_date` defaults to the last complete day, as a backtest. The forecast uses only earlier days. Its baseline is
    the historical median per source and hour of day, which is robust to spikes and duplicate loads. Empty weeks after
    which a source resumed are treated as downtime and excluded, so an isolated old load does not add years of zeros.
    The baseline is scaled by a day-of-week seasonality factor computed across all sources.
    """
    ingestion_times = bronze.selectExpr(
        "source", "to_date(ingested_at) AS day", "hour(ingested_at) AS hour"
    )
    hourly_counts = ingestion_times.groupBy("source", "day", "hour").count()
    counts = materialize(hourly_counts, last_day="max(day)")
    if target_date is None:
        target_date = (counts.metrics["last_day"] or date.max) - timedelta(days=1)
    target_sql = f"DATE '{target_date.isoformat()}'"
    history = counts.frame.filter(f"day < {target_sql}")

    # Hours with no records must count as zero, so build a date spine covering each source's active weeks.
    active_weeks = history.groupBy("source").agg(
        F.expr("min(day) AS first_day"),
        F.expr(f"collect_set(day - pmod(datediff(day, {target_sql}), 7)) AS starts"),
    )
    week_starts = f"array_union(starts, sequence(array_max(starts), {target_sql} - 7, INTERVAL 7 DAY))"
    active_days = f"flatten(transform({week_starts}, start -> sequence(greatest(start, first_day), start + 6)))"
    date_spine = active_weeks.selectExpr(
        "source", f"explode(array_append({active_days}, {target_sql})) AS day"
    )
    hour_spine = date_spine.withColumn("hour", F.expr("explode(sequence(0, 23))"))
    by_source_hour = (
        hour_spine.join(counts.frame, ["source", "day", "hour"], "left")
        .fillna(0, "count")
        .groupBy("source", "hour")
    )
    baseline = by_source_hour.agg(
        F.expr(f"median(if(day < {target_sql}, count, NULL)) AS usual"),
        F.expr(f"max(if(day = {target_sql}, count, 0)) AS actual"),
    )

    weekday_median = f"median(if(weekday(day) = weekday({target_sql}), records, NULL))"
    daily_counts = history.groupBy("day").agg(F.expr("sum(count) AS records"))
    weekday_factor = daily_counts.selectExpr(
        f"coalesce({weekday_median} / median(records), 1)"
    ).scalar()
    return baseline.select(
        "source",
        F.expr(
            f"CAST({target_sql} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start"
        ),
        "actual",
        (F.col("usual") * weekday_factor).alias("forecast"),
    )
