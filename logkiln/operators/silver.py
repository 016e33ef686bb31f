"""Common views of the Silver table, used by most reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_ERROR, REQUEST_PATTERN, is_valid_request_id
from logkiln.functions.times import parse_event_time
from logkiln.operators.evaluation import (
    Materialized,
    with_column_evaluated_once,
    materialize,
)
from logkiln.operators.skew import split_hot_groups
from logkiln.session import get_tuning_setting

# Composite key of a Silver row, since overlapping runs can produce duplicate ids.
ROW_KEY = ("id", "parsed_at")

# Sort order of the rows within a request.
REQUEST_ORDER = ("event_time", *ROW_KEY)


def repartition_by_id(silver_df: DataFrame) -> DataFrame:
    """Repartition stored Silver by `id`, with a bounded number of rows per partition, ahead of grouping by `id`.

    Adaptive execution sizes tasks by shuffled bytes, and ids compress so well that one task would get ten million of
    them. Map-side aggregation saves nothing, since an id has one row, or at worst one per parse run.
    """
    spark = silver_df.sparkSession
    num_partitions = math.ceil(
        silver_df.count() / get_tuning_setting(spark, "idsPerTask")
    )
    return silver_df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "id"
    )


def get_first_parse(silver_df: DataFrame, **values: Column) -> DataFrame:
    """Return one row per `id`, with its earliest `parsed_at` and each of `values` from that parse."""
    # Project first, so that a sort-based aggregate buffers the computed values rather than their source text.
    projected_df = silver_df.select(
        "id", "parsed_at", *[value.alias(name) for name, value in values.items()]
    )
    first_values = [F.min_by(name, "parsed_at").alias(name) for name in values]
    return projected_df.groupBy("id").agg(
        F.expr("min(parsed_at) AS parsed_at"), *first_values
    )


def find_duplicate_ids(silver_df: DataFrame) -> Materialized:
    """Return the ids that were parsed more than once, each with its `first_parsed_at`."""
    grouped = repartition_by_id(silver_df).groupBy("id")
    parse_counts_df = grouped.agg(
        F.expr("min(parsed_at) AS first_parsed_at"), F.expr("count(*) AS parses")
    )
    return materialize(parse_counts_df.filter("parses > 1").drop("parses"))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from the `timestamp` string, or null if it cannot be parsed."""
    return with_column_evaluated_once(df, "event_time", parse_event_time("timestamp"))


def filter_with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time` and drop the rows where it is null."""
    return with_event_time(df).filter("event_time IS NOT NULL")


def filter_errors(df: DataFrame) -> DataFrame:
    """Return the rows logged at an error level."""
    return df.filter(IS_ERROR)


def filter_with_request_id(df: DataFrame) -> DataFrame:
    """Extract `request_id` from the message and keep the rows where it is valid."""
    extracted_df = with_column_evaluated_once(
        df, "request_id", F.regexp_extract("message", REQUEST_PATTERN, 1)
    )
    return extracted_df.filter(is_valid_request_id("request_id"))


def split_request_steps(
    silver_df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame | None]:
    """Select `request_id`, `REQUEST_ORDER` and `columns` from timestamped request rows and apply `split_hot_groups`."""
    steps_df = filter_with_event_time(filter_with_request_id(silver_df)).select(
        "request_id", *REQUEST_ORDER, *columns
    )
    return split_hot_groups(steps_df, "request_id", REQUEST_ORDER, ROW_KEY)
