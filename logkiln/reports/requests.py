"""Request tracing reports. Messages identify their request with `req=` and its parent request with `parent=`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_ERROR, PARENT_PATTERN, is_valid_request_id
from logkiln.operators.evaluation import materialize
from logkiln.operators.graphs import find_roots
from logkiln.operators.silver import (
    REQUEST_ORDER,
    ROW_KEY,
    filter_errors,
    filter_with_request_id,
    split_request_steps,
)
from logkiln.operators.skew import join_lookup
from logkiln.schemas import UNKNOWN_SERVICE

# A sketch of 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
SAMPLE_ONE_IN = 10


def request_traces(silver: DataFrame) -> DataFrame:
    """Return each request's row count, error count, start and end time, and `service_path`, such as `gate>api>gate`."""
    regular_steps, skewed_steps = split_request_steps(silver, "service", "level")
    traces = _merge_traces(
        _init_partial_traces(regular_steps).repartition("request_id")
    )
    if skewed_steps is not None:
        traces = traces.union(
            _merge_traces(_merge_traces(_init_partial_traces(skewed_steps), "stretch"))
        )
    return traces.withColumn("service_path", F.array_join("path", ">")).drop(
        "place", "path"
    )


def _init_partial_traces(steps: DataFrame) -> DataFrame:
    return steps.selectExpr(
        "*",
        "1L AS row_count",
        f"if({IS_ERROR}, 1L, 0L) AS errors",
        "event_time AS started_at",
        "event_time AS ended_at",
        f"struct({', '.join(REQUEST_ORDER)}) AS place",
        f"array(coalesce(service, '{UNKNOWN_SERVICE}')) AS path",
    )


def _merge_traces(partial_traces: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge consecutive partial traces into one trace per request and `extra_keys`."""
    merged = partial_traces.groupBy("request_id", *extra_keys).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(errors) AS errors"),
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sort_array(collect_list(struct(place, path))) AS parts"),
    )
    flattened = merged.selectExpr(
        "*", "parts[0].place AS place", "flatten(parts.path) AS path"
    ).drop("parts")
    return flattened.withColumn(
        "path",
        F.expr("filter(path, (service, at) -> NOT service <=> get(path, at - 1))"),
    )


def request_roots(silver: DataFrame) -> DataFrame:
    """Return each request's root ancestor (`root_id`) and `depth`. Both are null if the parent chain has a cycle.

    If a request's rows reference several parents, the lowest parent id is used.
    """
    edges = filter_with_request_id(silver).select(
        "request_id", F.regexp_extract("message", PARENT_PATTERN, 1).alias("parent")
    )
    parent = F.expr(
        f"min(parent) FILTER (WHERE {is_valid_request_id('parent')} AND parent != request_id) AS parent"
    )
    requests = materialize(
        edges.groupBy(F.expr("request_id AS node")).agg(parent)
    ).frame
    descendants = find_roots(requests.filter("parent IS NOT NULL")).frame
    roots = requests.filter("parent IS NULL").selectExpr("node", "node", "0L")
    return descendants.union(roots).selectExpr(
        "node AS request_id", "root AS root_id", "int(depth) AS depth"
    )


def request_sketches(silver: DataFrame, lg_config_k: int = SKETCH_BITS) -> DataFrame:
    """Count rows with a request id and build a HyperLogLog `sketch` of those ids per service and `parse_date`."""
    by_day = filter_with_request_id(silver).groupBy(
        "service", F.expr("to_date(parsed_at) AS parse_date")
    )
    return by_day.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg(request_id, {lg_config_k:d}) AS sketch"),
    )


def estimate_requests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `requests` per service and day from `request_sketches`. Rows with a null date cover all days."""
    return sketches.groupingSets(
        [["service", "parse_date"], ["service"]], "service", "parse_date"
    ).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS requests"),
    )


def sample_requests(silver: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Return all rows of failed requests (`weight` 1) and of one in `one_in` other requests (`weight` of `one_in`).

    Sampling uses a hash of the request id, so the decision is consistent across runs and services.
    """
    failed = materialize(
        filter_with_request_id(filter_errors(silver))
        .selectExpr("request_id", "1 AS weight")
        .distinct()
    )
    flagged = join_lookup(
        filter_with_request_id(silver), failed, ["request_id"], ROW_KEY, "left"
    )
    sampled = flagged.filter(
        f"weight IS NOT NULL OR pmod(xxhash64(request_id), {one_in:d}) = 0"
    )
    return sampled.select(
        *silver.columns, "request_id", F.expr(f"coalesce(weight, {one_in:d}) AS weight")
    )
