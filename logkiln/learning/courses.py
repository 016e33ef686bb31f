"""Detect anomalous requests with a Markov chain over each request's sequence of log lines.

A *state* is a struct of `kind`, `service` and `level`. Log rows have kind `row`, and every request also has a `start`
and an `end` state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize, measure_stored
from logkiln.operators.silver import REQUEST_ORDER, split_request_steps
from logkiln.operators.skew import join_lookup

_ROW_STATE = "struct('row' AS kind, service, level)"
_START_STATE = "struct('start' AS kind, string(NULL) AS service, string(NULL) AS level)"
_END_STATE = "struct('end' AS kind, string(NULL) AS service, string(NULL) AS level)"


def count_transitions(silver: DataFrame) -> DataFrame:
    """Count each request's transitions from state `origin` to state `target` as `steps`. The result is materialized."""
    order_by = ", ".join(REQUEST_ORDER)
    regular_df, skewed_df = split_request_steps(silver, "service", "level")
    transitions = _boundary_transitions(
        regular_df.withColumn("state", F.expr(_ROW_STATE)), "state", "state", order_by
    )
    if skewed_df is not None:
        states = skewed_df.withColumn("state", F.expr(_ROW_STATE))
        origin_expr = f"lag(state) OVER (PARTITION BY request_id, stretch ORDER BY {order_by}) AS origin"
        inner_transitions = states.selectExpr(
            "request_id", origin_expr, "state"
        ).filter("origin IS NOT NULL")
        segments = states.groupBy("request_id", "stretch").agg(
            F.expr(f"min_by(state, struct({order_by})) AS first"),
            F.expr(f"max_by(state, struct({order_by})) AS last"),
        )
        transitions = transitions.union(inner_transitions).union(
            _boundary_transitions(segments, "first", "last", "stretch")
        )
    return materialize(
        transitions.groupBy("request_id", "origin", "target").agg(
            F.expr("count(*) AS steps")
        )
    ).frame


def _boundary_transitions(
    segments: DataFrame, first_col: str, last_col: str, order_by: str
) -> DataFrame:
    """Return the transitions into each request segment and out of the final one, from their first and last states."""
    request_window = f"OVER (PARTITION BY request_id ORDER BY {order_by})"
    lagged = segments.selectExpr(
        "*",
        f"lag({last_col}) {request_window} AS before",
        f"lead(false, 1, true) {request_window} AS is_final",
    )
    transitions_expr = f"stack(2, coalesce(before, {_START_STATE}), {first_col}, {last_col}, if(is_final, {_END_STATE}, NULL)) AS (origin, target)"
    return lagged.selectExpr("request_id", transitions_expr).filter(
        "target IS NOT NULL"
    )


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Estimate the `probability` of `target` given `origin` from the output of `count_transitions`."""
    pair_counts = transitions.groupBy("origin", "target").agg(
        F.expr("sum(steps) AS steps")
    )
    origin_totals = pair_counts.groupBy("origin").agg(F.expr("sum(steps) AS total"))
    return pair_counts.join(origin_totals, "origin").selectExpr(
        "origin", "target", "steps", "steps / total AS probability"
    )


def score_requests(transitions: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Return each request's `row_count` and `surprise`, the mean negative log-likelihood of its transitions.

    `probabilities` must be a stored table. A transition that is missing from it gives an infinite score.
    """
    costs = measure_stored(
        probabilities.selectExpr("origin", "target", "abs(ln(probability)) AS cost")
    )
    return (
        join_lookup(transitions, costs, ["origin", "target"], ["request_id"], "left")
        .groupBy("request_id")
        .agg(
            F.expr("sum(steps) - 1 AS row_count"),
            F.expr(
                "sum(steps * coalesce(cost, double('inf'))) / sum(steps) AS surprise"
            ),
        )
    )
