"""Frequent itemset mining for combinations of services and attributes with unusually high request failure rates."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_ERROR
from logkiln.operators.evaluation import materialize
from logkiln.operators.silver import filter_with_request_id
from logkiln.operators.skew import join_lookup
from logkiln.reports.messages import ATTRIBUTE_PATTERN

MIN_FAILED = 5
MIN_FAILED_PERCENT = 1
MIN_LIFT = Fraction(5, 4)


def explain_failed_requests(silver: DataFrame, lift: Fraction = MIN_LIFT) -> DataFrame:
    """Return the itemsets of `traits` whose failure rate is at least `lift` times that of every proper subset.

    A request's traits are the `name=value` attributes in its messages and its services, prefixed with `@`. The minimum
    support is five failed requests and 1% of all failed requests. Each pass extends the itemsets by one trait, as in
    Apriori. An itemset is not extended if its rate is too high for a superset to reach the lift, or if it covers the
    same requests as a subset, since its supersets would then be redundant too.
    """
    transactions, min_support = _build_itemsets(silver)
    agg_exprs = [F.sum("requests").alias("requests"), F.sum("failed").alias("failed")]
    occurrences = transactions.selectExpr(
        "slice(traits, 1, 0) AS chosen", "traits AS later", "requests", "failed"
    )
    rate_struct = "struct(CAST(failed AS decimal(12)) / CAST(requests AS decimal(25)) AS rate, failed, requests)"
    # `bar` is the maximum failure rate of an itemset and its subsets, precise enough to order any two rates exactly.
    overall = occurrences.groupBy("chosen").agg(*agg_exprs)
    frontier = materialize(
        overall.selectExpr("chosen", "requests", f"{rate_struct} AS bar")
    )

    def meets_min_lift(failed: str, requests: str) -> str:
        lhs = f"CAST({failed} AS decimal(16)) * bar.requests"
        rhs = f"CAST({requests} AS decimal(16)) * bar.failed"
        return f"{lhs} * {lift.denominator} >= {rhs} * {lift.numerator}"

    results = []
    while frontier.rows or not results:
        itemsets = frontier.narrowed(lambda df: df.select("chosen"))
        extended = join_lookup(occurrences, itemsets, ["chosen"], ["later"]).select(
            "*", F.posexplode("later")
        )
        extension_exprs = [
            "array_append(chosen, col) AS chosen",
            "slice(later, pos + 2, size(later)) AS later",
        ]
        occurrences = materialize(
            extended.selectExpr(*extension_exprs, "requests", "failed")
        ).frame
        frequent = (
            occurrences.groupBy("chosen")
            .agg(*agg_exprs)
            .filter(F.col("failed") >= min_support)
        )

        subsets = frequent.withColumn(
            "subset",
            F.expr("explode(transform(chosen, one -> array_remove(chosen, one)))"),
        )
        subset_stats = frontier.narrowed(
            lambda df: df.toDF("subset", "subset_requests", "bar")
        )
        grouped = join_lookup(subsets, subset_stats, ["subset"], ["chosen"]).groupBy(
            *frequent.columns
        )
        is_candidate = F.expr(
            "count(*) = size(chosen) AND min(subset_requests) > requests AS is_telling"
        )
        candidates = materialize(
            grouped.agg(F.max("bar").alias("bar"), is_candidate).filter("is_telling")
        ).frame
        results.append(candidates.filter(meets_min_lift("failed", "requests")))
        max_rates = candidates.selectExpr(
            "chosen", "requests", f"greatest(bar, {rate_struct}) AS bar"
        )
        frontier = materialize(max_rates.filter(meets_min_lift("1", "1")))
    return reduce(DataFrame.union, results).selectExpr(
        "concat_ws(' ', chosen) AS traits",
        "requests",
        "failed",
        "failed / requests AS failure_rate",
    )


def _build_itemsets(silver: DataFrame) -> tuple[DataFrame, int]:
    """Return the `requests` and `failed` counts per sorted list of frequent `traits`, and the minimum support count."""
    attributes = F.regexp_extract_all("message", F.lit(ATTRIBUTE_PATTERN), 0)
    items = F.array_append(attributes, F.expr("'@' || replace(service, ' ')")).alias(
        "pieces"
    )
    events = materialize(
        filter_with_request_id(silver).select(
            "request_id", F.expr(IS_ERROR).alias("fails"), items
        )
    )
    failures = materialize(
        events.frame.filter("fails").select("request_id", "fails").distinct()
    )
    min_support = max(MIN_FAILED, -(-failures.rows * MIN_FAILED_PERCENT // 100))

    traits = events.frame.select(
        "request_id", F.explode("pieces").alias("trait")
    ).distinct()
    flagged = materialize(
        join_lookup(traits, failures, ["request_id"], ["request_id", "trait"], "left")
    ).frame
    support = flagged.filter("fails").groupBy("trait").count()
    frequent = materialize(
        support.filter(F.col("count") >= min_support).selectExpr(
            "trait", "trait AS frequent"
        )
    )
    by_request = join_lookup(
        flagged, frequent, ["trait"], ["request_id"], "left"
    ).groupBy("request_id", "fails")
    by_traits = by_request.agg(
        F.sort_array(F.collect_list("frequent")).alias("traits")
    ).groupBy("traits")
    return (
        materialize(
            by_traits.agg(
                F.count("*").alias("requests"), F.count("fails").alias("failed")
            )
        ).frame,
        min_support,
    )
