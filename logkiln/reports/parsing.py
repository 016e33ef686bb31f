"""Reports on parser coverage, accuracy and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_FALLBACK
from logkiln.functions.text import punctuation_shape, strip_whitespace
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdSet, join_by_id
from logkiln.operators.ranking import top_k_per_group
from logkiln.operators.silver import ROW_KEY, get_first_parse, find_duplicate_ids
from logkiln.operators.skew import join_lookup, join_salted
from logkiln.parsers import RegexLayout
from logkiln.parsers.clients import with_latest_replies
from logkiln.parsers.layouts import filter_unmatched
from logkiln.parsers.model import decode_replies, normalize_fields
from logkiln.schemas import FIELDS, UNKNOWN_LEVEL, UNKNOWN_SERVICE
from logkiln.sources.labels import join_labels

TOP_SHAPES = 5
SAMPLE_PER_SOURCE = 20


def parse_coverage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the fallback rate of first parses per source and day. `drifted` flags an absolute increase above 0.25."""
    parses = bronze.join(get_first_parse(silver, fell_back=F.expr(IS_FALLBACK)), "id")
    daily_counts = parses.groupBy(
        "source", F.expr("to_date(ingested_at) AS ingest_date")
    ).agg(F.expr("count(*) AS parsed"), F.expr("count_if(fell_back) AS fallbacks"))
    previous_counts = F.expr(
        "lag(struct(parsed, fallbacks)) OVER (PARTITION BY source ORDER BY ingest_date)"
    )
    # Cross-multiply as decimals, because an increase of exactly 0.25 can round either way as a double.
    has_drifted = (
        "CAST(4 * fallbacks - parsed AS DECIMAL(19)) * before.parsed"
        " > CAST(4 * before.fallbacks AS DECIMAL(19)) * parsed"
    )
    return daily_counts.withColumn("before", previous_counts).selectExpr(
        *daily_counts.columns,
        "fallbacks / parsed AS fallback_rate",
        "before.fallbacks / before.parsed AS previous_rate",
        f"coalesce({has_drifted}, false) AS drifted",
    )


def parse_run_history(silver: DataFrame) -> DataFrame:
    """Return the row count, id range, fallback count and `repeats` per parse run and parser.

    `repeats` counts rows whose id was already parsed, which reveals overlapping runs.
    """
    joined = join_lookup(silver, find_duplicate_ids(silver), ["id"], ROW_KEY, "left")
    return joined.groupBy("parsed_at", "parsed_by").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
        F.expr(f"count_if({IS_FALLBACK}) AS fallbacks"),
        F.expr("count_if(parsed_at > first_parsed_at) AS repeats"),
    )


def unparsed_shapes(bronze: DataFrame, top: int = TOP_SHAPES) -> DataFrame:
    """Return each source's most frequent punctuation shapes among records that do not match the default pattern."""
    by_shape = filter_unmatched(bronze).groupBy(
        "source", punctuation_shape("raw_text").alias("shape")
    )
    shape_counts = by_shape.agg(
        F.expr("count(*) AS records"), F.expr("min(id) AS example_id")
    )
    ranked = top_k_per_group(
        shape_counts, "source", "shape", "records DESC, shape", top, "records"
    )
    return ranked.selectExpr(
        "source", "place", "shape", "records", "records / total AS share", "example_id"
    )


def ungrounded_fields(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find parsed values that do not appear in their raw record, meaning a model inferred or hallucinated them.

    Default values are exempt and levels match case-insensitively. The default pattern is skipped as it only copies text.
    """
    non_default_parses = silver.filter(F.col("parsed_by") != RegexLayout.name)
    joined = join_salted(
        non_default_parses, bronze.select("id", "raw_text"), ["id"], ROW_KEY
    )
    is_grounded = {
        "timestamp": "contains(raw_text, timestamp)",
        "level": f"level = '{UNKNOWN_LEVEL}' OR contains(upper(raw_text), upper(level))",
        "service": f"service = '{UNKNOWN_SERVICE}' OR contains(raw_text, service)",
        "message": "contains(raw_text, message)",
    }
    ungrounded = joined.withColumns(
        {
            name: F.expr(f"if({check}, NULL, {name})")
            for name, check in is_grounded.items()
        }
    )
    return ungrounded.unpivot(
        ["id", "parsed_at", "parsed_by"], list(FIELDS), "field", "value"
    ).filter("value IS NOT NULL")


def model_reply_health(replies: DataFrame) -> DataFrame:
    """Compute the count and share of calls per model and `outcome`, to show what a better prompt could save.

    `clean` and `fenced` replies are usable. The other outcomes are `malformed` (an invalid object), `wrapped` (an
    object inside prose or an array), `no_json` (no object) and `failed` (the call returned no reply).
    """
    outcome = f"""CASE
        WHEN reply IS NULL THEN 'failed'
        WHEN usable THEN if(unfenced = {strip_whitespace("reply")}, 'clean', 'fenced')
        WHEN startswith(unfenced, '{{') THEN 'malformed'
        WHEN contains(unfenced, '{{') THEN 'wrapped'
        ELSE 'no_json' END AS outcome"""
    calls = decode_replies(replies.select("call_id", "model", "reply").distinct())
    outcome_counts = calls.groupBy("model", F.expr(outcome)).agg(
        F.expr("count(*) AS calls"), F.expr("min(call_id) AS example_call_id")
    )
    return outcome_counts.withColumn(
        "share", F.expr("calls / sum(calls) OVER (PARTITION BY model)")
    )


def parser_agreement(bronze: DataFrame, replies: DataFrame) -> DataFrame:
    """Count per-field agreement between each model and the default pattern, split by whether the pattern `matched`."""
    by_model = _parse_latest_replies(bronze, replies).select(
        "model", "raw_text", "usable", F.struct(*FIELDS).alias("answer")
    )
    match_conditions = {name: f"{name} <=> answer.{name}" for name in FIELDS}
    match_conditions["all"] = " AND ".join(match_conditions.values())
    return (
        RegexLayout()
        .parse(by_model)
        .groupBy("model", "matched")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(NOT usable) AS unusable"),
            *[
                F.expr(f"count_if({condition}) AS same_{name}")
                for name, condition in match_conditions.items()
            ],
        )
    )


def parser_accuracy(
    bronze: DataFrame, labels: DataFrame, replies: DataFrame
) -> DataFrame:
    """Compute `field_accuracy` against manual labels for the default pattern and each model (as `model:<name>`)."""
    labelled = materialize(join_labels(bronze, labels)).frame
    regex_predictions = (
        RegexLayout()
        .parse(labelled)
        .selectExpr("parsed_by AS parser", "label", *FIELDS)
    )
    model_predictions = _parse_latest_replies(labelled, replies).selectExpr(
        "'model:' || model", "label", *FIELDS
    )
    return field_accuracy(regex_predictions.union(model_predictions), "parser")


def field_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the labelled row count, exact match count and accuracy per `keys` and `field`, ignoring null labels."""
    match_exprs = [
        f"if(label.{name} IS NULL, NULL, {name} <=> label.{name}) AS {name}"
        for name in FIELDS
    ]
    scored = predictions.selectExpr(*keys, *match_exprs).unpivot(
        list(keys), list(FIELDS), "field", "is_right"
    )
    totals = scored.groupBy(*keys, "field").agg(
        F.expr("count(is_right) AS labelled"), F.expr("count_if(is_right) AS correct")
    )
    return totals.filter("labelled > 0").withColumn(
        "accuracy", F.expr("correct / labelled")
    )


def _parse_latest_replies(records: DataFrame, replies: DataFrame) -> DataFrame:
    return normalize_fields(
        decode_replies(with_latest_replies(records, replies, "model"))
    )


def sample_for_labelling(
    bronze: DataFrame,
    silver: DataFrame,
    labels: DataFrame,
    per_source: int = SAMPLE_PER_SOURCE,
    seed: int = 0,
) -> DataFrame:
    """Take a uniform sample, stratified by source, of unlabelled records that no parser could parse.

    Sampling uses a hash of the id, so it is independent of the tables' physical layout. The output columns are
    `source`, a 1-based `pick`, `id`, the source's `eligible` record count and `raw_text`.
    """
    eligible = IdSet(
        silver.filter(IS_FALLBACK), without=labels.selectExpr("log_id AS id")
    )
    hashed = eligible.keep(bronze.select("source", "id")).withColumn(
        "lot", F.xxhash64(F.lit(seed), "id")
    )
    sampled = materialize(
        top_k_per_group(hashed, "source", "id", "lot, id", per_source, "1").drop(
            "source", "lot"
        )
    )
    records = join_by_id(bronze, sampled)
    return records.selectExpr(
        "source", "place AS pick", "id", "total AS eligible", "raw_text"
    )
