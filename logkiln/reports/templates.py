"""Reports on message *templates*: messages in which every word containing a digit is masked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import IS_ERROR
from logkiln.functions.text import template
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.graphs import connected_components
from logkiln.operators.ranking import top_k_per_group
from logkiln.operators.silver import filter_errors
from logkiln.operators.skew import join_lookup

TOP_TEMPLATES = 5
RECENT_HOURS = 72
FAMILY_MIN_WORDS = 4


def message_templates(silver: DataFrame) -> DataFrame:
    """Return the row count, distinct message count (`variants`), error count and id range per service and template."""
    message_stats = (
        silver.filter("message IS NOT NULL")
        .groupBy("service", "message")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({IS_ERROR}) AS errors"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )
    return message_stats.groupBy("service", template("message").alias("template")).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(*) AS variants"),
        F.expr("sum(errors) AS errors"),
        F.expr("min(first_id) AS first_id"),
        F.expr("max(last_id) AS last_id"),
    )


def top_error_templates(silver: DataFrame, top: int = TOP_TEMPLATES) -> DataFrame:
    """Return each service's most frequent error templates, with their `share` of its errors and earliest `example`."""
    error_counts = (
        _with_template(filter_errors(silver))
        .groupBy("service", "template")
        .agg(
            F.expr("count(*) AS errors"),
            F.expr("min_by(message, struct(id, parsed_at)) AS example"),
        )
    )
    ranked = top_k_per_group(
        error_counts, "service", "template", "errors DESC, template", top, "errors"
    )
    return ranked.selectExpr(
        "service", "place", "template", "errors", "errors / total AS share", "example"
    )


def new_error_templates(
    silver: DataFrame, recent_hours: int = RECENT_HOURS
) -> DataFrame:
    """Return each service's error templates that were first seen within `recent_hours` of the latest parse run."""
    error_counts = (
        _with_template(filter_errors(silver))
        .groupBy("service", "template")
        .agg(
            F.expr("count(*) AS errors"),
            F.expr("min(parsed_at) AS first_parsed_at"),
            F.expr("min(id) AS first_id"),
        )
    )
    cutoff = silver.agg(
        F.expr(f"max(parsed_at) - INTERVAL '{recent_hours:d}' HOUR")
    ).scalar()
    return error_counts.filter(F.col("first_parsed_at") > cutoff)


def template_families(
    silver: DataFrame, min_words: int = FAMILY_MIN_WORDS
) -> DataFrame:
    """Cluster similar templates, returning each with its `family` and the family's template and row counts.

    Only rows with a timestamp are included. Templates of at least `min_words` words are linked if they differ in
    exactly one word. A family is a connected component, named after its lexicographically smallest template.
    """
    counts = (
        _with_template(silver.filter("timestamp IS NOT NULL"))
        .groupBy("template")
        .agg(F.expr("count(*) AS row_count"))
    )
    templates = materialize(
        counts.withColumn("node", F.monotonically_increasing_id())
    ).frame
    components = connected_components(
        _find_similar_template_edges(templates, min_words)
    )
    members = templates.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    families = members.groupBy("root").agg(
        F.expr("min(template) AS family"),
        F.expr("count(*) AS family_templates"),
        F.expr("sum(row_count) AS family_rows"),
    )
    with_family = join_lookup(members, materialize(families), ["root"], ["node"])
    return with_family.select("template", "family", "family_templates", "family_rows")


def _find_similar_template_edges(templates: DataFrame, min_words: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as linking all template pairs that differ in one word.

    Each template gets one signature per word: a 128-bit hash of the other words and their positions. Hashes are
    combined with XOR, so excluding a word takes constant time. Templates that share a signature are linked to the
    minimum node in the group instead of pairwise.
    """
    halves = ("low", "high")
    word_hashes = ", ".join(
        f"xxhash64('{half}', size(words), place, sha2(word, 256)) AS {half}"
        for half in halves
    )
    tokenized = templates.selectExpr("node", "split(template, ' ') AS words").filter(
        f"size(words) >= {min_words:d}"
    )
    hashed = with_column_evaluated_once(
        tokenized,
        "hashes",
        F.expr(f"transform(words, (word, place) -> struct({word_hashes}))"),
    )
    signatures = (
        hashed.selectExpr(
            "*",
            *[
                f"reduce(hashes.{half}, 0L, (sum, hash) -> sum ^ hash) AS {half}"
                for half in halves
            ],
        )
        .selectExpr("node", *halves, "explode(hashes) AS left_out")
        .selectExpr("node", *[f"{half} ^ left_out.{half} AS {half}" for half in halves])
    )
    groups = signatures.groupBy(*halves).agg(
        F.expr("min(node) AS lowest"), F.expr("count(*) AS members")
    )
    shared_signatures = materialize(groups.filter("members > 1").drop("members"))
    return join_lookup(signatures, shared_signatures, halves, ["node"]).selectExpr(
        "node AS a", "lowest AS b"
    )


def _with_template(df: DataFrame) -> DataFrame:
    return df.filter("message IS NOT NULL").withColumn("template", template("message"))
