"""Reports on adjacent raw lines: consecutive duplicates, multiline stack traces and context around errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import fingerprint
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdSet, join_by_id
from logkiln.operators.running import (
    aggregate_consecutive_runs,
    id_block,
    get_context_rows,
    with_running_aggregates,
)
from logkiln.reports.loads import BATCH_KEY

# Matches the start of a continuation line in a JVM stack trace.
CONTINUATION_PATTERN = r"\A[ \t]*+(?:at |Caused by: |\.\.\. )"

CONTEXT_ROWS = 3


def collapse_repeats(bronze: DataFrame) -> DataFrame:
    """Return one row per run of consecutive duplicate lines from a source, with the run length as `repeats`."""
    lines = bronze.select("id", "source", fingerprint("raw_text").alias("text")).select(
        "id", "source", "text.*"
    )
    run_key = "struct(low, high)"
    runs = aggregate_consecutive_runs(
        lines,
        ["source"],
        ends_with=run_key,
        begins_with=run_key,
        min_records=2,
        low="min",
        high="min",
    )
    run_starts = materialize(
        runs.selectExpr("first_id AS id", "last_id", "records AS repeats")
    )
    return join_by_id(bronze, run_starts).selectExpr(
        "id AS first_id", "last_id", "source", "raw_text", "repeats"
    )


def stitch_stack_traces(
    bronze: DataFrame, continuation: str = CONTINUATION_PATTERN
) -> DataFrame:
    """Reassemble multiline records split at ingestion, with their first `id`, line count (`pieces`) and `full_text`.

    A row that matches `continuation` belongs to the preceding record in its batch. Rows are grouped using ids alone,
    and the text is joined back only for rows that are part of a multiline record.
    """
    lines = bronze.select(
        *BATCH_KEY,
        "id",
        F.regexp_like("raw_text", F.lit(continuation)).alias("continues"),
    )
    with_start_ids = with_running_aggregates(
        lines,
        BATCH_KEY,
        [id_block("id")],
        ["id"],
        last_start=("max", "if(continues, NULL, id)"),
        batch_start=("min", "id"),
    )
    continuation_lines = with_start_ids.filter("continues AND batch_start IS NOT NULL")
    id_pairs = continuation_lines.selectExpr(
        "coalesce(last_start, batch_start) AS record_id", "id"
    )
    line_ids = materialize(
        id_pairs.selectExpr(
            "record_id", "explode(array(record_id, id)) AS id"
        ).distinct()
    )
    fragments = join_by_id(bronze, line_ids).selectExpr(
        "*", "1L AS pieces", "raw_text AS full_text"
    )
    # Concatenate per id block first, so the task that assembles a very long record has little to sort.
    blocks = _concat_lines(fragments.withColumn("block", id_block("id")), "block")
    return _concat_lines(blocks).select("id", "source", "pieces", "full_text")


def _concat_lines(fragments: DataFrame, *extra_keys: str) -> DataFrame:
    return fragments.groupBy("record_id", "source", *extra_keys).agg(
        F.expr("min(id) AS id"),
        F.expr("sum(pieces) AS pieces"),
        F.expr(
            "array_join(sort_array(collect_list(struct(id, full_text))).full_text, char(10)) AS full_text"
        ),
    )


def error_context(
    bronze: DataFrame, silver: DataFrame, level: str = "FATAL", rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Return each record at `level` (`hit_id`) with up to `rows` raw lines before and after it from the same source."""
    hits = IdSet(silver.filter(F.col("level") == level))
    context = materialize(
        get_context_rows(
            hits.flag(bronze.select("source", "id"), "is_hit"),
            ["source"],
            "is_hit",
            rows,
        )
    )
    return join_by_id(bronze, context).selectExpr(
        "centre_id AS hit_id", "distance", "id", "source", "raw_text"
    )
