"""Deduplication of runs of lines within and across documents, using only DataFrame operations.

Every line that occurs more than once gets an id. Unique lines cannot be part of a duplicate run, so they split each
document into separate id sequences. As a result, the suffix array only has to sort a small part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.text import strip_whitespace
from logkiln.llm.corpus import row_key, sanitise_text
from logkiln.llm.suffix_array import longest_previous_factors, suffix_array
from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_documents: int = 3
) -> DataFrame:
    """Remove from `text` every run of lines that also occurs earlier, unless the match may be coincidental.

    A duplicate run is removed if it has at least `min_chars` characters or, regardless of length, if each of its lines
    appears in at least `min_documents` documents.

    Occurrences are ordered by document id and then line number, so the first occurrence of every line is kept. Lines
    are split on line feeds and must match exactly; they are compared by a 128-bit hash. Blank lines are ignored when
    matching and are removed only from inside a run. Adds `removed_runs`, the removed ranges as zero-based
    `first_line` and `last_line`.

    Null texts become empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document and get identical results.
    """
    runs = materialize(_find_duplicate_runs(docs, min_chars, min_documents))
    other_columns = F.struct("*").dropFields("text")
    rows = docs.select(
        row_key().alias("key"),
        sanitise_text().alias("whole"),
        other_columns.alias("row"),
    )
    joined = rows.join(runs.join_side, "key", "left").selectExpr(
        "row",
        "whole",
        "coalesce(runs, array()) AS runs",
        r"if(runs IS NULL, NULL, split(whole, '\n')) AS lines",
    )
    retained_slices = """zip_with(
        concat(array(-1), runs.last_line), concat(runs.first_line, array(size(lines))),
        (removed, next_removed) -> slice(lines, removed + 2, next_removed - removed - 1))"""
    computed_columns = {
        "text": F.expr(
            rf"if(lines IS NULL, whole, concat_ws('\n', flatten({retained_slices})))"
        ),
        "removed_runs": F.col("runs"),
    }
    names = [
        name.lower() if name.lower() in computed_columns else name
        for name in docs.columns
    ]
    columns = {name: F.col("row")[name] for name in names} | computed_columns
    return joined.select([column.alias(name) for name, column in columns.items()])


def _find_duplicate_runs(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return `key` and the sorted, non-overlapping `runs` to remove for each document that has any."""
    symbols = materialize(
        _build_line_sequences(_find_repeated_lines(docs, min_documents)),
        longest="coalesce(max(size), 0)",
    )
    previous_factors = longest_previous_factors(
        suffix_array(symbols.frame, symbols.metrics["longest"]), symbols.rows
    )
    line_struct = F.struct(
        "position", "line_no", "chars", "chars_so_far", "is_common", "copied"
    )
    sorted_lines = F.sort_array(F.collect_list(line_struct))
    documents = (
        symbols.frame.join(previous_factors, "position")
        .groupBy("key")
        .agg(sorted_lines.alias("cells"))
    )

    last_index = "i + cell.copied - 1"
    meets_min_chars = f"cells[{last_index}].chars_so_far - cell.chars_so_far + cell.chars >= {min_chars}"
    common_flags = f"transform(sequence(i, {last_index}), j -> cells[j].is_common)"
    lengths = f"""transform(cells, (cell, i) -> CASE WHEN cell.copied = 0 THEN 0 WHEN {meets_min_chars} THEN cell.copied
        ELSE int(array_position(array_append({common_flags}, false), false)) - 1 END)"""
    span = (
        "struct(cells[i].line_no AS first_line, cells[i + n - 1].line_no AS last_line)"
    )
    duplicate_spans = f"transform({lengths}, (n, i) -> if(n > 0, {span}, NULL))"
    spans = documents.selectExpr("key", f"inline(array_compact({duplicate_spans}))")
    prior_window = (
        Window.partitionBy("key")
        .orderBy("first_line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_spans = spans.withColumn(
        "first_line",
        F.greatest("first_line", F.max("last_line").over(prior_window) + 1),
    )
    runs = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    return (
        trimmed_spans.filter("first_line <= last_line")
        .groupBy("key")
        .agg(runs.alias("runs"))
    )


def _find_repeated_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return lines that occur more than once, with their id as `symbol` and index among non-blank lines as `place`.

    `is_common` is true for lines that appear in at least `min_documents` documents.
    """
    line_struct = "struct(line_no AS line_no, length(line) AS chars, xxhash64(line) AS hash, xxhash64(1, line) AS second_hash)"
    all_lines = rf"transform(split(text, '\n'), (line, line_no) -> if({strip_whitespace('line')} = '', NULL, {line_struct}))"
    texts = docs.select(row_key().alias("key"), sanitise_text().alias("text"))
    exploded = texts.selectExpr(
        "key", f"posexplode(array_compact({all_lines})) AS (place, line)"
    )
    lines = materialize(exploded.select("key", "place", "line.*")).frame
    is_common = (F.count_distinct("key") >= min_documents).alias("is_common")
    repeated = (
        lines.groupBy("hash", "second_hash")
        .agg(F.count("*").alias("count"), is_common)
        .filter("count > 1")
    )
    ids = materialize(
        repeated.drop("count").withColumn("symbol", F.monotonically_increasing_id())
    )
    return (
        join_lookup(lines, ids, ["hash", "second_hash"], ["key", "place"])
        .drop("hash", "second_hash")
        .distinct()
    )


def _build_line_sequences(lines: DataFrame) -> DataFrame:
    """Assign positions to `lines` in corpus order and group consecutive lines into sequences."""
    doc_keys = ["nameless", "key"]
    partitioned = lines.withColumn(
        "nameless", F.isnull("key.doc_id")
    ).repartitionByRange(*doc_keys)
    doc_window = Window.partitionBy(*doc_keys).orderBy("place")
    run_window = Window.partitionBy(*doc_keys, "stretch")
    return (
        partitioned.sortWithinPartitions(*doc_keys, "place")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumns(
            {
                "stretch": F.col("place") - F.col("position"),
                "chars_so_far": F.sum("chars").over(doc_window),
            }
        )
        .withColumns(
            {
                "sequence": F.min("position").over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
        .select(
            "position",
            "symbol",
            "sequence",
            "size",
            "key",
            "line_no",
            "chars",
            "chars_so_far",
            "is_common",
        )
    )
