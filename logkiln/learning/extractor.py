"""A log parser learned from labelled examples, for layouts that have no handwritten pattern.

Each example yields one candidate regex: its fields become capture groups, and the text between them is kept, with
numbers and whitespace generalized. Examples of the same layout yield the same regex, so grouping by regex identifies
the layouts.

All patterns are stored in a table. A record is matched only against patterns whose required punctuation it contains.
These are looked up by a join on the record's punctuation bitmask.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.text import WHITESPACE_CLASS, quoted
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.skew import join_lookup
from logkiln.parsers.layouts import Layout, build_fields_struct
from logkiln.schemas import FIELDS

_MODEL_SCHEMA = "pattern string, marks bigint, fields bigint, examples bigint"
_FIELD_GROUP = re.compile(rf"\(\?<({'|'.join(FIELDS)})>")
_MASK_CHAR = "\0"

# A punctuation bitmask has one bit per ASCII punctuation character, plus this bit, set for every record and pattern.
_ALWAYS_SET_BIT = 1 << len(punctuation)


class LearnedLayout(Layout):
    """Parses a record with the best full match among `patterns`, ranked by field count, then by example count."""

    def __init__(self, patterns: DataFrame, name: str = "learned") -> None:
        self.name = name
        self.patterns = patterns

    @classmethod
    def train(cls, examples: DataFrame) -> LearnedLayout:
        """Build a parser from all patterns inferred from the labelled `examples` (`raw_text`, `label`)."""

        @F.arrow_udf("pattern string, marks bigint, fields bigint")
        def suggest_pattern_udf(texts: pa.Array, labels: pa.Array) -> pa.Array:
            result_type = pa.struct(
                {"pattern": pa.string(), "marks": pa.int64(), "fields": pa.int64()}
            )
            return pa.array(
                map(suggest_pattern, texts.to_pylist(), labels.to_pylist()), result_type
            )

        suggestions = with_column_evaluated_once(
            examples, "suggestion", suggest_pattern_udf("raw_text", "label")
        ).select("suggestion.*")
        pattern_counts = (
            suggestions.dropna()
            .groupBy(*suggestions.columns)
            .agg(F.expr("count(*) AS examples"))
        )
        return cls(materialize(pattern_counts).frame)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, name: str = "learned"
    ) -> LearnedLayout:
        """Load the parser saved at `path`."""
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path), name)

    def save(self, path: str) -> None:
        """Write the patterns to `path`, which must not exist yet."""
        self.patterns.write.parquet(path)

    def read(self, records: DataFrame, text_col: str, output_col: str) -> DataFrame:
        with_mask = with_column_evaluated_once(
            records,
            "_marks",
            _punctuation_mask(
                text_col, self.patterns.agg(F.bit_or("marks")).first()[0] or 0
            ),
        )
        readers = materialize(self._readers(with_mask.select("_marks").distinct()))
        # Spark recompiles a regex whenever it differs from the previous row's, so sort to keep equal bitmasks adjacent.
        with_reader = join_lookup(
            with_mask.sortWithinPartitions("_marks"),
            readers,
            ["_marks"],
            records.columns,
            "left",
        )
        delimited_fields = F.regexp_replace(
            text_col, F.col("_reader.pattern"), F.col("_reader.lines")
        )
        parsed_df = with_column_evaluated_once(
            with_reader, output_col, F.split(delimited_fields, "\n", len(FIELDS))
        ).drop("_marks", "_reader")
        field_exprs = {
            name: f"nullif({output_col}[{i}], '')" for i, name in enumerate(FIELDS)
        }
        is_match = f"coalesce({', '.join(field_exprs.values())}) IS NOT NULL"
        return parsed_df.withColumn(
            output_col,
            build_fields_struct(
                is_match,
                list(
                    {**field_exprs, "level": f"upper({field_exprs['level']})"}.values()
                ),
            ),
        )

    def _readers(self, masks_df: DataFrame) -> DataFrame:
        """For each `_marks` bitmask, combine the patterns whose required punctuation it covers into one `_reader`."""

        @F.arrow_udf("pattern string, lines string")
        def combine_patterns_udf(candidates: pa.Array) -> pa.Array:
            return pa.array(map(_combine_patterns, candidates.to_pylist()))

        exploded_bits = F.explode(
            F.expr(
                f"transform(sequence(0, {len(punctuation)}), bit -> _marks & shiftleft(1L, bit))"
            )
        )
        patterns_by_lowest_bit = self.patterns.withColumn(
            "mark", F.expr("marks & -marks")
        )
        candidates_df = (
            masks_df.withColumn("mark", exploded_bits)
            .join(patterns_by_lowest_bit, "mark")
            .filter("marks & ~_marks = 0")
        )
        ranked_patterns = F.expr(
            "sort_array(collect_list(struct(-fields, -examples, pattern))).pattern"
        )
        return candidates_df.groupBy("_marks").agg(
            combine_patterns_udf(ranked_patterns).alias("_reader")
        )


def _punctuation_mask(text_col: str, relevant_mask: int) -> Column:
    """Return a bitmask of the punctuation in `text_col`, restricted to the bits in `relevant_mask`."""
    char_bits = {
        char: 1 << i for i, char in enumerate(punctuation) if relevant_mask >> i & 1
    }
    bit_exprs = [
        f"if(contains({text_col}, {quoted(char)}), {bit}L, 0L)"
        for char, bit in char_bits.items()
    ]
    return F.expr(" | ".join([f"{_ALWAYS_SET_BIT}L", *bit_exprs]))


def _combine_patterns(patterns: Sequence[str]) -> dict[str, str]:
    """Combine `patterns` into one alternation, `pattern`, with a replacement, `lines`, that emits one field per line.

    Groups in unmatched alternatives expand to nothing, and only the message, which comes last, can itself contain a
    newline.
    """
    alternation = "|".join([*patterns, ".*"])
    groups = list(enumerate(_FIELD_GROUP.findall(alternation), start=1))
    replacement = "\n".join(
        "".join(f"${group_index}" for group_index, name in groups if name == field)
        for field in FIELDS
    )
    anchored = rf"(?sU)\A\s*+(?:{_FIELD_GROUP.sub('(', alternation)})\s*+\z"
    pattern = re.sub(
        r"\\.",
        lambda match: WHITESPACE_CLASS if match[0] == r"\s" else match[0],
        anchored,
    )
    return {"pattern": pattern, "lines": replacement}


def suggest_pattern(record: str, label: Mapping[str, str | None]) -> dict | None:
    """Infer a regex `pattern` from one example, with its punctuation bitmask (`marks`) and field count (`fields`).

    Return None if the message is unlabelled or does not appear verbatim in the record. Other fields that do not appear
    in the record were labelled from context and get no capture group.
    """
    record = record.strip()
    if (
        label["message"] is None
        or label["message"].strip() not in record
        or not (spans := _find_field_spans(record, label))
    ):
        return None
    parts = [_build_separator_pattern(record[: spans[0][0]])]
    for (start, end, field), next_span in zip(spans, [*spans[1:], None]):
        separator_pattern = _build_separator_pattern(
            record[end : next_span and next_span[0]]
        )
        value_pattern = (
            r".*\S" if field == "message" else _build_value_pattern(record[start:end])
        )
        if next_span and field != "message":
            # The field ends at the first match of its separator, which keeps matching linear. The atomic group goes
            # inside the capture group because Java does not reset captures within an atomic group on backtracking.
            value_pattern = f"(?>{value_pattern}(?={separator_pattern}))"
        parts.append(f"(?<{field}>{value_pattern}){separator_pattern}")
    boundaries = [
        0,
        *(offset for start, end, _ in spans for offset in (start, end)),
        len(record),
    ]
    separator_text = "".join(
        record[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    mask = sum(1 << i for i, char in enumerate(punctuation) if char in separator_text)
    return {
        "pattern": "".join(parts),
        "marks": mask | _ALWAYS_SET_BIT,
        "fields": len(spans),
    }


def _find_field_spans(
    record: str, label: Mapping[str, str | None]
) -> list[tuple[int, int, str]]:
    """Return sorted, non-overlapping (start, end, field) spans for the labelled values in `record`."""
    spans, masked_record = [], record
    for field in ("message", "timestamp", "service", "level"):
        value = (label[field] or "").strip()
        case_variants = (
            (value, value.lower(), value.title()) if field == "level" else (value,)
        )
        search = masked_record.rfind if field == "message" else masked_record.find
        start = next(
            (offset for offset in map(search, case_variants) if offset >= 0), None
        )
        if value and start is not None:
            spans.append((start, start + len(value), field))
            masked_record = (
                masked_record[:start]
                + _MASK_CHAR * len(value)
                + masked_record[start + len(value) :]
            )
    return sorted(spans)


def _build_value_pattern(value: str) -> str:
    if value.isalpha():
        return r"\p{L}++"
    return (
        (r"(?=\d)" if value[0].isdigit() else "")
        + r"\S++ " * value.count(" ")
        + r"\S+?"
    )


def _build_separator_pattern(text: str) -> str:
    """Build a regex for the text between two fields, generalizing all words but the last, which may be a field name."""
    tokens = re.findall(r"(\s+)|(\d+)|([^\W\d_]+)|(.)", text)
    last_word_index = max(
        (i for i, token in enumerate(tokens) if token[2]), default=None
    )
    parts = []
    for i, (space, digits, word, symbol) in enumerate(tokens):
        if symbol or i == last_word_index:
            parts.append(re.escape(symbol or word))
        else:
            parts.append(r"\s++" if space else r"\d++" if digits else r"\p{L}++")
    return "".join(parts)
