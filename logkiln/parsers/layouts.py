"""Parsers for known log layouts, written as column expressions."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.strict_json import as_string, get_member, with_json_object
from logkiln.functions.text import WHITESPACE_CLASS, quoted, strip_whitespace
from logkiln.operators.evaluation import with_column_evaluated_once
from logkiln.parsers.base import FALLBACK_FIELDS, Parser
from logkiln.schemas import FIELDS

# The default layout, `[timestamp] LEVEL (service): message`.
LOG_PATTERN = r"\[([^\]]+)\]\s+([A-Z]+)\s+\(([^)]+)\):\s*([^\n]+)"

# A naive search tries every opening bracket, which takes quadratic time on some records. This one finds the same match
# in linear time. Opening brackets before the same `]` succeed or fail together, so only the first is tried. When an
# attempt fails at the service's `)`, so would all others whose timestamp ends before it, and they are skipped.
_SKIP_TO_BRACKET = r"[^\[\]]*+"
_SKIP_FAILED_MATCH = (
    rf"(?>{_SKIP_TO_BRACKET}\[[^\]]++\]\s++[A-Z]++\s++\([^)]*\]|[^\]]*+\])"
)
_LOG_SEARCH_PATTERN = (
    rf"\A{_SKIP_FAILED_MATCH}*?{_SKIP_TO_BRACKET}({LOG_PATTERN})".replace(
        r"\s", WHITESPACE_CLASS
    )
)


def filter_unmatched(df: DataFrame) -> DataFrame:
    """Return the records whose `raw_text` contains no match for the default pattern."""
    return df.filter(~F.regexp_like("raw_text", F.lit(_LOG_SEARCH_PATTERN)))


def build_fields_struct(condition: str, fields: Sequence[str]) -> Column:
    """Return a struct of the four `fields` if `condition` is true, otherwise null. All are SQL expressions."""
    aliased_fields = ", ".join(
        f"{sql} AS {name}" for name, sql in zip(FIELDS, fields, strict=True)
    )
    return F.expr(f"if({condition}, struct({aliased_fields}), NULL)")


class Layout(Parser):
    """A parser that adds its result as a struct column, so that several layouts can be tried in one pass."""

    @abstractmethod
    def read(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Parse `input_col` into the struct `output_col`, which is null if the input is null or does not match."""

    def parse(self, df: DataFrame) -> DataFrame:
        return _unpack_with_fallback(
            self.read(df, "raw_text", "_reading"), df.columns, quoted(self.name)
        )


def _unpack_with_fallback(
    parsed_df: DataFrame, columns: Sequence[str], parsed_by: str
) -> DataFrame:
    """Flatten the `_reading` struct, using the fallback fields where it is null."""
    fields = {
        name: f"if(_reading IS NULL, {fallback}, _reading.{name})"
        for name, fallback in FALLBACK_FIELDS.items()
    }
    new_cols = {**fields, "matched": "_reading IS NOT NULL", "parsed_by": parsed_by}
    passthrough_cols = [f"`{name}`" for name in columns if name not in new_cols]
    return parsed_df.selectExpr(
        *passthrough_cols, *[f"{sql} AS {name}" for name, sql in new_cols.items()]
    )


class RegexLayout(Layout):
    """The default parser. Extracts the first `[timestamp] LEVEL (service): message` in a record and trims the fields.

    Text before the match and after the message's line is dropped, but remains available in Bronze.
    """

    name = "regex"

    def read(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        # Spark reruns the regex for each capture group. It is cheaper to match once and split on the delimiters.
        extracted_df = with_column_evaluated_once(
            df, "_found", F.regexp_extract(input_col, _LOG_SEARCH_PATTERN, 1)
        )
        split_df = extracted_df.selectExpr(
            "*",
            "substring_index(_found, ']', 1) AS _opening",
            "substr(_found, length(_opening) + 2) AS _rest",
            "substring_index(_rest, ')', 1) AS _labels",
            "substring_index(_labels, '(', 1) AS _level",
            r"_found RLIKE r'\A[ -~]*\z' AS _is_printable_ascii",
        )
        parts = (
            "substr(_opening, 2)",
            "_level",
            "substr(_labels, length(_level) + 2)",
            "substr(_rest, length(_labels) + 3)",
        )
        # Space is the only whitespace character in printable ASCII, so the much faster `trim` is sufficient there.
        fields = [
            f"if(_is_printable_ascii, trim({part}), {strip_whitespace(part)})"
            for part in parts
        ]
        temp_cols = set(split_df.columns) - set(df.columns)
        return split_df.withColumn(
            output_col, build_fields_struct("_found != ''", fields)
        ).drop(*temp_cols)


class JsonLayout(Layout):
    """Parses records that are a single JSON object with a string message.

    `keys` gives the JSON key of each field. Non-string values are parsed as null.
    """

    def __init__(
        self,
        keys: Sequence[str] = ("time", "severity", "app", "msg"),
        name: str = "json",
    ) -> None:
        self.name = name
        self._keys = list(keys)

    def read(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        fields = [as_string(get_member(output_col, key)) for key in self._keys]
        decoded_df = with_json_object(df, output_col, input_col, self._keys)
        return decoded_df.withColumn(
            output_col, build_fields_struct(f"{fields[-1]} IS NOT NULL", fields)
        )


class BarLayout(Layout):
    """Parses pipe-delimited `timestamp | level | service | message` records. Extra pipes stay in the message."""

    name = "bars"

    def read(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        split_df = df.withColumn(output_col, F.split(input_col, r" \| ", len(FIELDS)))
        fields = [
            strip_whitespace(f"get({output_col}, {index})")
            for index in range(len(FIELDS))
        ]
        return split_df.withColumn(
            output_col,
            build_fields_struct(f"size({output_col}) = {len(FIELDS)}", fields),
        )


MIXED_LAYOUTS = (RegexLayout(), JsonLayout(), BarLayout())


class FirstMatch(Parser):
    """Tries `layouts` in order, in one pass. `parsed_by` is the name of the first that matches, or `fallback`.

    Levels are upper-cased and a missing level or service gets its default, so that rows from all layouts can be
    queried consistently.
    """

    def __init__(self, layouts: Sequence[Layout], name: str | None = None) -> None:
        if not layouts:
            raise ValueError("give at least one layout")
        self.name = name or "|".join(layout.name for layout in layouts)
        self._layouts = {
            f"_reading{index}": layout for index, layout in enumerate(layouts)
        }

    def parse(self, df: DataFrame) -> DataFrame:
        parsed_df = df.selectExpr("*", "raw_text AS _unread")
        for column, layout in self._layouts.items():
            parsed_df = layout.read(parsed_df, "_unread", column)
            parsed_df = parsed_df.withColumn(
                "_unread", F.expr(f"if({column} IS NULL, _unread, NULL)")
            )
        cases = [
            f"WHEN {column} IS NOT NULL THEN {quoted(layout.name)}"
            for column, layout in self._layouts.items()
        ]
        parsed_df = parsed_df.withColumn("_reading", F.coalesce(*self._layouts))
        flattened_df = _unpack_with_fallback(
            parsed_df, df.columns, f"CASE {' '.join(cases)} ELSE 'fallback' END"
        )
        return flattened_df.withColumns(
            {
                "level": F.expr(
                    f"upper(coalesce(nullif(level, ''), {FALLBACK_FIELDS['level']}))"
                ),
                "service": F.expr(
                    f"coalesce(nullif(service, ''), {FALLBACK_FIELDS['service']})"
                ),
            }
        )
