"""Extract log records from file lines by removing the padding and JSON envelopes that log shippers add."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.strict_json import as_filled_text, get_member, with_json_object
from logkiln.functions.text import strip_whitespace
from logkiln.operators.evaluation import with_column_evaluated_once

# Envelope keys that may contain the log record, in priority order.
ENVELOPE_KEYS = ("raw", "raw_text", "message")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim the `line` column and drop blank lines."""
    return with_column_evaluated_once(
        lines, "line", F.expr(strip_whitespace("line"))
    ).filter("line != ''")


def unwrap(lines: DataFrame) -> DataFrame:
    """Extract each cleaned line's record into `raw_text`, with its origin in `taken_from`.

    For a JSON object, use the first envelope key with a value and set `taken_from` to that key. Otherwise use the
    whole line and set `taken_from` to `no_key` (an object with no such key), `broken` (a malformed object) or
    `plain` (anything else).
    """
    payload_exprs = [
        f"{as_filled_text(get_member('_envelope', key))} AS _{key}"
        for key in ENVELOPE_KEYS
    ]
    key_cases = " ".join(
        f"WHEN _{key} IS NOT NULL THEN '{key}'" for key in ENVELOPE_KEYS
    )
    fallback_cases = "WHEN _envelope IS NOT NULL THEN 'no_key' WHEN startswith(line, '{') THEN 'broken' ELSE 'plain'"
    parsed = with_json_object(lines, "_envelope", "line", ENVELOPE_KEYS).selectExpr(
        "*", *payload_exprs
    )
    return parsed.selectExpr(
        *lines.columns,
        f"CASE {key_cases} {fallback_cases} END AS taken_from",
        f"coalesce({', '.join(f'_{key}' for key in ENVELOPE_KEYS)}, line) AS raw_text",
    )
