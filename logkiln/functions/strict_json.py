"""Strict, type-preserving parsing of JSON objects.

`from_json` alone ignores trailing text after the object, and parses both `0` and `"0"` as the string `0`. Both matter
for logs, so the input is preprocessed before parsing:

* Every string and number is tagged with a colon: `"abc"` becomes `":abc"` and `1.50` becomes `"1.50:"`. The tag
  identifies the type of a parsed value, and numbers keep their original formatting.
* The input is wrapped in an array, followed by an untagged sentinel object. The sentinel is the second and last
  element only if the input was exactly one value. Input cannot spoof the sentinel, because all input keys are tagged.

NaN and Infinity are treated as numbers. For duplicate keys, the last value wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import quoted

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|(?<![\w.+-])({_NUMBER})(?=[ \t\r\n]*+[,\]}}])'
_MARKED_SCALAR = rf'("):({_STRING_BODY}")|"([^":]++):"'
_SURROGATES_OR_BACKSLASH = r"(\\uD[89AB]..\\uD[C-F]..)|(\\{1,2})"
_EMPTY_VALUE = r"\A(?:false|\[\]|\{\}|-?0(?:\.0+)?(?:[eE][+-]?\d+)?:)\z"

# The parser rejects input by throwing an exception, which is slow, so prefilter text that is clearly not an object.
_MAY_BE_OBJECT = r'(?s)\A\s*+\{\s*+(?:".*)?\}\s*+\z'

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxStringLen": str(2**31 - 1),
}


def with_json_object(
    df: DataFrame, name: str, text: str, keys: Sequence[str]
) -> DataFrame:
    """Parse the given top-level keys of column `text` into column `name`; null unless it is exactly one JSON object.

    Use `get_member` to access the values.
    """
    fields = ", ".join(f"{_quote_field(key)}: string" for key in keys)
    return _with_parsed_json(df, name, text, f"struct<sentinel: string, {fields}>")


def with_json_entries(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add column `name` with all top-level key-value pairs of expression `text`, or null as in `with_json_object`."""
    parsed_df = _with_parsed_json(df, name, text, "map<string, string>")
    # The parsed map still contains duplicate keys. Search it in reverse to find the last value for each key.
    reversed_entries = f"struct(reverse(map_keys({name})) AS names, reverse(map_values({name})) AS contents)"
    last_value = f"element_at({name}.contents, int(array_position({name}.names, key)))"
    entries = f"transform(array_distinct({name}.names), key -> struct(substr(key, 2) AS key, {last_value} AS value))"
    return parsed_df.withColumn(name, F.expr(reversed_entries)).withColumn(
        name, F.expr(entries)
    )


def _with_parsed_json(df: DataFrame, name: str, text: str, schema: str) -> DataFrame:
    tagged = f"regexp_replace({text}, {quoted(_SCALAR)}, '\"$2:$1\"')"
    wrapped = f"""'{{"items":[' || {tagged} || ',{{"sentinel":""}}]}}'"""
    prefiltered = f"if({text} RLIKE {quoted(_MAY_BE_OBJECT)}, {wrapped}, NULL)"
    parsed = F.from_json(
        F.expr(prefiltered), f"items array<{schema}>, malformed string", _OPTIONS
    )
    is_one_object = f"{name}.malformed IS NULL AND size({name}.items) = 2 AND get({name}.items, 1).sentinel IS NOT NULL"
    return df.withColumn(name, parsed).withColumn(
        name, F.expr(f"if({is_one_object}, get({name}.items, 0), NULL)")
    )


def _quote_field(key: str) -> str:
    return f"`:{key.replace('`', '``')}`"


def get_member(name: str, key: str) -> str:
    """Return SQL for the tagged value of `key` in object column `name`. Decode it with the functions below."""
    return f"{name}.{_quote_field(key)}"


def as_string(value: str) -> str:
    """Return SQL for the content of a string value, or null for any other type."""
    return f"if(startswith({value}, ':'), substr({value}, 2), NULL)"


def as_text(value: str) -> str:
    """Return SQL for the content of a string, or the compact JSON of any other non-null value.

    In the JSON output, numbers keep their original formatting and non-ASCII characters are not escaped.
    """
    number = f"if(endswith({value}, ':'), trim(TRAILING ':' FROM {value}), NULL)"
    compact_json = _decode_surrogate_escapes(
        f"regexp_replace({value}, {quoted(_MARKED_SCALAR)}, '$1$2$3')"
    )
    return f"coalesce({as_string(value)}, {number}, {compact_json})"


def _decode_surrogate_escapes(json_expr: str) -> str:
    """Decode the escaped surrogate pairs the parser emits for characters above U+FFFF, preserving all other escapes."""
    escaped = rf"""replace(regexp_replace({json_expr}, {quoted(_SURROGATES_OR_BACKSLASH)}, '$1$2$2'), '"', '\\"')"""
    return f"""get_json_object('["' || {escaped} || '"]', '$[0]')"""


def as_filled_text(value: str) -> str:
    """Like `as_text`, but null for falsy values: `""`, zero, false, `[]` and `{}`."""
    is_falsy = f"if(startswith({value}, ':'), {value} = ':', {value} RLIKE {quoted(_EMPTY_VALUE)})"
    return f"if({is_falsy}, NULL, {as_text(value)})"


def json_type(value: str) -> str:
    """Return SQL for the JSON type of a value: string, number, boolean, null, array or object."""
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, ':') THEN 'string'
        WHEN endswith({value}, ':') THEN 'number'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN startswith({value}, '{{') THEN 'object'
        ELSE 'boolean' END"""
