"""Tests for text, JSON and time column expressions against the Python standard library."""

from __future__ import annotations

import json
import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from logkiln.functions import strict_json, text, times
from tests.helpers import collect_by_id, create_text_df

WHITESPACE_CHARS = [chr(code) for code in range(0x110000) if chr(code).isspace()]
WHITESPACE_LOOKALIKES = ["\u200b", "\ufeff", "\u180e", "\x1b", "\0"]


def random_texts(fragments, count, max_fragments):
    rng = Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def evaluate(spark, values, expression):
    return collect_by_id(
        create_text_df(spark, values, "text").withColumn("result", expression), "result"
    )


def test_whitespace_handling_matches_python(spark):
    padded = [
        f"{character}a b{character}"
        for character in WHITESPACE_CHARS + WHITESPACE_LOOKALIKES
    ]
    assert evaluate(spark, padded, F.expr(text.strip_whitespace("text"))) == [
        value.strip() for value in padded
    ]
    is_whitespace = evaluate(
        spark,
        WHITESPACE_CHARS + WHITESPACE_LOOKALIKES,
        F.col("text").rlike(text.WHITESPACE_CLASS),
    )
    assert is_whitespace == [True] * len(WHITESPACE_CHARS) + [False] * len(
        WHITESPACE_LOOKALIKES
    )


def test_quoted_literals_round_trip_through_sql(spark):
    values = random_texts(["'", "\\", "n", "\n", "%", "é", '"', "u0041"], 50, 6)
    assert list(spark.range(1).selectExpr(*map(text.quoted, values)).first()) == values


def test_tokens_templates_and_punctuation_shapes_match_python_regex(spark):
    values = random_texts(
        ["ok", "OK", "\u212a", "İ", "é", "7", "٣", " ", "_", "-", "\n", "😀", "$"],
        2000,
        8,
    )
    expected_tokens = [
        [token.lower() for token in re.findall("[A-Za-z0-9]+", value)]
        for value in values
    ]
    assert evaluate(spark, values, text.tokenize("text")) == expected_tokens
    assert evaluate(spark, values, text.has_token("text", "ok")) == [
        "ok" in tokens for tokens in expected_tokens
    ]
    expected_templates = [
        re.sub("[A-Za-z0-9]*[0-9][A-Za-z0-9]*", "<*>", value) for value in values
    ]
    assert evaluate(spark, values, text.template("text")) == expected_templates
    assert evaluate(spark, values, text.punctuation_shape("text")) == [
        re.sub("[^_$-]", "", value) for value in values
    ]


def test_parse_event_time_returns_utc_or_null(spark):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.999999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2025-01-01 00:00:00.5-00:30": datetime(2025, 1, 1, 0, 30, 0, 500_000),
        "1900-01-01T00:00:00+18:00": datetime(1899, 12, 31, 6),
        "2999-12-31 23:59:59-18:00": datetime(3000, 1, 1, 17, 59, 59),
    }
    invalid = [
        None,
        "",
        "1741435200",
        "2025-03-09",
        "2025-02-29 00:00:00",
        "1899-12-31 00:00:00",
    ]
    invalid += [
        f"2025-03-09 {time}"
        for time in ("24:00:00", "00:60:00", "00:00:60", "0:00:00", "٠٠:00:00")
    ]
    invalid_suffixes = (
        " ",
        "\n",
        ",5",
        ".",
        ".0123456789",
        "z",
        "+18:01",
        "+0100",
        "+01:60",
        " Z",
    )
    invalid += [f"2025-03-09 00:00:00{suffix}" for suffix in invalid_suffixes]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        evaluate(spark, [*valid, *invalid], times.parse_event_time("text")) == expected
    )


def test_floor_time_aligns_windows_before_and_after_epoch(spark):
    values = ["1969-12-31 23:59:59.5", "2025-03-09 02:10:00"]
    window_starts = evaluate(
        spark, values, times.floor_time("CAST(text AS TIMESTAMP_NTZ)", 600)
    )
    assert window_starts == [
        datetime(1969, 12, 31, 23, 50),
        datetime(2025, 3, 9, 2, 10),
    ]


@pytest.fixture(scope="module")
def json_texts():
    """Return valid JSON objects, and a single-position mutation of each plus handcrafted invalid inputs."""
    rng = Random(2)
    keys = ['"a"', '"b"', '"\\u0061"', '""', '":a"', '"sentinel"']
    scalars = [
        "0",
        "-0.0",
        "7",
        "-1.5",
        "true",
        "false",
        "null",
        "NaN",
        "-Infinity",
        "[]",
        "{ }",
    ]
    strings = ['""', '"0"', '":"', '"1:"', '"é\\n\\"\\\\"', '"\\ud83d\\ude00"', '"}]"']
    mutations = [
        '"',
        "'",
        ",",
        "}",
        "{",
        "]",
        "\\",
        " ",
        "\t",
        "\u00a0",
        "0",
        "+",
        ".",
        "e",
        ":",
        "nan",
        "/**/",
    ]

    def generate_value(depth):
        kind = rng.randrange(6 if depth else 4)
        if kind < 4:
            return rng.choice(scalars + strings)
        return (
            generate_object(depth - 1)
            if kind == 4
            else f"[{generate_value(depth - 1)} , {generate_value(depth - 1)}]"
        )

    def generate_object(depth):
        return (
            "{"
            + ",".join(
                f"{rng.choice(keys)}: {generate_value(depth)}"
                for _ in range(rng.randint(1, 1 + depth))
            )
            + "}"
        )

    valid = [generate_object(1) for _ in range(3000)]
    mutation_points = [
        (json_text, rng.randint(0, len(json_text))) for json_text in valid
    ]
    mutated = [
        json_text[:offset]
        + rng.choice(["", *mutations])
        + json_text[offset + rng.randint(0, 1) :]
        for json_text, offset in mutation_points
    ]
    adversarial = [
        '{"a":1},{"sentinel":""}]}',
        '{"a":1}],"x":[{',
        '{"a":1},{"a":2}',
        '{"a":1}],"items":[{"a":2}',
        "{1:2}",
    ]
    return valid, mutated + adversarial


def reference_parse_json_object(json_text):
    try:
        decoded = json.loads(json_text)
    except ValueError:
        return None
    return decoded if isinstance(decoded, dict) else None


def test_json_object_detection_and_value_types_match_python(spark, json_texts):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    values = [*json_texts[0], *json_texts[1]]
    decoded_df = strict_json.with_json_entries(
        create_text_df(spark, values), "members", "raw_text"
    )
    decoded_df = strict_json.with_json_object(decoded_df, "object", "raw_text", ["a"])
    types_expr = f"map_from_entries(transform(members, pair -> (pair.key, {strict_json.json_type('pair.value')}))) AS types"
    actual = collect_by_id(
        decoded_df.selectExpr("id", types_expr, "object IS NOT NULL AS is_object"),
        "types",
        "is_object",
    )
    for json_text, (actual_types, is_object) in zip(values, actual, strict=True):
        expected = reference_parse_json_object(json_text)
        assert is_object == (expected is not None), json_text
        expected_types = expected and {
            key: type_names.get(type(value), "null") for key, value in expected.items()
        }
        assert actual_types == expected_types, json_text


def test_json_values_match_python(spark, json_texts):
    decoded_df = strict_json.with_json_object(
        create_text_df(spark, json_texts[0]), "object", "raw_text", ["a"]
    )
    value_expr = strict_json.get_member("object", "a")
    text_expr = strict_json.as_text(value_expr)
    truthy_text_expr = strict_json.as_filled_text(value_expr)
    extracted_df = decoded_df.selectExpr(
        "id", f"{text_expr} AS any", f"{truthy_text_expr} AS filled"
    )
    for json_text, actual in zip(
        json_texts[0], collect_by_id(extracted_df, "any", "filled"), strict=True
    ):
        value = json.loads(json_text).get("a")
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        expected = value if value is None or isinstance(value, str) else compact_json
        assert actual == (expected, expected if value else None), json_text


def test_nested_json_preserves_unicode_and_literal_escape_sequences(spark):
    items = [["😀", json.dumps("😀").upper().replace("U", "u"), "\\😀\\", '"\n\t']]
    decoded_df = strict_json.with_json_object(
        create_text_df(spark, [json.dumps({"a": items})]), "object", "raw_text", ["a"]
    )
    (serialized,) = decoded_df.selectExpr(
        strict_json.as_text(strict_json.get_member("object", "a"))
    ).first()
    assert serialized == json.dumps(items, separators=(",", ":"), ensure_ascii=False)
