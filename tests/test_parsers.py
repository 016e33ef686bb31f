"""Tests for the parsers, using synthetic records and model replies."""

from __future__ import annotations

import io
import json
import re
import time
from random import Random
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import PythonException

from logkiln.parsers import (
    BarLayout,
    BatchParser,
    Cascade,
    FirstMatch,
    HttpModel,
    JsonLayout,
    ModelParser,
    RecordedReplies,
    RecordParser,
    RegexLayout,
    UnknownParserError,
    select_parser,
)
from logkiln.parsers.examples import KEY_VALUE_PARSER
from logkiln.parsers.layouts import LOG_PATTERN, filter_unmatched
from logkiln.schemas import FIELDS, create_small_df
from logkiln.sources.datasets import DATASET_SCHEMAS
from tests.helpers import collect_by_id, create_text_df

UNPARSED_FIELDS = (None, "UNKNOWN", "unknown", "RAW")


def test_default_pattern(spark):
    cases = {
        "[t] INFO  (a):m": ("t", "INFO", "a", "m"),
        "junk [x] [t] ERROR (a): x (y): z": ("t", "ERROR", "a", "x (y): z"),
        "[[t] BANANA (a(b): m": ("[t", "BANANA", "a(b", "m"),
        "[ ] INFO ( ):  ": ("", "INFO", "", ""),
        "[t] INFO (a): one\rtwo\nthree": ("t", "INFO", "a", "one\rtwo"),
        "[t] INFO (a):\ntwo": ("t", "INFO", "a", "two"),
        "[t]\u00a0INFO\u001f(a): m\u0085": ("t", "INFO", "a", "m"),
        "\t free text \n": (None, "UNKNOWN", "unknown", "free text"),
        None: (None, "UNKNOWN", "unknown", ""),
    }
    for near_miss in (
        "[t] info (a): m",
        "[t] E2 (a): m",
        "[t] INFO(a): m",
        "[t] INFO (a) : m",
        "[t] INFO (a):",
        "",
    ):
        cases[near_miss] = (None, "UNKNOWN", "unknown", near_miss)
    assert collect_by_id(
        RegexLayout().parse(create_text_df(spark, cases)), *FIELDS
    ) == list(cases.values())


def test_default_pattern_matches_python_re_search(spark):
    rng = Random(3)
    noise = [
        "[",
        "]",
        "(",
        ")",
        ":",
        " ",
        "\n",
        "\r",
        " ",
        "A",
        "a",
        "😀",
        "[t] A (s):",
        "[t] A (",
        "] A (",
    ]
    records = []
    for _ in range(20_000):
        fragments = list("[t] AB (s): m")
        for _ in range(rng.randint(0, 5)):
            pos = rng.randint(0, len(fragments))
            fragments[pos : pos + rng.randint(0, 1)] = rng.choices(
                noise, k=rng.randint(0, 2)
            )
        records.append("".join(fragments))
    matches = [re.search(LOG_PATTERN, record) for record in records]
    expected = [
        (
            (True, *map(str.strip, match.groups()))
            if match
            else (False, None, "UNKNOWN", "unknown", record.strip())
        )
        for record, match in zip(records, matches)
    ]
    df = create_text_df(spark, records).repartition(4)
    assert collect_by_id(RegexLayout().parse(df), "matched", *FIELDS) == expected
    assert filter_unmatched(df).count() == matches.count(None)


def test_parses_long_records_quickly_without_truncation(spark):
    length = 1_000_000
    records = [
        "[" * length,
        "[" * length + "t] INFO (a): m",
        "[t] INFO (a): " + "m" * length,
    ]
    records += [
        json.dumps({"msg": '"' * length}),
        "[t] A (" * length + ") [t] INFO (a): m",
        "]" * length,
    ]
    start_time = time.monotonic()
    parsed = FirstMatch([RegexLayout(), JsonLayout()]).parse(
        create_text_df(spark, records)
    )
    assert collect_by_id(
        parsed.selectExpr("id", "length(message) AS size"), "size"
    ) == [length, 1, length, length, 1, length]
    assert time.monotonic() - start_time < 60


def test_first_match_respects_parser_order(spark):
    records = create_text_df(
        spark, ["[t] INFO (a): 1 | warn |  | 4", '{"text":"m","sev":"maß"}', " other "]
    )
    parser = FirstMatch(
        [BarLayout(), RegexLayout(), JsonLayout(["at", "sev", "by", "text"], "own")]
    )
    assert collect_by_id(parser.parse(records), *FIELDS, "parsed_by") == [
        ("[t] INFO (a): 1", "WARN", "unknown", "4", "bars"),
        (None, "MASS", "unknown", "m", "own"),
        (None, "UNKNOWN", "unknown", "other", "fallback"),
    ]


def test_python_parser_can_fall_through_to_next_parser(spark):
    def parse_uppercase(record):
        return (
            {**dict.fromkeys(FIELDS), "message": record, "extra": 1}
            if record.isupper()
            else None
        )

    parsed = FirstMatch(
        [RecordParser("shouts", parse_uppercase), KEY_VALUE_PARSER]
    ).parse(create_text_df(spark, ["HELP", 'msg="a \\"b\\""']))
    assert collect_by_id(parsed, "message", "parsed_by") == [
        ("HELP", "shouts"),
        ('a "b"', "pairs"),
    ]
    parsed = Cascade(RecordParser("shouts", parse_uppercase), KEY_VALUE_PARSER).parse(
        create_text_df(spark, ["HELP", "msg=a"])
    )
    assert collect_by_id(parsed, "message", "parsed_by") == [
        ("HELP", "shouts"),
        ("a", "pairs"),
    ]


def test_python_parser_does_not_fill_defaults(spark):
    assert (
        collect_by_id(
            KEY_VALUE_PARSER.parse(create_text_df(spark, ["no pairs", None])), *FIELDS
        )
        == [(None,) * 4] * 2
    )


@pytest.mark.parametrize(
    ("parser", "complaint"),
    [
        (
            RecordParser(
                "short", lambda record: {"timestamp": None, "level": "", "service": ""}
            ),
            "left out message",
        ),
        (
            BatchParser(
                "lossy", lambda records: [dict.fromkeys(FIELDS)] * (len(records) + 1)
            ),
            "results for",
        ),
        (RecordParser("forgetful", lambda record: None), "returned None"),
        (
            BatchParser("forgetful", lambda records: [None] * len(records)),
            "returned None",
        ),
        (RecordParser("broken", lambda record: 1 / 0), "ZeroDivisionError"),
    ],
)
def test_faulty_python_parsers_raise(spark, parser, complaint):
    with pytest.raises(PythonException, match=complaint):
        parser.parse(create_text_df(spark, ["a"])).collect()


def test_parses_model_replies(spark):
    warn_fields = (None, "WARN", "unknown", "RAW")
    cases = {
        '{"timestamp":"t","level":"warn","service":"a","message":"m","extra":1}': (
            "t",
            "WARN",
            "a",
            "m",
        ),
        '```json\n{"level":"warn"}\n```': warn_fields,
        '```\n{"level":"warn"}\n```': warn_fields,
        '```JSON{"level":"info","level":"warn"}```': warn_fields,
        '{"level":" échec ","service":" a "}': (None, " ÉCHEC ", " a ", "RAW"),
        '{"timestamp":"","level":"","service":null,"message":[]}': (
            "",
            *UNPARSED_FIELDS[1:],
        ),
        '{"timestamp":0,"level":3,"service":false,"message":{"a": [1]}}': (
            "0",
            "3",
            "unknown",
            '{"a":[1]}',
        ),
    }
    invalid_replies = [
        ' ```json\n{"level":"a"}\n```',
        '{"level":"a"}```\r\n',
        '{"level":"a"} done',
        "[1]",
        "null",
        "",
    ]
    cases |= dict.fromkeys(invalid_replies, UNPARSED_FIELDS)
    calls = [(id, id, "gemma", reply) for id, reply in enumerate(cases)]
    replies = create_small_df(spark, calls, DATASET_SCHEMAS["model_replies"])
    parsed = ModelParser(RecordedReplies(replies)).parse(
        create_text_df(spark, [" RAW "] * len(cases))
    )
    assert collect_by_id(parsed, *FIELDS) == list(cases.values())


def test_uses_latest_non_null_reply_from_selected_model(spark):
    calls = [
        (1, 0, "tiny", '{"level":"a"}'),
        (2, 0, "tiny", '{"level":"b"}'),
        (3, 0, "tiny", None),
        (4, 1, "big", ""),
    ]
    client = RecordedReplies(
        create_small_df(spark, calls * 2, DATASET_SCHEMAS["model_replies"])
    )
    assert collect_by_id(
        ModelParser(client, "tiny").parse(create_text_df(spark, ["x", "y"])), "level"
    ) == ["B"]


def test_http_model_is_called_only_once_per_unmatched_record(spark, tmp_path):
    call_log = str(tmp_path / "calls")

    def fake_post(url, body, timeout):
        with open(call_log, "a") as log_file:
            log_file.write(body["prompt"] + "\n")
        return {"response": json.dumps({"level": body["prompt"]})}

    parser = Cascade(RegexLayout(), ModelParser(HttpModel(post=fake_post, tasks=2)))
    rows = parser.parse(
        create_text_df(spark, ["one", "[t] INFO (a): m", "two"])
    ).collect()
    assert sorted((row.id, row.level) for row in rows) == [
        (0, "ONE"),
        (1, "INFO"),
        (2, "TWO"),
    ]
    assert sorted((tmp_path / "calls").read_text().split()) == ["one", "two"]


def test_http_model_request_url_and_body(monkeypatch):
    requests = []
    monkeypatch.setenv("OLLAMA_BASE_URL", "http://models.invalid/")
    monkeypatch.setattr(
        "urllib.request.urlopen",
        lambda request, timeout: requests.append(request)
        or io.BytesIO(b'{"response":"{}"}'),
    )
    assert HttpModel().ask("a record", "gemma") == "{}"
    body = json.loads(requests[0].data)
    assert requests[0].full_url == "http://models.invalid/api/generate"
    assert (body["model"], body["prompt"]) == ("gemma", "a record")
    assert body["options"] == {"temperature": 0, "num_predict": 500}


@pytest.mark.parametrize(
    ("failure", "expected_calls"),
    [
        (URLError("down"), 3),
        (HTTPError("", 429, "busy", None, None), 3),
        (HTTPError("", 404, "no", None, None), 1),
    ],
)
def test_retries_only_transient_errors(failure, expected_calls):
    calls = []

    def failing_post(url, body, timeout):
        calls.append(url)
        raise failure

    with pytest.raises(URLError):
        HttpModel(post=failing_post, attempts=3, first_pause=0).ask("a record", "gemma")
    assert len(calls) == expected_calls


def test_select_parser_by_name():
    assert [select_parser(name).name for name in (None, "regex")] == ["regex", "regex"]
    assert [select_parser(name).model for name in ("dspy", "gemma", "llm")] == [
        "gemma"
    ] * 3
    assert select_parser("llm", "tiny").model == "tiny"
    assert select_parser("pairs", extra=[KEY_VALUE_PARSER]) is KEY_VALUE_PARSER
    for invalid_name in ("LLM", "regexp", ""):
        with pytest.raises(UnknownParserError):
            select_parser(invalid_name)
