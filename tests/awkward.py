"""Small synthetic tables dominated by edge cases: nulls, ties, duplicates, boundary values, cycles and hot keys."""

from __future__ import annotations

import json
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import time_at

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FIELDS = dict.fromkeys(("timestamp", "level", "service", "message"), _TEXT)
SCHEMAS = {
    "raw_logs": {"id": _ID, "raw_text": _TEXT, "source": _TEXT, "ingested_at": _TIME},
    "structured_logs": {"id": _ID, **_FIELDS, "parsed_by": _TEXT, "parsed_at": _TIME},
    "log_files": {
        "file_id": _ID,
        "path": _TEXT,
        "source_label": _TEXT,
        "landed_at": _TIME,
        "content": pa.binary(),
    },
    "record_batches": {"batch_id": _ID, "seq": _ID, "source": _TEXT, "raw_text": _TEXT},
    "model_replies": {"call_id": _ID, "log_id": _ID, "model": _TEXT, "reply": _TEXT},
    "parse_labels": {"log_id": _ID, **_FIELDS},
    "run_schedule": {
        "run_id": _ID,
        "run_at": _TIME,
        "parser_name": _TEXT,
        "model": _TEXT,
    },
}

DAY = 86_400
SOURCES = ["hot.log", "hot.log", "hot.log", "Hot.log", "", "a/b=c %20.txt"]
SERVICES = ["gate", "gate", "gate", "api", "API", "a>b", "db", "unknown", "", None]
LEVELS = ["ERROR", "ERROR", "ERROR", "FATAL", "INFO", "error", "UNKNOWN", "", None]
LOAD_TIMES = [
    -9 * DAY,
    -9 * DAY + 0.5,
    0,
    7200,
    DAY,
    DAY + 7200.000001,
    2 * DAY,
    2 * DAY + 600,
]
EVENT_TIMES = [
    0,
    0,
    0.5,
    10,
    10.000001,
    20,
    320,
    620,
    920.000001,
    1220,
    8420,
    15620.5,
    DAY,
    -DAY,
    -9 * DAY - 1,
]
BAD_TIMESTAMPS = [
    None,
    None,
    "",
    " 2025-03-08 12:00:00",
    "2025-02-30 00:00:00",
    "1741435200",
    "2025-03-08 24:00:00",
]
MESSAGES = [
    "Connection TIMEOUT in 12ms",
    "connection timeout on replay",
    "connections timeouts \u212a",
    "took the red box",
    "took the blue box",
    "took a blue box",
    "left a blue 😀",
    "took  two spaces",
    "k=v k=v k= K=v _k=a=b k=～ k=😀",
    "",
]
RECORDS = [
    "[2025-03-08 12:09:59.9999999] ERROR (gate): boom",
    "[2025-03-08T13:10:00+01:00] ERROR (gate): boom",
    "x [[ t ]\u00a0INFO\u001f( a ):  one\rtwo\u0085\nthree",
    "[t] info (a): m",
    "[t] UNKNOWN (unknown):  ",
    'ts=t level=a level=b service= msg="say \\"hi\\" \\\\ \\n"',
    ' {"time":5,"severity":"maß","app":"","msg":" m ","msg":"n"} ',
    '{"msg":1}',
    "t | warn |  | a | b\nc",
    "a | | b | c",
    "\tat app.Run.go(Run.java:1)",
    "Caused by: x",
    "... 3 more",
    "at",
    " ",
    "",
]
ENVELOPES = [
    '{"raw":"","raw_text":0,"message":" m\\n"}',
    '{"raw":"a","raw":{"b": [1, "c:"]},"n":NaN,"\\u006b":null,"":true}',
    '{"raw":false,"raw_text":[ ],"message":{ }}',
    '{"raw":"{\\"raw\\":\\"inner\\"}","n":-Infinity}',
    '{"raw":"a",}',
    '{"raw":"a"} tail',
    "{'raw':'a'}",
    '{"raw":"a"',
    "{}",
    '[{"raw":"a"}]',
]
REPLIES = [
    '{"timestamp":"2025-03-08 12:09:59.9999999","level":"error","service":"gate","message":"boom"}',
    '```JSON\n{"timestamp":0,"level":"maß","service":["a", 1],"message":{}}\n```',
    '```{"timestamp":"","level":3,"level":" x "}```',
    'Sure:\n```json\n{"level":"warn"}\n```',
    '{"level":"warn"}```\r\n',
    "[1]",
    "",
    None,
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every dataset to `output_dir` as Parquet. Datasets missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
            row_group_size=50,
        )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    # IDs start below zero and have occasional gaps, so that adjacent rows fall into different ID blocks.
    ids = list(
        accumulate(
            (rng.choice([1] * 12 + [2, 70, 65_530]) for _ in range(500)), initial=-5
        )
    )
    tables = {
        "raw_logs": _generate_bronze_rows(rng, ids),
        "structured_logs": _generate_silver_rows(rng, ids),
        "log_files": _generate_file_rows(rng),
        "record_batches": [
            (batch_id, seq, rng.choice([None, "", "api"]), rng.choice([*RECORDS, None]))
            for batch_id in range(-2, 12)
            for seq in rng.sample(range(-3, 30), rng.randint(1, 12))
        ],
        "model_replies": _with_duplicates(
            rng,
            [
                (
                    call_id,
                    rng.choice([*ids, 10**12]),
                    rng.choice(["gemma", "gemma", "tiny"]),
                    rng.choice(REPLIES),
                )
                for call_id in range(900)
            ],
        ),
        "parse_labels": _with_duplicates(
            rng,
            [
                (
                    id,
                    rng.choice([None, "t"]),
                    rng.choice(LEVELS),
                    rng.choice(SERVICES),
                    rng.choice([None, "m"]),
                )
                for id in rng.sample([*ids, 10**12], 200)
            ],
        ),
        "run_schedule": [
            (
                run_id,
                time_at(rng.choice(LOAD_TIMES[:-1])),
                parser_name,
                rng.choice([None, "gemma", "tiny", ""]),
            )
            for run_id, parser_name in enumerate(
                [None, "regex", "dspy", "gemma", "llm", "llm", "dspy", "LLM", ""]
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(output_dir, tables)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5)


def _generate_bronze_rows(rng: Random, ids: list[int]) -> list[tuple]:
    rows, text = [], ""
    for id in ids:
        text = text if rng.random() < 0.5 else rng.choice(RECORDS)
        rows.append((id, text, rng.choice(SOURCES), time_at(rng.choice(LOAD_TIMES))))
    # Duplicate batches, plus near-duplicates that differ in order, length or record boundaries.
    batches = [
        ["a", "bc"],
        ["a", "bc"],
        ["bc", "a"],
        ["ab", "c"],
        ["a", "bc", "bc"],
        ["a", "bc"],
        ["a"],
        ["a"],
    ]
    for index, batch in enumerate(batches):
        for position, record in enumerate(batch, start=1):
            rows.append(
                (
                    ids[-1] + position * 70_000 + index,
                    record,
                    f"copy-{index}",
                    time_at(-index // 2),
                )
            )
    return rows


def _generate_silver_rows(rng: Random, ids: list[int]) -> list[tuple]:
    parsed_ids = [
        *rng.sample(ids[:-40], 380),
        *[ids[9]] * 60,
        *rng.choices(ids[:-40], k=120),
        ids[0] - 1,
        ids[0] - 1,
    ]
    run_offsets = [-9 * DAY, 600, DAY, DAY + 1, 4 * DAY - 5]
    keys = sorted(
        {
            (id, rng.choice(run_offsets) + rng.choice([0, 0, 0, 1, 2, 3, 4, 5]))
            for id in parsed_ids
        }
    )
    rows = []
    for id, run_offset in keys:
        if rng.random() < 0.15:
            rows.append(
                (
                    id,
                    None,
                    "UNKNOWN",
                    "unknown",
                    rng.choice(RECORDS).strip(),
                    "regex",
                    time_at(run_offset),
                )
            )
            continue
        event_time = str(time_at(rng.choice(EVENT_TIMES))) + rng.choice(
            ["", "", "", "Z", "-00:30", "+18:00", "+18:01"]
        )
        timestamp = event_time if rng.random() < 0.9 else rng.choice(BAD_TIMESTAMPS)
        message = (
            None
            if rng.random() < 0.03
            else rng.choice(MESSAGES) + _generate_request_markers(rng)
        )
        parser = rng.choice(["regex", "regex", "pairs"])
        rows.append(
            (
                id,
                timestamp,
                rng.choice(LEVELS),
                rng.choice(SERVICES),
                message,
                parser,
                time_at(run_offset),
            )
        )
    for index, misspelled_service in enumerate(
        ["gaet", " Gate", "gat", "gates", "gale", "ga"]
    ):
        rows.append(
            (ids[index], None, "INFO", misspelled_service, "m", "regex", time_at(99))
        )
    return rows


def _generate_request_markers(rng: Random) -> str:
    request_id = rng.randint(1, 40)
    return rng.choice(
        [
            "",
            " req=abc",
            " req=000 req=abc",
            f" req={request_id:x} parent={rng.choice([request_id - 1] * 9 + [request_id, request_id + 3, 0xFFF]):x}",
            f" req={request_id:x} parent={request_id - 1:x}",
            f" peer={rng.choice([*filter(None, SERVICES), 'outside', ''])}",
            f" job={rng.choice(['1', '01', *'23456789'])} state={rng.choice(['started', 'finished', 'failed'])}",
            rng.choice(
                ["", "", " release=1.10", " release=1.9", " release=x release=2"]
            ),
        ]
    )


def _generate_file_rows(rng: Random) -> list[tuple]:
    lines = [
        *RECORDS,
        *ENVELOPES,
        *[json.dumps({"raw": record}) for record in RECORDS],
        "a\u2028b\x0cc",
        "\u3000",
    ]
    contents = [
        b"",
        b"\n",
        b"\r\n\r",
        b"ok\n\xff",
        b"\xed\xa0\x80",
        '\ufeff{"raw":"a"}\n\ufeff'.encode(),
    ]
    for _ in range(14):
        text = "".join(
            rng.choice(lines) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(rng.randint(1, 30))
        )
        contents.append((text + rng.choice(["", "last"])).encode())
    contents += [b"", contents[-1], contents[-1]]
    return [
        (
            file_id,
            rng.choice(["in/_a b+%.log", "é.jsonl", "in/"]),
            rng.choice([None, "", "label"]),
            time_at(rng.choice([0, DAY])),
            content,
        )
        for file_id, content in zip(rng.sample(range(-3, 120), len(contents)), contents)
    ]
