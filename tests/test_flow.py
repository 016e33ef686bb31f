"""Tests for ingestion into Bronze and promotion to Silver."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark import TaskContext
from pyspark.sql import functions as F

from logkiln import Warehouse, ingest_batches, ingest_paths, ingest_records, promote
from logkiln.functions.times import utc_now
from logkiln.parsers import (
    FirstMatch,
    HttpModel,
    RecordedReplies,
    RecordParser,
    RememberedReplies,
    UnknownParserError,
)
from logkiln.parsers.examples import PIPE_DELIMITED_PARSER, KEY_VALUE_PARSER
from logkiln.plans.backfill import run_backfill
from logkiln.plans.ingest import REJECTED_RECORDS_TABLE
from logkiln.reports.loads import reingested_batches
from logkiln.reports.neighbours import stitch_stack_traces
from logkiln.schemas import BRONZE_SCHEMA, FIELDS, SchemaError, create_small_df
from logkiln.sources.datasets import DATASET_SCHEMAS
from tests.helpers import (
    time_at,
    create_bronze_df,
    bronze_row,
    collect_by_id,
    get_file_mtimes,
    collect_sorted,
    settings,
    create_silver_df,
    silver_row,
)

RECORDS = {
    "[2024-03-01 08:00:05] WARN (edge-cache): took 900ms": (
        "2024-03-01 08:00:05",
        "WARN",
        "edge-cache",
        "took 900ms",
    ),
    "[2024-03-01 08:00:41] ERROR (mail-relay): bounce": (
        "2024-03-01 08:00:41",
        "ERROR",
        "mail-relay",
        "bounce",
    ),
    "plain words only": (None, "UNKNOWN", "unknown", "plain words only"),
}


def test_promotes_records_exactly_once_with_utc_timestamps(warehouse):
    started_at = utc_now()
    assert ingest_records(warehouse, RECORDS).added == 3
    result = promote(warehouse)
    assert (result.added, result.unmatched, result.pending, result.per_parser()) == (
        3,
        1,
        0,
        {"regex": 3},
    )
    assert collect_by_id(warehouse.silver.read(), *FIELDS) == list(RECORDS.values())
    ((source, ingested_at),) = set(
        collect_by_id(warehouse.bronze.read(), "source", "ingested_at")
    )
    (parsed_at,) = set(collect_by_id(warehouse.silver.read(), "parsed_at"))
    assert source == "manual" and started_at <= ingested_at <= parsed_at <= utc_now()

    mtimes_before = get_file_mtimes(warehouse.root)
    assert (promote(warehouse).added, ingest_records(warehouse, []).added) == (0, 0)
    assert get_file_mtimes(warehouse.root) == mtimes_before


@hypothesis_settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    batches=strategies.lists(
        strategies.lists(strategies.text(), max_size=20), min_size=1, max_size=3
    )
)
def test_stores_records_verbatim_with_consecutive_ids_for_any_batching(
    spark, tmp_path_factory, batches
):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for batch in batches:
        assert (
            ingest_records(warehouse, batch).added
            == promote(warehouse).added
            == len(batch)
        )
    records = [record for batch in batches for record in batch]
    assert collect_sorted(warehouse.bronze.read(), "id", "raw_text") == list(
        enumerate(records, start=1)
    )


def test_ingests_single_string_as_one_record(warehouse):
    assert collect_sorted(ingest_records(warehouse, "one record").rows, "raw_text") == [
        ("one record",)
    ]


def test_ingests_files_in_given_order_and_allows_reingestion(warehouse, tmp_path):
    jsonl_path, text_path, corrupt_path = (
        tmp_path / name for name in ("z.jsonl", "a.txt", "b.txt")
    )
    jsonl_path.write_text(
        "".join(json.dumps({"raw": record}) + "\n\n" for record in RECORDS)
    )
    text_path.write_text(" last ")
    corrupt_path.write_bytes(b"made-up damage \xff")
    result = ingest_paths(
        warehouse, [str(jsonl_path), str(corrupt_path), str(text_path)]
    )
    assert (result.added, result.rejected) == (4, 1)
    assert ingest_paths(warehouse, str(text_path), "label").added == 1
    expected = [
        *[(record, "z.jsonl") for record in RECORDS],
        ("last", "a.txt"),
        ("last", "label"),
    ]
    assert collect_sorted(warehouse.bronze.read(), "id", "raw_text", "source") == [
        (id, *row) for id, row in enumerate(expected, start=1)
    ]
    mtimes_before = get_file_mtimes(warehouse.root)
    assert ingest_paths(warehouse, str(corrupt_path)).added == 0
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_quarantines_entire_batch_with_invalid_record(spark, warehouse):
    records = [
        (1, 1, None, "a"),
        (1, 2, None, None),
        (2, 9, "", " c "),
        (2, 3, None, ""),
    ]
    batches_df = create_small_df(spark, records, DATASET_SCHEMAS["record_batches"])
    result = ingest_batches(warehouse, batches_df)
    assert (result.added, result.rejected) == (2, 1)
    assert collect_sorted(warehouse.bronze.read(), "id", "raw_text", "source") == [
        (1, "", "manual"),
        (2, " c ", ""),
    ]
    rejected_df = warehouse.table(REJECTED_RECORDS_TABLE, BRONZE_SCHEMA).read()
    assert collect_sorted(rejected_df, "seq", "reason") == [
        (seq, "required column raw_text is null at seq 2") for seq in (1, 2)
    ]
    with pytest.raises(SchemaError):
        ingest_batches(warehouse, batches_df.withColumn("raw_text", F.lit(1)))


def test_promote_fills_id_gaps_and_preserves_existing_rows(spark, warehouse):
    ingest_records(warehouse, list("abcdef"))
    warehouse.silver.append(
        create_silver_df(spark, [silver_row(id, parsed_by="old") for id in (1, 2, 5)])
    )
    assert promote(warehouse, KEY_VALUE_PARSER, parser_name="llm").added == 3
    assert promote(warehouse, PIPE_DELIMITED_PARSER).added == 0
    assert collect_by_id(warehouse.silver.read(), "parsed_by") == [
        "old",
        "old",
        "pairs",
        "pairs",
        "old",
        "pairs",
    ]


def test_failed_run_leaves_silver_unchanged(warehouse):
    ingest_records(warehouse, [str(number) for number in range(50)])
    with pytest.raises(UnknownParserError):
        promote(warehouse, parser_name="regexp")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        promote(
            warehouse,
            RecordParser(
                "brittle",
                lambda record: dict.fromkeys(FIELDS, str(1 / (49 - int(record)))),
            ),
        )
    with pytest.raises(Exception, match="returned None"):
        promote(
            warehouse,
            RecordParser(
                "forgetful",
                lambda record: None if record == "49" else dict.fromkeys(FIELDS),
            ),
        )
    assert warehouse.silver.read().isEmpty()
    assert promote(warehouse).added == 50


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    def fail_on_first_attempt(record):
        if TaskContext.get().attemptNumber() == 0 and record.endswith("90"):
            raise OSError("made-up loss of an executor")
        return (
            None
            if int(record) % 2
            else dict.fromkeys(FIELDS, str(TaskContext.get().attemptNumber()))
        )

    ingest_records(
        warehouse,
        spark.range(400, numPartitions=4).selectExpr("string(id) AS raw_text"),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        result = promote(
            warehouse, FirstMatch([RecordParser("flaky", fail_on_first_attempt)])
        )
    assert (result.added, result.unmatched) == (400, 200)
    expected = [(id, "1" if id % 2 else "UNKNOWN") for id in range(1, 401)]
    assert collect_sorted(warehouse.silver.read(), "id", "level") == expected


@pytest.mark.parametrize("runs_per_pass", [1, 10])
def test_backfill_matches_sequential_scheduled_runs(spark, warehouse, runs_per_pass):
    warehouse.bronze.append(
        create_bronze_df(spark, [bronze_row(id, ingested=id // 2) for id in range(8)])
    )
    replies = [
        (id, id, model, "{}")
        for id, model in ((0, "tiny"), (1, "gemma"), (2, "tiny"), (4, "gemma"))
    ]
    client = RecordedReplies(
        create_small_df(spark, replies, DATASET_SCHEMAS["model_replies"])
    )
    runs = [
        (9, time_at(0), "llm", "tiny"),
        (1, time_at(0), "LLM", None),
        (3, time_at(1), None, "tiny"),
        (2, time_at(2), "dspy", None),
    ]
    schedule_df = create_small_df(spark, runs, DATASET_SCHEMAS["run_schedule"])
    result = run_backfill(warehouse, schedule_df, client, runs_per_pass)
    assert collect_sorted(result.rows, "id", "run_id") == [
        (0, 9),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 2),
    ]
    assert collect_sorted(result.refused, "run_id") == [(1,)]
    assert run_backfill(warehouse, schedule_df, client).added == 0


def test_backfill_skips_model_calls_for_already_parsed_records(
    spark, warehouse, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_post(url, body, timeout):
        with open(call_log, "a") as log_file:
            log_file.write(f"{body['prompt']}:{body['model']}\n")
        return {"response": "{}"}

    warehouse.bronze.append(
        create_bronze_df(
            spark, [bronze_row(id, str(id), ingested=id) for id in range(4)]
        )
    )
    runs = [
        (1, time_at(1), "llm", "tiny"),
        (2, time_at(2), "llm", "big"),
        (3, time_at(2), "llm", "tiny"),
    ]
    assert (
        run_backfill(
            warehouse,
            create_small_df(spark, runs, DATASET_SCHEMAS["run_schedule"]),
            HttpModel(post=fake_post),
        ).added
        == 3
    )
    assert sorted(call_log.read_text().split()) == ["0:tiny", "1:tiny", "2:big"]


def test_files_and_batches_with_same_call_and_source_get_distinct_timestamps(
    spark, warehouse, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.log").write_text("at the start\nthe end\n")
    batches = [
        (batch, seq, "app", text)
        for batch in (7, 9)
        for seq, text in enumerate(["at the start", "the end"])
    ]
    ingest_paths(warehouse, f"{tmp_path}/*.log", "app")
    ingest_batches(
        warehouse, create_small_df(spark, batches, DATASET_SCHEMAS["record_batches"])
    )
    bronze_df = warehouse.bronze.read()
    timestamps = collect_by_id(bronze_df, "ingested_at")
    assert (
        timestamps[::2] == timestamps[1::2] == sorted(set(timestamps))
        and len(timestamps) == 8
    )
    assert (
        stitch_stack_traces(bronze_df).isEmpty()
        and not reingested_batches(bronze_df).isEmpty()
    )


def test_failed_model_call_aborts_run_but_preserves_cached_replies(warehouse, tmp_path):
    call_log = tmp_path / "calls"
    recovery_marker = tmp_path / "repaired"

    def fake_post(url, body, timeout):
        if (
            call_log.exists()
            and len(call_log.read_text()) == 3
            and not recovery_marker.exists()
        ):
            raise OSError("made-up outage")
        with open(call_log, "a") as log_file:
            log_file.write(body["prompt"])
        return {"response": json.dumps({"level": body["prompt"]})}

    ingest_records(warehouse, list("abcde"))
    http_client = HttpModel(post=fake_post, tasks=1, calls_per_task=1, attempts=1)
    for client in (RememberedReplies(http_client, warehouse), http_client):
        with pytest.raises(Exception, match="made-up outage"):
            promote(warehouse, parser_name="llm", client=client)
    assert warehouse.silver.read().isEmpty()
    recovery_marker.touch()
    promote(
        warehouse, parser_name="llm", client=RememberedReplies(http_client, warehouse)
    )
    assert collect_by_id(warehouse.silver.read(), "level") == list("ABCDE") and sorted(
        call_log.read_text()
    ) == list("abcde")
