"""Tests for streaming jobs across restarts and replayed micro-batches."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from logkiln import FileLedger, Warehouse, ingest_records
from logkiln.jobs.sql import reference_sql
from logkiln.jobs.streams import stream_ingest_files
from logkiln.plans.retention import compact_bronze
from logkiln.store.folders import Folder
from logkiln.streaming import live_tables
from logkiln.streaming.layers import FolderWatcher, StreamingPromoter
from logkiln.streaming.redelivery import StreamDeduplicator
from tests.helpers import (
    Stopped,
    assert_same_rows,
    time_at,
    create_bronze_df,
    bronze_row,
    connect_duckdb,
    collect_sorted,
    settings,
    create_silver_df,
    silver_row,
)

SECONDS_PER_DAY = 86_400


def crash_and_restart(job):
    """Fail `job` right after its first write, before Spark commits the micro-batch, then restart it."""
    original_publish = Folder.publish_as

    def publish_and_stop(folder, target):
        original_publish(folder, target)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Folder, "publish_as", publish_and_stop)
        job.start().awaitTermination()
    job.start().awaitTermination()


def test_watched_files_are_ingested_exactly_once(warehouse, tmp_path):
    watched_dir = tmp_path / "watched"
    watched_dir.mkdir()
    initial_files = {
        "a b%.log": b'1\n\n{"raw":"2"}',
        "app.log": b"3",
        "damaged": b"made up \xff",
    }
    for new_files in (
        initial_files,
        {"_b.log": b"4", "app.log": b"5", "later": b"6", "upload.part": b"7"},
    ):
        for name, content in new_files.items():
            (watched_dir / name).write_bytes(content)
            if name == "later":
                os.utime(watched_dir / name, (SECONDS_PER_DAY, SECONDS_PER_DAY))
        crash_and_restart(
            FolderWatcher(warehouse, str(watched_dir), unfinished=r"\.part$")
        )
    bronze_rows = collect_sorted(
        warehouse.bronze.read(), "id", "raw_text", "source", "line_no"
    )
    origins = [
        ("a b%.log", 1),
        ("a b%.log", 3),
        ("app.log", 1),
        ("_b.log", 1),
        ("app.log", 1),
        ("later", 1),
    ]
    assert bronze_rows == [
        (id, str(id), *origin) for id, origin in enumerate(origins, start=1)
    ]
    assert collect_sorted(FileLedger(warehouse).read(), "status") == [
        ("loaded",)
    ] * 5 + [("rejected",)]


def test_running_watcher_ingests_each_new_file_at_the_same_path(warehouse, tmp_path):
    (tmp_path / "watched").mkdir()
    query = FolderWatcher(warehouse, str(tmp_path / "watched")).start(
        every="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            (tmp_path / "upload").write_text("the same line")
            (tmp_path / "upload").replace(tmp_path / "watched/app.log")
            deadline = time.monotonic() + 120
            while warehouse.bronze.highest_id() < expected_count:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert collect_sorted(warehouse.bronze.read(), "id", "source") == [
        (1, "app.log"),
        (2, "app.log"),
    ]


def test_streaming_ingestion_matches_batch_load(spark, awkward_data):
    rows = collect_sorted(stream_ingest_files(spark, awkward_data))
    expected = (
        connect_duckdb(awkward_data).sql(reference_sql("file_records")).fetchall()
    )
    assert_same_rows(
        [
            (file_id, line_no, text, source)
            for file_id, line_no, _, text, source in rows
        ],
        expected,
    )
    assert sorted(row[2] for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        next_row[2] == row[2] + 1
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )


def test_new_bronze_rows_are_promoted_exactly_once(warehouse):
    for batch in (["a", "b"], ["c"]):
        ingest_records(warehouse, batch)
        crash_and_restart(StreamingPromoter(warehouse, warehouse.bronze.stream()))
    assert collect_sorted(warehouse.silver.read(), "id", "message") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_running_query_picks_up_new_loads(warehouse):
    query = StreamingPromoter(warehouse, warehouse.bronze.stream()).start(
        every="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            ingest_records(warehouse, ["a"])
            query.processAllAvailable()
            assert warehouse.silver.read().count() == expected_count
    finally:
        query.stop()


def test_stream_fails_after_source_rewrite_and_catches_up_on_restart(spark, warehouse):
    ingest_records(warehouse, ["a"])
    query = StreamingPromoter(warehouse, warehouse.bronze.stream()).start(
        every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        compact_bronze(Warehouse(spark, warehouse.root))
        ingest_records(warehouse, ["b"])
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            query.awaitTermination(60)
    finally:
        query.stop()
    StreamingPromoter(warehouse, warehouse.bronze.stream()).start().awaitTermination()
    assert collect_sorted(warehouse.silver.read(), "id", "message") == [
        (1, "a"),
        (2, "b"),
    ]


def test_late_rows_retract_and_retrigger_alert(spark, warehouse, tmp_path):
    alerts = live_tables.error_alerts(
        warehouse.silver.stream(), str(tmp_path / "alerts")
    )
    for levels, expected in (
        (["ERROR"] * 3, [(3, 3)] * 3),
        (["INFO"] * 10, []),
        (["FATAL"], [(14, 4)] * 3),
    ):
        future_row = silver_row(0, logged=5000 * SECONDS_PER_DAY)
        warehouse.silver.append(
            create_silver_df(
                spark, [future_row, *[silver_row(1, level=level) for level in levels]]
            )
        )
        crash_and_restart(alerts)
        assert collect_sorted(alerts.read(), "row_count", "errors") == expected


def test_running_job_state_survives_restart(spark, warehouse, tmp_path):
    steps = (
        ("started", 0, (time_at(0), "running", None)),
        ("failed", 1.5, (time_at(0), "failed", 1.5)),
    )
    for state, event_time, expected in steps:
        warehouse.silver.append(
            create_silver_df(
                spark, [silver_row(1, f"job=7 state={state}", logged=event_time)]
            )
        )
        jobs = live_tables.job_durations(
            warehouse.silver.stream(), str(tmp_path / "jobs")
        )
        crash_and_restart(jobs)
        assert collect_sorted(
            jobs.read(), "started_at", "outcome", "duration_seconds"
        ) == [expected]


def test_dropped_duplicates_extend_state_ttl_and_expired_keys_are_evicted(
    spark, warehouse, tmp_path
):
    deduplicator = StreamDeduplicator(warehouse.bronze.stream(), str(tmp_path / "kept"))
    batches = [
        [bronze_row(1), *[bronze_row(-id, str(id)) for id in range(1, 30)]],
        [
            bronze_row(2),
            bronze_row(3, ingested=SECONDS_PER_DAY),
            bronze_row(4, source="other", ingested=SECONDS_PER_DAY),
        ],
        [
            bronze_row(5, ingested=2 * SECONDS_PER_DAY),
            bronze_row(6, ingested=3 * SECONDS_PER_DAY + 0.000001),
        ],
    ]
    for rows in batches:
        warehouse.bronze.append(create_bronze_df(spark, rows))
        crash_and_restart(deduplicator)
    warehouse.bronze.append(
        create_bronze_df(spark, [bronze_row(7, ingested=9 * SECONDS_PER_DAY)])
    )
    query = deduplicator.start()
    query.awaitTermination()
    assert collect_sorted(deduplicator.read(), "id") == [
        (id,) for id in [*range(-29, 0), 1, 2, 4, 6, 7]
    ]
    state_metrics = query.lastProgress["stateOperators"][0]
    assert (
        state_metrics["numRowsTotal"] <= 4
        and "rocksdbPutCount" in state_metrics["customMetrics"]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_checkpoints_default_to_snapshots_to_avoid_changelog_replay(
    spark, tmp_path
):
    changelog_key = (
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    )
    source_path = str(tmp_path / "feed")

    def process_batch(*rows):
        """Deduplicate `rows` and return all output ids so far, plus the suffixes of the new state files."""
        df = create_bronze_df(spark, rows)
        paths_before = set(tmp_path.rglob("*"))
        df.write.parquet(source_path, mode="append")
        deduplicator = StreamDeduplicator(
            spark.readStream.schema(df.schema).parquet(source_path),
            str(tmp_path / "kept"),
        )
        deduplicator.start().awaitTermination()
        state_file_suffixes = {
            path.suffix for path in set(tmp_path.rglob("*")) - paths_before
        } & {".changelog", ".zip"}
        return [
            id for (id,) in collect_sorted(deduplicator.read(), "id")
        ], state_file_suffixes

    with settings(spark, {changelog_key: "true"}):
        assert process_batch(bronze_row(1), bronze_row(1), bronze_row(None, "")) == (
            [1, 1],
            {".changelog"},
        )
    assert process_batch(
        bronze_row(2, ingested=SECONDS_PER_DAY),
        bronze_row(3, "", ingested=SECONDS_PER_DAY),
    ) == ([1, 1], {".zip"})
    assert process_batch(
        bronze_row(4, ingested=2 * SECONDS_PER_DAY),
        bronze_row(5, "", ingested=3 * SECONDS_PER_DAY),
    ) == ([1, 1, 5], {".zip"})
    assert spark.conf.get(changelog_key, None) is None
