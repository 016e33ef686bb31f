"""Interrupt multi-write jobs before each write and check that a restart gives the same result as an uninterrupted run."""

from __future__ import annotations

import re
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logkiln import FileLedger, Warehouse, ingest_records, list_files
from logkiln.parsers import ModelParser, RecordedReplies
from logkiln.plans import repair, retention
from logkiln.plans.imports import ORPHANS_TABLE, WarehouseImport
from logkiln.plans.publish import DailySummary, DatePartitionedSilver
from logkiln.schemas import SILVER_SCHEMA, create_small_df
from logkiln.sources.datasets import DATASET_SCHEMAS
from logkiln.store.folders import Folder
from logkiln.store.table import VerificationError
from tests.helpers import (
    Stopped,
    time_at,
    create_bronze_df,
    bronze_row,
    get_file_mtimes,
    get_query_plan,
    collect_sorted,
    create_silver_df,
    silver_row,
)

SECONDS_PER_DAY = 86_400


@contextmanager
def stopping_before(write: int):
    original_publish = Folder.publish_as
    write_counter = count()

    def publish_or_stop(folder, target):
        if next(write_counter) == write:
            raise Stopped
        original_publish(folder, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_or_stop)
        yield


def simulate_job_interruptions(spark, base_dir, job, bronze_rows=(), silver_rows=()):
    """Yield a warehouse for each point at which `job` can be interrupted, then one where it ran to completion."""
    for layer, df in (
        ("bronze", create_bronze_df(spark, bronze_rows)),
        ("silver", create_silver_df(spark, silver_rows)),
    ):
        df.coalesce(1).write.parquet(str(base_dir / layer))
    for write_index in count():
        warehouse = Warehouse(spark, str(base_dir / f"stop-{write_index}"))
        warehouse.bronze.create(adopt=[str(base_dir / "bronze")])
        warehouse.silver.create(adopt=[str(base_dir / "silver")])
        try:
            with stopping_before(write_index):
                job(warehouse)
        except Stopped:
            yield warehouse
        else:
            assert write_index > 0
            yield warehouse
            return


def test_file_ingestion_recovers_after_interruption(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in {
        "a": b"1\n2",
        "b": b"made-up damage \xff",
        "c": b" ",
        "d": b"1\n2",
    }.items():
        (landing_dir / name).write_bytes(content)

    def run_ingestion(warehouse):
        return FileLedger(warehouse).ingest(
            list_files(spark, [str(landing_dir), str(landing_dir / "a")])
        )

    for warehouse in simulate_job_interruptions(spark, tmp_path, run_ingestion):
        run_ingestion(warehouse)
        assert collect_sorted(warehouse.bronze.read(), "id", "source", "line_no") == [
            (1, "a", 1),
            (2, "a", 2),
            (3, "d", 1),
            (4, "d", 2),
        ]
        entries = FileLedger(warehouse).read().orderBy("path").collect()
        expected = [("loaded", 1), ("rejected", None), ("empty", None), ("loaded", 3)]
        assert [(entry.status, entry.first_id) for entry in entries] == expected
        assert (
            Path(entries[1].quarantined_as.removeprefix("file:")).read_bytes()
            == (landing_dir / "b").read_bytes()
        )


def test_archiving_recovers_after_interruption(spark, tmp_path):
    bronze_rows = [
        bronze_row(1, ingested=8 * SECONDS_PER_DAY),
        bronze_row(2),
        bronze_row(3),
    ]
    silver_rows = [silver_row(1), silver_row(3), silver_row(3, parsed=0), silver_row(0)]

    def archive_old_rows(warehouse):
        archive = retention.Archive(warehouse)
        archive.move_old_rows()
        return archive

    for warehouse in simulate_job_interruptions(
        spark, tmp_path, archive_old_rows, bronze_rows, silver_rows
    ):
        assert collect_sorted(
            warehouse.bronze.read().join(warehouse.silver.read(), "id", "left_anti"),
            "id",
        ) == [(2,)]
        archive = archive_old_rows(warehouse)
        tables = (warehouse.bronze, warehouse.silver, archive.bronze, archive.silver)
        assert [
            [id for (id,) in collect_sorted(table.read(), "id")] for table in tables
        ] == [[1, 2], [0, 1], [3], [3, 3]]
    assert collect_sorted(ingest_records(warehouse, ["new"]).rows, "id") == [(4,)]


def test_duplicate_and_orphan_repair_recovers_after_interruption(spark, tmp_path):
    silver_rows = [
        silver_row(1, "second"),
        silver_row(1, "first", parsed=0),
        silver_row(2, "orphan"),
    ]
    for warehouse in simulate_job_interruptions(
        spark, tmp_path, repair.repair_repeats, [bronze_row(1)], silver_rows
    ):
        assert warehouse.silver.read().count() in (1, 3)
        quarantine_df = repair.repair_repeats(warehouse)
        assert collect_sorted(warehouse.silver.read(), "message") == [("first",)]
        assert collect_sorted(quarantine_df, "message", "reason") == [
            ("orphan", "orphan"),
            ("second", "repeat"),
        ]


def test_model_reparse_merge_recovers_after_interruption(spark, tmp_path):
    silver_rows = [silver_row(1, "unread", logged=None), silver_row(2, "read")]
    replies = [(id, id, "gemma", '{"message":"by model"}') for id in (1, 2, 3)]
    parser = ModelParser(
        RecordedReplies(
            create_small_df(spark, replies, DATASET_SCHEMAS["model_replies"])
        )
    )

    def run_merge(warehouse):
        return repair.reparse_and_merge(warehouse, parser)

    for warehouse in simulate_job_interruptions(
        spark, tmp_path, run_merge, map(bronze_row, (1, 2, 3, 4)), silver_rows
    ):
        run_merge(warehouse)
        assert collect_sorted(warehouse.silver.read(), "id", "message") == [
            (1, "by model"),
            (2, "read"),
            (3, "by model"),
        ]
        assert (
            collect_sorted(warehouse.table(repair.HISTORY_TABLE, SILVER_SCHEMA).read())
            == silver_rows[:1]
        )
    mtimes_before = get_file_mtimes(warehouse.root)
    assert (
        run_merge(warehouse).isEmpty()
        and get_file_mtimes(warehouse.root) == mtimes_before
    )


def test_daily_summary_merge_recovers_after_interruption(spark, tmp_path):
    first_batch_df = create_silver_df(
        spark, [silver_row(1, service=None), silver_row(2)]
    )
    second_batch_df = create_silver_df(
        spark, [silver_row(3, service=None, logged=5, parsed=2 * SECONDS_PER_DAY)]
    )

    def update_summary(warehouse):
        summary = DailySummary(spark, f"{warehouse.root}/summary")
        summary.merge(first_batch_df)
        summary.merge(first_batch_df.union(second_batch_df))
        return summary

    for warehouse in simulate_job_interruptions(spark, tmp_path, update_summary):
        summary_df = update_summary(warehouse).read()
        assert collect_sorted(summary_df, "service", "row_count", "last_at") == [
            (None, 2, time_at(5)),
            ("api", 1, time_at(0)),
        ]


def test_rebuild_is_rejected_if_rows_would_be_lost(spark, warehouse):
    ingest_records(warehouse, ["a", "b"])
    warehouse.silver.append(create_silver_df(spark, [silver_row(1)]))
    partial_replies = RecordedReplies(
        create_small_df(
            spark, [(1, 1, "gemma", "{}")], DATASET_SCHEMAS["model_replies"]
        )
    )
    with pytest.raises(VerificationError):
        repair.rebuild_silver(warehouse, ModelParser(partial_replies))
    assert collect_sorted(warehouse.silver.read()) == [silver_row(1)]


def test_compaction_rewrites_files_and_preserves_rows(spark, warehouse):
    rows = [bronze_row(id, ingested=id % 2 * SECONDS_PER_DAY) for id in range(40)]
    for start in range(0, 40, 10):
        warehouse.bronze.append(
            create_bronze_df(spark, rows[start : start + 10]).repartition(3)
        )
    result = retention.compact_bronze(warehouse)
    assert (result.rows, result.files_before, result.files_after) == (40, 12, 2)
    assert collect_sorted(warehouse.bronze.read()) == rows
    partitions = {
        Path(path).parent.name for path in warehouse.bronze.read().inputFiles()
    }
    assert partitions == {"ingest_date=2025-03-08", "ingest_date=2025-03-09"}
    assert retention.compact_bronze(warehouse, target_file_bytes=500).files_after > 2


def test_maintenance_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b%20c")).init()
    days = (0, 8, 9)
    warehouse.bronze.append(
        create_bronze_df(
            spark, [bronze_row(day, ingested=day * SECONDS_PER_DAY) for day in days]
        )
    )
    warehouse.silver.append(
        create_silver_df(
            spark,
            [
                silver_row(day, logged=None, parsed=day * SECONDS_PER_DAY)
                for day in days
            ],
        )
    )
    retention.compact_bronze(warehouse)
    retention.compact_silver(warehouse)

    def run_and_list_rewritten_dirs(job):
        def get_input_files():
            return {
                *warehouse.bronze.read().inputFiles(),
                *warehouse.silver.read().inputFiles(),
            }

        files_before = get_input_files()
        job(warehouse)
        return sorted(
            {Path(path).parent.name for path in files_before - get_input_files()}
        )

    assert run_and_list_rewritten_dirs(retention.compact_bronze) == []
    warehouse.bronze.append(
        create_bronze_df(spark, [bronze_row(10, ingested=9 * SECONDS_PER_DAY)])
    )
    assert run_and_list_rewritten_dirs(retention.compact_bronze) == [
        "ingest_date=2025-03-17",
        "load-000000001",
    ]
    archived_partitions = run_and_list_rewritten_dirs(
        lambda wh: retention.Archive(wh).move_old_rows()
    )
    assert archived_partitions == ["ingest_date=2025-03-08", "parse_date=2025-03-08"]
    parser = ModelParser(
        RecordedReplies(
            create_small_df(
                spark, [(1, 8, "gemma", "{}")], DATASET_SCHEMAS["model_replies"]
            )
        )
    )
    assert run_and_list_rewritten_dirs(
        lambda wh: repair.reparse_and_merge(wh, parser)
    ) == ["parse_date=2025-03-16"]

    for table, expected_ids in (
        (warehouse.bronze, [8, 9, 10]),
        (warehouse.silver, [8, 9]),
    ):
        superseded_files = {
            file
            for folder in table.superseded
            for file in get_file_mtimes(folder.removeprefix("file:"))
        }
        active_files = [
            file
            for file in get_file_mtimes(table.folder.path).keys() - superseded_files
            if file.suffix == ".parquet"
        ]
        assert (
            sorted(
                id
                for file in active_files
                for id in pq.read_table(file)["id"].to_pylist()
            )
            == expected_ids
        )
        assert (
            collect_sorted(table.read(), "id")
            == collect_sorted(table.read_by_day(), "id")
            == [(id,) for id in expected_ids]
        )
    partition_df = warehouse.bronze.read_by_day().filter("ingest_date = '2025-03-16'")
    assert collect_sorted(partition_df, "id") == [(8,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*ingest_date#\d+ = 2025-03-16",
        get_query_plan(partition_df),
    )


def test_warehouse_import_recovers_after_interruption(spark, tmp_path):
    source_warehouse = Warehouse(spark, str(tmp_path / "other")).init()
    source_warehouse.bronze.append(
        create_bronze_df(spark, [bronze_row(1, "parsed"), bronze_row(7, "pending")])
    )
    source_warehouse.silver.append(
        create_silver_df(
            spark, [silver_row(1), silver_row(1, parsed=0), silver_row(3, "orphan")]
        )
    )
    mtimes_before = get_file_mtimes(source_warehouse.root)

    def run_import(warehouse):
        return WarehouseImport(warehouse, source_warehouse).run()

    for warehouse in simulate_job_interruptions(
        spark, tmp_path, run_import, [bronze_row(1, "own")], [silver_row(1)]
    ):
        run_import(warehouse)
        assert collect_sorted(warehouse.bronze.read(), "id", "raw_text") == [
            (1, "own"),
            (2, "parsed"),
            (3, "pending"),
        ]
        assert collect_sorted(warehouse.silver.read(), "id") == [(1,), (2,), (2,)]
        assert collect_sorted(
            warehouse.table(ORPHANS_TABLE, SILVER_SCHEMA).read(), "message"
        ) == [("orphan",)]
    assert collect_sorted(WarehouseImport(warehouse, source_warehouse).id_map()) == [
        (1, 2),
        (7, 3),
    ]
    assert get_file_mtimes(source_warehouse.root) == mtimes_before


def test_publishing_late_rows_modifies_only_their_partition(spark, tmp_path):
    published_table = DatePartitionedSilver(spark, str(tmp_path))
    published_table.load(
        create_silver_df(
            spark,
            [
                silver_row(1),
                silver_row(2, logged=SECONDS_PER_DAY),
                silver_row(3, logged=None),
            ],
        )
    )
    unaffected_mtimes = get_file_mtimes(tmp_path / "event_date=2025-03-09")
    for _ in range(2):
        published_table.load(
            create_silver_df(
                spark, [silver_row(1), silver_row(4, parsed=5 * SECONDS_PER_DAY)]
            )
        )
    event_days_df = published_table.read().select(
        "id", F.dayofmonth("event_date").alias("day")
    )
    assert collect_sorted(event_days_df) == [(1, 8), (2, 9), (3, None), (4, 8)]
    assert (
        unaffected_mtimes
        and get_file_mtimes(tmp_path / "event_date=2025-03-09") == unaffected_mtimes
    )
