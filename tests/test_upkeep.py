"""Tests for scan counts and edge-case id handling in table maintenance jobs and their SQL consumer."""

from __future__ import annotations

import pytest

from logkiln.jobs import drills
from logkiln.plans import repair, retention
from logkiln.store.table import VerificationError
from tests.helpers import (
    create_external_warehouse,
    bronze_row,
    noted_scans,
    collect_sorted,
    create_silver_df,
    silver_row,
)

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    ("ids", "expected", "scan_count"),
    [
        ([-1, 1, 63, 64, 127], (5, 4, 127, 3, 4), 2),
        ([None, 1, 1, 2, 2], (5, 4, 2, 3, 4), 4),
        ([], (0, 4, None, 0, 4), 2),
    ],
)
def test_consumer_scans_each_layer_once_if_bronze_ids_are_unique(
    spark, tmp_path, ids, expected, scan_count
):
    silver_rows = [silver_row(id, level="ERROR") for id in (None, 1, 1, 63)]
    warehouse = create_external_warehouse(
        spark, tmp_path, [bronze_row(id) for id in ids], silver_rows
    ).register()
    try:
        with noted_scans(spark) as scans:
            assert drills._query_consumer_stats(spark) == expected
    finally:
        warehouse.unregister()
    assert len(scans) == scan_count


def test_compaction_computes_sizes_and_highest_id_without_extra_scans(spark, tmp_path):
    warehouse = create_external_warehouse(
        spark,
        tmp_path,
        [bronze_row(1, ""), bronze_row(2, ingested=SECONDS_PER_DAY)],
        [],
    )
    with noted_scans(spark) as scans:
        retention.compact_bronze(warehouse)
    assert sum("adopted_bronze" in scan for scan in scans) == 4
    assert warehouse.bronze.highest_id() == 2


def test_compaction_is_rejected_if_raw_text_changes(spark, tmp_path, monkeypatch):
    warehouse = create_external_warehouse(spark, tmp_path, [bronze_row(1)], [])
    monkeypatch.setattr(
        retention, "_dealt_by_day", lambda df, *_: df.replace("text", "other")
    )
    with pytest.raises(VerificationError):
        retention.compact_bronze(warehouse)


def test_rows_parsed_late_are_archived_above_and_below_highest_archived_id(
    spark, tmp_path
):
    bronze_rows = [
        bronze_row(1, ingested=8 * SECONDS_PER_DAY),
        *map(bronze_row, (-1, 2, 3, 3, 4)),
    ]
    warehouse = create_external_warehouse(
        spark, tmp_path, bronze_rows, [silver_row(-1), silver_row(3)]
    )
    retention.Archive(warehouse).move_old_rows()
    assert warehouse.silver.highest_id() == 3
    warehouse.silver.append(create_silver_df(spark, [silver_row(2), silver_row(4)]))
    archive = retention.Archive(warehouse)
    archive.move_old_rows()
    assert (
        collect_sorted(warehouse.bronze.read()),
        collect_sorted(archive.bronze.read()),
    ) == (bronze_rows[:1], bronze_rows[1:])
    assert warehouse.bronze.highest_id() == 4


def test_rebuild_without_comparison_scans_only_id_column_of_old_silver(spark, tmp_path):
    warehouse = create_external_warehouse(
        spark, tmp_path, [bronze_row(1, "new")], [silver_row(1, "old")]
    )
    with noted_scans(spark) as scans:
        repair.rebuild_silver(warehouse, compare=False)
    assert [
        scan.rpartition("ReadSchema: ")[2] for scan in scans if "adopted_silver" in scan
    ] == ["struct<id:bigint>"]
    assert collect_sorted(warehouse.silver.read(), "id", "message") == [(1, "new")]
