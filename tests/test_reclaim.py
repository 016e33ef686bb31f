"""Check that reclaiming superseded files preserves all rows and never deletes files written by other processes."""

from __future__ import annotations

import shutil

import pytest

from logkiln import Warehouse
from logkiln.jobs.drills import reclaim_storage
from logkiln.store.folders import Folder
from tests.helpers import (
    Stopped,
    assert_same_rows,
    create_bronze_df,
    bronze_row,
    connect_duckdb,
    get_file_mtimes,
    collect_sorted,
)

ROWS_AFTER_ARCHIVING_SQL = """
WITH records AS (
    SELECT *, if(parsed AND ingested_at < (SELECT max(ingested_at)::DATE - 7 FROM raw_logs), '_archive', '') AS suffix
    FROM (SELECT id, ingested_at, id IN (SELECT id FROM structured_logs) AS parsed FROM raw_logs)
)
SELECT name, count(*), min(id), max(id), count(*)
FROM (
    SELECT 'bronze' || suffix AS name, id FROM records
    UNION ALL SELECT 'silver' || suffix, id FROM records WHERE parsed
)
GROUP BY name
"""


def test_reclaim_retains_only_current_rows_after_rewrites(spark, awkward_data):
    input_mtimes = get_file_mtimes(awkward_data)
    rows = reclaim_storage(spark, awkward_data).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        connect_duckdb(awkward_data).sql(ROWS_AFTER_ARCHIVING_SQL).fetchall(),
    )
    assert [(row.bytes_freed > 0, row.bytes_freed_again) for row in rows] == [
        (True, 0)
    ] * 2 + [(False, 0)] * 2
    assert get_file_mtimes(awkward_data) == input_mtimes


def test_reclaim_reports_and_skips_files_from_other_processes(
    spark, warehouse, tmp_path
):
    warehouse.bronze.append(create_bronze_df(spark, [bronze_row(1)]))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    bronze = warehouse_copy.bronze
    shutil.copytree(
        f"{bronze.folder.path}/version-000000001",
        f"{bronze.folder.path}/_staging-killed",
    )
    preexisting_mtimes = get_file_mtimes(warehouse_copy.root)
    bronze.append(create_bronze_df(spark, [bronze_row(2)]))
    bronze.rewrite(bronze.read())
    assert bronze.stored_rows() == 5

    result = bronze.reclaim()
    assert result.files == 1 and result.bytes > 0
    assert [path.rpartition("/")[2] for path in result.left] == [
        "_staging-killed",
        "version-000000001",
    ]
    assert preexisting_mtimes.items() <= get_file_mtimes(warehouse_copy.root).items()
    assert bronze.stored_rows() == 4 and collect_sorted(bronze.read(), "id") == [
        (1,),
        (2,),
    ]


def test_interrupted_reclaim_leaves_table_intact(spark, warehouse, monkeypatch):
    bronze = warehouse.bronze
    original_remove = Folder.remove
    bronze.append(create_bronze_df(spark, [bronze_row(1), bronze_row(2)]))
    bronze.rewrite(bronze.read().filter("id = 1"))

    def remove_and_raise(folder):
        original_remove(folder)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "remove", remove_and_raise)
        bronze.reclaim()
    assert collect_sorted(bronze.read(), "id") == [(1,)]
    assert bronze.reclaim().left == []
    assert (bronze.stored_rows(), bronze.highest_id()) == (1, 2)
