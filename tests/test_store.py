"""Tests for table storage and the warehouse."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln import Warehouse, get_session, ingest_records, promote
from logkiln.operators.evaluation import materialize
from logkiln.plans.retention import compact_bronze, compact_silver
from logkiln.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, SchemaError, create_small_df
from logkiln.session import clone_session, get_shared_folder
from logkiln.store.folders import scratch_scope
from logkiln.store.keyed import UpsertTable
from logkiln.store.table import VerificationError
from tests.helpers import (
    create_bronze_df,
    bronze_row,
    get_file_mtimes,
    get_query_plan,
    collect_sorted,
    settings,
)


def test_init_creates_empty_layers_and_preserves_existing_data(spark, warehouse):
    assert (warehouse.bronze.schema, warehouse.silver.schema) == (
        BRONZE_SCHEMA,
        SILVER_SCHEMA,
    )
    assert warehouse.bronze.read().isEmpty() and warehouse.silver.read().isEmpty()
    ingest_records(warehouse, ["a"])
    mtimes_before = get_file_mtimes(warehouse.root)
    assert collect_sorted(
        Warehouse(spark.newSession(), warehouse.root).init().bronze.read(), "raw_text"
    ) == [("a",)]
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_show_sorts_and_limits_rows_and_validates_input(spark, warehouse, tmp_path):
    warehouse.bronze.append(create_bronze_df(spark, map(bronze_row, range(25, 0, -1))))
    assert [row.id for row in warehouse.show("bronze").collect()] == list(range(1, 21))
    assert [warehouse.show("bronze", limit).count() for limit in (None, 0, 2, 99)] == [
        25,
        0,
        2,
        25,
    ]
    for layer, limit in (("gold", 1), ("bronze", -1)):
        with pytest.raises(ValueError):
            warehouse.show(layer, limit)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "absent")).show("silver")
    assert not (tmp_path / "absent").exists()


def test_schema_violations_leave_table_unchanged(spark, warehouse):
    mtimes_before = get_file_mtimes(warehouse.root)
    df = create_bronze_df(spark, [bronze_row(1), bronze_row(2, None)])
    with pytest.raises(Exception, match="null in required column raw_text"):
        warehouse.bronze.append(df.coalesce(1))
    for invalid_df in (df.drop("source"), df.withColumn("id", F.lit("1"))):
        with pytest.raises(SchemaError):
            warehouse.bronze.append(invalid_df)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_reader_snapshot_is_isolated_from_later_writes(spark, warehouse):
    warehouse.bronze.append(create_bronze_df(spark, [bronze_row(1)]))
    snapshot_df = warehouse.bronze.read()
    warehouse.bronze.append(create_bronze_df(spark, [bronze_row(2)]))
    warehouse.bronze.rewrite(create_bronze_df(spark, []))
    assert (
        snapshot_df.count(),
        warehouse.bronze.read().count(),
        warehouse.bronze.highest_id(),
    ) == (1, 0, 2)
    assert len(warehouse.bronze.superseded) == 1


def test_rewrite_is_not_published_if_verification_fails(spark, warehouse):
    def fail_verification(staged_df):
        raise VerificationError(f"{staged_df.count()} rows")

    warehouse.bronze.append(create_bronze_df(spark, [bronze_row(1)]))
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(VerificationError, match="2 rows"):
        warehouse.bronze.rewrite(
            create_bronze_df(spark, [bronze_row(5), bronze_row(6)]),
            verify=fail_verification,
        )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_concurrent_write_conflict_is_detected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root).bronze
    with pytest.raises(FileExistsError):
        warehouse.bronze.rewrite(
            create_bronze_df(spark, [bronze_row(1)]),
            verify=lambda staged_df: concurrent_writer.append(
                create_bronze_df(spark, [bronze_row(2)])
            ),
        )
    assert collect_sorted(warehouse.bronze.read(), "id") == [(2,)]


def test_schema_evolution_adds_columns_without_rewrite_and_rejects_incompatible_changes(
    spark, warehouse
):
    table = warehouse.bronze
    table.append(create_bronze_df(spark, [bronze_row(1)]))
    mtimes_before = get_file_mtimes(warehouse.root)
    table.add_columns(StructType().add("host", "string"))
    table.append(
        create_bronze_df(spark, [bronze_row(2)]).withColumn("host", F.lit("n1"))
    )
    assert collect_sorted(table.read(), "id", "host") == [(1, None), (2, "n1")]
    assert mtimes_before.items() <= get_file_mtimes(warehouse.root).items()
    for incompatible_schema in (
        StructType().add("host", "long"),
        StructType().add("rack", "string", nullable=False),
    ):
        with pytest.raises(SchemaError):
            table.add_columns(incompatible_schema)


def test_registered_layers_reflect_appends_new_columns_and_rewrites(
    spark, warehouse, tmp_path
):
    def reopen_warehouse():
        return Warehouse(spark, warehouse.root)

    warehouse.register()
    try:
        for day in (1, 2, 3):
            reopen_warehouse().bronze.append(
                create_bronze_df(
                    spark, [bronze_row(day, "[t] INFO (a): m", ingested=day * 86_400)]
                )
            )
            promote(reopen_warehouse(), extra_columns={"source": F.col("source")})
            if day < 3:
                compact_bronze(reopen_warehouse())
                compact_silver(reopen_warehouse())
        join_sql = "SELECT id, level, s.source FROM logging.structured_logs AS s JOIN logging.raw_logs USING (id)"
        assert collect_sorted(spark.sql(join_sql)) == [
            (id, "INFO", "app") for id in (1, 2, 3)
        ]
        with pytest.raises(ValueError, match="is not the one at"):
            Warehouse(spark, str(tmp_path / "other")).init().register()
    finally:
        warehouse.unregister()
    assert (
        not spark.catalog.tableExists("logging.raw_logs")
        and warehouse.bronze.read().count() == 3
    )


@pytest.mark.parametrize("root", ["s3a://made-up/logs", "GS://made-up/logs"])
def test_storage_without_atomic_renames_is_rejected(spark, root):
    with pytest.raises(ValueError, match="all or nothing"):
        Warehouse(spark, root)


def test_other_engines_read_a_layer_in_place(warehouse):
    for record in ("[t] INFO (a): m", "other"):
        ingest_records(warehouse, [record])
        promote(warehouse)
    (location,) = warehouse.silver.locations
    duckdb_result = duckdb.sql(
        f"SELECT * FROM '{location.removeprefix('file:')}/**/*.parquet' ORDER BY id"
    )
    assert duckdb_result.fetchall() == collect_sorted(warehouse.silver.read())


def test_upsert_table_applies_inserts_updates_and_deletes(spark, tmp_path):
    def create_changes_df(*rows):
        return create_small_df(spark, rows, "key string, value int")

    table = UpsertTable(
        spark, str(tmp_path), create_changes_df().schema, ["key"], compact_every=2
    )
    table.upsert(create_changes_df(("a", 1), ("b", 1), (None, 1)))
    table.upsert(create_changes_df(("a", 0), (None, 2)), withdrawn=F.expr("value = 0"))
    assert collect_sorted(table.read()) == [(None, 2), ("b", 1)]
    assert table.revisions.read().count() == 2
    table.upsert(create_changes_df(("a", 3), ("b", None)))
    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("b", None)]


def test_scratch_data_is_removed_from_shared_folder_on_scope_exit(spark):
    outer_result = materialize(spark.range(1))
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(1)).frame.inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_shared_folder(spark)
        )
    assert not scratch_file.exists() and outer_result.frame.count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    with settings(spark, {"spark.logkiln.hotKeyRows": "9"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert cloned_session.conf.get("spark.logkiln.hotKeyRows") == "9"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cloned_session_inherits_checkpoint_dir_set_after_startup(spark, tmp_path):
    original_dir = get_shared_folder(spark)
    try:
        reconfigured_session = get_session({"spark.checkpoint.dir": str(tmp_path)})
        assert get_shared_folder(clone_session(reconfigured_session, {})) == str(
            tmp_path
        )
    finally:
        get_session({"spark.checkpoint.dir": original_dir})


def test_compaction_writes_partitions_concurrently_without_sorting(
    spark, warehouse, monkeypatch
):
    rows = [bronze_row(id, ingested=id % 12 * 86_400) for id in range(120)]
    warehouse.bronze.append(create_bronze_df(spark, rows))
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        recorded_writes.append(
            (
                get_query_plan(writer._df),
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    assert compact_bronze(warehouse).files_after == 12
    ((plan, max_concurrent_writers),) = recorded_writes
    assert "Sort" not in plan and max_concurrent_writers >= 12
    assert (
        len(
            {
                Path(path).name.split("-")[1]
                for path in warehouse.bronze.read().inputFiles()
            }
        )
        >= 4
    )
    assert collect_sorted(warehouse.bronze.read()) == rows


def test_compaction_splits_only_large_partitions_by_id_range(spark, warehouse):
    rows = [bronze_row(id, ingested=86_400 * (id % 100 == 0)) for id in range(3_000)]
    warehouse.bronze.append(create_bronze_df(spark, rows).coalesce(1))
    compact_bronze(warehouse, target_file_bytes=warehouse.bronze.folder.size() // 3)
    grouped_by_file = warehouse.bronze.read().groupBy(
        "ingested_at", "_metadata.file_path"
    )
    *large_partition_ranges, small_partition_range = collect_sorted(
        grouped_by_file.agg(F.min("id"), F.max("id"))
        .drop("file_path")
        .toDF("day", "first", "last")
    )
    assert len(large_partition_ranges) >= 3 and all(
        id_range[2] < next_range[1]
        for id_range, next_range in zip(
            large_partition_ranges, large_partition_ranges[1:]
        )
    )
    assert small_partition_range[1:] == (0, 2_900)
    assert collect_sorted(warehouse.bronze.read()) == rows
