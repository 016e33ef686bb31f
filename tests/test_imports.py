"""Tests for warehouse imports: scan counts, edge-case ids and incremental imports."""

from __future__ import annotations

from logkiln.plans.imports import ORPHANS_TABLE, WarehouseImport
from logkiln.schemas import SILVER_SCHEMA
from tests.helpers import (
    create_external_warehouse,
    create_bronze_df,
    bronze_row,
    noted_scans,
    collect_sorted,
    create_silver_df,
    silver_row,
)


def test_initial_import_skips_id_comparison(spark, warehouse, tmp_path):
    source_warehouse = create_external_warehouse(
        spark, tmp_path / "other", [bronze_row(4), bronze_row(9)], [silver_row(9)]
    )
    with noted_scans(spark) as scans:
        assert WarehouseImport(warehouse, source_warehouse).run() == 2
    assert [
        sum(name in scan for scan in scans)
        for name in ("adopted_bronze", "adopted_silver")
    ] == [1, 2]
    assert collect_sorted(warehouse.silver.read()) == [silver_row(2)]
    assert warehouse.table(ORPHANS_TABLE, SILVER_SCHEMA).read().isEmpty()


def test_incremental_import_with_edge_case_ids(spark, warehouse, tmp_path):
    bronze = [
        bronze_row(None),
        bronze_row(-1, ""),
        bronze_row(-1, ""),
        bronze_row(5),
        bronze_row(6),
    ]
    silver = [
        silver_row(None),
        silver_row(-1, None),
        silver_row(6),
        silver_row(7, "early"),
    ]
    source_warehouse = create_external_warehouse(
        spark, tmp_path / "other", bronze, silver
    )
    warehouse.silver.append(create_silver_df(spark, [silver_row(4, "stray")]))

    def run_import():
        importer = WarehouseImport(warehouse, source_warehouse)
        return importer.run(), collect_sorted(
            importer.rows(), "id", "old_id", "message"
        )

    assert run_import() == (
        4,
        [(1, -1, None), (2, -1, None), (3, 5, None), (4, 6, "stray")],
    )
    source_warehouse.bronze.append(create_bronze_df(spark, [bronze_row(7)]))
    source_warehouse.silver.append(create_silver_df(spark, [silver_row(5, "late")]))
    assert run_import() == (
        1,
        [
            (1, -1, None),
            (2, -1, None),
            (3, 5, "late"),
            (4, 6, "stray"),
            (5, 7, "early"),
        ],
    )
    assert collect_sorted(warehouse.silver.read(), "id") == [
        (id,) for id in range(1, 6)
    ]
    assert collect_sorted(
        warehouse.table(ORPHANS_TABLE, SILVER_SCHEMA).read(), "id"
    ) == [(7,)]
