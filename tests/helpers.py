"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logkiln import Warehouse
from logkiln.schemas import create_small_df
from logkiln.sources.datasets import DATASET_SCHEMAS, dataset_path

BASE_TIME = datetime(2025, 3, 8, 12)
BRONZE_DDL = "id bigint, raw_text string, source string, ingested_at timestamp_ntz"
SILVER_DDL = (
    "id bigint, timestamp string, level string, service string, message string, "
    "parsed_by string, parsed_at timestamp_ntz"
)

# Settings that force small tables to use the query plans intended for large ones.
LARGE_SCALE_SETTINGS = {
    "spark.logkiln.broadcastBytes": "0",
    "spark.logkiln.hotKeyRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def time_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def bronze_row(id, raw_text="text", source="app", ingested=0):
    return id, raw_text, source, time_at(ingested)


def silver_row(
    id,
    message="text",
    level="INFO",
    service="api",
    logged=0,
    parsed=86_400,
    parsed_by="regex",
):
    return (
        id,
        None if logged is None else str(time_at(logged)),
        level,
        service,
        message,
        parsed_by,
        time_at(parsed),
    )


def create_bronze_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, BRONZE_DDL)


def create_silver_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, SILVER_DDL)


def create_external_warehouse(
    spark: SparkSession, root: Path, bronze: list[tuple], silver: list[tuple]
) -> Warehouse:
    """Create a warehouse over external Parquet files, whose rows need not conform to its schema."""
    warehouse = Warehouse(spark, str(root / "warehouse"))
    for name, df in (
        ("bronze", create_bronze_df(spark, bronze)),
        ("silver", create_silver_df(spark, silver)),
    ):
        df.coalesce(1).write.parquet(str(root / f"adopted_{name}"))
        getattr(warehouse, name).create(adopt=[str(root / f"adopted_{name}")])
    return warehouse


def create_text_df(
    spark: SparkSession, values: Iterable[str | None], column_name: str = "raw_text"
) -> DataFrame:
    """Create a DataFrame with the values in a string column and their index as `id`."""
    return create_small_df(spark, enumerate(values), f"id bigint, {column_name} string")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `id`, as scalars for a single column and tuples otherwise."""
    return [
        row[1] if len(row) == 2 else tuple(row[1:])
        for row in df.select("id", *columns).orderBy("id").collect()
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def count_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 8) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'")
    return connection


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_query_plan(df: DataFrame) -> str:
    long_metadata_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, long_metadata_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def noted_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the FileScan plan nodes of every DataFrame written to Parquet or collected inside the context."""
    scans, df_class = [], type(spark.range(0))
    write = DataFrameWriter.parquet
    collect = df_class.collect

    def record_scans(df: DataFrame) -> None:
        scans.extend(
            line for line in get_query_plan(df).splitlines() if "FileScan" in line
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record_scans(writer._df) or write(writer, path),
        )
        patch.setattr(df_class, "collect", lambda df: record_scans(df) or collect(df))
        yield scans
