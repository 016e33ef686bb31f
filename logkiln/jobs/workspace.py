"""Input and output helpers shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.parsers import RecordedReplies
from logkiln.sources.datasets import dataset_path, read_dataset
from logkiln.sources.deliveries import land_deliveries
from logkiln.store.folders import Folder
from logkiln.store.warehouse import BRONZE_TABLE, SILVER_TABLE, Warehouse


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze records from `data_dir`."""
    return read_dataset(spark, data_dir, BRONZE_TABLE)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed Silver records from `data_dir`."""
    return read_dataset(spark, data_dir, SILVER_TABLE)


def create_replay_client(spark: SparkSession, data_dir: str) -> RecordedReplies:
    """Create a model client that replays the responses recorded in `data_dir`."""
    return RecordedReplies(read_dataset(spark, data_dir, "model_replies"))


def stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `log_files` dataset as files in a shared temporary directory, and return the file listing."""
    return land_deliveries(
        read_dataset(spark, data_dir, "log_files"),
        Folder.temporary(spark, "landing").uri,
    )


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new path in the shared temporary directory."""
    return output or Folder.temporary(spark, "output").uri


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at `output`, creating empty tables if needed."""
    return Warehouse(spark, resolve_output_dir(spark, output)).init()


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Open the warehouse at `output`, seeded with the layers in `data_dir`. The files are referenced, not copied."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    warehouse.bronze.create(adopt=[dataset_path(data_dir, BRONZE_TABLE)])
    warehouse.silver.create(adopt=[dataset_path(data_dir, SILVER_TABLE)])
    return warehouse
