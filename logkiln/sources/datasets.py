"""Schemas and readers for the Parquet input datasets used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

DATASET_SCHEMAS = {
    "raw_logs": BRONZE_SCHEMA,
    "structured_logs": SILVER_SCHEMA,
    "log_files": "file_id bigint, path string, source_label string, landed_at timestamp_ntz, content binary",
    "record_batches": "batch_id bigint, seq bigint, source string, raw_text string",
    "model_replies": "call_id bigint, log_id bigint, model string, reply string",
    "parse_labels": "log_id bigint, timestamp string, level string, service string, message string",
    "run_schedule": "run_id bigint, run_at timestamp_ntz, parser_name string, model string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset `name` with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )
