"""Dry runs of the ingestion and parsing steps. They preview a job's results without writing any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.jobs.workspace import (
    load_bronze,
    create_replay_client,
    open_seeded_warehouse,
    load_silver,
)
from logkiln.operators import numbering
from logkiln.operators.id_sets import IdDifference
from logkiln.parsers import ModelParser, Parser, RegexLayout, model
from logkiln.parsers.examples import PIPE_DELIMITED_PARSER, KEY_VALUE_PARSER
from logkiln.plans.backfill import preview_runs
from logkiln.schemas import FIELDS, create_small_df
from logkiln.sources import envelopes
from logkiln.sources.datasets import read_dataset
from logkiln.sources.deliveries import split_delivery_lines


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze rows."""
    return open_seeded_warehouse(spark, data_dir, None).show("bronze", limit=None)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Silver rows."""
    return open_seeded_warehouse(spark, data_dir, None).show("silver", limit=None)


def max_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark for the next load: the maximum Bronze id, or 0 if Bronze is empty."""
    return create_small_df(
        spark,
        [(open_seeded_warehouse(spark, data_dir, None).bronze.highest_id(),)],
        "max_id bigint",
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that each incoming record would be assigned if no batch were rejected."""
    records = read_dataset(spark, data_dir, "record_batches").select("batch_id", "seq")
    return numbering.assign_ids(
        records, ["batch_id", "seq"], after=max_id(spark, data_dir).first().max_id
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed input lines that ingestion retains, before their envelopes are unwrapped."""
    lines = split_delivery_lines(read_dataset(spark, data_dir, "log_files"))
    return envelopes.clean_lines(lines).select("file_id", "line_no", "line")


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that the next parse run would process."""
    return IdDifference(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    ).missing()


def select_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's parser and model, if any, and the number of pending rows due by its run time."""
    return preview_runs(
        read_dataset(spark, data_dir, "run_schedule"), pending_rows(spark, data_dir)
    )


def parse_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming records with the default pattern and return them with a `matched` flag."""
    return _parse_batches(spark, data_dir, RegexLayout())


def parse_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback rows for incoming records that the default pattern does not match."""
    return parse_regex(spark, data_dir).filter("NOT matched").drop("matched")


def parse_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-record Python parser for key=value logs to the incoming records."""
    return _parse_batches(spark, data_dir, KEY_VALUE_PARSER).drop("matched")


def parse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch Python parser for pipe-delimited logs to the incoming records."""
    return _parse_batches(spark, data_dir, PIPE_DELIMITED_PARSER).drop("matched")


def parse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every Bronze row that has a recorded response from the default model, including already promoted rows."""
    parser = ModelParser(create_replay_client(spark, data_dir))
    return parser.parse(load_bronze(spark, data_dir)).select("id", "matched", *FIELDS)


def strip_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded response without its Markdown code fences."""
    return (
        _read_answered_calls(spark, data_dir)
        .distinct()
        .select("call_id", model.strip_fences("reply").alias("unfenced"))
    )


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each recorded response into the four fields, and flag whether it was `usable` or gave only defaults."""
    parsed = model.parse_model_calls(
        _read_answered_calls(spark, data_dir), load_bronze(spark, data_dir)
    )
    return parsed.select("call_id", "unfenced", "usable", *FIELDS)


def _parse_batches(spark: SparkSession, data_dir: str, parser: Parser) -> DataFrame:
    return parser.parse(read_dataset(spark, data_dir, "record_batches")).select(
        "batch_id", "seq", "matched", *FIELDS
    )


def _read_answered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_dataset(spark, data_dir, "model_replies").filter(
        "reply IS NOT NULL"
    )
    return responses.select("call_id", F.expr("log_id AS id"), "reply")
