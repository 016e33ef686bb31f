"""Jobs that promote pending Bronze rows to Silver. Each returns the inserted rows as stored."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.workspace import create_replay_client, open_seeded_warehouse
from logkiln.parsers import (
    MIXED_LAYOUTS,
    Cascade,
    FirstMatch,
    HttpModel,
    Layout,
    ModelParser,
    Parser,
    RegexLayout,
)
from logkiln.parsers.clients import DEFAULT_MODEL
from logkiln.parsers.examples import PIPE_DELIMITED_PARSER, KEY_VALUE_PARSER
from logkiln.plans.backfill import run_backfill
from logkiln.plans.promote import promote
from logkiln.schemas import FIELDS
from logkiln.sources.datasets import read_dataset

log = logging.getLogger(__name__)


def promote_regex(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse with the default pattern."""
    return _promote(spark, data_dir, output, None)


def promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Parse with recorded LLM responses. Records without a response stay pending."""
    return _promote(
        spark,
        data_dir,
        output,
        ModelParser(create_replay_client(spark, data_dir), model),
    )


def promote_live_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = DEFAULT_MODEL,
    client: HttpModel | None = None,
) -> DataFrame:
    """Parse each record by calling a live model endpoint."""
    return _promote(spark, data_dir, output, ModelParser(client or HttpModel(), model))


def promote_custom_parser(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse key=value logs with a per-record Python parser."""
    return _promote(spark, data_dir, output, KEY_VALUE_PARSER)


def promote_batch_parser(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse pipe-delimited logs with a batch Python parser."""
    return _promote(spark, data_dir, output, PIPE_DELIMITED_PARSER)


def promote_regex_then_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse with the default pattern, calling the model only for unmatched records."""
    parser = Cascade(RegexLayout(), ModelParser(create_replay_client(spark, data_dir)))
    result = promote(open_seeded_warehouse(spark, data_dir, output), parser)
    log.info("rows added per parser: %s", result.per_parser())
    return result.rows.select("id", *FIELDS, "parsed_by")


def promote_multi_format(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layouts: Sequence[Layout] = MIXED_LAYOUTS,
) -> DataFrame:
    """Parse mixed-format logs by trying `layouts` in order, and record which one matched each row."""
    return _promote(spark, data_dir, output, FirstMatch(layouts))


def promote_scheduled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the scheduled parse runs and record which run processed each row."""
    schedule = read_dataset(spark, data_dir, "run_schedule")
    result = run_backfill(
        open_seeded_warehouse(spark, data_dir, output),
        schedule,
        create_replay_client(spark, data_dir),
    )
    return result.rows.select("id", "run_id", *FIELDS, "parsed_by")


def _promote(
    spark: SparkSession, data_dir: str, output: str | None, parser: Parser | None
) -> DataFrame:
    return promote(open_seeded_warehouse(spark, data_dir, output), parser).rows.select(
        "id", *FIELDS, "parsed_by"
    )
