"""Parse pending Bronze rows and promote them to Silver. Progress is tracked solely by the ids present in Silver."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logkiln.functions.times import timestamp_literal, utc_now
from logkiln.operators.id_sets import IdDifference
from logkiln.parsers import ModelClient, Parser, select_parser
from logkiln.schemas import FIELDS, SchemaError
from logkiln.store.table import Table
from logkiln.store.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionResult:
    """The number of rows `added`, how many of those failed to parse (`unmatched`), and the number still `pending`."""

    added: int
    unmatched: int
    pending: int
    rows: DataFrame

    def per_parser(self) -> dict[str, int]:
        """Return the number of added rows per `parsed_by` value."""
        return dict(self.rows.groupBy("parsed_by").count().collect())


def with_parsed_at(parsed_df: DataFrame) -> DataFrame:
    """Add a single UTC `parsed_at` timestamp to a parser's output, which must contain all four fields."""
    if missing_fields := [name for name in FIELDS if name not in parsed_df.columns]:
        raise SchemaError(f"the parser left out {', '.join(missing_fields)}")
    return parsed_df.withColumn("parsed_at", F.expr(timestamp_literal(utc_now())))


def promote(
    warehouse: Warehouse,
    parser: Parser | None = None,
    *,
    parser_name: str | None = None,
    model: str | None = None,
    client: ModelClient | None = None,
    extra_columns: Mapping[str, Column] | None = None,
) -> PromotionResult:
    """Parse the pending Bronze rows and append them to Silver, all or nothing. Running it again adds nothing.

    A given `parser` wins over `parser_name`; with neither, the default pattern is used. `model` and `client` apply
    to the names that ask for a language model. `extra_columns` are expressions over Bronze's columns and the four
    fields; Silver gains those that it lacks, and its older rows read null there.
    """
    parser = parser or select_parser(parser_name, model, client)
    warehouse.init()
    return promote_records(
        warehouse.bronze.read(),
        warehouse.silver.read(),
        warehouse.silver,
        parser,
        extra_columns,
    )


def promote_records(
    records: DataFrame,
    processed_df: DataFrame,
    silver: Table,
    parser: Parser,
    extra_columns: Mapping[str, Column] | None = None,
) -> PromotionResult:
    """Promote the `records` whose id is not in `processed_df` to `silver`. Only those records reach the parser."""
    pending = IdDifference(records, processed_df)
    if not pending.missing_ids and not extra_columns:
        log.info("nothing is pending")
        return PromotionResult(0, 0, 0, silver.empty_load().frame)
    parsed_df = parser.parse(pending.missing())
    if extra_columns:
        parsed_df = parsed_df.withColumns(dict(extra_columns))
        silver.add_columns(
            StructType(
                [
                    StructField(name, parsed_df.schema[name].dataType)
                    for name in extra_columns
                ]
            )
        )
    observation = Observation()
    load = silver.append(
        with_parsed_at(parsed_df).observe(
            observation, F.expr("count_if(NOT matched) AS unmatched")
        )
    )
    result = PromotionResult(
        load.rows,
        observation.get["unmatched"],
        pending.missing_ids - load.rows,
        load.frame,
    )
    log.info(
        "promoted %d rows with %s; %d are still pending",
        result.added,
        parser.name,
        result.pending,
    )
    return result
