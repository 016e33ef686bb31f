"""Language model parsing: extract the four log fields from a model's free-form reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.strict_json import (
    as_filled_text,
    as_text,
    get_member,
    with_json_object,
)
from logkiln.functions.text import quoted, strip_whitespace
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdSet
from logkiln.operators.skew import join_salted
from logkiln.parsers.base import FALLBACK_FIELDS, Parser
from logkiln.parsers.clients import DEFAULT_MODEL, HttpModel, ModelClient
from logkiln.schemas import FIELDS

# The `parsed_by` value for model-parsed rows. It matches the value in existing Silver tables.
MODEL_PARSER_NAME = "dspy-gemma"

# A Markdown code fence at the start or end of a line. Flag `d` makes line feed the only line terminator.
FENCE_PATTERN = "(?imd)^```(?:json)?|```$"


def strip_fences(column: str) -> Column:
    """Strip code fences and surrounding whitespace from `column`."""
    unfenced = f"if(contains({column}, '```'), regexp_replace({column}, {quoted(FENCE_PATTERN)}, ''), {column})"
    return F.expr(strip_whitespace(unfenced))


def decode_replies(replies_df: DataFrame) -> DataFrame:
    """Decode each `reply`, adding its `unfenced` text, a `usable` flag and the four extracted fields.

    A reply is usable if it is exactly one JSON object. An empty level, service or message becomes null.
    """
    unfenced_df = replies_df.withColumn("unfenced", strip_fences("reply"))
    decoded_df = with_json_object(unfenced_df, "_reply", "unfenced", FIELDS)
    fields = {
        name: (as_text if name == "timestamp" else as_filled_text)(
            get_member("_reply", name)
        )
        for name in FIELDS
    }
    new_cols = {"usable": "_reply IS NOT NULL", **fields}
    return decoded_df.withColumns(
        {name: F.expr(sql) for name, sql in new_cols.items()}
    ).drop("_reply")


def normalize_fields(decoded_df: DataFrame) -> DataFrame:
    """Fill null fields from `FALLBACK_FIELDS` and upper-case the level."""
    filled_cols = {
        name: F.expr(f"coalesce({name}, {fallback})")
        for name, fallback in FALLBACK_FIELDS.items()
    }
    return decoded_df.withColumns(
        {**filled_cols, "level": F.upper(filled_cols["level"])}
    )


def parse_model_calls(calls_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Deduplicate, decode and normalize the calls (`call_id`, `id`, `reply`) whose id exists in `bronze_df`.

    A record's raw text is fetched only when the reply has no message.
    """
    decoded = materialize(decode_replies(calls_df.distinct()).drop("reply"))
    no_message = decoded.narrowed(lambda df: df.filter("message IS NULL"))
    raw_df = bronze_df.select("id", "raw_text")
    with_message = decoded.narrowed(lambda df: df.filter("message IS NOT NULL"))
    if decoded.is_small:
        fallback_df = raw_df.join(no_message.join_side, "id")
        message_df = bronze_df.select("id").join(with_message.join_side, "id")
    else:
        fallback_df = join_salted(
            no_message.frame,
            IdSet(no_message.frame).narrow(raw_df),
            ["id"],
            ["call_id"],
        )
        message_df = IdSet(with_message.frame, without=bronze_df).drop(
            with_message.frame
        )
    return normalize_fields(
        fallback_df.unionByName(message_df, allowMissingColumns=True)
    )


class ModelParser(Parser):
    """Parses each record by calling `model` through `client`. Records without a reply are omitted."""

    def __init__(
        self,
        client: ModelClient | None = None,
        model: str = DEFAULT_MODEL,
        name: str = MODEL_PARSER_NAME,
    ) -> None:
        self.name = name
        self.model = model
        self.client = client or HttpModel()

    def parse(self, df: DataFrame) -> DataFrame:
        normalized_df = normalize_fields(
            decode_replies(self.client.answer(df, self.model))
        )
        parsed_df = normalized_df.drop("reply", "unfenced").withColumnRenamed(
            "usable", "matched"
        )
        return parsed_df.withColumn("parsed_by", F.lit(self.name))
