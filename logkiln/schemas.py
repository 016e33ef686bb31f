"""Bronze and Silver schemas, and the schema enforcement applied to every write."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields a parser extracts from a record, and the placeholders for a missing level or service.
FIELDS = ("timestamp", "level", "service", "message")
UNKNOWN_LEVEL = "UNKNOWN"
UNKNOWN_SERVICE = "unknown"

PARSED_FIELDS_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])

BRONZE_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("raw_text", StringType(), nullable=False),
        StructField("source", StringType(), nullable=False),
        StructField("ingested_at", TimestampNTZType(), nullable=False),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        *PARSED_FIELDS_SCHEMA.fields,
        StructField("parsed_by", StringType(), nullable=False),
        StructField("parsed_at", TimestampNTZType(), nullable=False),
    ]
)


class SchemaError(ValueError):
    """Raised when data or a schema change is incompatible with a table's declared schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and order the columns of `df` to match `schema`.

    Extra columns are dropped and missing nullable columns are filled with null. An incompatible type or a missing
    required column raises `SchemaError` immediately. Parquet does not enforce NOT NULL, so a runtime check fails
    the job on any null in a required column.
    """
    types = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *[
            f"{_conform_field_sql(field, types.get(field.name))} AS `{field.name}`"
            for field in schema
        ]
    )


def _conform_field_sql(field: StructField, actual_type: DataType | None) -> str:
    if actual_type is None and not field.nullable:
        raise SchemaError(f"required column {field.name} is missing")
    can_widen = isinstance(actual_type, IntegralType) and field.dataType == LongType()
    if actual_type not in (None, NullType(), field.dataType) and not can_widen:
        raise SchemaError(
            f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
        )
    value = f"CAST({'NULL' if actual_type is None else f'`{field.name}`'} AS {field.dataType.simpleString()})"
    return (
        value
        if field.nullable
        else f"coalesce({value}, raise_error('null in required column {field.name}'))"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as run metrics, without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
