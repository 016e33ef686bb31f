"""Utilities that keep Spark from recomputing expressions and DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from logkiln.session import get_tuning_setting
from logkiln.store.folders import Folder


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Catalyst pushes a filter through a projection by inlining the column's expression at every reference.
    Exploding a single-element array blocks that predicate pushdown without changing any rows.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.expr(f"explode(array({col_name}))")
    )


@dataclass(frozen=True)
class Materialized:
    """A DataFrame written to shared storage, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured, uncompressed size is within the broadcast threshold."""
        return self.size <= get_tuning_setting(
            self.frame.sparkSession, "broadcastBytes"
        )

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Materialized:
        """Apply a `transform` that only filters, drops or renames, keeping the existing statistics as upper bounds."""
        return replace(self, frame=transform(self.frame))


def materialize(df: DataFrame, **metrics: str) -> Materialized:
    """Evaluate `df` once to shared storage, collecting its row count, size and the SQL aggregates in `metrics`.

    The result has no lineage and survives executor loss. Parquet is used rather than `checkpoint()` because it is
    compressed, supports column pruning, and gives the planner actual sizes, whereas a checkpoint propagates
    estimates that multiply with every join in a loop.
    """
    aggregates = {
        "rows": "count(*)",
        "size": f"sum({_row_size_sql(df.schema)})",
        **metrics,
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    )
    stored_df = save(observed_df, Folder.temporary(df.sparkSession, "step").uri)
    stats = dict(observation.get)
    return Materialized(stored_df, stats.pop("rows"), stats.pop("size") or 0, stats)


def measure_stored(stored_df: DataFrame) -> Materialized:
    """Compute the row count and size of a DataFrame that is already in storage, without rewriting it."""
    row_count, size_bytes = stored_df.selectExpr(
        "count(*)", f"sum({_row_size_sql(stored_df.schema)})"
    ).first()
    return Materialized(stored_df, row_count, size_bytes or 0, {})


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _row_size_sql(schema: StructType) -> str:
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return " + ".join(terms)
