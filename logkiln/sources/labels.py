"""Manually annotated ground-truth labels for log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.id_sets import IdSet
from logkiln.schemas import FIELDS

# SQL predicate for the 20% of labels held out from training for model evaluation.
IS_HELD_OUT = "log_id % 5 = 0"


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled `id`, with the four fields in a `label` struct.

    Rows with the same `log_id` must be exact duplicates.
    """
    return (
        labels.select("log_id", *FIELDS)
        .distinct()
        .select(F.expr("log_id AS id"), F.struct(*FIELDS).alias("label"))
    )


def join_labels(bronze: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `id`, `raw_text` and `label` of each labelled Bronze row."""
    labelled_ids = IdSet(labels.selectExpr("log_id AS id"))
    return labelled_ids.narrow(bronze.select("id", "raw_text")).join(
        deduplicate_labels(labels), "id"
    )
