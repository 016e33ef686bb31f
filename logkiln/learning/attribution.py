"""Predict the log level and service of records that the default pattern does not match."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.learning.classifier import PhraseClassifier
from logkiln.parsers import RegexLayout
from logkiln.parsers.layouts import filter_unmatched
from logkiln.schemas import UNKNOWN_SERVICE
from logkiln.sources.labels import IS_HELD_OUT, deduplicate_labels, join_labels

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionResult:
    """Prediction `rows` (`id`, `prediction`, `held_out`), with the held-out set's size and accuracy (None if empty)."""

    rows: DataFrame
    held_out: int
    accuracy: float | None


def predict_levels(
    bronze: DataFrame, labels: DataFrame, model_path: str
) -> PredictionResult:
    """Train a log level classifier on the manual labels that are not held out, save it, and apply it."""
    train_df = join_labels(
        bronze, labels.filter(f"level IS NOT NULL AND NOT {IS_HELD_OUT}")
    )
    PhraseClassifier.train(train_df, "raw_text", "label.level").save(model_path)
    return _predict_and_evaluate(
        model_path,
        bronze,
        labels.filter(f"level IS NOT NULL AND {IS_HELD_OUT}"),
        "level",
    )


def predict_services(
    bronze: DataFrame, labels: DataFrame, model_path: str
) -> PredictionResult:
    """Train a service classifier on the messages of well-formed records, save it, and apply it.

    The manual labels are used only for evaluation.
    """
    train_df = (
        RegexLayout().parse(bronze).filter(f"service NOT IN ('', '{UNKNOWN_SERVICE}')")
    )
    PhraseClassifier.train(train_df, "message", "service").save(model_path)
    return _predict_and_evaluate(
        model_path, bronze, labels.filter(f"service != '{UNKNOWN_SERVICE}'"), "service"
    )


def _predict_and_evaluate(
    model_path: str, bronze: DataFrame, test_labels: DataFrame, field: str
) -> PredictionResult:
    predictions = PhraseClassifier.load(bronze.sparkSession, model_path).predict(
        filter_unmatched(bronze)
    )
    ground_truth = deduplicate_labels(test_labels).selectExpr(
        "id", f"label.{field} AS truth"
    )
    held_out_count, accuracy = (
        predictions.join(ground_truth, "id")
        .selectExpr("count(*)", "avg(int(prediction <=> truth))")
        .first()
    )
    log.info(
        "accuracy of the %s model on %d held-out rows: %s",
        field,
        held_out_count,
        accuracy,
    )
    result_df = predictions.join(ground_truth, "id", "left").select(
        "id", "prediction", F.expr("truth IS NOT NULL AS held_out")
    )
    return PredictionResult(result_df, held_out_count, accuracy)
