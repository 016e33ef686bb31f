"""Jobs that train a model on the logs and apply it. Models are saved to `output` and reloaded for inference."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.workspace import (
    load_bronze,
    resolve_output_dir,
    open_seeded_warehouse,
    load_silver,
)
from logkiln.learning import courses
from logkiln.learning.attribution import predict_levels, predict_services
from logkiln.learning.clusters import LayoutClusters
from logkiln.learning.extractor import LearnedLayout
from logkiln.learning.forecast import forecast_volume
from logkiln.learning.prompts import find_nearest_examples
from logkiln.learning.statements import mine_statements
from logkiln.operators.evaluation import materialize, save
from logkiln.operators.id_sets import IdDifference
from logkiln.parsers import FirstMatch, RegexLayout
from logkiln.parsers.layouts import filter_unmatched
from logkiln.plans.promote import promote
from logkiln.reports.parsing import field_accuracy
from logkiln.schemas import FIELDS
from logkiln.sources.datasets import read_dataset
from logkiln.sources.labels import IS_HELD_OUT, deduplicate_labels, join_labels

log = logging.getLogger(__name__)


def learn_level(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the manual labels and predict the log level of records that the default pattern does not match."""
    labels = read_dataset(spark, data_dir, "parse_labels")
    result = predict_levels(
        load_bronze(spark, data_dir), labels, resolve_output_dir(spark, output)
    )
    return result.rows.withColumnRenamed("prediction", "predicted_level")


def learn_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on well-formed records and predict the service of unmatched records."""
    labels = read_dataset(spark, data_dir, "parse_labels")
    result = predict_services(
        load_bronze(spark, data_dir), labels, resolve_output_dir(spark, output)
    )
    return result.rows.withColumnRenamed("prediction", "predicted_service")


def learn_field_extractor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a parser on the manual labels and apply it to records that the default pattern does not match."""
    parser = _train_layout_parser(spark, data_dir, resolve_output_dir(spark, output))
    parsed = parser.read(
        filter_unmatched(load_bronze(spark, data_dir)), "raw_text", "fields"
    ).select("id", "fields.*")
    labels = read_dataset(spark, data_dir, "parse_labels")
    test_labels = deduplicate_labels(
        labels.filter(f"timestamp IS NOT NULL AND {IS_HELD_OUT}")
    )
    evaluation_df = materialize(parsed.join(test_labels, "id", "left")).frame
    for score in field_accuracy(evaluation_df).collect():
        log.info(
            "accuracy of %s on %d held-out rows: %.3f",
            score.field,
            score.labelled,
            score.accuracy,
        )
    return evaluation_df.selectExpr("id", *FIELDS, "label IS NOT NULL AS held_out")


def promote_learned_parser(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote pending rows with the default pattern, falling back to a parser trained on the manual labels."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    learned_parser = _train_layout_parser(
        spark, data_dir, (warehouse.folder / "learned_layouts").uri
    )
    return promote(warehouse, FirstMatch([RegexLayout(), learned_parser])).rows.select(
        "id", *FIELDS, "parsed_by"
    )


def forecast_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's forecast and actual hourly volume for the last complete day."""
    return forecast_volume(load_bronze(spark, data_dir))


def unusual_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Markov chain to log line transitions and compute an anomaly score for each request."""
    transitions = courses.count_transitions(load_silver(spark, data_dir))
    return courses.score_requests(
        transitions,
        save(
            courses.transition_probabilities(transitions),
            resolve_output_dir(spark, output),
        ),
    )


def mine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from the messages alone and return each row's template and variables."""
    mined = mine_statements(load_silver(spark, data_dir))
    return mined.selectExpr(
        "id", "parsed_at", "template_id", "template", "to_json(variables) AS variables"
    )


def cluster_unparsed_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster unmatched records by layout, write the assignments, and return cluster sizes and typical examples."""
    clusters = LayoutClusters(filter_unmatched(load_bronze(spark, data_dir)))
    clusters.assignments().write.parquet(resolve_output_dir(spark, output))
    return clusters.examples()


def pick_prompt_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each unmatched pending record with its nearest labelled examples, and return their ids and similarity."""
    bronze = load_bronze(spark, data_dir)
    labels = read_dataset(spark, data_dir, "parse_labels")
    records = filter_unmatched(
        IdDifference(bronze, load_silver(spark, data_dir)).missing()
    ).select("id", "raw_text")
    prompts = save(
        find_nearest_examples(records, join_labels(bronze, labels)),
        resolve_output_dir(spark, output),
    )
    return prompts.select("id", "place", "example_id", "similarity")


def _train_layout_parser(
    spark: SparkSession, data_dir: str, model_path: str
) -> LearnedLayout:
    labels = read_dataset(spark, data_dir, "parse_labels").filter(f"NOT {IS_HELD_OUT}")
    LearnedLayout.train(join_labels(load_bronze(spark, data_dir), labels)).save(
        model_path
    )
    return LearnedLayout.load(spark, model_path)
