"""Tests for toxicity scoring on held-out rows and synthetic toxic text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logkiln.llm.corpus import in_fold, read_table
from logkiln.llm.jobs import toxicity_scores
from logkiln.llm.toxicity import train_toxicity_model, score_toxicity
from logkiln.schemas import create_small_df
from tests.helpers import get_query_plan, collect_sorted
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_precision_and_recall_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.001")
    flipped_label = F.when(in_fold("doc_id", 2, 4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, data_dir)
    )


def test_learns_sparse_skip_gram_model_and_scores_edge_case_rows(spark):
    rng = random.Random(9)
    vocabulary = generate_words(rng, 300)

    def generate_text(toxic: int) -> str:
        # Both classes share a vocabulary. Only the skip-gram "you … turnip" with a one-word gap is toxic.
        words = rng.choices(vocabulary, k=20)
        words[3], words[5 if toxic else 15] = "you", "turnip"
        return " ".join(words)

    examples = [(id, generate_text(id % 2)) for id in range(600)] + [
        (600, None),
        (None, "nameless"),
        (0, "reused id"),
    ]
    labels = [(id, id % 2) for id in range(601)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (3, 7),
        (999, 1),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, examples),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )
    assert len(model.weights) < 100

    toxic_text = generate_text(1)
    rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, generate_text(0)),
        (2, None),
        (3, ""),
        (4, "calm " * 400_000 + toxic_text),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = score_toxicity(docs_df, model)
    clean_score, toxic_score, duplicate_score, null_score, empty_score, long_score = (
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    )
    assert (
        clean_score < 0.1
        and toxic_score == duplicate_score > 0.9
        and long_score > 0.9
        and 0 <= null_score == empty_score <= 1
    )
    assert "Exchange" not in get_query_plan(scored_df)
    assert_input_columns_preserved(scored_df, docs_df)


def test_handles_empty_tables_and_single_training_example(spark):
    docs_df = create_documents_df(spark, [(1, "some words")])
    untrained_model = train_toxicity_model(
        docs_df, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(score_toxicity(docs_df, untrained_model), "score") == [(0,)]
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
    assert (
        score_toxicity(
            docs_df,
            train_toxicity_model(
                docs_df, create_small_df(spark, [(1, 0)], LABEL_SCHEMA)
            ),
        )
        .first()
        .score
        < 0.3
    )
