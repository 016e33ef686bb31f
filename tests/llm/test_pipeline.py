"""Tests for the corpus pipeline, using synthetic documents with a test case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from logkiln.llm.corpus import TABLES
from logkiln.operators.evaluation import materialize
from logkiln.schemas import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
)

CLEAN, COPIED, EDITED, LEAKED, NAMELESS, TWICE = (
    " ".join(generate_words(random.Random(seed), 80)) for seed in range(6)
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_small_df(spark, [(1, LEAKED[100:250])], TABLES["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    long_text = "long text " * 100_000
    texts = [
        CLEAN,
        None,
        "",
        "12 345",
        COPIED,
        COPIED.upper(),
        EDITED,
        f"{EDITED} more",
        LEAKED,
        long_text,
    ]
    rows = [(id, text, "xx") for id, text in enumerate(texts)] + [
        (None, NAMELESS, "xx"),
        *[(10, TWICE, None)] * 2,
    ]
    docs_df = filtered_df = create_documents_df(spark, rows, "lang string")
    expected_ids_by_stage = [
        [None, 0, 4, 5, 6, 7, 8, 9, 10, 10],
        [None, 0, 5, 6, 7, 8, 9, 10],
        [None, 0, 5, 6, 8, 9, 10],
        [None, 0, 5, 6, 9, 10],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        filtered_df = materialize(stage(spark, filtered_df, folder)).frame
        assert [id for (id,) in collect_sorted(filtered_df, "doc_id")] == expected_ids
        assert filtered_df.columns == docs_df.columns
        assert_input_columns_preserved(filtered_df, docs_df)
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, filtered_df, folder).collect()
    assert {row.doc_id for row in tokenized_rows} == set(expected_ids_by_stage[-1])
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)


def test_handles_empty_table(spark, folder):
    create_small_df(spark, [], TABLES["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
