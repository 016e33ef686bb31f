"""Tests for language identification on held-out rows and synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from logkiln.llm.corpus import read_table, sample_per_label
from logkiln.llm.jobs import predicted_languages
from logkiln.llm.language import (
    LanguageFilters,
    identify_languages,
    keep_known_languages,
    train_language_filters,
)
from logkiln.llm.words import LETTER_CATEGORIES, alphabet
from tests.helpers import assert_same_rows, get_query_plan, collect_sorted
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
)


def generate_sentence(language: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(generate_words(random.Random(language), 40), k=30)
    )


def test_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = (
        predicted_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_multiple_language_bitmasks_and_edge_case_rows(spark):
    examples = [
        (None, generate_sentence(language, seed), f"l{language}")
        for language in range(11)
        for seed in range(12)
    ]
    examples += [
        (1, None, "l0"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
        examples[0],
    ]
    filters = train_language_filters(
        create_documents_df(spark, examples, "lang string"), rows_per_language=10
    )
    assert sorted(filters.languages) == sorted(f"l{language}" for language in range(11))

    known_rows = [
        (language, generate_sentence(language, 99).upper(), "old")
        for language in range(11)
    ]
    known_rows += [
        known_rows[3],
        (None, generate_sentence(0, 1) + f" {generate_sentence(5, 98)}" * 10_000, None),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *known_rows,
            (20, None, ""),
            (21, "", ""),
            (22, "12 ?", ""),
            (23, "чужой", ""),
        ],
        "score string",
    )
    scored_df = identify_languages(docs_df, filters)
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in scored_df.collect()
    }
    assert [predictions[id][0] for id in (*range(11), None)] == [
        f"l{language}" for language in (*range(11), 5)
    ]
    assert predictions[20] == predictions[21] == predictions[22] == ("und", 0)
    assert predictions[23][0] in filters.languages
    assert "Exchange" not in get_query_plan(scored_df)
    filtered_df = keep_known_languages(docs_df, filters)
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score").collect(), known_rows
    )
    assert_input_columns_preserved(filtered_df, docs_df)


def test_score_corrects_for_bloom_filter_false_positives():
    random_bits = np.random.default_rng(0).integers(0, 2, (1, 2**20), np.uint8)
    filters = LanguageFilters(
        ("noise",), random_bits, np.array([0.25]), alphabet(LETTER_CATEGORIES)
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x9000)))
    assert filters.predict(pa.array([cjk_text]))[1][0] < 0.02


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    filters = train_language_filters(create_documents_df(spark, [], "lang string"))
    docs_df = create_documents_df(spark, [(1, "words"), (2, "?")])
    assert (
        collect_sorted(identify_languages(docs_df, filters), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted(keep_known_languages(docs_df, filters), "doc_id") == [(1,)]
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []


def test_sample_per_label_is_bounded_and_deterministic(spark):
    input_df = spark.range(3_000).selectExpr(
        "id", "if(id < 5, 'rare', 'common') AS label"
    )
    sample, repartitioned_sample = (
        collect_sorted(sample_per_label(df, "label", 50))
        for df in (input_df, input_df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert [row[0] for row in sample].count("rare") == 5 and 40 <= len(sample) <= 55
