"""Tests for decontamination, using a full edit-distance table as the reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logkiln.llm import decontamination
from logkiln.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from logkiln.llm.jobs import benchmark_overlap
from logkiln.llm.words import ALPHANUMERIC_CATEGORIES, alphabet
from logkiln.schemas import create_small_df
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
    tokenize_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_passages(item: str, text: str, rule: MatchRule):
    """Yield (start, end, edits) for each passage within its edit budget, using a full edit-distance table per start."""
    item_chars = np.array(list(map(ord, item)))
    text_chars = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item), len(positions)), np.int16)
    for length in range(1, min(len(item) + 1, 2 * rule.passage_chars)):
        costs = costs[: len(item) - length + 1]
        new_costs = costs + 1
        new_costs[:, 1:] = np.minimum(
            new_costs[:, 1:],
            costs[:, :-1] + (text_chars != item_chars[length - 1 :, None]),
        )
        costs = np.minimum.accumulate(new_costs - positions, axis=1) + positions
        if length >= min(len(item), rule.passage_chars):
            budget, edits = min(
                length * rule.edit_share + 1e-9, length // rule.q - 1
            ), costs.min(axis=1)
            yield from (
                (start, start + length, edits[start])
                for start in np.flatnonzero(edits <= budget).tolist()
            )


def reference_matches(text, items, rule):
    text = " ".join(tokenize_words(text))
    for item_id, item in enumerate(" ".join(tokenize_words(item)) for item in items):
        exact_matches = (
            [(0, len(item), 0)] if item and f" {item} " in f" {text} " else []
        )
        merged_spans = []
        for start, end, edits in (
            exact_matches
            if len(item) < rule.min_chars
            else sorted(brute_force_passages(item, text, rule))
        ):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1] = (
                    merged_spans[-1][0],
                    max(merged_spans[-1][1], end),
                    min(merged_spans[-1][2], edits),
                )
            else:
                merged_spans.append((start, end, edits))
        for start, end, edits in merged_spans:
            yield {
                "item_id": item_id,
                "item_start": start,
                "item_end": end,
                "edits": edits,
            }


def collect_matches(texts: list[str], items: list[str]) -> list[list[tuple]]:
    table = pa.table({"item_id": range(len(items)), "text": items})
    matches_per_text = PassageIndex(
        table, MatchRule(), alphabet(ALPHANUMERIC_CATEGORIES)
    ).matches(pa.array(texts))[0]
    return [
        [tuple(match.values()) for match in matches]
        for matches in matches_per_text.to_pylist()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Deliberately corrupt `text` with random edits: insertions only, deletions only, or a mix with substitutions."""
    operations = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "y")]])
    for _ in range(num_edits):
        position, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            operations
        )
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@pytest.mark.parametrize(
    "rule, letters", [(MatchRule(), "abcdefgh"), (MatchRule(0.2, 4, 40, 10), "ab")]
)
@pytest.mark.parametrize("hits_at_once", [50, 2**20])
def test_filter_has_no_false_negatives_within_edit_budget(
    monkeypatch, rule, letters, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [
        " ".join(generate_words(rng, length, letters)) for length in (8, 12, 20, 45)
    ] + ["ab " * 30, "short"]
    texts = ["", items[2][:50], items[2][50:], "ab " * 200]
    for _ in range(60):
        prefix, suffix = (
            " ".join(generate_words(rng, rng.choice([0, 20]), letters))
            for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(rng, rng.choice(items[:5]), rng.randrange(16))
            + suffix
        )
    index = PassageIndex(
        pa.table({"item_id": range(len(items)), "text": items}),
        rule,
        alphabet(ALPHANUMERIC_CATEGORIES),
    )
    expected = [list(reference_matches(text, items, rule)) for text in texts]
    assert index.matches(pa.array(texts))[0].to_pylist() == expected
    assert 20 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("length", [64, 80, 120, 192])
def test_matches_excerpt_at_any_offset(length):
    rule = MatchRule()
    item = " ".join(generate_words(random.Random(8), 120))[:512].strip()
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    index = PassageIndex(
        pa.table({"item_id": [1], "text": [item]}),
        rule,
        alphabet(ALPHANUMERIC_CATEGORIES),
    )
    assert all(index.matches(pa.array(excerpts))[0].to_pylist())
    assert not any(
        index.matches(pa.array([excerpt[:40] for excerpt in excerpts]))[0].to_pylist()
    )


def test_matches_long_passage_with_contiguous_edits():
    item = "".join(generate_words(random.Random(9), 40))[:100]
    # Deliberately corrupt the region covered by every 64-character window of the item.
    texts = [item[:45] + "x" * edits + item[45 + edits :] for edits in (10, 11)]
    assert collect_matches(texts, [item]) == [[(0, 0, 100, 10)], []]


def test_short_items_match_on_word_boundaries():
    items = ["What is 17 times 23?", "Zyx", "?!", "who wrote this"]
    texts = [
        "So: what is 17\ntimes 23? ZYX, zyx.",
        "what is 17 times 234",
        "azyx who wrote",
        "this",
        "",
    ]
    assert collect_matches(texts, items) == [
        [(0, 0, 19, 0), (1, 0, 3, 0)],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [300, 2**21])
def test_edge_case_rows_with_single_and_multi_block_benchmark(spark, block_bytes):
    rng = random.Random(2)
    first, second, clean = (" ".join(generate_words(rng, 18)) for _ in range(3))
    benchmark_df = create_small_df(
        spark,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "ab")],
        ITEM_SCHEMA,
    )
    reformatted = first.upper().replace(" ", "!!\n")
    rows = [
        (1, None),
        (2, ""),
        (3, clean),
        (3, clean),
        (None, reformatted),
        (4, f"{clean} " * 20_000 + second),
    ]
    docs_df = create_documents_df(spark, rows)
    matches_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    matched_items = [
        (row.doc_id, tuple(match.item_id for match in row.matches))
        for row in matches_df.collect()
    ]
    assert_same_rows(
        matched_items, [(1, ()), (2, ()), (3, ()), (3, ()), (None, (1,)), (4, (None,))]
    )
    assert ("Join" in get_query_plan(matches_df)) == (block_bytes == 300)
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert_same_rows(clean_df.select("doc_id", "text").collect(), rows[:4])
    assert_input_columns_preserved(clean_df, docs_df)


def test_empty_tables(spark):
    empty_df = create_small_df(spark, [], ITEM_SCHEMA)
    assert find_contamination(
        create_documents_df(spark, [(1, "some text of several words")]), empty_df
    ).collect() == [(1, [])]
    assert find_contamination(create_documents_df(spark, []), empty_df).collect() == []


def test_job_detects_benchmark_items_in_sample_data(spark, sample_data):
    docs, items = (
        pq.read_table(sample_data / f"sf0.01/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    passages = items["text"].to_pylist()
    exact_match_ids = {
        row["doc_id"]
        for row in docs.to_pylist()
        if any(item in row["text"] for item in passages)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlap(spark, str(sample_data / "sf0.01")).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
