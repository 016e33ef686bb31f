"""Tests for the Jaccard join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from logkiln.llm import group_links
from logkiln.llm.chosen_path import ChosenPathConfig
from logkiln.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from logkiln.llm.words import ALPHANUMERIC_CATEGORIES, TokenizedTexts, alphabet
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, settings
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
    tokenize_words,
)


def generate_corpus() -> list[tuple]:
    rng = random.Random(3)
    base, boilerplate, chain, boundary, long = (
        generate_words(rng, length) for length in (120, 40, 200, 15, 60_000)
    )
    texts = [base] * 30 + [boilerplate + generate_words(rng, 25) for _ in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 100, 8)]
    # Sharing 8 of 10 shingles is exactly at the 0.8 Jaccard threshold; 8 of 11 is below it.
    texts += [
        boundary[:14],
        boundary[:12],
        boundary[::-1],
        boundary[:2:-1],
        long,
        long[:-50],
        long[:30_000],
    ]
    for _ in range(50):
        changed_indices = set(rng.sample(range(120), rng.randint(1, 4)))
        texts.append(
            [
                f"new{rng.random()}"[5:] if i in changed_indices else word
                for i, word in enumerate(base)
            ]
        )
    rng.shuffle(texts)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, "Two words"),
        (-5, "two, WORDS."),
        (-6, "two words more"),
    ]
    edge_cases += [
        (-7, "twice"),
        (-7, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "Nameless"),
        (-4, "reused id"),
    ]
    return edge_cases + [(id, " ".join(text)) for id, text in enumerate(texts)]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in (tokenize_words(t) for _, t in rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            for i in (merged := clusters[left] | clusters[right]):
                clusters[i] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (id, cluster_id, count)
        for (id, _), cluster_id, count in zip(rows, cluster_ids, link_counts)
    ]


@pytest.mark.parametrize("bucket_limit, plan", [(512, LARGE_SCALE_SETTINGS), (16, {})])
def test_clusters_and_link_counts_match_brute_force(spark, bucket_limit, plan):
    with settings(spark, plan):
        joined_df = jaccard_join(
            create_documents_df(spark, generate_corpus()),
            SimilarityConfig(bucket_limit=bucket_limit),
        )
        assert_same_rows(joined_df.collect(), brute_force_clusters(generate_corpus()))


def test_recall_at_similarity_threshold(spark):
    rng = random.Random(4)
    originals = [generate_words(rng, 54) for _ in range(2_000)]
    rows = [
        (2 * id + variant, " ".join(text[: 54 - 10 * variant]))
        for id, text in enumerate(originals)
        for variant in (0, 1)
    ]
    assert jaccard_join(create_documents_df(spark, rows)).filter(
        "n_links = 1"
    ).count() >= 0.997 * len(rows)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr("logkiln.llm.group_links._compare")
    words = generate_words(random.Random(6), 150)
    rows = [
        (id, " ".join([*words[: id % 150], str(id), *words[id % 150 + 1 :]]))
        for id in range(3_000)
    ]
    assert_same_rows(
        jaccard_join(create_documents_df(spark, rows)).collect(),
        [(id, 0, 2_999) for id in range(3_000)],
    )


def test_long_chain_replicates_each_text_only_to_overlapping_blocks(spark, monkeypatch):
    compared_rows = spark.sparkContext.accumulator(0)
    original_compare = group_links._compare

    def compare_and_count_rows(tile, *args):
        compared_rows.add(len(tile))
        return original_compare(tile, *args)

    monkeypatch.setattr(group_links, "_compare", compare_and_count_rows)
    num_docs = 1_200
    words = generate_words(random.Random(7), 11_000)
    rows = [(id, " ".join(words[9 * id : 9 * id + 100])) for id in range(num_docs)]
    joined_df = jaccard_join(
        create_documents_df(spark, rows), SimilarityConfig(bucket_limit=12)
    )
    assert_same_rows(
        joined_df.collect(),
        [(id, 0, 2 - (id in (0, num_docs - 1))) for id in range(num_docs)],
    )
    # Each text overlaps about 20 others, while its group has 100 blocks.
    assert num_docs <= compared_rows.value <= 21 * num_docs


def test_sample_based_tile_pruning_preserves_core_and_fringe_links(spark, monkeypatch):
    monkeypatch.setattr(group_links, "_FEW_BLOCKS", 0)
    joined_df = jaccard_join(
        create_documents_df(spark, generate_corpus()), SimilarityConfig(bucket_limit=32)
    )
    assert_same_rows(joined_df.collect(), brute_force_clusters(generate_corpus()))


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathConfig.reaching(0.9, 0.8).runs
        < ChosenPathConfig.reaching(0.999, 0.8).runs
        < ChosenPathConfig.reaching(0.999, 0.5).runs
    )
    with pytest.raises(ValueError):
        ChosenPathConfig.reaching(1, 0.8)


def test_keeps_one_row_per_cluster(spark):
    words = generate_words(random.Random(5), 80)
    expected = [
        (1, " ".join(words[1:])),
        (3, None),
        (4, ""),
        (5, "twice"),
        (None, "nameless"),
        (2, "reused id"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *expected,
            (2, " ".join(words)),
            (5, "twice"),
            (None, "Twice"),
            (None, "nameless"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert_input_columns_preserved(deduplicated_df, docs_df)


def test_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_word_hash_is_independent_of_position():
    letters = alphabet(ALPHANUMERIC_CATEGORIES)
    batch = TokenizedTexts(pa.array(["", "Été, x9 été", "!", "x9 étés"]), letters)
    ete_hash, x9_hash = TokenizedTexts(pa.array(["été X9"]), letters).hashes().values
    assert batch.hashes().sizes.tolist() == [0, 3, 0, 2]
    assert batch.hashes().values[:4].tolist() == [ete_hash, x9_hash, ete_hash, x9_hash]
    assert batch.hashes().values[4] != ete_hash == batch.hashes(stem=3).values[4]
