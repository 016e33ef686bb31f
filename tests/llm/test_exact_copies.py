"""Tests for exact deduplication, using an in-memory group-by as the reference."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from logkiln.llm.exact_copies import (
    _fold_neighbours,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from logkiln.llm.jobs import EXACT_COPIES_SQL, exact_copies
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, settings
from tests.llm.corpora import assert_input_columns_preserved, create_documents_df

# Force duplicate groups to span multiple Arrow batches and partitions.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LONG_PREFIX = "The same beginning. " * 60_000
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, "É"),
    (-4, "é"),
    (-5, "éA"),
    (-6, "éa"),
    (-7, "\u212a"),
    (-8, "k"),
    (-9, "k "),
]
EDGE_CASE_ROWS += [
    (-10, "twice"),
    (-10, "twice"),
    (None, "TWICE"),
    (None, "nameless"),
    (None, "nameless"),
]
EDGE_CASE_ROWS += [
    (-11, LONG_PREFIX + "a"),
    (-12, LONG_PREFIX + "b"),
    (-13, LONG_PREFIX.upper() + "A"),
]
ROWS = EDGE_CASE_ROWS + [
    (id, "Hot" if id % 3 == 0 else f"text {random.Random(id).randrange(120)}")
    for id in range(400)
]


def reference_duplicate_groups(rows, choose):
    groups = defaultdict(list)
    for id, text in rows:
        groups[(text or "").encode().lower()].append(id)
    for content, ids in groups.items():
        keep_id = choose((id for id in ids if id is not None), default=None)
        for position, id in enumerate(ids):
            yield id, keep_id, len(ids), position == ids.index(keep_id), hashlib.sha256(
                content
            ).digest()


@pytest.mark.parametrize(
    "keep, choose, plan",
    [
        ("smallest", min, {}),
        ("largest", max, SMALL_BATCH_SETTINGS | LARGE_SCALE_SETTINGS),
    ],
)
def test_duplicate_groups_match_reference(spark, keep, choose, plan):
    with settings(spark, plan):
        assert_same_rows(
            find_exact_duplicates(create_documents_df(spark, ROWS), keep).collect(),
            reference_duplicate_groups(ROWS, choose),
        )


def test_retained_rows_are_unchanged(spark):
    docs_df = create_documents_df(spark, ROWS)
    keep_ids = {
        id for id, _, _, is_kept, _ in reference_duplicate_groups(ROWS, min) if is_kept
    }
    with settings(spark, SMALL_BATCH_SETTINGS):
        deduplicated_df = drop_exact_duplicates(docs_df)
        expected = {row for row in ROWS if row[0] in keep_ids} - {(None, "TWICE")}
        assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
        assert_input_columns_preserved(deduplicated_df, docs_df)


def test_python_workers_do_not_return_document_text(spark, monkeypatch):
    returned_bytes = spark.sparkContext.accumulator(0)

    def fold_and_count_bytes(spreads, ids, content):
        result = _fold_neighbours(spreads, ids, content)
        returned_bytes.add(result.nbytes)
        return result

    monkeypatch.setattr(
        "logkiln.llm.exact_copies._fold_neighbours", fold_and_count_bytes
    )
    rows = [(id, f"text {id % 100} " * 1_000) for id in range(150)]
    assert_same_rows(
        drop_exact_duplicates(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect(),
        rows[:100],
    )
    assert 0 < returned_bytes.value <= 32 * len(rows)


def test_empty_table(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_data):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{sample_data}/sf0.01/documents.parquet'"
    )
    expected = connection.sql(EXACT_COPIES_SQL).fetchall()
    assert_same_rows(
        exact_copies(spark, str(sample_data / "sf0.01")).collect(), expected
    )
