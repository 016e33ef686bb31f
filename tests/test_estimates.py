"""Tests for sketches, sampling and search against exact results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from logkiln import ingest_paths
from logkiln.jobs import analysis, health
from logkiln.jobs.workspace import load_bronze, load_silver
from logkiln.reports import messages, parsing, requests
from logkiln.reports.search import TokenIndex, search
from logkiln.sources.datasets import read_dataset
from tests.helpers import collect_sorted, create_silver_df, silver_row


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data):
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.01")


def group_by_request(silver_df):
    rows_by_request = defaultdict(list)
    for row in silver_df.collect():
        if (match := re.search("req=([0-9a-f]+)", row.message or "")) and match[
            1
        ].strip("0"):
            rows_by_request[match[1]].append(row)
    return rows_by_request


def test_approx_distinct_requests_within_tolerance(spark, data_dir):
    request_ids_by_group = defaultdict(list)
    for request_id, rows in group_by_request(load_silver(spark, data_dir)).items():
        for row in rows:
            request_ids_by_group[row.service, row.parsed_at.date()].append(request_id)
            request_ids_by_group[row.service, None].append(request_id)
    estimates = analysis.approx_distinct_requests(spark, data_dir).collect()
    assert len(estimates) == len(request_ids_by_group)
    for service, day, row_count, estimate in estimates:
        exact = len(set(request_ids_by_group[service, day]))
        assert row_count == len(request_ids_by_group[service, day]) and abs(
            estimate - exact
        ) <= max(2, 0.05 * exact)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    silver_df = spark.range(1, 600_001).selectExpr(
        "'api' AS service",
        "'req=' || (id % 200000 + 1) || ' in ' || id || 'ms' AS message",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id % 7)) AS parsed_at",
    )
    sketches_df = requests.request_sketches(silver_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    total = requests.estimate_requests(sketches_df).filter("parse_date IS NULL").first()
    assert total.requests == pytest.approx(200_000, rel=0.05)
    quantiles = messages.duration_quantiles(silver_df).first()
    assert quantiles[3:] == pytest.approx(
        (300_000, 570_000, 594_000), abs=0.002 * 600_000
    )


def test_approx_duration_quantiles_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for row in load_silver(spark, data_dir).collect():
        if match := re.search(" in ([0-9]{1,9})ms", row.message or ""):
            durations[row.service].append(int(match[1]))
    estimates = analysis.approx_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(durations)
    for service, sample_count, max_duration, *quantiles in estimates:
        sorted_durations = sorted(durations[service])
        assert (sample_count, max_duration, quantiles) == (
            len(sorted_durations),
            sorted_durations[-1],
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted_durations, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * sample_count) for rank in ranks)
                <= 0.002 * sample_count + 1
            )


def test_samples_complete_requests_independently(spark, data_dir, tmp_path):
    silver_df = load_silver(spark, data_dir)
    rows_by_request = group_by_request(silver_df)
    failed_ids = {
        request_id
        for request_id, rows in rows_by_request.items()
        if any(row.level in ("ERROR", "FATAL") for row in rows)
    }
    sampled_counts = Counter(
        collect_sorted(
            analysis.sample_requests(spark, data_dir, str(tmp_path / "kept")),
            "request_id",
            "weight",
        )
    )
    assert all(
        row_count == len(rows_by_request[request_id])
        for (request_id, _), row_count in sampled_counts.items()
    )
    assert {
        request_id for request_id, weight in sampled_counts if weight == 1
    } == failed_ids
    sampled_success_ids = {
        request_id for request_id, weight in sampled_counts if weight == 10
    }
    success_count = len(rows_by_request) - len(failed_ids)
    assert (
        abs(len(sampled_success_ids) - success_count / 10)
        <= 1.2 * math.sqrt(success_count) + 1
    )
    assert spark.read.parquet(str(tmp_path / "kept")).columns == [
        *silver_df.columns,
        "request_id",
        "weight",
    ]

    subset_df = silver_df.filter("id % 2 = 0")
    subset_sampled_ids = {
        row.request_id for row in requests.sample_requests(subset_df).collect()
    } - failed_ids
    assert (
        subset_sampled_ids == sampled_success_ids & group_by_request(subset_df).keys()
    )


def test_sample_for_labelling(spark, data_dir, tmp_path, warehouse):
    bronze_df = load_bronze(spark, data_dir)
    silver_df = load_silver(spark, data_dir)
    labels_df = read_dataset(spark, data_dir, "parse_labels")
    unparsed_ids = {
        row.id
        for row in silver_df.collect()
        if row[1:4] == (None, "UNKNOWN", "unknown")
    }
    unparsed_ids -= {row.log_id for row in labels_df.collect()}
    eligible = {row.id: row for row in bronze_df.collect() if row.id in unparsed_ids}
    stratum_sizes = Counter(row.source for row in eligible.values())

    sampled_rows = collect_sorted(
        health.sample_for_labelling(spark, data_dir, str(tmp_path / "sample"))
    )
    assert [(source, rank, size) for source, rank, _, size in sampled_rows] == [
        (source, index + 1, size)
        for source, size in sorted(stratum_sizes.items())
        for index in range(min(size, 20))
    ]
    assert len(
        {id for source, _, id, _ in sampled_rows if eligible[id].source == source}
    ) == len(sampled_rows)
    resampled_df = parsing.sample_for_labelling(
        bronze_df.repartition(7), silver_df.union(silver_df), labels_df
    )
    assert collect_sorted(resampled_df.drop("raw_text")) == sampled_rows

    ingested_counts = Counter(
        row.raw_text
        for row in ingest_paths(warehouse, str(tmp_path / "sample")).rows.collect()
    )
    assert ingested_counts.total() == len(sampled_rows)
    assert (
        Counter(
            eligible[id].raw_text
            for _, _, id, _ in sampled_rows
            if eligible[id].raw_text
        )
        <= ingested_counts
    )


def test_frequent_messages_returns_only_messages_above_threshold(spark):
    log_messages = (
        ["flood"] * 11
        + [""] * 12
        + ["edge"] * 10
        + [None] * 50
        + [str(number) for number in range(67)]
    )
    silver_df = create_silver_df(
        spark, [silver_row(id, message) for id, message in enumerate(log_messages)]
    )
    assert collect_sorted(messages.frequent_messages(silver_df, share=0.1)) == [
        ("", 12, 100),
        ("flood", 11, 100),
    ]


def test_indexed_search_matches_full_scan(spark, data_dir, tmp_path):
    bronze_df = load_bronze(spark, data_dir)
    silver_df = load_silver(spark, data_dir)
    index = TokenIndex(spark, str(tmp_path / "index")).build(silver_df)
    for required, excluded in (
        (["TIMEOUT", "connection", "timeout"], ["replay"]),
        (["12ms"], []),
    ):
        full_scan_rows = collect_sorted(
            search(bronze_df, silver_df, required, excluded)
        )
        assert (
            full_scan_rows
            and collect_sorted(search(bronze_df, silver_df, required, excluded, index))
            == full_scan_rows
        )
    with pytest.raises(ValueError):
        search(bronze_df, silver_df, ["two words"])
