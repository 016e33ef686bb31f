"""Boundary and edge-case tests for reports, using small hand-written datasets."""

from __future__ import annotations

import re
import time
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from logkiln.jobs.workspace import load_silver
from logkiln.reports import (
    incidents,
    messages,
    neighbours,
    parsing,
    requests,
    timeliness,
)
from logkiln.reports.failures import explain_failed_requests
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    time_at,
    create_bronze_df,
    bronze_row,
    collect_sorted,
    settings,
    create_silver_df,
    silver_row,
)

SECONDS_PER_DAY = 86_400
ONE_MICROSECOND = 0.000001


def errors(service, *event_times, message="text"):
    return [
        silver_row(id, message, "ERROR", service, event_time)
        for id, event_time in enumerate(event_times)
    ]


def test_gap_of_exactly_five_minutes_does_not_end_burst(spark):
    silver_df = create_silver_df(
        spark,
        [
            *errors(None, 0, 300, 600, 900 + ONE_MICROSECOND, 901),
            *errors("tied", 5, 5, 5),
        ],
    )
    assert collect_sorted(incidents.error_bursts(silver_df)) == [
        (None, time_at(0), time_at(600), 3, 0),
        ("tied", time_at(5), time_at(5), 3, 0),
    ]


def test_service_silence_requires_gap_over_two_hours(spark):
    silver_df = create_silver_df(
        spark,
        [
            *errors("api", 0, 7200, 14_400 + ONE_MICROSECOND),
            *errors("db", 0),
            *errors(None, 0, 50_000),
        ],
    )
    silences = collect_sorted(
        incidents.service_silences(silver_df), "service", "silent_from", "resumed_at"
    )
    assert silences == [
        ("api", time_at(7200), time_at(14_400 + ONE_MICROSECOND)),
        ("db", time_at(0), None),
    ]


def test_late_record_requires_lag_over_ten_minutes(spark):
    event_times = {1: 1000, 2: 400, 3: 400 - ONE_MICROSECOND, 4: 9000, 5: 500}
    bronze_df = create_bronze_df(
        spark, [bronze_row(id, ingested=2000) for id in event_times]
    )
    silver_df = create_silver_df(
        spark, [silver_row(id, logged=seconds) for id, seconds in event_times.items()]
    )
    assert collect_sorted(timeliness.late_records(bronze_df, silver_df)) == [
        (3, "app", time_at(400 - ONE_MICROSECOND), 600.000001)
    ]


def test_increase_of_exactly_25_percentage_points_is_not_drift(spark):
    counts_by_day = {0: (1, 3), 1: (7, 12), 4: (6, 7)}
    records = list(
        enumerate(
            (day, index < unparsed_count)
            for day, (unparsed_count, total) in counts_by_day.items()
            for index in range(total)
        )
    )
    bronze_df = create_bronze_df(
        spark,
        [bronze_row(id, ingested=day * SECONDS_PER_DAY) for id, (day, _) in records],
    )
    silver_rows = [
        silver_row(id, "text", "UNKNOWN", "unknown", None if is_unparsed else 0)
        for id, (_, is_unparsed) in records
    ]
    coverage = collect_sorted(
        parsing.parse_coverage(bronze_df, create_silver_df(spark, silver_rows)),
        "previous_rate",
        "drifted",
    )
    assert coverage == [(None, False), (1 / 3, False), (7 / 12, True)]


def test_cofailure_window_includes_ten_seconds_and_excludes_simultaneous_errors(spark):
    rows = [
        *errors("a", 7),
        *errors("b", 17),
        *errors("c", 7, 27 + ONE_MICROSECOND),
        *errors(None, 8),
    ]
    pairs = collect_sorted(
        incidents.cofailing_services(create_silver_df(spark, rows)),
        "service",
        "other_service",
        "share",
    )
    assert pairs == [("a", "b", 1.0), ("c", "b", 0.5)]


def test_exactly_four_times_baseline_is_not_a_spike(spark):
    rows = [
        *errors("even", *[0] * 18, *[SECONDS_PER_DAY] * 3),
        *errors("over", *[0] * 17, *[SECONDS_PER_DAY] * 3),
    ]
    next_day_df = incidents.hourly_error_spikes(create_silver_df(spark, rows)).filter(
        "errors = 3"
    )
    assert collect_sorted(next_day_df, "service", "baseline", "is_spike") == [
        ("even", 0.75, False),
        ("over", 17 / 24, True),
    ]


def test_requests_in_a_cycle_and_their_descendants_have_no_root(spark):
    edges = ["a b", "b a", "c a", "d d", "e 9", "e f", "f 00", "0 a"]
    silver_df = create_silver_df(
        spark,
        [silver_row(0, "req={} parent={}".format(*edge.split())) for edge in edges],
    )
    expected = [
        ("a", None, None),
        ("b", None, None),
        ("c", None, None),
        ("d", "d", 0),
        ("e", "9", 1),
        ("f", "f", 0),
    ]
    assert collect_sorted(requests.request_roots(silver_df)) == expected


def test_blast_radius_excludes_failed_service_in_cyclic_call_graph(spark):
    calls = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("a", "a"),
        (None, "a"),
        ("unknown", "a"),
    ]
    silver_df = create_silver_df(
        spark,
        [silver_row(0, f"peer={peer}", service=service) for service, peer in calls],
    )
    blast_radius_df = incidents.service_blast_radius(silver_df).filter(
        "failed_service = 'a'"
    )
    assert collect_sorted(blast_radius_df) == [("a", "b", 2, 0), ("a", "c", 1, 1)]


def test_null_service_is_not_a_subtotal_and_ties_resolve_to_lowest_value(spark):
    silver_df = create_silver_df(
        spark, [silver_row(1, "k=b k=B", service=None), silver_row(2, "k=")]
    )
    counts_df = messages.service_level_counts(silver_df).filter("level IS NULL")
    expected = [("all", None, 2), ("service", None, 1), ("service", "api", 1)]
    assert collect_sorted(counts_df, "scope", "service", "row_count") == expected
    assert collect_sorted(
        messages.profile_attributes(messages.extract_attributes(silver_df))
    ) == [(None, "k", 2, 2, "B", 1)]


def test_consecutive_duplicates_are_collapsed_per_source(spark):
    lines = [
        ("a", "x"),
        ("b", "y"),
        ("a", "x"),
        ("a", "X"),
        ("a", "x"),
        ("b", "y"),
        ("b", "y"),
    ]
    bronze_df = create_bronze_df(
        spark,
        [
            bronze_row(id * 40_000, text, source)
            for id, (source, text) in enumerate(lines)
        ],
    )
    assert collect_sorted(neighbours.collapse_repeats(bronze_df)) == [
        (0, 80_000, "a", "x", 2),
        (40_000, 240_000, "b", "y", 3),
    ]


def test_aliases_of_very_long_names_are_found_in_linear_time(spark):
    def time_alias_detection(name):
        aliases = [name[:2] + name[3:], f" {name.upper()}😀"]
        silver_df = create_silver_df(
            spark,
            [
                silver_row(0, service=service)
                for service in [name] * 10 + [*aliases, name + "xy", ""]
            ],
        )
        start_time = time.perf_counter()
        assert_same_rows(
            messages.service_aliases(silver_df).collect(),
            [(alias, 1, name, 10) for alias in aliases],
        )
        return time.perf_counter() - start_time

    baseline_seconds = time_alias_detection("ledger")
    assert (
        time_alias_detection("".join(Random(1).choices("abcdefgh", k=40_000)))
        < baseline_seconds + 15
    )


def test_missing_event_times_are_filled_only_within_a_batch(spark):
    event_times = {1: None, 2: 20, 70_000: None, 70_001: 30, 70_002: None, 70_003: None}
    bronze_df = create_bronze_df(
        spark, [bronze_row(id, ingested=int(id == 70_003)) for id in [*event_times, 9]]
    )
    silver_rows = [
        silver_row(id, logged=seconds) for id, seconds in event_times.items()
    ] + [silver_row(1, parsed=2 * SECONDS_PER_DAY)]
    assert collect_sorted(
        timeliness.fill_event_times(bronze_df, create_silver_df(spark, silver_rows))
    ) == [
        (1, time_at(20), "next", 2),
        (2, time_at(20), "own", 2),
        (70_000, time_at(20), "previous", 2),
        (70_001, time_at(30), "own", 70_001),
        (70_002, time_at(30), "previous", 70_001),
        (70_003, time_at(1), "ingested", None),
    ]


def test_overlapping_bursts_of_connected_services_form_one_incident(spark):
    rows = [
        *errors("b", 0, 5, 10, message="peer=a"),
        *errors("a", 0, 1, 2),
        *errors("c", 10, 11, 12, message="peer=b"),
    ]
    rows += [
        *errors("d", 12 + ONE_MICROSECOND, 13, 14, message="peer=c"),
        *errors("e", 0, 1, 2),
        *errors(None, 0, 1, 2),
    ]
    assert collect_sorted(
        incidents.correlate_incidents(create_silver_df(spark, rows))
    ) == [
        ("a", time_at(0), time_at(12), 3, 3, 9),
        ("d", time_at(12 + ONE_MICROSECOND), time_at(14), 1, 1, 3),
        ("e", time_at(0), time_at(2), 1, 1, 3),
    ]


def explain_by_brute_force(rows):
    request_ids_by_trait, failed_ids = defaultdict(set), set()
    for row in rows:
        if (
            request_match := re.search("req=([0-9a-f]+)", row.message or "")
        ) and request_match[1].strip("0"):
            attributes = [
                token
                for token in row.message.split(" ")
                if re.match("(?s)[a-z_]+=.", token)
            ]
            for trait in [
                None,
                *attributes,
                *([] if row.service is None else ["@" + row.service.replace(" ", "")]),
            ]:
                request_ids_by_trait[trait].add(request_match[1])
            failed_ids |= (
                {request_match[1]} if row.level in ("ERROR", "FATAL") else set()
            )
    frequent_itemsets = {(): request_ids_by_trait.pop(None)}
    for trait in sorted(request_ids_by_trait):
        candidates = {
            (*itemset, trait): request_ids & request_ids_by_trait[trait]
            for itemset, request_ids in frequent_itemsets.items()
        }
        frequent_itemsets |= {
            itemset: request_ids
            for itemset, request_ids in candidates.items()
            if len(request_ids & failed_ids) >= max(5, len(failed_ids) / 100)
        }
    failure_rates = {
        itemset: Fraction(len(request_ids & failed_ids), len(request_ids))
        for itemset, request_ids in frequent_itemsets.items()
    }
    for itemset, request_ids in frequent_itemsets.items():
        subsets = [
            subset
            for size in range(len(itemset))
            for subset in combinations(itemset, size)
        ]
        if itemset and all(
            failure_rates[itemset] >= Fraction(5, 4) * failure_rates[subset]
            for subset in subsets
        ):
            yield " ".join(itemset), len(request_ids), len(
                request_ids & failed_ids
            ), float(failure_rates[itemset])


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_SETTINGS])
def test_failure_explanations_include_three_trait_combination(spark, plan):
    rng, rows = Random(2), []
    for request_id in range(400):
        zone = rng.choice("nS")
        disk = rng.choice("01")
        service = rng.choice(["a b", "c", None])
        is_failure = rng.random() < (
            0.9 if (zone, disk, service) == ("n", "0", "a b") else 0.1
        )
        rows += [
            silver_row(
                request_id,
                f"req={request_id:x} zone={zone} zone={zone}",
                "FATAL" if is_failure else None,
                None,
            )
        ] * 2
        rows.append(
            silver_row(
                request_id,
                f"disk={disk} req={request_id:x} everywhere=1",
                service=service,
            )
        )
    silver_df = create_silver_df(spark, rows)
    with settings(spark, plan):
        explanations = explain_failed_requests(silver_df).collect()
    assert "@ab disk=0 zone=n" in {row.traits for row in explanations}
    assert_same_rows(explanations, explain_by_brute_force(silver_df.collect()))


def test_failure_explanations_match_brute_force_on_sample_data(spark, sample_data):
    silver_df = load_silver(spark, str(sample_data / "sf0.01"))
    assert_same_rows(
        explain_failed_requests(silver_df).collect(),
        explain_by_brute_force(silver_df.collect()),
    )
