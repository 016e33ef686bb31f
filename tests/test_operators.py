"""Check the generic operators against brute-force results, using both small- and large-scale plans."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from logkiln.operators import graphs, ranking, running, skew
from logkiln.operators.evaluation import materialize
from logkiln.operators.id_sets import IdDifference, IdSet, find_id_gaps
from logkiln.operators.numbering import assign_ids
from logkiln.schemas import create_small_df
from tests.helpers import LARGE_SCALE_SETTINGS, collect_sorted, settings


@pytest.fixture(params=[{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def either_plan(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="module")
def rows():
    """Return (key, id, value) rows in id order, with a hot key, long runs of one value and ids spanning many blocks."""
    rng = Random(5)
    ids = accumulate(
        (rng.choice([1, 1, 1, 1, 3, 30_000, 200_000]) for _ in range(600)),
        initial=-500_000,
    )
    return [
        (rng.choice("aaaab"), id, i // 25 % 3 if rng.random() < 0.9 else -7)
        for i, id in enumerate(ids)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_small_df(
        spark, rows, "key string, id bigint, value bigint"
    ).repartition(5, "id")


def filter_by_key(rows, key):
    return [row for row in rows if row[0] == key]


def create_id_df(spark, ids):
    return create_small_df(spark, [(id,) for id in ids], "id bigint")


def test_assign_ids(frame, rows):
    numbered = assign_ids(
        frame.withColumnRenamed("id", "place"), ["key", "place"], after=-3
    )
    assert collect_sorted(numbered) == [
        (id, *row) for id, row in enumerate(sorted(rows), start=-2)
    ]


def test_with_running_aggregates(frame, rows):
    blocks = [F.shiftright("id", 20), running.id_block("id")]
    result = running.with_running_aggregates(
        frame, ["key"], blocks, ["id"], before=("sum", "value")
    )
    preceding_values = {
        id: [value for _, other_id, value in filter_by_key(rows, key) if other_id < id]
        for key, id, _ in rows
    }
    assert collect_sorted(result, "id", "before") == [
        (id, sum(values) if values else None) for id, values in preceding_values.items()
    ]


@pytest.mark.parametrize("min_records", [1, 3])
def test_aggregate_consecutive_runs(frame, rows, min_records):
    runs = [
        list(run)
        for key in "ab"
        for _, run in groupby(filter_by_key(rows, key), lambda row: row[2])
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run))
        for run in runs
        if len(run) >= min_records
    ]
    result = running.aggregate_consecutive_runs(
        frame, ["key"], "value", "value", min_records, value="min"
    )
    assert collect_sorted(result, "key", "first_id", "last_id", "records") == expected


def test_get_context_rows(frame, rows):
    expected = [
        (anchor[1], neighbour_idx - anchor_idx, neighbour[1])
        for key in "ab"
        for anchor_idx, anchor in enumerate(filter_by_key(rows, key))
        if anchor[2] == -7
        for neighbour_idx, neighbour in enumerate(filter_by_key(rows, key))
        if abs(neighbour_idx - anchor_idx) <= 2
    ]
    result = running.get_context_rows(
        frame.selectExpr("*", "value = -7 AS is_odd"), ["key"], "is_odd", 2
    )
    assert collect_sorted(result) == sorted(expected)


def test_top_k_per_group(frame, rows):
    expected = [
        (key, rank, row[1], sum(value for *_, value in filter_by_key(rows, key)))
        for key in "ab"
        for rank, row in enumerate(
            sorted(filter_by_key(rows, key), key=lambda row: (-row[2], row[1]))[:3],
            start=1,
        )
    ]
    top_k = ranking.top_k_per_group(frame, "key", "id", "value DESC, id", 3, "value")
    assert collect_sorted(top_k, "key", "place", "id", "total") == expected


def test_exact_percentiles(frame, rows, either_plan):
    values = {
        key: sorted(id * value for _, id, value in filter_by_key(rows, key))
        for key in "ab"
    }
    percentiles = [1, 30, 50, 95, 100]
    expected = [
        (
            key,
            percentile,
            len(values[key]),
            values[key][math.ceil(percentile * len(values[key]) / 100) - 1],
        )
        for key in "ab"
        for percentile in percentiles
    ]
    products = frame.withColumn("value", F.expr("id * value"))
    assert (
        collect_sorted(
            ranking.exact_percentiles(products, ["key"], percentiles, block_bits=21)
        )
        == expected
    )


def test_id_sets(spark, either_plan):
    ids = [-(2**63), -65, -64, -1, 0, 1, 1, 63, 64, 127, 500, 2**63 - 1]
    processed_ids = [-64, 1, 1, 63, 99, 127]
    difference = IdDifference(
        create_id_df(spark, ids), create_id_df(spark, processed_ids)
    )
    assert difference.missing_ids == len(set(ids) - set(processed_ids))
    assert collect_sorted(difference.missing()) == [
        (id,) for id in ids if id not in processed_ids
    ]
    assert collect_sorted(difference.shared()) == [
        (id,) for id in ids if id in processed_ids
    ]
    assert IdDifference(
        create_id_df(spark, ids), create_id_df(spark, [])
    ).missing().count() == len(ids)
    assert IdSet(create_id_df(spark, [])).keep(create_id_df(spark, ids)).isEmpty()


def test_find_id_gaps(spark):
    ids = [-70, -64, -63, 0, 2, 3, 63, 64, 200, 70_000]
    gap_ids = [
        id
        for first, last in collect_sorted(find_id_gaps(create_id_df(spark, ids)))
        for id in range(first, last + 1)
    ]
    assert gap_ids == sorted(set(range(-70, 70_000)) - set(ids))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_matches_plain_join(spark, frame, either_plan, how):
    lookup = create_small_df(
        spark, [("a", 1), ("a", 2), ("c", 3), (None, 4)], "key string, found int"
    )
    assert collect_sorted(
        skew.join_lookup(frame, materialize(lookup), ["key"], ["id"], how)
    ) == collect_sorted(frame.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    conf = {
        **LARGE_SCALE_SETTINGS,
        "spark.logkiln.hotKeyRows": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        joined = skew.join_lookup(
            skewed_df, materialize(skewed_df.select("key").distinct()), ["key"], ["id"]
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined.select(F.spark_partition_id()).collect()
        )
        regular_df, hot_df = skew.split_hot_groups(
            skewed_df, "key", order=["id"], spread_by=["id"]
        )
        range_buckets = [
            bucket for _, bucket in collect_sorted(hot_df, "id", "stretch")
        ]
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 6000
    assert (regular_df.count(), len(range_buckets)) == (20_000, 10_000)
    assert (
        range_buckets == sorted(range_buckets)
        and max(Counter(range_buckets).values()) <= 200
    )


@pytest.mark.parametrize("length", [7, 8, 70])
def test_find_roots(spark, either_plan, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    cyclic_component = [(-1, -2), (-2, -3), (-3, -1), (-4, -1)]
    roots = graphs.find_roots(
        create_small_df(spark, chain + cyclic_component, "node bigint, parent bigint")
    ).frame
    assert collect_sorted(roots) == sorted(
        [(node, None, None) for node, _ in cyclic_component]
    ) + [(node, 0, node) for node, _ in chain]


def test_connected_components(spark, either_plan):
    rng = Random(6)
    paths = [rng.sample(range(start, 90, 3), 30) for start in range(3)]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (200, 200),
        (5, 8),
    ]
    components = graphs.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted(components) == [(node, node % 3) for node in range(3, 90)]


@pytest.mark.parametrize("spokes", [0, 80])
def test_shortest_path_lengths(spark, spokes):
    edges = {(node, (node + 1) % 11) for node in range(11)} | {(3, 7), (4, 4)}
    edges |= {
        edge for spoke in range(100, 100 + spokes) for edge in ((0, spoke), (spoke, 0))
    }
    expected = []
    for origin in {origin for origin, _ in edges}:
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(origin, target, hops) for target in frontier]
    assert collect_sorted(
        graphs.shortest_path_lengths(
            create_small_df(spark, edges, "origin bigint, target bigint")
        )
    ) == sorted(expected)
