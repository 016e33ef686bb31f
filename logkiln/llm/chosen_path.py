"""Candidate generation for a set similarity join, using the Chosen Path algorithm.

A bucket of sets is split by sampling one shingle from each set with a shared MinHash function, so two sets collide
with a probability equal to their Jaccard similarity. Large buckets are split recursively, small ones are compared
by brute force on sketches, and enough independent runs are made to reach a target recall.
See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import sizes_to_offsets, slice_by_size, with_computed_columns
from logkiln.llm.shingles import (
    MINHASH_BYTES,
    NUM_MINHASHES,
    count_matching_minhashes,
    sketches_to_words,
)
from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup

_MAX_DEPTH = 12
_PROBE_SAMPLE_SIZE = 32
_PAIR_BATCH_SIZE = 2**21

# Stop splitting a bucket once its mean pairwise agreement reaches this fraction of `min_agreement`.
_DENSE_SHARE = 0.9


@dataclass(frozen=True)
class ChosenPathConfig:
    """Parameters of the Chosen Path search.

    Each of the `runs` starts by bucketing on one MinHash. A large bucket is then split `branches` times independently,
    on `stride` MinHashes at once. A pair in a small bucket is a candidate if its sketches match on at least
    `min_agreement` MinHashes.
    """

    runs: int
    branches: int
    stride: int
    min_agreement: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> ChosenPathConfig:
        """Return the config with the fewest runs that achieves `recall` for pairs with similarity exactly `threshold`.

        Assumes the worst case, where every bucket containing the pair is split to the maximum depth.
        """
        if not (0 < recall < 1 and 0 < threshold <= 1):
            raise ValueError(
                "recall must lie between 0 and 1, and threshold above 0 and at most 1"
            )
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (NUM_MINHASHES - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 4))

        stride = max(
            length for length in (1, 2, 3) if length == 1 or threshold**length >= 0.5
        )
        branches = math.ceil(1.5 / threshold**stride)
        match_rate = match_counts / NUM_MINHASHES
        survival_prob = 1.0
        for _ in range(_MAX_DEPTH):
            survival_prob = 1 - (1 - match_rate**stride * survival_prob) ** branches
        for runs in range(1, NUM_MINHASHES + 1):
            if (pmf * (1 - (1 - match_rate * survival_prob) ** runs))[
                min_agreement:
            ].sum() >= recall:
                return cls(runs, branches, stride, min_agreement)
        raise ValueError(
            f"a recall of {recall} is out of reach at threshold {threshold}"
        )


def find_candidate_edges(
    sets: DataFrame, config: ChosenPathConfig, bucket_limit: int
) -> DataFrame:
    """Return edges (`a`, `b`) between `set_key`s of the materialized `sets`, so that a path joins each candidate pair.

    Each bucket emits fewer edges than it has members, and no task receives a bucket larger than `bucket_limit`. If the
    members of a large bucket are so similar that splitting would only replicate it, they all become candidates instead.
    The same applies to a bucket that is still too large at the maximum depth, so no bucket is ever dropped.
    """
    root_paths = [
        F.xxhash64(F.lit(run), sampled_shingle(F.lit(run)))
        for run in range(config.runs)
    ]
    members = sets.select(
        "set_key", "sketch", F.explode(F.array(*root_paths)).alias("path")
    )
    small_bucket_dfs, edge_dfs = [], []
    for depth in range(_MAX_DEPTH + 1):
        large_buckets = materialize(
            members.groupBy("path").count().filter(F.col("count") > bucket_limit)
        )
        if not large_buckets.rows:
            small_bucket_dfs.append(members)
            break
        small_bucket_dfs.append(
            join_lookup(members, large_buckets, ["path"], ["set_key"], "left_anti")
        )
        large_bucket_members = materialize(
            join_lookup(members, large_buckets, ["path"], ["set_key"])
        ).frame
        should_split = (F.col("agreement") < _DENSE_SHARE * config.min_agreement) & (
            depth < _MAX_DEPTH
        )
        bucket_stats = materialize(
            _probe_large_buckets(large_bucket_members).withColumn(
                "splits", should_split
            ),
            splitting="count_if(splits)",
        )
        flagged = join_lookup(large_bucket_members, bucket_stats, ["path"], ["set_key"])
        edge_dfs.append(
            flagged.filter("NOT splits").selectExpr("set_key AS a", "anchor AS b")
        )
        if not bucket_stats.metrics["splitting"]:
            break
        members = _split_buckets(
            flagged.filter("splits").join(sets.select("set_key", "samples"), "set_key"),
            config,
        )

    by_path = (
        reduce(DataFrame.unionByName, small_bucket_dfs)
        .repartition("path")
        .groupBy("path")
    )
    small_buckets = by_path.agg(
        F.collect_list(F.struct("set_key", "sketch")).alias("members")
    ).filter("size(members) > 1")
    sorted_buckets = small_buckets.select(F.sort_array("members").alias("members"))
    small_bucket_edges = sorted_buckets.mapInArrow(
        partial(_compare_buckets, config.min_agreement), "a binary, b binary"
    )
    return reduce(DataFrame.union, edge_dfs, small_bucket_edges)


def sampled_shingle(number: Column) -> Column:
    """Extract the shingle selected by MinHash function `number` from the `samples` column."""
    return F.col("samples").substr(
        number.cast("int") * MINHASH_BYTES + 1, F.lit(MINHASH_BYTES)
    )


def _split_buckets(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each member to one child bucket per branch, using MinHashes selected by hashing its current path."""

    def build_child_path(branch: int) -> Column:
        step_hashes = (
            F.xxhash64("path", F.lit(branch), F.lit(step))
            for step in range(config.stride)
        )
        minhash_indices = (
            F.pmod(step_hash, F.lit(NUM_MINHASHES)) for step_hash in step_hashes
        )
        return F.xxhash64("path", F.lit(branch), *map(sampled_shingle, minhash_indices))

    paths = F.explode(F.array(*map(build_child_path, range(config.branches))))
    return materialize(members.select("set_key", "sketch", paths.alias("path"))).frame


def _probe_large_buckets(members: DataFrame) -> DataFrame:
    """Return each large bucket's smallest key as `anchor` and the mean pairwise `agreement` of a random sample."""
    probe = F.expr(
        f"collect_list(sketch) FILTER (WHERE pmod(xxhash64(set_key, path), count) < {_PROBE_SAMPLE_SIZE})"
    )
    buckets = members.groupBy("path").agg(
        F.min("set_key").alias("anchor"), probe.alias("probe")
    )
    return with_computed_columns(
        buckets, F.col("probe"), _mean_agreements, "agreement double"
    ).drop("probe")


def _mean_agreements(probes: pa.Array) -> list[list[float]]:
    match_counts = (
        count_matching_minhashes(
            sketches_to_words(probe.values), *np.triu_indices(len(probe), 1)
        )
        for probe in probes
    )
    return [[counts.sum() / max(len(counts), 1) for counts in match_counts]]


def _compare_buckets(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs within each bucket and yield a spanning forest of the candidate pairs.

    Comparisons are vectorised across buckets, in order of increasing index offset between the two members.
    """
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slice_by_size(sizes**2 // 2, _PAIR_BATCH_SIZE):
            members = batch["members"][chunk].flatten()
            sketch_words = sketches_to_words(members.field("sketch"))
            keys = members.field("set_key")
            bucket_ends = np.repeat(sizes_to_offsets(sizes[chunk])[1:], sizes[chunk])
            left, pairs = np.arange(len(members)), []
            for offset in range(1, sizes[chunk].max()):
                left = left[left + offset < bucket_ends[left]]
                matched = left[
                    count_matching_minhashes(sketch_words, left, left + offset)
                    >= min_agreement
                ]
                pairs.append([matched, matched + offset])
            roots = local_connected_components(len(members), *np.hstack(pairs))
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            yield pa.record_batch(
                {"a": keys.take(non_roots), "b": keys.take(roots[non_roots])}
            )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given in-memory edges from `left` to `right`.

    Callers number the nodes in key order, so each resulting star is rooted at its smallest key and
    `connected_components` converges on it in one pass instead of two.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
