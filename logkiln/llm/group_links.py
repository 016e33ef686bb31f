"""Exact similarity verification within candidate groups, producing link counts and a spanning forest instead of pairs.

Each group is hash-partitioned into blocks of bounded size, and each pair of blocks is a tile for one task. A very large
group nearly always consists of near-duplicates of one text. Jaccard distance obeys the triangle inequality, so all
members within half the maximum distance of the group's centroid are linked to each other. Links within this *core* are
counted without pairwise comparison, and only tiles with a block of non-core (*fringe*) members are needed.

A very large group may also be a chain, such as the revisions of a page, in which each member is similar to only a few
others. In that case a member is sent only to tiles where it shares a MinHash with the other block, so the work scales
with the number of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import SLICE_SIZE, slice_by_size
from logkiln.llm.chosen_path import local_connected_components, sampled_shingle
from logkiln.llm.shingles import NUM_MINHASHES, Shingler, count_shared_shingles
from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup

_BLOCK_BYTES = 2 * 2**20

# Up to this many fringe blocks, replicating a member to all of its tiles is cheaper than pruning them.
_FEW_BLOCKS = 8
# Target probability that two linked sets share none of the checked MinHashes. Determines how many are checked.
_MISS_PROBABILITY = 1e-12


def compute_exact_links(
    members: DataFrame,
    sets: DataFrame,
    shingler: Shingler,
    threshold: float,
    sets_per_block: int,
) -> DataFrame:
    """Return rows (`a`, `b`, `links`) for materialized `members` (group `root`, `set_key`, `copies`, `bytes`, `text`).

    Two sets are linked if their similarity is at least `threshold`. The `links` of a set `a` sum to the total `copies`
    of all sets linked to it, and the edges (`a`, `b`) have the same connected components as the full link graph.
    `sets` provides the `samples` of every `set_key`.
    """
    flagged = _with_core_flag(members, shingler, threshold, sets_per_block)
    groups = flagged.groupBy("root").agg(
        _count_blocks("NOT is_core", sets_per_block).alias("fringe_blocks"),
        _count_blocks("is_core", sets_per_block).alias("core_blocks"),
        F.expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
        F.expr("min(set_key) FILTER (WHERE is_core) AS core_anchor"),
    )
    needs_pruning = f"fringe_blocks > {_FEW_BLOCKS}"
    group_stats = materialize(groups, wide=f"count_if({needs_pruning})")
    with_stats = join_lookup(flagged, group_stats, ["root"], ["set_key"])
    core_links = with_stats.filter("is_core").selectExpr(
        "set_key", "core_anchor", "core_copies - copies AS links"
    )

    block_expr = "if(is_core, fringe_blocks + pmod(hash(set_key), core_blocks), pmod(hash(set_key), fringe_blocks))"
    other_blocks_expr = "sequence(0, fringe_blocks + if(is_core, 0, core_blocks) - 1)"
    with_blocks = with_stats.filter("fringe_blocks > 0").selectExpr(
        "*", f"{block_expr} AS block"
    )
    replicated = with_blocks.filter(f"NOT {needs_pruning}").selectExpr(
        "*", f"explode({other_blocks_expr}) AS other"
    )
    if group_stats.metrics["wide"]:
        replicated = replicated.unionByName(
            _with_neighbouring_blocks(
                with_blocks.filter(needs_pruning), sets, threshold
            )
        )
    tile_key_exprs = [
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
    ]
    tiles = replicated.selectExpr(
        "root", *tile_key_exprs, "block", "set_key", "copies", "text"
    )
    tile_links = tiles.groupBy("root", "left_block", "right_block").applyInArrow(
        lambda tile: _compare(tile, shingler, threshold),
        "a binary, b binary, links bigint",
    )
    return tile_links.union(core_links).filter("links > 0")


def _with_neighbouring_blocks(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Replicate each member for every `other` block with a set that shares one of its MinHashes, unless both are core."""
    required_hashes = math.ceil(
        math.log(_MISS_PROBABILITY, max(1 - threshold, _MISS_PROBABILITY))
    )
    minhash_indices = map(F.lit, range(min(required_hashes, NUM_MINHASHES)))
    bucket_keys = F.array(
        *[
            F.xxhash64("root", index, sampled_shingle(index))
            for index in minhash_indices
        ]
    )
    signatures = members.select("set_key", "root", "is_core", "block").join(
        sets.select("set_key", "samples"), "set_key"
    )
    bucketed = materialize(
        signatures.select(
            "set_key", "is_core", "block", F.explode(bucket_keys).alias("pick")
        )
    ).frame
    postings = bucketed.selectExpr(
        "pick",
        "block",
        "explode(if(is_core, array(false), array(false, true))) AS is_core",
    )
    blocks_by_bucket = materialize(
        postings.groupBy("pick", "is_core").agg(F.collect_set("block").alias("others"))
    )
    collisions = join_lookup(
        bucketed, blocks_by_bucket, ["pick", "is_core"], ["set_key"]
    )
    blocks_by_set = collisions.groupBy("set_key").agg(
        F.expr("array_distinct(flatten(collect_list(others))) AS others")
    )
    joined = members.join(materialize(blocks_by_set).join_side, "set_key")
    return joined.withColumn("other", F.explode("others")).drop("others")


def _count_blocks(condition: str, sets_per_block: int) -> Column:
    blocks_by_bytes = (
        f"sum(least(bytes / {_BLOCK_BYTES}, 1)) FILTER (WHERE {condition})"
    )
    return F.expr(
        f"int(ceil(greatest(count_if({condition}) / {sets_per_block}, {blocks_by_bytes})))"
    )


def _with_core_flag(
    members: DataFrame, shingler: Shingler, threshold: float, sets_per_block: int
) -> DataFrame:
    """Add `is_core`, which marks members near their group's centroid. Single-block groups need no core.

    Links are exact for any choice of centroid, so it is estimated from just one block.
    """
    block_counts = members.groupBy("root").agg(
        _count_blocks("true", sets_per_block).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"))
    if not large_groups.rows:
        return members.withColumn("is_core", F.lit(False))
    first_blocks = join_lookup(members, large_groups, ["root"], ["set_key"]).filter(
        "pmod(xxhash64(set_key), blocks) = 0"
    )
    centroids = first_blocks.groupBy("root").applyInArrow(
        lambda block: _compute_centroid(block, shingler), "root binary, centre binary"
    )
    with_centroids = join_lookup(members, materialize(centroids), ["root"], ["set_key"])
    core_keys = with_centroids.mapInArrow(
        partial(_flag_near_centroid, shingler, threshold), "set_key binary"
    )
    core_flags = materialize(core_keys.withColumn("is_core", F.lit(True)))
    return members.join(core_flags.join_side, "set_key", "left").fillna(
        False, "is_core"
    )


def _compute_centroid(block: pa.Table, shingler: Shingler) -> pa.Table:
    shingles, counts = np.unique(
        shingler.sets(block["text"]).values, return_counts=True
    )
    return pa.table(
        {
            "root": block["root"][:1],
            "centre": [shingles[2 * counts > len(block)].tobytes()],
        }
    )


def _flag_near_centroid(
    shingler: Shingler, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
        ):
            sets = shingler.sets(batch["text"][chunk])
            is_core = []
            for index, centroid_bytes in enumerate(batch["centre"][chunk].to_pylist()):
                shingles = sets[index]
                centroid = np.frombuffer(centroid_bytes, np.uint64)
                overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
                is_core.append(
                    2 * overlap / (len(shingles) + len(centroid) - overlap)
                    > 1 + threshold
                )
            yield batch[chunk].select(["set_key"]).filter(is_core)


def _compare(tile: pa.Table, shingler: Shingler, threshold: float) -> pa.Table:
    tile = tile.sort_by("set_key")
    sets = shingler.sets(tile["text"])
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlap = count_shared_shingles(sets, left, right)
    is_link = (
        overlap / (sets.sizes[left, None] + sets.sizes[right] - overlap) >= threshold
    ) & (left[:, None] != right)
    link_counts = np.zeros(len(sets), np.int64)
    link_counts[left], link_counts[right] = (
        is_link @ copies[right],
        copies[left] @ is_link,
    )
    rows, columns = np.nonzero(is_link)
    root_keys = tile["set_key"].take(
        local_connected_components(len(sets), left[rows], right[columns])
    )
    return pa.table({"a": tile["set_key"], "b": root_keys, "links": link_counts})
