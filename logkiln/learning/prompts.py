"""Selection of labelled records as few-shot examples for a language model, by Jaccard similarity of their tokens.

The search is exact and runs on distinct token sets, which are far fewer than the records. It uses prefix filtering:
with tokens ordered from rare to common, two similar sets must share a token in their prefixes. An initial probe on each
set's rarest token gives a lower bound on its top-k similarity, which shortens the prefix needed for the full probe.

Logs have a small vocabulary, so even a rare token occurs in many sets. Sets that share a token are therefore
partitioned into tiles of bounded size. A task scores a tile by matrix multiplication and emits only each set's top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup

NUM_EXAMPLES = 3
MIN_SIMILARITY = 0.5

# Matches ASCII alphanumeric runs that contain no digits, and single punctuation characters.
_TOKEN = r"(?<!\p{Alnum})\p{Alpha}++(?!\d)|\p{Punct}"

# Target number of sets on each side of a tile, and number of tokens per matrix multiplication.
_TILE_SETS = 1024
_TILE_TOKENS = 2048


def find_nearest_examples(
    records: DataFrame,
    examples: DataFrame,
    count: int = NUM_EXAMPLES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find the `count` most similar `examples` (`id`, `raw_text`, `label`) for each of `records` (`id`, `raw_text`).

    Self-matches are excluded. The result has `id`, `raw_text`, `place` (1-based rank), `similarity`, `example_id`,
    `example_text` and the example's `label`.
    """
    tokenized_records, tokenized_examples = (
        materialize(df.withColumn("tokens", _token_set())) for df in (records, examples)
    )
    # Keep one extra candidate throughout, because one example may be the record itself.
    k = count + 1
    capped_examples = materialize(
        _first(tokenized_examples.frame, ["tokens"], [F.col("id")], k)
    ).frame
    query_sets = _assign_set_ids(
        tokenized_records.frame.select("tokens").distinct(), "own"
    )
    example_sets = _assign_set_ids(
        capped_examples.groupBy("tokens").count().orderBy("tokens"), "other"
    )
    token_frequencies = materialize(
        example_sets.select(F.explode("tokens"))
        .groupBy("col")
        .count()
        .toDF("token", "uses")
    )

    def explode_prefix_tokens(rows: DataFrame, id_col: str) -> DataFrame:
        """Return one row per prefix token, where `left` is the fraction of its set from that token onward."""
        exploded_df = rows.select(
            id_col, F.size("tokens").alias("size"), F.explode("tokens").alias("token")
        )
        frequency_rank = F.row_number().over(
            Window.partitionBy(id_col).orderBy(F.desc("uses"), "token")
        )
        remaining_fraction = (frequency_rank / F.col("size")).alias("left")
        ranked_df = join_lookup(
            exploded_df, token_frequencies, ["token"], [id_col]
        ).select(id_col, "token", remaining_fraction)
        return materialize(
            ranked_df.filter(F.col("left") >= min_similarity).join(rows, id_col)
        ).frame

    index = explode_prefix_tokens(example_sets, "other")
    probes = explode_prefix_tokens(query_sets, "own")

    def find_top_k_sets(probe_df: DataFrame) -> DataFrame:
        candidate_pairs = _top_k_per_tile(
            materialize(probe_df).frame, index, k
        ).distinct()
        return _first(
            candidate_pairs, ["own"], [F.desc("similarity"), F.col("other")], k
        )

    rarest_token_probes = probes.groupBy("own", "tokens").agg(
        F.expr("max_by(token, left) AS token")
    )
    cumulative_count = F.expr("sum(count) OVER (PARTITION BY own ORDER BY place)")
    initial_matches = find_top_k_sets(
        rarest_token_probes.withColumn("floor", F.lit(float(min_similarity)))
    ).withColumn("reached", cumulative_count)
    lower_bounds = (
        initial_matches.filter(F.col("reached") >= k)
        .groupBy("own")
        .agg(F.max("similarity").alias("floor"))
    )
    pruned_probes = (
        probes.join(lower_bounds, "own", "left")
        .fillna(min_similarity, "floor")
        .filter("left >= floor")
    )

    example_cols = ["other", "id AS example_id", "raw_text AS example_text", "label"]
    example_lookup = materialize(
        capped_examples.join(example_sets, "tokens").selectExpr(*example_cols)
    )
    rank_order = [F.desc("similarity"), F.col("example_id")]
    matched_examples = join_lookup(
        materialize(find_top_k_sets(pruned_probes)).frame,
        example_lookup,
        ["other"],
        ["own"],
    ).drop("other", "count")
    top_examples = materialize(
        _first(matched_examples, ["own"], rank_order, k)
        .join(query_sets, "own")
        .drop("own")
    )
    record_matches = join_lookup(
        tokenized_records.frame.select("id", "raw_text", "tokens"),
        top_examples,
        ["tokens"],
        ["id"],
    )
    return _first(
        record_matches.filter("id != example_id").drop("tokens"),
        ["id"],
        rank_order,
        count,
    )


def _assign_set_ids(token_sets: DataFrame, name: str) -> DataFrame:
    """Materialize `token_sets` with a monotonically increasing id, which is cheaper to shuffle than the tokens."""
    return materialize(
        token_sets.withColumn(name, F.monotonically_increasing_id())
    ).frame


def _top_k_per_tile(probes: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """Return each probe's top `count` sets with similarity of at least `floor`, per block of its token's `index`.

    `probes` should already be materialized.
    """

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("token").agg(
            F.expr(f"ceil(count(*) / {_TILE_SETS}) AS {name}_blocks")
        )

    block_counts = materialize(
        count_blocks(probes, "own").join(count_blocks(index, "other"), "token")
    )

    def assign_tiles(
        rows: DataFrame, side: str, opposite_side: str, extra_col: str
    ) -> DataFrame:
        block = f"pmod(xxhash64({side}), {side}_blocks) AS {side}_block"
        opposite_blocks = f"explode(sequence(0L, {opposite_side}_blocks - 1)) AS {opposite_side}_block"
        return join_lookup(rows, block_counts, ["token"], [side]).selectExpr(
            "token", block, opposite_blocks, side, "tokens", extra_col
        )

    sides = assign_tiles(probes, "own", "other", "floor"), assign_tiles(
        index, "other", "own", "count"
    )
    tiles = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy("token", "own_block", "other_block")
    )
    return tiles.applyInArrow(
        lambda tile: _top_k_pairs(tile, count),
        "own long, other long, count long, similarity double",
    )


def _top_k_pairs(tile: pa.Table, count: int) -> pa.Table:
    """Return the top `count` pairs for each probe in one tile, breaking ties by lowest set id."""
    probes, candidates = (
        tile.filter(tile[side].is_valid()).sort_by(side) for side in ("own", "other")
    )
    similarities = _jaccard_matrix(
        probes["tokens"].combine_chunks(), candidates["tokens"].combine_chunks()
    )
    row_indices = np.arange(len(probes))
    shape = (len(probes), min(count, len(candidates)))
    top_indices = np.zeros(shape, np.int64)
    top_scores = np.zeros(shape)
    for rank in range(shape[1]):
        top_indices[:, rank] = best_indices = similarities.argmax(axis=1)
        top_scores[:, rank] = similarities[row_indices, best_indices]
        similarities[row_indices, best_indices] = -1
    meets_threshold = top_scores >= probes["floor"].to_numpy()[:, None]
    matches = (
        candidates.select(["other", "count"])
        .take(top_indices[meets_threshold])
        .append_column("similarity", [top_scores[meets_threshold]])
    )
    return matches.add_column(
        0, "own", probes["own"].take(np.nonzero(meets_threshold)[0])
    )


def _jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the token sets in `left` and `right`. No set may be empty."""
    token_sets = pa.concat_arrays([left, right])
    sizes = token_sets.value_lengths().to_numpy()
    set_indices = np.repeat(np.arange(len(token_sets)), sizes)
    token_ids = token_sets.flatten().dictionary_encode().indices.to_numpy()
    shared_tokens = np.intersect1d(
        token_ids[set_indices < len(left)], token_ids[set_indices >= len(left)]
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_tokens), _TILE_TOKENS):
        chunk = shared_tokens[start : start + _TILE_TOKENS]
        in_chunk = np.isin(token_ids, chunk)
        multi_hot = np.zeros((len(token_sets), len(chunk)), np.float32)
        multi_hot[
            set_indices[in_chunk], np.searchsorted(chunk, token_ids[in_chunk])
        ] = 1
        intersection_sizes += multi_hot[: len(left)] @ multi_hot[len(left) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )


def _token_set() -> Column:
    joined_tokens = F.lower(
        F.concat_ws(" ", F.regexp_extract_all("raw_text", F.lit(_TOKEN), 0))
    )
    return F.sort_array(
        F.array_remove(F.array_distinct(F.split(joined_tokens, " ")), "")
    )


def _first(
    rows: DataFrame, keys: list[str], order: list[Column], count: int
) -> DataFrame:
    """Return the top `count` rows per key, ranked in `place`. Spark pushes a limit this small below the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= count)
