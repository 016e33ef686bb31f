"""Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

Documents are first deduplicated by shingle set. A Chosen Path search over MinHash signatures then groups the sets that
may be similar. Only the texts of these candidates are read again and compared exactly within their group. The full
list of similar pairs is never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import with_computed_columns
from logkiln.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from logkiln.llm.corpus import row_key, sanitise_text
from logkiln.llm.group_links import compute_exact_links
from logkiln.llm.shingles import SIGNATURE_SCHEMA, Shingler
from logkiln.llm.words import ALPHANUMERIC_CATEGORIES, alphabet
from logkiln.operators.evaluation import materialize, measure_stored, save
from logkiln.operators.graphs import connected_components
from logkiln.operators.skew import join_lookup
from logkiln.store.folders import Folder, scratch_scope

_FIRST_ROW = "min(struct(key.doc_id IS NULL, key)).key"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle is `shingle_words` consecutive words, and a word is a lowercased run of letters and digits. A link exactly
    at the threshold is found with probability at least `recall`, which rises with similarity. There are no false
    positives. `bucket_limit` is the number of sets that one task compares by brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 512


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`, the number of other rows linked to it.

    A cluster is a connected component of the link graph. Its `class_id` is its smallest id, or null if all its ids are
    null. Fully identical rows are linked like any other duplicates. A text shorter than one shingle is linked only to
    texts with the same words, and a text that is null or has no words is never linked. Other columns are ignored.
    """
    return _cluster_documents(docs, config).selectExpr(
        "key.doc_id", "first_key.doc_id AS class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each `jaccard_join` cluster, with all columns unchanged."""
    output_folder = Folder.temporary(docs.sparkSession, "surplus")
    with scratch_scope():
        linked_docs = _cluster_documents(docs, config).filter("n_links > 0")
        key_counts = linked_docs.groupBy(
            "key", F.expr("key = first_key AS is_first")
        ).count()
        duplicate_keys = save(
            key_counts.filter("NOT is_first OR count > 1"), output_folder.uri
        )
    lookup = measure_stored(duplicate_keys)
    flagged = docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(
        lookup.join_side, "key", "left"
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicate_keys.filter("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("is_first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, the key of its cluster's representative as `first_key`, and `n_links`."""
    search_config = ChosenPathConfig.reaching(config.recall, config.threshold)
    shingler = Shingler(config.shingle_words, alphabet(ALPHANUMERIC_CATEGORIES))
    texts = docs.select(row_key().alias("key"), sanitise_text().alias("text"))
    with_signatures = with_computed_columns(
        texts, F.col("text"), shingler.summaries, SIGNATURE_SCHEMA
    )
    signatures = materialize(
        with_signatures.withColumn("bytes", F.octet_length("text")).drop("text")
    ).frame
    by_set = signatures.filter("set_key IS NOT NULL").groupBy("set_key")
    first_aggs = [F.first(name).alias(name) for name in ("samples", "sketch", "bytes")]
    sets = materialize(
        by_set.agg(
            F.expr(f"{_FIRST_ROW} AS key"), F.count("*").alias("copies"), *first_aggs
        )
    ).frame

    groups = _connected_components(
        find_candidate_edges(sets, search_config, config.bucket_limit)
    )
    candidates = materialize(
        sets.select("set_key", "key", "copies", "bytes").join(groups, "set_key")
    )
    members = materialize(
        texts.join(candidates.join_side, "key").drop("key").dropDuplicates(["set_key"])
    ).frame
    verified_edges = materialize(
        compute_exact_links(
            members, sets, shingler, config.threshold, config.bucket_limit
        )
    ).frame
    link_counts = verified_edges.groupBy(F.col("a").alias("set_key")).agg(
        F.sum("links").alias("links")
    )
    linked_sets = materialize(
        candidates.frame.drop("root")
        .join(link_counts, "set_key")
        .join(_connected_components(verified_edges), "set_key")
    ).frame
    clusters = materialize(
        linked_sets.groupBy("root").agg(F.expr(f"{_FIRST_ROW} AS class_key"))
    )
    clustered_sets = join_lookup(linked_sets, clusters, ["root"], ["set_key"]).select(
        "set_key", "class_key", "links"
    )
    set_results = sets.join(clustered_sets, "set_key", "left").selectExpr(
        "set_key",
        "coalesce(class_key, key) AS first_key",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    joined = join_lookup(
        signatures,
        materialize(set_results.filter("n_links > 0")),
        ["set_key"],
        ["key"],
        "left",
    )
    return joined.selectExpr(
        "key",
        "coalesce(first_key, key) AS first_key",
        "coalesce(n_links, 0) AS n_links",
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return the `set_key` and component `root` of every set that has an edge."""
    pairs = connected_components(edges).selectExpr(
        "explode(array(node, root)) AS set_key", "root"
    )
    return pairs.dropDuplicates(["set_key"])
