"""Graph algorithms built on iterative joins. Each iteration is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import Materialized, materialize
from logkiln.operators.skew import join_lookup

# Broadcast joins add no stage, so it is cheap to chain several in one iteration.
_MAX_BROADCAST_JUMPS = 7

# Use path doubling while it is expected to generate at most this many candidates per known path.
_CANDIDATES_PER_PATH = 32


def find_roots(parent_links: DataFrame) -> Materialized:
    """Return (`node`, `root`, `depth`) for each node in `parent_links` (`node`, `parent`; one row per node).

    A root is an id with no parent link. Root and depth are null for nodes whose ancestor chain enters a cycle.
    Uses pointer jumping, so each iteration at least doubles the distance covered.
    """
    ancestors = materialize(
        parent_links.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
        )
    )
    stride, should_continue = 1, ancestors.rows > 0
    while should_continue:
        lookup = ancestors.narrowed(
            lambda df: df.toDF(
                "ancestor", "next_ancestor", "next_depth", "next_arrived"
            )
        )
        num_jumps = _MAX_BROADCAST_JUMPS if lookup.is_small else 1
        pending_df = ancestors.frame.filter("NOT arrived")
        for _ in range(num_jumps):
            pending_df = join_lookup(
                pending_df, lookup, ["ancestor"], ["node"], "left"
            ).selectExpr(
                "node",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        ancestors = materialize(
            ancestors.frame.filter("arrived").union(pending_df),
            deepest="max(if(arrived, depth, 0))",
            done="bool_and(arrived)",
        )
        stride *= num_jumps + 1
        # Every node with depth below `stride` is resolved. Depths are contiguous, so if none has depth `stride - 1`,
        # all unresolved nodes lead into cycles.
        should_continue = (
            not ancestors.metrics["done"] and ancestors.metrics["deepest"] == stride - 1
        )
    return ancestors.narrowed(
        lambda df: df.selectExpr(
            "node",
            "if(arrived, ancestor, NULL) AS root",
            "if(arrived, depth, NULL) AS depth",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for the undirected `edges` (`a`, `b`), where `root` is the component's smallest node.

    Roots themselves are omitted. Each iteration links every node to its smallest neighbour with a lower id and
    contracts the resulting trees to their roots, until no edges remain.
    """
    remaining = _canonicalize_edges(edges)
    components = remaining.frame.toDF("node", "root").filter("false")
    while remaining.rows:
        roots = find_roots(
            remaining.frame.groupBy("a").agg(F.min("b")).toDF("node", "parent")
        )
        components = _replace_with_root(components, "root", "node", roots).unionByName(
            roots.frame.select("node", "root")
        )
        remaining = _canonicalize_edges(
            _replace_with_root(
                _replace_with_root(remaining.frame, "a", "b", roots), "b", "a", roots
            )
        )
    return components.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> Materialized:
    return materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_root(
    pairs: DataFrame, node_col: str, other_col: str, roots: Materialized
) -> DataFrame:
    root_lookup = roots.narrowed(
        lambda df: df.selectExpr(f"node AS {node_col}", "root AS _root")
    )
    joined = join_lookup(pairs, root_lookup, [node_col], [other_col], "left")
    return joined.selectExpr(f"coalesce(_root, {node_col}) AS {node_col}", other_col)


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return (`origin`, `target`, `hops`) for the shortest path between every connected pair of different nodes.

    `edges` (`origin`, `target`) must be distinct. Once all paths of up to n hops are known, any longer shortest path
    starts with one of exactly n hops, so only that frontier is extended. Extending it by every known path doubles n
    and covers long chains in few iterations. When the frontier per origin is large, doubling would mostly produce
    duplicate targets, so it is extended by one edge instead.
    """

    def materialize_paths(paths: DataFrame, max_hops: int) -> Materialized:
        return materialize(
            paths,
            longest=f"count_if(hops = {max_hops})",
            origins="approx_count_distinct(origin)",
        )

    direct_paths = materialize_paths(
        edges.filter("origin != target").selectExpr("origin", "target", "1 AS hops"), 1
    )
    paths, max_hops = direct_paths, 1
    while paths.metrics["longest"]:
        use_doubling = (
            paths.metrics["longest"] <= _CANDIDATES_PER_PATH * paths.metrics["origins"]
        )
        lookup = (paths if use_doubling else direct_paths).narrowed(
            lambda df: df.withColumnRenamed("origin", "via")
        )
        frontier = paths.frame.filter(f"hops = {max_hops}").selectExpr(
            "origin", "target AS via"
        )
        # High-degree nodes can cause a large join fan-out, so repartition even a small frontier across all cores.
        frontier = frontier.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "origin", "via"
        )
        extended = join_lookup(frontier, lookup, ["via"], ["origin"]).selectExpr(
            "origin", "target", f"hops + {max_hops}"
        )
        candidates = paths.frame.union(extended.filter("origin != target"))
        max_hops += max_hops if use_doubling else 1
        paths = materialize_paths(
            candidates.groupBy("origin", "target").agg(F.expr("min(hops) AS hops")),
            max_hops,
        )
    return paths.frame
