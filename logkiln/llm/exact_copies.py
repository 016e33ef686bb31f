"""Sort-based exact deduplication. Sorting makes identical texts adjacent, where they are compared in full.

The normalised texts are range-partitioned on sampled boundaries, and Spark's external sort orders each partition. The
partition key must be short, so it consists of a text prefix, a hash of the full text, and the row id. The hash avoids
skew from common prefixes, and the id avoids skew from very large duplicate groups. Neither is used to test equality.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import limit_arrow_batch_size
from logkiln.llm.corpus import sanitise_text
from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPLITTER_BYTES = 16


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept`, and the SHA-256 `digest` of its normalised text.

    Among rows whose texts are equal after `normalise`, exactly one is `kept`: the one with the smallest or largest id.
    Fully identical rows also count as duplicates, so only one is kept. A null id is kept only if its group has no
    non-null id. Null and empty texts form one group. Other columns are ignored.
    """
    runs = _sorted_runs(docs, keep, normalise, carries_rows=False)
    members = runs.select(
        "keep_id",
        "group_size",
        "leads",
        "carried",
        F.posexplode("members").alias("place", "doc_id"),
    )
    return members.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "leads AND place = 0 AS kept",
        "carried AS digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged. Texts are shuffled once."""
    return (
        _sorted_runs(docs, keep, normalise, carries_rows=True)
        .filter("leads")
        .select("carried.*")
    )


def _sorted_runs(
    docs: DataFrame, keep: KeepStrategy, normalise: Normaliser, carries_rows: bool
) -> DataFrame:
    """Return one row per run of consecutive duplicates, with its ids in `members` and first row or digest in `carried`.

    A duplicate group may span several runs. They share its `keep_id` and `group_size`, and `leads` marks the run that
    contains the row to keep.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        F.struct("*" if carries_rows else ["doc_id", "text"]).alias("row")
    )
    content_cols = {"content": normalise(sanitise_text("row.text")).cast("binary")}
    keyed = rows.withColumns(content_cols).select(
        F.substring("content", 1, _SPLITTER_BYTES).alias("lead"),
        F.xxhash64("content").alias("spread"),
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        "row",
    )
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    sorted_rows = (
        keyed.repartitionByRange("lead", "spread", id_order)
        .withColumns(content_cols)
        .sortWithinPartitions("lead", "spread", "content", id_order, "row.text")
    )
    # Mark the UDF nondeterministic so that the optimizer keeps it directly after the sort.
    collect_runs = F.arrow_udf(
        _fold_neighbours, "members array<bigint>, is_open boolean"
    ).asNondeterministic()
    run_starts = sorted_rows.withColumn(
        "folded", collect_runs("spread", "doc_id", "content")
    ).filter("size(folded.members) > 0")
    runs = run_starts.selectExpr(
        "folded.members",
        "if(folded.is_open, content, NULL) AS open_content",
        f"{'row' if carries_rows else 'unhex(sha2(content, 256))'} AS carried",
        "monotonically_increasing_id() AS run",
    )
    return _merge_boundary_runs(materialize(runs).frame, keep)


def _fold_neighbours(spreads: pa.Array, ids: pa.Array, content: pa.Array) -> pa.Array:
    """Collect the ids of each run in a sorted batch into `members` on the run's first row.

    `is_open` marks runs that may cross a batch boundary. No text is returned to Spark, because streaming megabytes in
    both directions at once can deadlock a task and its Python worker.
    """
    hashes = spreads.to_numpy()
    content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
        zero_copy_only=False
    )
    run_offsets = np.flatnonzero(np.concatenate([[True], content_changed, [True]]))
    members = pa.ListArray.from_arrays(
        run_offsets[np.searchsorted(run_offsets, np.arange(len(ids) + 1))], ids
    )
    is_open = pa.array((hashes == hashes[0]) | (hashes == hashes[-1]))
    return pa.StructArray.from_arrays([members, is_open], ["members", "is_open"])


def _merge_boundary_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Resolve runs into duplicate groups. Runs at batch boundaries, about two per batch, are grouped by full text."""
    interior_runs = runs.filter("open_content IS NULL").selectExpr(
        "members",
        "carried",
        "members[0] AS keep_id",
        "bigint(size(members)) AS group_size",
        "true AS leads",
    )
    boundary_runs = runs.filter("open_content IS NOT NULL")
    sort_key = f"struct(members[0] IS NULL, {'' if keep == 'smallest' else '~'}members[0], run)"
    groups = boundary_runs.groupBy("open_content").agg(
        F.expr(f"min_by(members[0], {sort_key}) AS keep_id"),
        F.expr(f"min_by(run, {sort_key}) AS leading_run"),
        F.expr("sum(size(members)) AS group_size"),
    )
    joined = join_lookup(boundary_runs, materialize(groups), ["open_content"], ["run"])
    return interior_runs.union(
        joined.selectExpr(
            "members", "carried", "keep_id", "group_size", "run = leading_run"
        )
    )
