"""Ingestion reports. A *batch* is the set of Bronze rows with the same `source` and `ingested_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.strict_json import json_type, with_json_entries
from logkiln.functions.text import digest
from logkiln.functions.times import MINUTE, floor_time, seconds_between
from logkiln.operators.evaluation import materialize
from logkiln.operators.running import id_block, with_running_aggregates
from logkiln.operators.skew import join_lookup
from logkiln.sources.envelopes import clean_lines

BATCH_KEY = ("source", "ingested_at")

_FINGERPRINT_WORDS = 3


def ingest_ledger(bronze: DataFrame) -> DataFrame:
    """Return one row per batch with its size, id range and `gap_seconds` since the source's previous batch."""
    batches = bronze.groupBy(*BATCH_KEY).agg(
        F.expr("count(*) AS records"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
        F.expr("count(*) = max(id) - min(id) + 1 AS contiguous"),
        F.expr("sum(octet_length(raw_text)) AS text_bytes"),
    )
    with_previous = with_running_aggregates(
        materialize(batches).frame,
        ["source"],
        [floor_time("ingested_at", 10 * MINUTE)],
        ["ingested_at"],
        previous_at=("max", "ingested_at"),
    )
    return with_previous.withColumn(
        "gap_seconds", seconds_between("previous_at", "ingested_at")
    ).drop("previous_at")


def reingested_batches(bronze: DataFrame) -> DataFrame:
    """Find batches that duplicate an earlier batch's records in the same order, with the original's lowest id.

    A batch is never collected into a single task. Each record's SHA-256 is hashed with its position in the batch, and
    a regular aggregation combines those hashes into a 192-bit fingerprint.
    """
    digests = bronze.select(*BATCH_KEY, "id", digest("raw_text").alias("digest"))
    with_position = with_running_aggregates(
        digests, BATCH_KEY, [id_block("id")], ["id"], place=("sum", "1L")
    )
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, coalesce(place, 0), digest))"
        for seed in range(_FINGERPRINT_WORDS)
    ]
    batches = materialize(
        with_position.groupBy(*BATCH_KEY).agg(
            F.expr("min(id) AS first_id"),
            F.expr("count(*) AS records"),
            F.expr(f"concat_ws(':', count(*), {', '.join(hash_exprs)}) AS fingerprint"),
        )
    ).frame
    duplicates = _find_duplicates_with_original(
        batches, "fingerprint", "ingested_at", "first_id"
    )
    return duplicates.select("first_id", *BATCH_KEY, "records", "original_first_id")


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Find deliveries that are byte-identical to an earlier one and would create duplicates if loaded."""
    non_empty = deliveries.selectExpr(
        "*", "bigint(octet_length(content)) AS bytes"
    ).filter("bytes > 0")
    files = materialize(
        non_empty.select(
            "file_id", "path", "landed_at", "bytes", digest("content").alias("digest")
        )
    ).frame
    duplicates = _find_duplicates_with_original(files, "digest", "landed_at", "file_id")
    return duplicates.select(
        "file_id", "path", "landed_at", "bytes", "original_file_id"
    )


def _find_duplicates_with_original(
    df: DataFrame, hash_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Return all but the earliest row per `hash_col`, adding the earliest row's id as `original_<id_col>`."""
    groups = df.groupBy(hash_col).agg(
        F.expr("count(*) AS copies"),
        F.expr(f"min(struct({time_col}, {id_col})).{id_col} AS original_{id_col}"),
    )
    originals = materialize(groups.filter("copies > 1").drop("copies"))
    return join_lookup(df, originals, [hash_col], [id_col]).filter(
        f"{id_col} != original_{id_col}"
    )


def envelope_key_profile(lines: DataFrame) -> DataFrame:
    """Profile JSON `lines` by top-level key and value type: line count, file count and earliest landing time."""
    objects = with_json_entries(clean_lines(lines), "members", "line")
    entries = objects.select("file_id", "landed_at", F.inline_outer("members")).filter(
        "key IS NOT NULL"
    )
    return entries.groupBy(
        F.expr("key AS json_key"), F.expr(f"{json_type('value')} AS value_type")
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT file_id) AS file_count"),
        F.expr("min(landed_at) AS first_landed_at"),
    )
