"""Helpers for starting a streaming query with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logkiln.session import default_settings
from logkiln.store.folders import scratch_scope

CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# With dynamic allocation, a cluster may have very few executors when a query first starts.
_MIN_CLUSTER_PARTITIONS = 200


def start_query(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch's new or updated rows and its batch id.

    With `every`, such as `1 minute`, the query keeps running at that trigger interval. Without it, the query processes
    all available data and stops. Spark replays the last batch after a failure, so `write_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        stream_df.sparkSession, _state_store_settings(stream_df.sparkSession)
    ):
        return triggered_writer.foreachBatch(process_batch).start()


def _state_store_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for a RocksDB state store, which keeps state on disk so it can exceed memory.

    The state partition count cannot change after the first run, so it is derived from the number of cores.
    """
    cores = spark.sparkContext.defaultParallelism
    is_local = spark.sparkContext.master.startswith("local")
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        CHANGELOG_SETTING: "true",
        "spark.sql.shuffle.partitions": (
            cores if is_local else max(cores, _MIN_CLUSTER_PARTITIONS)
        ),
    }
