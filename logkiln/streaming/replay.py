"""Replay stored rows through a streaming job to backfill its table or test it against real traffic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.times import timestamp_literal
from logkiln.store.folders import Folder

INCREMENTS = 3


class StreamReplay:
    """Replay `rows` as a file stream, split by `timestamp_col` into chronological increments of similar size."""

    def __init__(
        self, rows: DataFrame, timestamp_col: str, num_increments: int = INCREMENTS
    ) -> None:
        spark = rows.sparkSession
        temp_dir = Folder.temporary(spark, "replay")
        self._waiting = temp_dir / "waiting"
        self._arrived = (temp_dir / "arrived").make()

        quantiles = [i / num_increments for i in range(1, num_increments + 1)]
        bounds = (
            rows.agg(
                F.percentile_approx(timestamp_col, quantiles, accuracy=100)
            ).first()[0]
            or []
        )
        increment = " + ".join(
            [
                "1000",
                *[
                    f"int({timestamp_col} > {timestamp_literal(bound)})"
                    for bound in bounds
                ],
            ]
        )
        rows.withColumn("increment", F.expr(increment)).write.partitionBy(
            "increment"
        ).parquet(self._waiting.uri)
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._arrived.uri, recursiveFileLookup=True
        )

    def play(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Publish increments one at a time, calling `start_query` after each to resume from the checkpoint."""
        for partition in self._waiting.names("increment="):
            (self._waiting / partition).publish_as(
                self._arrived / partition.removeprefix("increment=")
            )
            start_query().awaitTermination()
