"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from logkiln.store.folders import Folder
from logkiln.store.table import Table

_METADATA_FIELDS = [
    StructField("revision", LongType(), False),
    StructField("withdrawn", BooleanType(), False),
]


class UpsertTable:
    """A merge-on-read Parquet table whose upsert cost scales with the changes rather than the table size.

    Changed rows are appended with an increasing revision number, and reads return the latest revision per key. Every
    `compact_every` revisions the table is compacted to drop stale rows, which bounds the number of rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder | str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        columns = [StructField(column.name, column.dataType) for column in schema]
        self.revisions = Table(
            spark, folder, StructType([*columns, *_METADATA_FIELDS])
        ).create()
        self._columns = schema.names
        self._keys = list(keys)
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current().select(*self._columns)

    def upsert(
        self,
        changes_df: DataFrame,
        withdrawn: Column | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> int:
        """Upsert `changes_df`, which must have one row per key, and delete the keys where `withdrawn` is true."""
        revision = (self.revisions.mark("revision") or 0) + 1
        metadata_cols = {
            "revision": F.lit(revision),
            "withdrawn": F.lit(False) if withdrawn is None else withdrawn,
        }
        result = self.revisions.append(
            changes_df.withColumns(metadata_cols),
            {**(marks or {}), "revision": revision},
        )
        if result.rows and revision % self._compact_every == 0:
            self.revisions.rewrite(self._current())
        return result.rows

    def _current(self) -> DataFrame:
        revisions_df = self.revisions.read()
        value_struct = F.struct(
            *[name for name in revisions_df.columns if name not in self._keys]
        )
        latest_df = revisions_df.groupBy(*self._keys).agg(
            F.max_by(value_struct, "revision").alias("_latest")
        )
        return latest_df.select(*self._keys, "_latest.*").filter("NOT withdrawn")
