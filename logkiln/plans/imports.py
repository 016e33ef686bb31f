"""Import logs from another warehouse and assign them new ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.operators.id_sets import IdDifference, IdSet
from logkiln.operators.numbering import assign_ids
from logkiln.operators.silver import ROW_KEY
from logkiln.operators.skew import join_salted
from logkiln.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from logkiln.store.warehouse import Warehouse

ID_MAP_TABLE = "imported_ids"
ORPHANS_TABLE = "imported_orphans"

ORIGIN_SCHEMA = StructType().add("imported_from", "string").add("old_id", "long")
ID_MAP_SCHEMA = StructType(ORIGIN_SCHEMA.fields[:]).add("id", "long")

log = logging.getLogger(__name__)


class WarehouseImport:
    """Imports the declared schema columns of `other` into `target` without modifying `other`.

    Bronze, the id map and Silver are written separately, and a job can fail between the writes. The `ORIGIN_SCHEMA`
    columns are therefore added to Bronze and used to restore the id map before anything else is imported.
    """

    def __init__(self, target: Warehouse, other: Warehouse) -> None:
        if target.folder.uri == other.folder.uri:
            raise ValueError("a warehouse cannot be imported into itself")
        self._records = other.bronze.read().select(BRONZE_SCHEMA.names)
        self._parses = other.silver.read().select(SILVER_SCHEMA.names)
        self._target = target.init()
        self._origin = F.lit(other.folder.uri)
        self._map = target.table(ID_MAP_TABLE, ID_MAP_SCHEMA).create()
        target.bronze.add_columns(ORIGIN_SCHEMA)

    def id_map(self) -> DataFrame:
        """Return the `old_id` and new `id` of every record imported so far."""
        return self._own(self._map.read()).select("old_id", "id")

    def rows(self) -> DataFrame:
        """Return the target's imported Bronze rows left-joined to Silver. Pending rows have null Silver columns."""
        return self._own(self._target.bronze.read()).join(
            self._target.silver.read().select(SILVER_SCHEMA.names), "id", "left"
        )

    def run(self) -> int:
        """Import the rows missing from the target, and return the number of Bronze rows added.

        New ids preserve the original order. Nothing is reparsed, and Silver rows without a Bronze row are quarantined
        in the `imported_orphans` table.
        """
        bronze = self._target.bronze
        silver = self._target.silver
        previously_imported = self._own(bronze.read())
        after_id = bronze.highest_id()
        self._map.append(previously_imported.join(self._map.read(), "id", "left_anti"))
        is_first_import = self.id_map().isEmpty()

        new_records = (
            self._records.filter("id IS NOT NULL")
            if is_first_import
            else self._unmapped(self._records)
        )
        renumbered_df = assign_ids(
            new_records.withColumnRenamed("id", "old_id"), ["old_id"], after_id
        )
        load = bronze.append(renumbered_df.withColumn("imported_from", self._origin))
        self._map.append(load.frame)

        # Only an orphaned Silver row can already have one of the new ids, so this filter normally skips every file.
        pending = IdSet(silver.read().filter(F.col("id") > after_id)).drop(load.frame)
        if not is_first_import:
            pending = pending.unionByName(
                IdDifference(previously_imported, silver.read()).missing()
            )
        silver_count, unmatched_count = self._append_parses(
            pending.select("id", "old_id")
        )

        candidates = self._parses.withColumn("imported_from", self._origin)
        quarantine = self._target.side_table(ORPHANS_TABLE, candidates)
        quarantined_count = 0
        if unmatched_count:
            orphans = self._unmapped(candidates).join(
                quarantine.read(), ["imported_from", *ROW_KEY], "left_anti"
            )
            quarantined_count = quarantine.append(orphans).rows
        log.info(
            "imported %d Bronze and %d Silver rows; set %d aside",
            load.rows,
            silver_count,
            quarantined_count,
        )
        return load.rows

    def _append_parses(self, pending: DataFrame) -> tuple[int, int]:
        """Append the source Silver rows that match `pending`, and return the appended and unmatched row counts."""
        source_silver = self._parses.filter("id IS NOT NULL").withColumnRenamed(
            "id", "old_id"
        )
        observation = Observation()
        renumbered_df = join_salted(
            source_silver, pending, ["old_id"], ["old_id", "parsed_at"], "left"
        )
        observed_df = renumbered_df.observe(
            observation, F.expr("count_if(id IS NULL) AS left_over")
        )
        return (
            self._target.silver.append(observed_df.filter("id IS NOT NULL")).rows,
            observation.get["left_over"],
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("imported_from") == self._origin)

    def _unmapped(self, df: DataFrame) -> DataFrame:
        """Return the source warehouse rows in `df` whose id is not in the id map."""
        return IdDifference(df, self.id_map().selectExpr("old_id AS id")).missing()
