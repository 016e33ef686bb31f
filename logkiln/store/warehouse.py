"""The warehouse: the Bronze and Silver layers and the side tables that jobs store alongside them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from logkiln.functions.text import quoted
from logkiln.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from logkiln.store.folders import Folder
from logkiln.store.table import ReclaimResult, Table

# Default namespace and table names of the layers.
NAMESPACE = "logging"
BRONZE_TABLE = "raw_logs"
SILVER_TABLE = "structured_logs"

DEFAULT_LIMIT = 20

_REGISTRATION_MARKER_PREFIX = "_registered-in-"


class Warehouse:
    """The tables under `<root>/<namespace>`. Opening a warehouse writes nothing; all its state is in those folders."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = NAMESPACE
    ) -> None:
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.folder = Folder.for_tables(spark, root) / namespace
        self.bronze = Table(
            spark,
            self.folder / BRONZE_TABLE,
            BRONZE_SCHEMA,
            days=("ingest_date", "ingested_at"),
        )
        self.silver = Table(
            spark,
            self.folder / SILVER_TABLE,
            SILVER_SCHEMA,
            days=("parse_date", "parsed_at"),
        )
        self._layers = {BRONZE_TABLE: self.bronze, SILVER_TABLE: self.silver}
        for name, table in self._layers.items():
            table.after_change = partial(self._refresh_catalog, name)

    def init(self) -> Warehouse:
        """Create the namespace and both layers if they do not exist. Existing data is preserved."""
        self.bronze.create()
        self.silver.create()
        return self

    def table(self, name: str, schema: StructType) -> Table:
        """Return a handle to a table in this namespace. The table need not exist yet."""
        return Table(self.spark, self.folder / name, schema)

    def side_table(self, name: str, template_df: DataFrame) -> Table:
        """Return a table that can store `template_df`, creating it or adding columns as needed. All are nullable."""
        schema = StructType(
            [StructField(column.name, column.dataType) for column in template_df.schema]
        )
        table = self.table(name, schema).create()
        table.add_columns(schema)
        return table

    @property
    def superseded(self) -> list[str]:
        """The `Table.superseded` folders of both layers and all side tables."""
        return [
            path
            for table in self._stored_tables().values()
            for path in table.superseded
        ]

    def reclaim(self) -> dict[str, ReclaimResult]:
        """Run `Table.reclaim` on both layers and all side tables, and return the results by table name."""
        return {name: table.reclaim() for name, table in self._stored_tables().items()}

    def _stored_tables(self) -> dict[str, Table]:
        tables = {name: self.table(name, StructType()) for name in self.folder.names()}
        return {name: table for name, table in tables.items() if table.exists()}

    def show(self, layer: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
        """Return the first rows of the `bronze` or `silver` layer; see `get_first_rows`."""
        layers = {"bronze": self.bronze, "silver": self.silver}
        if layer not in layers:
            raise ValueError(f"unknown layer {layer!r}; choose bronze or silver")
        return get_first_rows(layers[layer].read(), limit)

    def describe(self) -> DataFrame:
        """Profile both layers, one row per column: ordinal position, type, required flag, row count and null count."""
        return _describe(BRONZE_TABLE, self.bronze).union(
            _describe(SILVER_TABLE, self.silver)
        )

    def register(self, database: str | None = None) -> Warehouse:
        """Register both layers as external tables in the session catalog, so they can be queried with SQL.

        `database` defaults to the namespace. Its name is recorded as a marker in the warehouse folder, so later writes
        from any process that shares the catalog keep the entries up to date.
        """
        database = database or self.namespace
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{database}` LOCATION {quoted(self.folder.uri)}"
        )
        for name, table in self._layers.items():
            _register_in_catalog(table, f"`{database}`.{name}")
        (self.folder / f"{_REGISTRATION_MARKER_PREFIX}{database}").make()
        return self

    def unregister(self) -> None:
        """Drop both layers from the catalog. They are external tables, so their files are not deleted."""
        for layer in self._layers:
            for name in self._catalog_names(layer):
                self.spark.sql(f"DROP TABLE {name}")

    def _catalog_names(self, layer: str) -> list[str]:
        names = [
            f"`{marker.removeprefix(_REGISTRATION_MARKER_PREFIX)}`.{layer}"
            for marker in self.folder.names(_REGISTRATION_MARKER_PREFIX)
        ]
        return [
            name
            for name in names
            if _get_registered_location(self.spark, name)
            == self._layers[layer].folder.uri
        ]

    def _refresh_catalog(self, layer: str) -> None:
        for name in self._catalog_names(layer):
            _register_in_catalog(self._layers[layer], name)


def get_first_rows(df: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the `limit` rows with the lowest ids, breaking ties by `parsed_at`. `None` returns all rows, unsorted."""
    if limit is None:
        return df
    if limit < 0:
        raise ValueError("the limit must not be negative")
    return df.orderBy(
        *[name for name in ("id", "parsed_at") if name in df.columns]
    ).limit(limit)


def _describe(name: str, table: Table) -> DataFrame:
    profile_exprs = [
        f"struct('{name}' AS table_name, '{column.name}' AS column_name, {ordinal} AS ordinal, "
        f"'{column.dataType.simpleString()}' AS data_type, {not column.nullable} AS required, "
        f"count(*) AS row_count, count(*) - count(`{column.name}`) AS null_count)"
        for ordinal, column in enumerate(table.schema, start=1)
    ]
    return (
        table.read()
        .selectExpr(f"array({', '.join(profile_exprs)}) AS columns")
        .selectExpr("inline(columns)")
    )


def _get_registered_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('logkiln.home')").first()["value"]


def _to_location_glob(locations: Sequence[str]) -> str:
    """Return a glob pattern that matches exactly `locations`. A single location is returned unchanged."""
    if len(locations) == 1:
        return locations[0]
    prefix, separator, _ = commonprefix(locations).rpartition("/")
    if not separator or prefix.endswith("/"):
        raise ValueError(
            "the table holds adopted files of another file system; compact it before registering it"
        )
    suffixes = (
        re.sub(r"[\\{},*?\[\]]", r"\\\g<0>", location[len(prefix) + 1 :])
        for location in locations
    )
    return f"{prefix}/{{{','.join(suffixes)}}}"


def _register_in_catalog(table: Table, name: str) -> None:
    spark = table.spark
    schema = table.schema
    table_uri = table.folder.uri
    location = _to_location_glob(table.locations)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION {quoted(location)} TBLPROPERTIES ('logkiln.home' = {quoted(table_uri)})"
        )
        return
    if _get_registered_location(spark, name) != table_uri:
        raise ValueError(f"the catalog's table {name} is not the one at {table_uri}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
    registered_columns = spark.table(name).columns
    new_columns = StructType(
        [column for column in schema if column.name not in registered_columns]
    )
    if new_columns.names:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
    spark.catalog.refreshTable(name)
