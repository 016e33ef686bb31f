"""A Parquet table whose appends and rewrites are all or nothing.

Spark writes into a staging folder, which one rename then publishes:

    <table>/version-000000002/            the highest version is the table; a rewrite starts the next one
        load-000000000/*.parquet          one folder per append
        load-000000001/*.parquet
        load-000000001/_state.json        the schema and the high-water marks as of this load

A load, or each day folder of a load that has them, is a *part*. A rewrite replaces only the parts that it changes, and
the new version keeps the others where they are. Any engine can read the `locations` as ordinary Parquet. Published
files are never changed, and only `reclaim` removes any, so until then a DataFrame keeps seeing the table as it was when
it was read. Each table has one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.schemas import SchemaError, conform_to_schema
from logkiln.session import default_settings
from logkiln.store.folders import Folder

_STATE_FILE = "_state.json"
_PART_PATH_PATTERN = r"/(version-\d+/load-\d+(?:/[^/]*=[^/]*)?)/[^/]*$"

# Keep one writer open per output partition in each task, so rows are streamed instead of buffered for a sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}

# URIs of the loads written by this process. Only these can be reclaimed.
_own_loads: set[str] = set()


class VerificationError(RuntimeError):
    """A rewrite failed verification and was not committed."""


@dataclass
class _TableState:
    schema: dict
    version: int = 1
    load: int = 0
    adopted: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def version_name(self) -> str:
        return f"version-{self.version:09d}"

    @property
    def load_name(self) -> str:
        return f"load-{self.load:09d}"


@dataclass(frozen=True)
class LoadResult:
    """The result of a write: the number of `rows` written, and a `frame` that reads them back from the table."""

    rows: int
    frame: DataFrame


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's parts: all their `rows`, their `locations`, and the remaining parts in `others`.

    `highest_picked` is the maximum id among the rows that matched the slice's filter.
    """

    rows: DataFrame
    locations: list[str]
    others: list[str]
    highest_picked: int | None


@dataclass(frozen=True)
class ReclaimResult:
    """The number of data `files` and `bytes` deleted, and the superseded folders `left` in place."""

    files: int
    bytes: int
    left: list[str]


class Table:
    """A versioned table stored in `folder`. `schema` is only used at creation; afterwards the stored schema applies.

    `days` optionally names the date partition column and the timestamp column that it is derived from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder | str,
        schema: StructType,
        days: tuple[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder.for_tables(
            spark, folder.uri if isinstance(folder, Folder) else folder
        )
        self.day_folders = {days[0]: F.to_date(days[1])} if days else {}
        self.after_change: Callable[[], None] = lambda: None
        self._first_schema = schema

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.last_name("version-") is not None

    def create(self, adopt: Sequence[str] = ()) -> Table:
        """Create the table if it does not exist. Parquet data at the `adopt` paths is included without copying."""
        if not self.exists():
            state = _TableState(
                self._first_schema.jsonValue(),
                adopted=[Folder(self.spark, path).uri for path in adopt],
            )
            with self.folder.staging() as staging:
                self._publish(staging, state)
        return self

    @property
    def schema(self) -> StructType:
        """The stored schema, including column nullability."""
        return StructType.fromJson(self._state().schema)

    @property
    def locations(self) -> list[str]:
        """The paths of the current snapshot: the version folder, then any retained parts and adopted data."""
        return self._locations(self._state())

    @property
    def superseded(self) -> list[str]:
        """The folders with no current rows: replaced parts and staging folders orphaned by interrupted writes.

        They are safe to delete once no job is reading them and no write is in progress.
        """
        retained = set(self._state().kept)
        names = self.folder.names("_staging-")
        for version in self.folder.names("version-")[:-1]:
            parts = self._parts(version)
            names += (
                [version]
                if retained.isdisjoint(parts)
                else [part for part in parts if part not in retained]
            )
        return self._uris(names)

    def reclaim(self) -> ReclaimResult:
        """Delete the `superseded` data written by this process. Call only when no job is reading an older version.

        Data written by other processes is only reported, and adopted data is never deleted. Current files are
        unaffected, so an interruption at any point leaves the table intact.
        """
        file_count = byte_count = 0
        for folder in (Folder(self.spark, uri) for uri in self.superseded):
            for part in [folder / name for name in folder.names("load-")] or [folder]:
                if part.uri in _own_loads or part.uri.rpartition("/")[0] in _own_loads:
                    file_count = file_count + part.count_files()
                    byte_count = byte_count + part.size()
                    part.remove()
            # A version folder is created by the process that writes its first load.
            if (
                folder / _TableState({}).load_name
            ).uri in _own_loads and not folder.names():
                folder.remove()
        return ReclaimResult(file_count, byte_count, self.superseded)

    def stored_rows(self) -> int:
        """Count the rows in all of the table's data files, whether current, superseded or uncommitted."""
        loads = [
            f"{name}/{load}"
            for name in self.folder.names()
            for load in (self.folder / name).names("load-")
        ]
        state = self._state()
        return self._scan(state, [*self._uris(loads), *state.adopted]).count()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        state = self._state()
        return self._scan(state, self._locations(state))

    def read_by_day(self) -> DataFrame:
        """Read the table with its date partition column. Filtering on that column enables partition pruning."""
        ((partition_col, date_expr),) = self.day_folders.items()
        state = self._state()
        parts = self._all_parts(state)
        partition_paths = {
            part
            for part in parts
            if f"/{partition_col}=" in part and part not in state.adopted
        }
        df = self._scan(
            state, [part for part in parts if part not in partition_paths]
        ).withColumn(partition_col, date_expr)
        if not partition_paths:
            return df
        reader = self.spark.read.schema(df.schema).options(
            basePath=self.folder.uri, ignoreInvalidPartitionPaths=True
        )
        return df.union(reader.parquet(*sorted(partition_paths)))

    def stream(self) -> DataFrame:
        """Read the current rows and all subsequent loads as a stream.

        The stream cannot distinguish rewritten rows from new ones, so it fails on a newer table version. In that case,
        restart it, using a new checkpoint unless the consumer skips rows that it has already processed.
        """
        state = self._state()
        if state.adopted:
            raise ValueError(
                f"{self.folder.uri} holds adopted files; compact it before reading it as a stream"
            )
        reader = self.spark.readStream.schema(StructType.fromJson(state.schema)).option(
            "recursiveFileLookup", "true"
        )
        part = F.regexp_extract("_metadata.file_path", _PART_PATH_PATTERN, 1)
        version = F.substring_index(part, "/", 1)
        rewrite_error = F.raise_error(
            f"{self.folder.uri} was rewritten while it was read as a stream; start it again"
        )
        is_current = (version == state.version_name) | part.isin(state.kept)
        stream_df = reader.parquet(f"{self.folder.uri}/version-*")
        return stream_df.filter(
            F.when(version > state.version_name, rewrite_error).otherwise(is_current)
        )

    def slice(self, filter_rows: Callable[[DataFrame], DataFrame]) -> TableSlice:
        """Return the parts containing any row selected by `filter_rows`, to be replaced by `rewrite`.

        The rewrite may delete or update the matched rows, and must preserve the rest.
        """
        state = self._state()
        file_path = F.col("_metadata.file_path")
        folder_path = F.left(
            file_path,
            F.length(file_path) - F.length(F.substring_index(file_path, "/", -1)) - 1,
        )
        matched_df = filter_rows(
            self._scan(state, self._locations(state)).withColumn("_folder", folder_path)
        )
        id_col = F.col("id") if "id" in matched_df.columns else F.lit(None)
        folder_max_ids = (
            matched_df.groupBy("_folder").agg(F.max(id_col).alias("id")).collect()
        )
        folders = {
            PurePosixPath(unquote(urlsplit(uri).path)) for uri, _ in folder_max_ids
        }
        max_id = max(
            (row.id for row in folder_max_ids if row.id is not None), default=None
        )
        folders_and_ancestors = folders.union(*(path.parents for path in folders))
        affected, unaffected = [], []
        for part in self._all_parts(state):
            # Adopted data may be a directory tree or a single file.
            path = PurePosixPath(Folder(self.spark, part).path)
            (
                affected
                if path in folders_and_ancestors or path.parent in folders
                else unaffected
            ).append(part)
        return TableSlice(self._scan(state, affected), affected, unaffected, max_id)

    def mark(self, name: str) -> int | None:
        """Return the high-water mark recorded under `name`, if any."""
        return self._state().marks.get(name)

    def highest_id(self) -> int:
        """Return the maximum `id` ever stored, or 0 if there is none. Rewrites that delete rows do not lower it."""
        state = self._state()
        candidates = [state.marks.get("id")]
        if state.adopted:
            candidates.append(
                self._scan(state, state.adopted).agg(F.max("id")).first()[0]
            )
        return max((value for value in candidates if value is not None), default=0)

    def append(
        self, df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> LoadResult:
        """Atomically append `df` and record the high-water `marks`. If `df` is empty, the table is unchanged."""
        state = self._state()
        state.load += 1
        with self.folder.staging() as staging:
            row_count = self._write(df, staging, state, marks or {}, {})
            if not row_count:
                return self.empty_load()
            return LoadResult(
                row_count, self._scan(state, [self._publish(staging, state).uri])
            )

    def empty_load(self) -> LoadResult:
        """Return the result of a write with no rows."""
        return LoadResult(0, self._scan(self._state(), []))

    def rewrite(
        self,
        df: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        only: TableSlice | None = None,
    ) -> LoadResult:
        """Commit a new version in which `df` replaces the whole table, or `only` the given slice.

        The output is partitioned by the named expression in `partition_by`. `verify` receives the staged data before
        the commit, and can raise to abort the rewrite and keep the current version.
        """
        base_state = self._state()
        state = _TableState(
            base_state.schema, base_state.version + 1, marks=dict(base_state.marks)
        )
        if only:
            if {*only.locations, *only.others} != set(self._all_parts(base_state)):
                raise FileExistsError(
                    f"{self.folder.uri} was written by another job meanwhile"
                )
            state.adopted = [part for part in only.others if part in base_state.adopted]
            state.kept = [
                part.removeprefix(f"{self.folder.uri}/")
                for part in only.others
                if part not in state.adopted
            ]
            # Only matched rows can be deleted, so there is no need to scan adopted data for its maximum id.
            marks = {} if only.highest_picked is None else {"id": only.highest_picked}
        else:
            marks = (
                {"id": self.highest_id()}
                if base_state.adopted and "id" in df.columns
                else {}
            )
        with self.folder.staging() as staging:
            row_count = self._write(df, staging, state, marks, partition_by or {})
            if verify:
                verify(self._scan(state, [(staging / state.load_name).uri]))
            if self._state() != base_state:
                raise FileExistsError(
                    f"{self.folder.uri} was written by another job meanwhile"
                )
            return LoadResult(
                row_count, self._scan(state, [self._publish(staging, state).uri])
            )

    def add_columns(self, columns: StructType) -> None:
        """Add nullable columns, which are null for existing rows. No data is rewritten and types cannot change."""
        state = self._state()
        schema = StructType.fromJson(state.schema)
        for column in columns:
            if column.name not in schema.names:
                if not column.nullable:
                    raise SchemaError(
                        f"new column {column.name} must be optional, since stored rows lack it"
                    )
                schema.add(column)
            elif schema[column.name].dataType != column.dataType:
                raise SchemaError(
                    f"column {column.name} is {schema[column.name].dataType.simpleString()} and stays so"
                )
        if schema.jsonValue() != state.schema:
            state.schema, state.load = schema.jsonValue(), state.load + 1
            with self.folder.staging() as staging:
                self._publish(staging, state)

    def _state(self) -> _TableState:
        latest_version = self.folder.last_name("version-")
        if latest_version is None:
            raise FileNotFoundError(f"there is no table at {self.folder.uri}")
        version_folder = self.folder / latest_version
        return _TableState(
            **json.loads(
                (version_folder / version_folder.last_name("load-")).read_text(
                    _STATE_FILE
                )
            )
        )

    def _locations(self, state: _TableState) -> list[str]:
        return [*self._uris([state.version_name, *state.kept]), *state.adopted]

    def _all_parts(self, state: _TableState) -> list[str]:
        return [
            *self._uris([*self._parts(state.version_name), *state.kept]),
            *state.adopted,
        ]

    def _parts(self, version: str) -> list[str]:
        parts = []
        for load in (
            f"{version}/{name}" for name in (self.folder / version).names("load-")
        ):
            parts += [load] if (self.folder / load).last_name("part-") else []
            parts += [f"{load}/{name}" for name in (self.folder / load).names("*=")]
        return parts

    def _uris(self, names: Sequence[str]) -> list[str]:
        table_uri = self.folder.uri
        return [f"{table_uri}/{name}" for name in names]

    def _scan(self, state: _TableState, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(state.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    @staticmethod
    def _write(
        df: DataFrame,
        staging: Folder,
        state: _TableState,
        marks: Mapping[str, int],
        partition_by: Mapping[str, Column],
    ) -> int:
        """Stage `df` as the load named by `state`, advance the state's high-water marks, and return the row count."""
        schema = StructType.fromJson(state.schema)
        observation = Observation()
        max_id = F.expr(
            "max(id) AS id" if "id" in schema.names else "max(bigint(NULL)) AS id"
        )
        observed_df = conform_to_schema(df, schema).observe(
            observation, F.expr("count(*) AS rows"), max_id
        )
        with default_settings(
            df.sparkSession, _UNSORTED_WRITE_SETTINGS if partition_by else {}
        ):
            observed_df.withColumns(dict(partition_by)).write.partitionBy(
                *partition_by
            ).parquet((staging / state.load_name).uri)
        metrics = observation.get
        for name, value in [*marks.items(), ("id", metrics["id"])]:
            if value is not None:
                state.marks[name] = max(value, state.marks.get(name, value))
        return metrics["rows"]

    def _publish(self, staging: Folder, state: _TableState) -> Folder:
        staged_load = staging / state.load_name
        version_folder = self.folder / state.version_name
        staged_load.write_text(_STATE_FILE, json.dumps(asdict(state)))
        if state.load == 0:
            staging.publish_as(version_folder)
        else:
            staged_load.publish_as(version_folder / state.load_name)
        _own_loads.add((version_folder / state.load_name).uri)
        self.after_change()
        return version_folder / state.load_name
