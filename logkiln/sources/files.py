"""List, write and copy log files on the executors.

Spark's built-in file sources silently skip names that start with `_` or `.`, and keep the file listing on the
driver. Log files can have any name and number in the millions, so this module represents the listing as a DataFrame,
the *file list*, with one row per delivery:

    rank          the load order, with ties broken by path
    path          the fully qualified path, including the scheme
    size          the size in bytes at listing time; data appended later is not read
    file_version  the size and modification time, which distinguish deliveries at the same path
    source        the source label assigned to the file's records in Bronze
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logkiln.operators.evaluation import materialize
from logkiln.schemas import create_small_df
from logkiln.store.folders import Folder

_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHECKSUM_HEADER = b"crc\0"
_ROWS_PER_BATCH = 10_000
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve `uri` to a file system and a path within it. The path is taken literally, never URL-decoded."""
    parts = _URI_PATTERN.fullmatch(uri)
    root = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(root)
    fs, base_path = _filesystem_cache[root]
    return fs, base_path.rstrip("/") + parts["path"]


def flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each row of `files` on the executors and flatten the results into a DataFrame."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_partition, schema)


def source_label(label: Column | str, path: Column | str) -> Column:
    """Return `label`, falling back to the file name if it is null or empty."""
    return F.coalesce(F.nullif(label, F.lit("")), F.substring_index(path, "/", -1))


def list_files(
    spark: SparkSession, paths: str | Sequence[str], source: str | None = None
) -> DataFrame:
    """Return the file list for `paths`: files, folders (listed recursively) or glob patterns, ranked in input order.

    A path that does not exist fails the job; a pattern may match nothing.
    """
    paths = [paths] if isinstance(paths, str) else paths
    ranked_paths = [
        (rank, Folder(spark, path).uri, None, None) for rank, path in enumerate(paths)
    ]
    inputs = create_small_df(
        spark,
        ranked_paths,
        "rank bigint, path string, size bigint, file_version string",
    )
    # Expand each path by one level first, so that its subfolders can be walked in parallel.
    entries = flat_map_files(inputs, _expand_path, inputs.schema).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files = flat_map_files(entries, _walk_folder, inputs.schema)
    return files.withColumn("source", source_label(F.lit(source or ""), "path"))


def _list_children(uri: str, recursive: bool = False) -> Iterator[tuple[str, FileInfo]]:
    fs, path = resolve_uri(uri)
    for info in fs.get_file_info(FileSelector(path, recursive=recursive)):
        if not _is_checksum(fs, info):
            yield uri + info.path.removeprefix(path), info


def _is_checksum(fs: FileSystem, info: FileInfo) -> bool:
    """Check by name and header whether this is a checksum sidecar that Hadoop writes next to a local file."""
    if not (info.is_file and fnmatchcase(info.base_name, ".*.crc")):
        return False
    with fs.open_input_file(info.path) as file:
        return file.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER


def _expand_glob(uri: str) -> Iterator[tuple[str, FileInfo]]:
    fs, path = resolve_uri(uri)
    info = fs.get_file_info(path)
    if info.type != FileType.NotFound:
        yield uri, info
    elif not re.search(r"[*?\[]", path):
        raise FileNotFoundError(uri)
    else:
        parent, pattern = uri.rsplit("/", 1)
        for folder, folder_info in _expand_glob(parent):
            if folder_info.type == FileType.Directory:
                yield from (
                    (child, info)
                    for child, info in _list_children(folder)
                    if fnmatchcase(info.base_name, pattern)
                )


def _get_file_metadata(info: FileInfo) -> dict:
    return {"size": info.size, "file_version": f"{info.size}@{info.mtime_ns}"}


def _expand_path(given: dict) -> Iterator[dict]:
    for uri, info in _expand_glob(given["path"]):
        for path, entry in (
            _list_children(uri) if info.type == FileType.Directory else [(uri, info)]
        ):
            if entry.type in (FileType.File, FileType.Directory):
                yield {
                    **given,
                    "path": path,
                    **(_get_file_metadata(entry) if entry.is_file else {}),
                }


def _walk_folder(entry: dict) -> Iterator[dict]:
    if entry["size"] is not None:
        yield entry
        return
    for path, info in _list_children(entry["path"], recursive=True):
        if info.is_file:
            yield {**entry, "path": path, **_get_file_metadata(info)}


def write_files(contents: DataFrame, staging_folder: str) -> DataFrame:
    """Write each row's binary `content` to its `path`, and return the other columns with `size` and `file_version`.

    Each file is written to `staging_folder` and then moved, so a failed task never exposes a partial file.
    """

    def write_file(row: dict) -> Iterator[dict]:
        fs, target_path = resolve_uri(row["path"])
        _, staging_path = resolve_uri(f"{staging_folder}/{uuid.uuid4().hex}")
        for path in (staging_path, target_path):
            fs.create_dir(path.rsplit("/", 1)[0])
        with fs.open_output_stream(staging_path, compression=None) as stream:
            stream.write(row.pop("content"))
        fs.move(staging_path, target_path)
        yield row | _get_file_metadata(fs.get_file_info(target_path))

    schema = (
        StructType(contents.drop("content").schema.fields[:])
        .add("size", "long")
        .add("file_version", "string")
    )
    return materialize(flat_map_files(contents, write_file, schema)).frame


def copy_files(files: DataFrame, target_col: str) -> DataFrame:
    """Return the rows of `files` unchanged, copying each `path` to its non-null `target_col` path as a side effect."""

    def copy_file(row: dict) -> Iterator[dict]:
        if row[target_col] is not None:
            (src_fs, src_path), (dst_fs, dst_path) = resolve_uri(
                row["path"]
            ), resolve_uri(row[target_col])
            dst_fs.create_dir(dst_path.rsplit("/", 1)[0])
            with src_fs.open_input_file(src_path) as reader, dst_fs.open_output_stream(
                dst_path, None
            ) as writer:
                shutil.copyfileobj(reader, writer)
        yield row

    return flat_map_files(files, copy_file, files.schema)
