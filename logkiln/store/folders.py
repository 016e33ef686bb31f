"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy

from pyspark.sql import SparkSession

from logkiln.session import get_shared_folder

# URI schemes of object stores, where renaming a folder is a non-atomic, file-by-file copy.
OBJECT_STORE_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "obs",
    "swift",
)

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


class Folder:
    """A Hadoop file system path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)

    @classmethod
    def for_tables(cls, spark: SparkSession, path: str) -> Folder:
        """Return the folder at `path`, rejecting object stores because publishing a table requires an atomic rename."""

        def validate_uri(uri: str) -> str:
            if uri.lower().startswith(
                tuple(f"{scheme}:" for scheme in OBJECT_STORE_SCHEMES)
            ):
                raise ValueError(
                    f"{uri} is on an object store, where a write cannot be all or nothing"
                )
            return uri

        folder = cls(spark, validate_uri(str(path)))
        validate_uri(folder.uri)
        return folder

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> Folder:
        """Return a unique temporary path in the shared folder.

        Its contents are deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
        """
        temp_folder = cls(
            spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        ).make()
        if (tracked_folders := _scoped_folders.get()) is None:
            temp_folder._store.deleteOnExit(temp_folder._path)
        else:
            tracked_folders.append(temp_folder)
        return temp_folder / "data"

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child._path = self._new_path(self._path, name)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    @property
    def path(self) -> str:
        """The path without its scheme or authority."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._path)

    def make(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._store.mkdirs(self._path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the folder does not exist."""
        return [status.getPath().getName() for status in self._matching(prefix)]

    def last_name(self, prefix: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        statuses = self._matching(prefix)
        return statuses[-1].getPath().getName() if statuses else None

    def _matching(self, prefix: str):
        return self._store.globStatus((self / f"{prefix}*")._path) or []

    def size(self) -> int:
        """Return the total size in bytes of everything at or below this path."""
        return self._store.getContentSummary(self._path).getLength()

    def count_files(self) -> int:
        """Count the Parquet files at this path, up to two subfolder levels deep, without fetching their names."""
        if self._store.isFile(self._path):
            return 1
        return sum(
            len(self._matching(f"{'*/' * depth}[^._]*.parquet")) for depth in range(3)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._store.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. The file must not exist yet."""
        stream = self._store.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Folder) -> None:
        """Rename this folder to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target.uri} was written by another job meanwhile")
        self._store.mkdirs(target._path.getParent())
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this folder recursively. Only the process that created the folder may call this."""
        self._store.delete(self._path, True)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subfolder that readers ignore. Unpublished data is deleted on exit."""
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            staging_folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary folders created in this scope on exit, so they do not accumulate in long-running jobs."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
