"""Helpers for Spark sessions, logkiln tuning settings and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each can be overridden in the session as `spark.logkiln.<name>`. They affect query plans, never results.
TUNING_DEFAULTS = {
    # Maximum measured, uncompressed size of a broadcast table.
    "broadcastBytes": 32 * 2**20,
    # Row count at which a key is treated as skewed and split across multiple tasks.
    "hotKeyRows": 50_000,
    # Number of ids each task holds in memory when grouping a layer by id.
    "idsPerTask": 1_000_000,
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, overridden by `settings`."""
    return (
        SparkSession.builder.appName("logkiln")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a clone of `spark` with `settings` applied, leaving the original session unchanged."""
    # `newSession` would lose runtime settings, some of which cannot be set again afterwards.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, str(value))
    return cloned_session


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the `defaults` that are not already set in the session."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, str(defaults[name]))
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, falling back to `TUNING_DEFAULTS`."""
    return int(spark.conf.get(f"spark.logkiln.{name}", str(TUNING_DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logkiln-"))
    return sc.getCheckpointDir()
