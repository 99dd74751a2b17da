"""Spark session setup, shared scratch storage and job execution helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, floor, lit, octet_length, zeroifnull

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum row count for broadcasting a narrow lookup table. Every _BYTES_PER_ROW bytes of text count as an extra row.
BROADCAST_ROWS = 500_000
_BYTES_PER_ROW = 128

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise fill the shared folder with the checkpoints of past batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs many short queries, so the overhead of building and compiling each one matters.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "roadtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the project defaults. ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution (AQE) can't size.

    A cluster may still be scaling up, so its current core count never lowers the configured shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_process(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="roadtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for the tables of a single run."""
    return f"{get_shared_folder(spark)}/roadtally/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def weighted_row_count(rows: DataFrame) -> Column:
    """Build a row count aggregate in which a row with large string or binary values counts as several rows."""
    text_bytes = sum(
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    return zeroifnull(F.sum(1 + floor(lit(text_bytes) / _BYTES_PER_ROW)))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count``, the size in narrow rows, is within the limit. Larger inputs are shuffled."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a derived lookup table and broadcast it if small. Otherwise, Spark can split skewed join keys."""
    lookup = materialize(rows)
    return broadcast_if_small(lookup, lookup.agg(weighted_row_count(lookup)).first()[0])


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit. A lock serializes concurrent callers."""
    with _settings_lock:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results by name.

    Waits for all actions before returning or raising, so a retry never races with a write from the failed attempt.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
