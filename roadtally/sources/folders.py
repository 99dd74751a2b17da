"""Utilities for Hadoop-compatible file systems and partition folder naming."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from roadtally.session import scoped_settings, get_shuffle_partition_count

# Partition values that Spark reads back as null, skips when listing, or can't create a folder for.
_UNSAFE_VALUE_PATTERN = r"\A(__HIVE_DEFAULT_PARTITION__)?\z|\._COPYING_\z|\x00"
# Characters that take three bytes in a folder name, because Spark percent-encodes them.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_MAX_VALUE_BYTES = 240

# Spark assigns at least 4 MB to each read task. With less than half of that per core, most cores would stay idle.
_BYTES_PER_CORE = 2 * 1024 * 1024
# Number of input partitions combined into one file per partition folder. This reduces the number of small files by the
# same factor while still bounding the input of each write task, even for heavily skewed partitions.
_READERS_PER_FILE = 8
# By default, a file stream skips files more than a week older than the newest one seen, which would drop backfills.
_UNLIMITED_FILE_AGE = "365000d"


def safe_partition_value(text: Column) -> Column:
    """Return ``text`` if it is safe in a partition folder name, otherwise its SHA-256 hash prefixed with ``~``."""
    too_long = (
        octet_length(regexp_replace(text, _ESCAPED_CHAR_PATTERN, "%00"))
        > _MAX_VALUE_BYTES
    )
    return when(
        text.rlike(_UNSAFE_VALUE_PATTERN) | too_long, concat(lit("~"), sha2(text, 256))
    ).otherwise(text)


def partition_filter(column: str, values: Collection[date | int | None]) -> Column:
    """Build a predicate that selects the partitions whose ``column`` is in ``values``.

    Values are compared as strings because ``isin`` can't handle dates before the year 1000, as a zeroed clock produces.
    """
    matches = (
        col(column)
        .cast("string")
        .isin([str(value) for value in values if value is not None])
    )
    return matches | isnull(column) if None in values else matches


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema``. The optimizer knows that it is empty and eliminates joins with it."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or mounted network share, rather than HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partition folders directly under ``path``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_directory(spark, path)
        if name.startswith(prefix)
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_change_token(spark: SparkSession, path: str) -> str | None:
    """Return a token that changes whenever a file is added to a folder directly under ``path``.

    Requires only one listing. Returns None if the file system doesn't track folder modification times.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        fs.listStatus(hadoop_path)
    )
    listing = re.sub(r"access_time=\d+", "", entries)
    return (
        None
        if "modification_time=0;" in listing
        else hashlib.sha256(listing.encode()).hexdigest()[:32]
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with ``text``."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create or overwrite a small file with ``content`` and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    return scoped_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_shuffle_partition_count(spark)
            )
        },
    )


def repartition_small_input(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores if the source files at ``path`` are too small for Spark to parallelize.

    JSON compresses so well that even a small file can be slow to parse. Large inputs aren't shuffled.
    """
    num_partitions = get_shuffle_partition_count(rows.sparkSession)
    is_small = size(rows.sparkSession, path) < num_partitions * _BYTES_PER_CORE
    return rows.repartition(num_partitions, *keys) if is_small else rows


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` across all cores while limiting the number of files written per output partition."""
    reader_group = floor(spark_partition_id() / _READERS_PER_FILE)
    return rows.repartition(
        get_shuffle_partition_count(rows.sparkSession), *partition_by, reader_group
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder, recursively."""
    if is_file(spark, path):
        # The file stream source only accepts folders and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge=_UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet(path)


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to the same relative paths in ``target``, preserving its existing files."""
    existing_names = set(list_directory(spark, target))
    for name in list_directory(spark, source):
        if not name.startswith(("_", ".")):
            partition_exists = name in existing_names and "=" in name
            (move_contents if partition_exists else move)(
                spark, f"{source}/{name}", f"{target}/{name}"
            )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path. It is deleted on success and left in place if the ``with`` block raises."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def get_bookmark(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the value last saved under ``name`` by :func:`set_bookmark`, or None if unset."""
    return next(iter(list_partition_values(spark, folder, name)), None)


def set_bookmark(spark: SparkSession, folder: str, name: str, value: str) -> None:
    """Store a value in the name of an empty folder so that it can be updated with a single atomic rename."""
    if (previous := get_bookmark(spark, folder, name)) is None:
        create(spark, f"{folder}/{name}={value}")
    else:
        move(spark, f"{folder}/{name}={previous}", f"{folder}/{name}={value}")


def recover_interrupted_overwrite(spark: SparkSession, table: str) -> None:
    """Recover partitions that an interrupted dynamic partition overwrite deleted but did not replace.

    The new partition data is still in the write's staging folder, which got its ``_SUCCESS`` marker before the swap.
    """
    fs, marker_glob = _get_fs_and_path(spark, f"{table}/.spark-staging-*/_SUCCESS")
    for marker in sorted(
        fs.globStatus(marker_glob) or [],
        key=lambda status: -status.getModificationTime(),
    ):
        staging_path = marker.getPath().getParent().toString()
        for name in set(list_directory(spark, staging_path)) - {
            "_SUCCESS",
            *list_directory(spark, table),
        }:
            move(spark, f"{staging_path}/{name}", f"{table}/{name}")
