"""Run vectorized code on size-bounded batches in Spark tasks, and checkpoint intermediate results to shared storage."""

from __future__ import annotations

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roadtally
from roadtally import session
from roadtally.llm.support import arrays
from roadtally.sources import folders

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]

BATCH_BYTES = 1 << 20
NULL_ID_RANK = (1 << 63) - 1

# Assumed per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
_ARRAYS_PER_TASK = 4
_MIN_SLICE_SIZE = 512
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package = weakref.WeakSet()
_package_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    root = Path(roadtally.__file__).parent
    with _package_lock:
        if context not in _contexts_with_package and root.is_dir():
            context.addPyFile(
                folders.write_bytes(
                    spark,
                    session.new_scratch_path(spark, "package") + ".zip",
                    _zip_package(root),
                )
            )
            _contexts_with_package.add(context)


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and cast the named columns it yields to ``schema``."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [_as_arrow(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _as_arrow(values: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches containing about ``batch_bytes`` of the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, rebatch(batches, "text", batch_bytes)), schema
    )


def rebatch(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Regroup rows into batches with at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    pending: list[pa.RecordBatch] = []
    pending_bytes = 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in arrays.slice_by_size(sizes, max_bytes):
            size = int(sizes[row_slice].sum())
            if pending and pending_bytes + size > max_bytes:
                yield _concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[row_slice])
            pending_bytes += size
    if pending:
        yield _concat_batches(pending)


def group_by_sorted_keys(batches: Batches, *keys: str) -> Batches:
    """Yield one batch per group of rows with equal numeric ``keys``. The partition must be sorted by those keys."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, length in zip(*arrays.find_runs(*columns)):
            key = [column[start] for column in columns]
            if pending and key != pending_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, length))
            pending_key = key
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files, which are no longer needed."""
    with session.scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures the cleanup setting when it is created.
        return session.materialize(df.select("*"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the columns most operators read: ``doc_id``, and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but replace invalid UTF-8, which tokenizers reject, with U+FFFD."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def row_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text``, which distinguishes different texts with the same id."""
    return xxhash64(col("doc_id").cast("long"), coalesce("text", lit("")))


def rank() -> Column:
    """Return ``doc_id`` as a numeric sort key, with null ids mapped to the maximum long value."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``rank``, ``row_key`` and the original row, nested in a ``doc`` struct to avoid column name collisions."""
    return docs.select(
        rank().alias("rank"), row_key().alias("row_key"), struct("*").alias("doc")
    )


def sum_arrays(
    checkpointed_df: DataFrame,
    aggregate: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum, element-wise, the arrays of length ``size`` that ``aggregate`` returns for each partition.

    Arrays are sliced, shuffled as ``dtype`` and summed incrementally by separate tasks, so only the total is collected.
    """
    n_slices = max(
        1,
        min(
            checkpointed_df.rdd.getNumPartitions() // _ARRAYS_PER_TASK,
            size // _MIN_SLICE_SIZE,
        ),
    )

    def emit_slices(batches: Batches) -> Iterator[Columns]:
        slices = np.array_split(aggregate(batches).astype(dtype), n_slices)
        yield {
            "slice": np.arange(n_slices),
            "values": [values.tobytes() for values in slices],
        }

    def sum_slices(batches: Batches) -> Iterator[Columns]:
        total, slice_id = np.float64(0), None
        for batch in batches:
            total = sum(
                (np.frombuffer(value.as_buffer(), dtype) for value in batch["values"]),
                total,
            )
            slice_id = batch["slice"][:1]
        if slice_id is not None:
            yield {"slice": slice_id, "values": [total.tobytes()]}

    schema = "slice int, values binary"
    slices_df = map_partitions(checkpointed_df, emit_slices, schema).repartitionById(
        n_slices, col("slice")
    )
    with session.scoped_settings(checkpointed_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        totals_df = map_partitions(slices_df, sum_slices, schema)
    return np.frombuffer(
        b"".join(values for _, values in sorted(totals_df.collect())) or bytes(8 * size)
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to keep each within ``shard_size``, with at least one per core."""
    return max(
        math.ceil(total_size / shard_size), spark.sparkContext.defaultParallelism
    )
