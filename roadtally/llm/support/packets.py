"""Shuffle large numbers of small records as compressed columnar packets.

A Spark row costs about thirty bytes and a microsecond on each side of a shuffle, which would dwarf a four-byte hash.
A packet is a single row holding all records of a batch that share a destination. With very many shards this would
degrade to one record per packet, so the fan-out of a batch is capped at about a thousand: records are then shuffled in
two or three hops, each of which narrows the range of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtally.llm.support import arrays, tasks
from roadtally.session import get_shuffle_partition_count

FAN_OUT = 1024

_SHARDS_PER_TASK = 16
_BUFFER_BYTES = 4 << 20

# Record batches with a ``shard`` column, each keyed by the id of its source partition or shard.
_KeyedBatches = Iterator[tuple[int, pa.RecordBatch]]


def encode(records: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def decode(packet: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize a packet into a record batch."""
    return pa.ipc.open_stream(
        packet, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard using its lower 32 bits."""
    return hashes.astype(np.uint32) % np.uint32(n_shards)


def exchange(
    df: DataFrame,
    n_shards: int,
    steps: Sequence[Callable[..., Iterable]],
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Run ``steps`` in order, with a shuffle between consecutive steps.

    The first step receives a partition's batches, and each later step receives one batch with all records of a shard.
    The last step yields columns matching ``schema``; the others may yield any columns but must include ``shard``. The
    caller must choose ``n_shards`` and spread hot keys so that each shard fits in memory.
    """
    n_tasks = min(
        n_shards,
        max(
            2 * get_shuffle_partition_count(df.sparkSession),
            n_shards // _SHARDS_PER_TASK,
        ),
    )
    first_step, *middle_steps, last_step = steps
    for source in [
        partial(_apply_to_partition, first_step),
        *(partial(_apply_to_shards, step) for step in middle_steps),
    ]:
        for width in _hop_widths(n_shards, fan_out):
            packets_df = tasks.map_partitions(
                df, partial(_encode_packets, source, width), "place int, packet binary"
            )
            # Sort the packets deterministically so that a retried task emits exactly the same bytes.
            df = packets_df.repartitionById(n_tasks, col("place")).sortWithinPartitions(
                "place", "packet"
            )
            source = _decode_packets
    return tasks.map_partitions(df, partial(_finish, last_step), schema)


def _hop_widths(n_shards: int, fan_out: int) -> list[int]:
    """Return the number of adjacent shards that are still grouped together after each hop."""
    n_hops = max(math.ceil(math.log(n_shards, fan_out)), 1)
    return [
        math.ceil(n_shards ** (1 / n_hops)) ** remaining_hops
        for remaining_hops in reversed(range(n_hops))
    ]


def _decode_packets(batches: tasks.Batches) -> _KeyedBatches:
    for group in tasks.group_by_sorted_keys(batches, "place"):
        yield group["place"][0].as_py(), pa.concat_batches(
            [decode(packet.as_buffer()) for packet in group["packet"]]
        )


def _apply_to_partition(
    step: Callable[..., Iterable], batches: tasks.Batches
) -> _KeyedBatches:
    return (
        (TaskContext.get().partitionId(), pa.record_batch(columns))
        for columns in step(batches)
    )


def _apply_to_shards(
    step: Callable[..., Iterable], batches: tasks.Batches
) -> _KeyedBatches:
    return (
        (shard, pa.record_batch(columns))
        for shard, records in _decode_packets(batches)
        for columns in step(records)
    )


def _finish(
    step: Callable[..., Iterable], batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    return (
        columns for _, records in _decode_packets(batches) for columns in step(records)
    )


def _encode_packets(
    source: Callable[[tasks.Batches], _KeyedBatches], width: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Encode a packet per batch and range of ``width`` shards, choosing its destination in that range by source id."""
    destinations, packets, buffered_bytes = [], [], 0
    for source_id, records in source(batches):
        payload = records if width > 1 else records.drop_columns("shard")
        for range_id, indices in arrays.group_indices(
            records["shard"].to_numpy() // width
        ):
            destinations.append(range_id * width + source_id % width)
            packets.append(encode(payload.take(indices)))
            buffered_bytes += len(packets[-1])
        if buffered_bytes > _BUFFER_BYTES:
            yield {"place": destinations, "packet": packets}
            destinations, packets, buffered_bytes = [], [], 0
    yield {"place": destinations, "packet": packets}
