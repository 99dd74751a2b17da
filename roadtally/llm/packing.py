"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, pmod, rpad, when, xxhash64

from roadtally.llm.kernels.first_fit import first_fit_decreasing
from roadtally.llm.support import arrays, tasks
from roadtally.llm.support.tokens import TokenEncoder

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_OUTPUT_BATCH_TOKENS = 1 << 19


def pack_sequences(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    group_bytes: int = 16 << 20,
    seed: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack sequences of at most ``capacity`` tokens using first-fit decreasing, in independent random groups.

    Only documents longer than ``capacity`` are split, into full-length chunks and a remainder. Chunks are partitioned
    by a seeded hash into groups of about ``group_bytes`` of text, so no source or set of copies can skew a group, and
    the packing doesn't depend on how the input is partitioned.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, the token ``ids`` as little-endian unsigned
    32-bit integers, and its chunks as ``pieces``. Each chunk records its token range (``start``, ``length``), its
    document's id and total length (``doc_id``, ``doc_tokens``), and its ``offset`` in the sequence. The ids are padded
    to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    docs = tasks.select_utf8_texts(docs)
    n_groups = max(1, math.ceil(tasks.total_text_bytes(docs) / group_bytes))

    def tokenize_and_chunk(batch: pa.RecordBatch) -> tasks.Columns:
        ids, offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // capacity)
        row_indices = arrays.segment_ids(n_chunks)
        starts = arrays.concat_ranges(0, n_chunks) * capacity
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "row_key": batch["row_key"].take(row_indices),
            "start": starts,
            "doc_tokens": doc_tokens[row_indices],
            "ids": arrays.to_binary(
                ids, np.append(offsets[row_indices] + starts, len(ids))
            ),
        }

    def pack_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        n_sequences = 0
        # Identical rows hash to the same group. If that makes it oversized, it is packed in several batches.
        for chunks in tasks.rebatch(batches, "ids", 2 * group_bytes):
            for sequences in _pack_group(chunks, capacity, encoder.dtype):
                sequence_indices = n_sequences + np.arange(len(sequences["n_tokens"]))
                n_sequences += len(sequence_indices)
                yield {
                    "sequence_id": (chunks["group"][0].as_py() << 32)
                    + sequence_indices,
                    **sequences,
                }

    keyed = docs.withColumn("row_key", tasks.row_key())
    partitioned_chunks = (
        tasks.map_texts(
            keyed,
            tokenize_and_chunk,
            "doc_id long, row_key long, start long, doc_tokens long, ids binary",
        )
        .withColumn("lot", xxhash64("row_key", "start", lit(seed)))
        .withColumn("group", pmod("lot", lit(n_groups)).cast("int"))
        .repartitionById(n_groups, col("group"))
        .sortWithinPartitions("lot")
    )
    padded = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return tasks.map_partitions(
        partitioned_chunks, pack_partition, _SEQUENCE_SCHEMA
    ).withColumn("ids", ids)


def _pack_group(
    chunks: pa.RecordBatch, capacity: int, dtype: np.dtype
) -> Iterator[tasks.Columns]:
    """Pack one group's chunks into sequences and yield them in bounded batches."""
    lengths = np.diff(arrays.from_binary(chunks["ids"], dtype)[1])
    bins, order = arrays.sort_with_order(first_fit_decreasing(lengths, capacity))
    bin_offsets = arrays.lengths_to_offsets(np.bincount(bins))
    n_tokens = arrays.segment_sums(lengths[order], bin_offsets, np.int64)
    offsets = (
        arrays.lengths_to_offsets(lengths[order])[:-1]
        - arrays.lengths_to_offsets(n_tokens)[bins]
    )
    for sequence_slice in arrays.slice_by_size(n_tokens, _OUTPUT_BATCH_TOKENS):
        bounds = bin_offsets[sequence_slice.start : sequence_slice.stop + 1]
        chunk_slice = slice(bounds[0], bounds[-1])
        batch = chunks.take(order[chunk_slice])
        ids = arrays.from_binary(batch["ids"], dtype)[0].astype("<u4")
        chunk_metadata = pa.StructArray.from_arrays(
            [
                batch["doc_id"],
                batch["start"],
                lengths[order[chunk_slice]],
                batch["doc_tokens"],
                offsets[chunk_slice],
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        yield {
            "n_tokens": n_tokens[sequence_slice],
            "ids": arrays.to_binary(
                ids, arrays.lengths_to_offsets(n_tokens[sequence_slice])
            ),
            "pieces": arrays.to_lists(chunk_metadata, bounds - bounds[0]),
        }
