"""Find which of a document's hashed keys also occur in another document.

Most shingles and text spans occur only once in a corpus. A lightweight shuffle of their hashes identifies the repeated
ones, so the more expensive steps only process those. The result may include false positives, but no false negatives.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull

from roadtally.llm.support import arrays, packets, tasks
from roadtally.llm.support.int_map import MISSING, IntMap
from roadtally.session import scoped_settings

# Maps a text column to the distinct 64-bit keys of each text and their offsets.
KeySetExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SEND_BYTES = 6 << 20
_MAX_BUFFERED_COUNTS = 500_000
# A task's output depends on how its rows are batched. Row order is deterministic for files, but not after a shuffle.
# These settings let Spark detect a retried task whose output differs, so it doesn't mix the two attempts.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def extract_tags(keys: np.ndarray) -> np.ndarray:
    """Return each key's tag (upper 32 bits). The lower 32 bits select the shard, so only the tag is shuffled."""
    return (keys >> 32).astype(np.uint32)


@dataclass(frozen=True)
class SharedKeys:
    """The checkpointed result of :func:`find_shared_keys`."""

    findings: DataFrame

    def by_row(self) -> DataFrame:
        """Return the ``row_key`` of each document with shared keys, and the tags of those keys as ``shared``."""
        return self.findings.filter(isnotnull("row_key")).select(
            "row_key", col("tags").alias("shared")
        )

    def hot_tags(self, limit: int) -> np.ndarray:
        """Return the sorted tags of keys that reached the ``hot`` threshold, keeping the ``limit`` most frequent."""
        hot_df = (
            self.findings.filter(isnull("row_key"))
            .orderBy(desc("count"), "tags")
            .limit(limit)
        )
        return np.sort(
            np.frombuffer(b"".join(row.tags for row in hot_df.collect()), np.uint32)
        )


def is_shared(
    keys: np.ndarray, doc_indices: np.ndarray, shared: pa.Array
) -> np.ndarray:
    """Return a mask of the keys listed as shared for their document. ``doc_indices`` indexes the ``shared`` column."""
    tags, offsets = arrays.from_binary(shared, np.uint32)
    return (
        arrays.lookup_sorted(
            (arrays.segment_ids(np.diff(offsets)) << 32) | tags,
            (doc_indices << 32) | extract_tags(keys),
        )
        >= 0
    )


def find_shared_keys(
    docs: DataFrame, key_sets: KeySetExtractor, shards: int, hot: float = np.inf
) -> SharedKeys:
    """Hash-partition the keys of all documents across ``shards`` tasks and find those that occur more than once.

    Occurrences of a key that repeats within a batch are salted per batch, and the key's own shard receives only
    their count, summed over the partition. This avoids skew even when a key occurs in every document.
    """
    keyed_df = docs.select(tasks.row_key().alias("row_key"), "text")
    steps = [
        partial(_emit_key_entries, key_sets, shards),
        partial(_find_repeated_tags, shards, hot),
        _collect_shared_tags,
    ]
    result_df = packets.exchange(
        keyed_df, shards, steps, "row_key long, tags binary, count long"
    )
    with scoped_settings(docs.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        return SharedKeys(tasks.store(result_df))


def _emit_key_entries(
    key_sets: KeySetExtractor, shards: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield an entry with ``count`` 0 per key occurrence, plus a count entry for each key that repeats in a batch."""
    buffered_keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.uint32)
    for batch in tasks.rebatch(_deduplicate_rows(batches), "text", _SEND_BYTES):
        if len(buffered_keys) > _MAX_BUFFERED_COUNTS:
            yield _build_count_entries(buffered_keys, counts, shards)
            buffered_keys = buffered_keys[:0]
            counts = counts[:0]
        keys, offsets = key_sets(batch["text"])
        sorted_keys = np.sort(keys)
        row_keys = batch["row_key"].to_numpy()
        starts, lengths = arrays.find_runs(sorted_keys)
        duplicate_keys = sorted_keys[starts[lengths > 1]]
        shard_ids = packets.hash_to_shard(keys, shards)
        salted_indices = _find_matching_indices(keys, duplicate_keys)
        shard_ids[salted_indices] = (
            shard_ids[salted_indices] + zlib.crc32(row_keys) % shards
        ) % shards
        entry_row_keys = np.repeat(row_keys, np.diff(offsets))
        yield {
            "shard": shard_ids,
            "tag": extract_tags(keys),
            "row_key": entry_row_keys,
            "count": np.zeros(len(keys), np.uint32),
        }
        buffered_keys, inverse = np.unique(
            np.append(buffered_keys, duplicate_keys), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, lengths[lengths > 1])).astype(
            np.uint32
        )
    yield _build_count_entries(buffered_keys, counts, shards)


def _build_count_entries(
    keys: np.ndarray, counts: np.ndarray, shards: int
) -> tasks.Columns:
    dummy_row_keys = np.zeros(len(keys), np.int64)
    return {
        "shard": packets.hash_to_shard(keys, shards),
        "tag": extract_tags(keys),
        "row_key": dummy_row_keys,
        "count": counts,
    }


def _deduplicate_rows(batches: tasks.Batches) -> tasks.Batches:
    """Deduplicate a partition by ``row_key``, since rows with the same id and text have the same result."""
    seen = IntMap()
    for batch in batches:
        row_keys, first_indices = np.unique(
            batch["row_key"].to_numpy(), return_index=True
        )
        is_new = seen.get(row_keys) == MISSING
        seen.add(row_keys[is_new], first_indices[is_new])
        yield (
            batch
            if is_new.sum() == len(batch)
            else batch.take(np.sort(first_indices[is_new]))
        )


def _find_matching_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the indices of keys present in the sorted array ``wanted``. A bitmap prefilter avoids most searches."""
    bitmap = np.zeros(1 << 22, bool)
    bitmap[(wanted >> 42).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(keys >> 42).view(np.int64)])
    return candidates[arrays.lookup_sorted(wanted, keys[candidates]) >= 0]


def _find_repeated_tags(
    shards: int, hot: float, entries: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    """Yield one shard's repeated tags, partitioned by ``row_key``, followed by its hot tags and their counts."""
    tags, order = arrays.sort_with_order(entries["tag"].to_numpy())
    is_run_start = arrays.run_start_mask(tags)
    counts = entries["count"].to_numpy()
    repeated_indices = np.flatnonzero(
        ~(is_run_start & np.roll(is_run_start, -1)) | (counts > 0)[order]
    )
    tags, order, counts = (
        tags[repeated_indices],
        order[repeated_indices],
        counts[order[repeated_indices]],
    )
    occurrences = entries.take(np.sort(order[counts == 0]))
    row_keys = occurrences["row_key"].to_numpy()
    yield {
        "shard": packets.hash_to_shard(row_keys, shards),
        "tag": occurrences["tag"],
        "row_key": row_keys,
        "count": 0 * row_keys,
    }
    starts, _ = arrays.find_runs(tags)
    totals = arrays.segment_sums(
        np.maximum(counts, 1), np.append(starts, len(tags)), np.int64
    )
    hot_tags = tags[starts[totals >= hot]]
    totals = totals[totals >= hot]
    yield {
        "shard": packets.hash_to_shard(hot_tags, shards),
        "tag": hot_tags,
        "row_key": 0 * totals,
        "count": totals,
    }


def _collect_shared_tags(entries: pa.RecordBatch) -> Iterator[tasks.Columns]:
    """Yield one row per document with its sorted tags, then one row per hot tag with a null ``row_key``."""
    tags, row_keys, counts = (
        entries[name].to_numpy() for name in ("tag", "row_key", "count")
    )
    encoded_keys = pa.array(row_keys[counts == 0]).dictionary_encode()
    row_tag_pairs = arrays.distinct(
        (encoded_keys.indices.to_numpy().astype(np.int64) << 32) | tags[counts == 0]
    )
    offsets = np.searchsorted(
        row_tag_pairs, np.arange(len(encoded_keys.dictionary) + 1) << 32
    )
    packed_tags = arrays.to_binary(row_tag_pairs.astype(np.uint32), offsets)
    yield {
        "row_key": encoded_keys.dictionary,
        "tags": packed_tags,
        "count": pa.nulls(len(packed_tags)),
    }
    packed_tags = arrays.to_binary(
        tags[counts > 0], np.arange(np.count_nonzero(counts) + 1)
    )
    yield {
        "row_key": pa.nulls(len(packed_tags)),
        "tags": packed_tags,
        "count": counts[counts > 0],
    }
