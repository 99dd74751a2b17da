"""Exact substring deduplication: use suffix sorting to remove passages that occur in an earlier document.

Building a single suffix array for a large corpus would shuffle many times the corpus size. The suffixes are instead
sorted in independent shards, each of which holds every occurrence of its substrings:

1. Texts are split into fragments by minimizer. Shuffling only the minimizers finds those shared between documents.
2. Fragments with a shared minimizer are routed to its shard. Identical fragments are deduplicated along the way.
3. Each shard sorts its suffixes by bucket-pointer refinement. In each run of matches, the earliest document's is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, octet_length, when

from roadtally.llm.kernels import minimizers
from roadtally.llm.kernels.bucket_refinement import is_run_start, sort_suffixes
from roadtally.llm.support import arrays, packets, sharing, tasks, texts

_MAX_HOT_MINIMIZERS = 1_000_000
_SEND_BYTES = 4 << 20
_FRAGMENT_BYTES = 6 << 20
# Each shard is sorted in this many independent cells, which are small enough to fit in the CPU cache.
_CELLS = 64
# Sentinel cell for fragments that are known duplicates and need no sorting.
_RESOLVED_CELL = _CELLS
_RESULT_TYPE = "struct<spans: array<struct<start: long, end: long>>, kept: binary>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 12 << 20,
    hot_documents: int = 50_000,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    For each row, returns ``doc_id``, ``n_bytes`` (UTF-8), the maximal duplicate ``spans`` (``start``, exclusive
    ``end``) and the remaining bytes as ``kept``. Substrings are matched against the original input and never cross
    document boundaries.

    Each shard covers ``shard_bytes`` of text, and a minimizer found in at least ``hot_documents`` documents is spread
    over all shards; neither setting affects the result. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last.
    """
    deduplicated = _deduplicate_substrings(
        tasks.select_texts(docs),
        min_bytes,
        shard_bytes,
        hot_documents,
        whole_characters=False,
    )
    return deduplicated.select(
        "doc.doc_id",
        octet_length("doc.text").cast("long").alias("n_bytes"),
        "outcome.*",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 12 << 20,
    hot_documents: int = 50_000,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all rows and columns of ``docs``.

    A character partially covered by a span is removed entirely, so the text stays valid UTF-8. Null text stays null.
    """
    deduplicated = _deduplicate_substrings(
        docs, min_bytes, shard_bytes, hot_documents, whole_characters=True
    )
    text = when(isnotnull("doc.text"), col("outcome.kept").cast("string"))
    return deduplicated.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _deduplicate_substrings(
    docs: DataFrame,
    window: int,
    shard_bytes: int,
    hot_documents: int,
    whole_characters: bool,
) -> DataFrame:
    """Return each row as ``doc``, with its merged duplicate spans and remaining bytes as ``outcome``."""
    if window < 1:
        raise ValueError("min_bytes must be positive")
    repeated_spans = _find_repeated_spans(
        tasks.select_texts(docs), window, shard_bytes, hot_documents
    )

    @arrow_udf(_RESULT_TYPE)
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        batches = tasks.rebatch(
            iter([pa.record_batch({"text": text, "spans": spans})]), "text", _SEND_BYTES
        )
        return pa.concat_arrays(
            [_remove_spans(batch, whole_characters) for batch in batches]
        )

    joined = tasks.to_keyed_rows(docs).join(
        repeated_spans.hint("merge"), ["rank", "row_key"], "left"
    )
    return joined.select("doc", remove_spans_udf("doc.text", "spans").alias("outcome"))


def _find_repeated_spans(
    docs: DataFrame, window: int, shard_bytes: int, hot_documents: int
) -> DataFrame:
    """Materialize ``rank``, ``row_key`` and merged ``spans`` (pairs of 32-bit integers) for each row with repeats."""
    spark = docs.sparkSession
    shards = tasks.shard_count(spark, tasks.total_text_bytes(docs), shard_bytes)
    shared_keys = sharing.find_shared_keys(
        docs, partial(_build_minimizer_sets, window), shards, hot_documents
    )
    hot_tags = spark.sparkContext.broadcast(shared_keys.hot_tags(_MAX_HOT_MINIMIZERS))
    keyed_docs = docs.select(
        tasks.rank().alias("rank"), tasks.row_key().alias("row_key"), "text"
    )
    candidates = keyed_docs.join(shared_keys.by_row().hint("merge"), "row_key")
    steps = [
        partial(_emit_fragments, window, shards, hot_tags),
        partial(_find_shard_repeats, window, shards),
        _collect_spans,
    ]
    return tasks.store(
        packets.exchange(
            candidates, shards, steps, "rank long, row_key long, spans binary"
        )
    )


def _build_minimizer_sets(
    window: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    fragments = minimizers.split_into_fragments(
        *arrays.from_binary(column, np.uint8), window
    )
    return texts.sorted_sets(
        fragments.keys, np.searchsorted(fragments.texts, np.arange(len(column) + 1))
    )


def _emit_fragments(
    window: int, shards: int, hot_tags: Broadcast, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch(batches, "text", _SEND_BYTES):
        fragments = minimizers.split_into_fragments(
            *arrays.from_binary(batch["text"], np.uint8), window
        )
        fragments = fragments.take(
            sharing.is_shared(fragments.keys, fragments.texts, batch["shared"])
        )
        is_hot = (
            arrays.lookup_sorted(hot_tags.value, sharing.extract_tags(fragments.keys))
            >= 0
        )
        yield from _route_fragments(batch, fragments, is_hot, window, shards)


def _route_fragments(
    batch: pa.RecordBatch,
    fragments: minimizers.Fragments,
    is_hot: np.ndarray,
    window: int,
    shards: int,
) -> Iterator[tasks.Columns]:
    """Assign fragments to shards and yield their shuffle records.

    A fragment that also occurs in an earlier document of the batch is already resolved, and is sent without its bytes.
    The rest are partitioned by key. Fragments with a hot key are exploded into windows that are routed individually.
    """
    data, offsets = arrays.from_binary(batch["text"], np.uint8)
    for chunk_slice in arrays.slice_by_size(
        fragments.n_windows + window, _FRAGMENT_BYTES
    ):
        chunk = fragments.take(chunk_slice)
        lengths = chunk.n_windows + window - 1
        strings = arrays.to_binary(
            arrays.gather(data, chunk.starts, lengths),
            arrays.lengths_to_offsets(lengths),
        )
        ranks, row_keys = (
            batch[name].to_numpy()[chunk.texts] for name in ("rank", "row_key")
        )
        _, string_ids, min_ranks = _deduplicate_strings(strings, ranks)
        is_resolved = min_ranks[string_ids] < ranks
        needs_split = is_hot[chunk_slice] & ~is_resolved
        records = {
            "shard": packets.hash_to_shard(
                np.where(is_resolved, row_keys.view(np.uint64), chunk.keys), shards
            ),
            "cell": np.where(
                is_resolved, _RESOLVED_CELL, (chunk.keys >> 32) % _CELLS
            ).astype(np.uint8),
            "rank": ranks,
            "row_key": row_keys,
            "start": (chunk.starts - offsets[chunk.texts]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "bytes": pc.if_else(is_resolved, b"", strings),
        }
        yield {
            name: column.take(np.flatnonzero(~needs_split))
            for name, column in records.items()
        }
        hot_fragments = chunk.take(needs_split)
        for hot_slice in arrays.slice_by_size(
            hot_fragments.n_windows * window, _FRAGMENT_BYTES
        ):
            windows = minimizers.explode_windows(
                hot_fragments.take(hot_slice), data, window
            )
            yield from _route_fragments(
                batch, windows, np.zeros(len(windows.keys), bool), window, shards
            )


def _deduplicate_strings(
    strings: pa.Array, ranks: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, each input's index into them, and the minimum rank of each distinct string."""
    encoded = strings.dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), tasks.NULL_ID_RANK)
    np.minimum.at(min_ranks, string_ids, ranks)
    return encoded.dictionary, string_ids, min_ranks


def _places(records: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct documents and each record's position, packed as ``(document index << 32) | start``."""
    ranks = records["rank"].to_numpy()
    row_keys = records["row_key"].to_numpy()
    order = np.lexsort((row_keys, ranks))
    is_new_doc = arrays.run_start_mask(ranks[order], row_keys[order])
    doc_indices = np.empty(len(order), np.int64)
    doc_indices[order] = np.cumsum(is_new_doc) - 1
    return (
        records.select(["rank", "row_key"]).take(order[is_new_doc]),
        (doc_indices << 32) | records["start"].to_numpy(),
    )


def _find_shard_repeats(
    window: int, shards: int, fragments: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    """Find the repeated spans in all fragments of a shard, and route them back to their documents by row key."""
    documents, positions = _places(fragments)
    starts, lengths = [], []
    for cell, indices in arrays.group_indices(fragments["cell"].to_numpy()):
        cell_fragments = fragments.take(indices)
        if cell == _RESOLVED_CELL:
            starts.append(positions[indices])
            lengths.append(cell_fragments["length"].to_numpy())
        else:
            fragment_ids, offsets = _find_repeated_windows(
                cell_fragments["bytes"], cell_fragments["rank"].to_numpy(), window
            )
            repeat_positions = positions[indices[fragment_ids]] + offsets
            run_starts, n_windows = arrays.find_runs(
                repeat_positions - np.arange(len(repeat_positions))
            )
            starts.append(repeat_positions[run_starts])
            lengths.append(n_windows + window - 1)
    starts, ends = arrays.merge_spans(
        np.concatenate(starts), np.concatenate(starts) + np.concatenate(lengths)
    )
    ranks, row_keys = documents.take(starts >> 32).columns
    yield {
        "shard": packets.hash_to_shard(row_keys.to_numpy(), shards),
        "rank": ranks,
        "row_key": row_keys,
        "start": starts.astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }


def _collect_spans(spans: pa.RecordBatch) -> Iterator[tasks.Columns]:
    documents, positions = _places(spans)
    merged = np.column_stack(
        arrays.merge_spans(positions, positions + spans["length"].to_numpy())
    )
    offsets = 2 * np.searchsorted(merged[:, 0], np.arange(len(documents) + 1) << 32)
    encoded_spans = arrays.to_binary(merged.astype(np.uint32).ravel(), offsets)
    yield {
        "rank": documents["rank"],
        "row_key": documents["row_key"],
        "spans": encoded_spans,
    }


def _find_repeated_windows(
    strings: pa.Array, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragment index and offset of each window whose suffix array run contains a window of lower rank."""
    distinct_strings, string_ids, min_ranks = _deduplicate_strings(strings, ranks)
    data, offsets = arrays.from_binary(distinct_strings, np.uint8)
    suffixes = sort_suffixes(data, window)
    suffix_string_ids = arrays.segment_ids(np.diff(offsets))[suffixes]
    has_full_window = suffixes + window <= offsets[suffix_string_ids + 1]
    suffixes = suffixes[has_full_window]
    suffix_string_ids = suffix_string_ids[has_full_window]
    is_new_run = is_run_start(data, suffixes, window)
    window_min_ranks = np.empty(len(data), np.int64)
    window_min_ranks[suffixes] = np.minimum.reduceat(
        min_ranks[suffix_string_ids], np.flatnonzero(is_new_run)
    )[np.cumsum(is_new_run) - 1]
    n_windows = (np.diff(offsets) - window + 1)[string_ids]
    fragment_ids = arrays.segment_ids(n_windows)
    window_offsets = arrays.concat_ranges(0, n_windows)
    is_repeated = (
        window_min_ranks[offsets[string_ids][fragment_ids] + window_offsets]
        < ranks[fragment_ids]
    )
    return fragment_ids[is_repeated], window_offsets[is_repeated]


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> pa.StructArray:
    data, offsets = arrays.from_binary(batch["text"], np.uint8)
    bounds, bound_offsets = arrays.from_binary(batch["spans"], np.uint32)
    row_indices = arrays.segment_ids(np.diff(bound_offsets) // 2)
    starts = offsets[row_indices] + bounds[::2]
    ends = offsets[row_indices] + bounds[1::2]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    # Adding the row index leaves a gap between texts, so that their spans don't merge.
    starts, ends = arrays.merge_spans(starts + row_indices, ends + row_indices)
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    row_indices = arrays.segment_ids(np.diff(span_offsets))
    starts = starts - row_indices
    ends = ends - row_indices
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    retained_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            arrays.to_lists(spans, span_offsets),
            arrays.to_binary(retained_bytes, retained_offsets),
        ],
        ["spans", "kept"],
    )
