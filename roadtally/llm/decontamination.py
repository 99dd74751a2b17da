"""Detect benchmark contamination in a corpus using a persisted positional inverted index.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The index
is partitioned by document: each row is a segment with the postings of all words in a few megabytes of text. As a
result, frequent words cause no skew, indexing and searching need no shuffle, and the index is reusable across benchmarks.

Null text has no words. Duplicate rows get the same result, while rows with a shared or null ID are evaluated on their
own text. Benchmark rows with the same ``item_id`` count as one item. Items with a null ID still produce matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from roadtally import session
from roadtally.llm.kernels import postings
from roadtally.llm.support import arrays, tasks, texts

_SEGMENT_SCHEMA = "docs array<struct<doc_id long, row_key long, n_words long>>, terms string, term_counts binary, gaps binary"
_MATCH_SCHEMA = "doc_id long, row_key long, item_id string, start long, end long"

# Segments are large rows, so Parquet must check the row group size after every row.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Sliding windows for a block of benchmark rows, encoded as indices into ``terms``, with their source rows."""

    terms: pa.Array
    phrases: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def write_index(
    docs_df: DataFrame, path: str, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Build a positional index of ``docs_df``, write it to the new directory ``path`` and return it."""

    def build_segment(batch: pa.RecordBatch) -> tasks.Columns:
        words = texts.Words.of(batch["text"], texts.LOWER_ALPHANUMERIC_TABLE)
        terms, term_ids = words.numbered()
        counts, gaps = postings.build_postings(term_ids)
        segment_docs = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["row_key"], words.counts],
            ["doc_id", "row_key", "n_words"],
        )
        return {
            "docs": arrays.to_lists(segment_docs, np.array([0, len(segment_docs)])),
            "terms": pc.binary_join(
                arrays.to_lists(terms, np.array([0, len(terms)])), " "
            ),
            "term_counts": [counts.astype("<u4").tobytes()],
            "gaps": [gaps.astype("<u4").tobytes()],
        }

    keyed_df = tasks.select_texts(docs_df).withColumn("row_key", tasks.row_key())
    tasks.map_texts(
        keyed_df, build_segment, _SEGMENT_SCHEMA, segment_bytes
    ).write.options(**_SEGMENT_WRITE_OPTIONS).parquet(path)
    return read_index(docs_df.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`write_index`."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def find_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find where the sliding windows of each benchmark row (``item_id``, ``text``) occur in the indexed documents.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. A match may contain up to
    ``slop`` intervening words. Returns ``doc_id``, ``row_key``, ``item_id`` as a string, and the word offsets ``start``
    and ``end`` (exclusive) of each span after merging overlapping or adjacent matches.

    The benchmark is broadcast in blocks of about ``block_bytes``, and each block requires one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")
    items_df = tasks.store(
        benchmark_df.select(col("item_id").cast("string"), "text").distinct()
    )
    n_blocks = max(1, math.ceil(tasks.total_text_bytes(items_df) / block_bytes))
    match_dfs = []
    for block in range(n_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        windows = index_df.sparkSession.sparkContext.broadcast(
            _build_windows(block_items, window)
        )
        match_dfs.append(
            tasks.store(
                tasks.map_partitions(
                    index_df, partial(_search, windows, slop), _MATCH_SCHEMA
                )
            )
        )
        windows.destroy()
    return reduce(DataFrame.union, match_dfs)


def compute_contamination(index_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count) and sorted ``item_ids`` for each indexed row."""
    hits_df = matches_df.groupBy(tasks.rank().alias("rank"), "row_key").agg(
        _count_covered_positions(array_sort(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    docs_df = index_df.select(inline("docs")).withColumn("rank", tasks.rank())
    return docs_df.join(hits_df, ["rank", "row_key"], "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` with no benchmark match, preserving all columns."""
    contaminated_df = session.prepare_lookup(
        matches_df.select(tasks.rank().alias("rank"), "row_key").distinct()
    )
    return (
        tasks.to_keyed_rows(docs_df)
        .join(contaminated_df, ["rank", "row_key"], "anti")
        .select("doc.*")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start position."""

    def add_span(acc: Column, span: Column) -> Column:
        increment = greatest(
            span["end"] - greatest(span["start"], acc["reach"]), lit(0)
        )
        return struct(
            (acc["total"] + increment).alias("total"),
            greatest(acc["reach"], span["end"]).alias("reach"),
        )

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("reach")), add_span)[
        "total"
    ]


def _build_windows(items: pa.Table, window: int) -> _BenchmarkWindows:
    words = texts.Words.of(
        items["text"].combine_chunks(), texts.LOWER_ALPHANUMERIC_TABLE
    )
    terms, term_ids = words.numbered()
    n_windows = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
    item_idx = arrays.segment_ids(n_windows)
    positions = arrays.concat_ranges(words.offsets[:-1], n_windows)[
        :, None
    ] + np.arange(window)
    phrases = np.where(
        positions < words.offsets[item_idx + 1, None],
        term_ids.take(positions, mode="clip"),
        postings.NO_TERM,
    )
    return _BenchmarkWindows(
        terms, phrases, item_idx, items["item_id"].combine_chunks()
    )


def _search(
    windows: Broadcast, slop: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for docs, terms, counts, gaps in zip(*batch.columns):
            segment_docs = docs.values
            posting_lists = postings.Postings(
                np.frombuffer(counts.as_py(), "<u4"),
                np.frombuffer(gaps.as_py(), "<u4"),
                arrays.lengths_to_offsets(segment_docs.field("n_words").to_numpy()),
            )
            yield _search_segment(
                windows.value,
                slop,
                segment_docs,
                pc.split_pattern(terms, " ").values,
                posting_lists,
            )


def _search_segment(
    windows: _BenchmarkWindows,
    slop: int,
    segment_docs: pa.StructArray,
    terms: pa.Array,
    posting_lists: postings.Postings,
) -> tasks.Columns:
    query_term_ids = pc.index_in(terms, windows.terms).fill_null(-1).to_numpy()
    segment_term_ids = np.full(len(windows.terms) + 1, postings.NO_TERM)
    segment_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
        query_term_ids >= 0
    )
    phrases = segment_term_ids[windows.phrases]
    candidates = np.flatnonzero(
        np.all(
            (phrases == postings.NO_TERM) == (windows.phrases == postings.NO_TERM),
            axis=1,
        )
    )
    # Offset each (item, document) pair into a disjoint range so one pass can merge overlapping or adjacent matches.
    doc_offsets = arrays.lengths_to_offsets(
        segment_docs.field("n_words").to_numpy() + 1
    )
    starts = ends = np.empty(0, np.int64)
    for phrase_idx, doc_idx, new_starts, new_ends in posting_lists.search(
        phrases[candidates], slop
    ):
        offsets = (
            windows.items[candidates[phrase_idx]] * doc_offsets[-1]
            + doc_offsets[doc_idx]
        )
        starts, ends = arrays.merge_spans(
            np.append(starts, offsets + new_starts), np.append(ends, offsets + new_ends)
        )
    item_idx, positions = np.divmod(starts, doc_offsets[-1])
    doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
    return {
        "doc_id": segment_docs.field("doc_id").take(doc_idx),
        "row_key": segment_docs.field("row_key").take(doc_idx),
        "item_id": windows.item_ids.take(item_idx),
        "start": positions - doc_offsets[doc_idx],
        "end": positions - doc_offsets[doc_idx] + ends - starts,
    }
