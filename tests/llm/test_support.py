"""Tests for the support utilities shared by the operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.support import arrays, packets, sharing, tasks, texts
from roadtally.llm.support.int_map import MISSING, IntMap
from roadtally.llm.support.labels import sample_labels
from tests.llm import brute_force, corpora


@pytest.mark.parametrize(
    ("spelling", "split"),
    [
        (texts.LOWER_WHITESPACE_TABLE, brute_force.spaced_words),
        (texts.LOWER_ALPHANUMERIC_TABLE, brute_force.alphanumeric_words),
    ],
)
@given(st.lists(st.none() | st.text("aAb \n\0.Éé9")))
@settings(deadline=None)
def test_words_match_reference_split_and_hash_consistently(spelling, split, column):
    words = texts.Words.of(pa.array(["skipped", *column], pa.string())[1:], spelling)
    expected = [word for text in column for word in split(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in column]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_hash_covers_every_byte_of_long_word():
    variants = [
        "a" * position + "b" + "a" * (length - position - 1)
        for length in range(1, 90)
        for position in range(length)
    ]
    assert len(
        set(texts.Words.of(pa.array(variants), texts.WHITESPACE_TABLE).hashes())
    ) == len(variants)


def test_int_map_preserves_entries_on_resize():
    keys = np.random.default_rng(0).permutation(np.arange(-20_000, 20_000))
    int_map = IntMap()
    for indices in np.array_split(np.arange(30_000), 7):
        int_map.add(keys[indices], indices)
    assert int_map.get(keys).tolist() == [*range(30_000), *[MISSING] * 10_000]


def test_rebatch_respects_byte_limit_and_preserves_rows():
    column = [None, "a" * 5_000, *["b" * 100] * 50, ""]
    batches = list(
        tasks.rebatch(iter([pa.record_batch({"text": column})] * 2), "text", 1_000)
    )
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == column * 2
    assert all(len(batch) == 1 or batch["text"].nbytes < 1_000 for batch in batches)


def test_sum_arrays_adds_elementwise_across_partitions(spark):
    def aggregate_partition(batches):
        return np.append(sum(map(len, batches)), np.arange(3_000))

    total = tasks.sum_arrays(
        spark.range(0, 1_000, 1, 20), aggregate_partition, 3_001, np.float32
    )
    assert total.tolist() == [1_000, *range(0, 60_000, 20)]


def test_hot_key_is_balanced_across_shards(monkeypatch):
    def assign_constant_key(column):
        return np.full(len(column), 12_345, np.uint64), np.arange(len(column) + 1)

    monkeypatch.setattr(sharing, "_SEND_BYTES", 6_400)
    batch = pa.record_batch(
        {
            "row_key": np.random.default_rng(0).integers(1 << 62, size=20_000),
            "text": [""] * 20_000,
        }
    )
    entries = pa.Table.from_batches(
        map(
            pa.record_batch,
            sharing._emit_key_entries(assign_constant_key, 16, iter([batch, batch])),
        )
    )
    shard_sizes = np.bincount(entries["shard"].to_numpy())
    assert shard_sizes.sum() == 20_001 and shard_sizes.max() < 2 * shard_sizes.mean()
    assert entries["count"].to_numpy().max() == 20_000


@pytest.mark.parametrize("fan_out", [4, packets.FAN_OUT])
def test_exchange_routes_records_to_target_shard_for_any_fan_out(spark, fan_out):
    def shard_by_modulo(batches):
        return (
            {"shard": batch["id"].to_numpy() % 50, "id": batch["id"]}
            for batch in batches
        )

    def summarize(records):
        ids = records["id"].to_numpy()
        yield {"remainders": [np.unique(ids % 50)], "total": [ids.sum()]}

    ids_df = spark.range(0, 5_000, 1, 7)
    schema = "remainders array<long>, total long"
    summary_df = packets.exchange(
        ids_df, 50, [shard_by_modulo, summarize], schema, fan_out
    )
    assert sorted(summary_df.collect()) == [
        ([shard], sum(range(shard, 5_000, 50))) for shard in range(50)
    ]


def test_merges_adjacent_and_overlapping_spans():
    starts, ends = arrays.merge_spans(np.array([9, 0, 3, 4]), np.array([10, 3, 8, 5]))
    assert list(zip(starts, ends)) == [(0, 8), (9, 10)]


def test_sample_labels_respects_limit_and_drops_invalid_labels(spark):
    docs = corpora.make_documents_df(
        spark, [(doc_id, "") for doc_id in [*range(500), 7, None]]
    )
    labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 5),
        (None, 1),
        (900, 1),
        (3, 1),
        *((n, 1) for n in range(3, 500)),
    ]
    random.Random(0).shuffle(labels)
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    assert sorted(
        row.doc_id for row in sample_labels(docs, labels, 1_000).collect()
    ) == list(range(3, 500))
    assert sample_labels(docs, labels, 40).count() == 40
