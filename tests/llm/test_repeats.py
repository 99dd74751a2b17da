"""Tests that substring deduplication with sharded suffix sorting matches a brute-force sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.kernels.bucket_refinement import is_run_start, sort_suffixes
from roadtally.llm.repeats import find_repeats, remove_repeats
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\0" * 9, b"\xff", b"ab" * 6])
).map(b"".join)


def collect_repeats(docs, **options) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.spans)), row.kept)
        for row in find_repeats(docs, **options).collect()
    ]


@given(REPETITIVE_BYTES, st.integers(1, 50), st.sampled_from([1, 20, 10_000]))
@settings(deadline=None, max_examples=300)
def test_suffixes_are_sorted_for_any_refinement_batch_size(data, depth, batch_size):
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth, batch_size)
    assert sorted(suffix_array) == list(range(len(data)))
    full_prefix_starts = suffix_array[suffix_array + depth <= len(data)]
    prefixes = [data[start : start + depth] for start in full_prefix_starts]
    assert prefixes == sorted(prefixes)
    run_start_mask = is_run_start(
        np.frombuffer(data, np.uint8), full_prefix_starts, depth
    )
    assert run_start_mask.tolist() == [
        prefix != prev_prefix
        for prefix, prev_prefix in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("hot_documents", [3, 50_000])
def test_spans_match_brute_force_for_any_hot_key_threshold(docs, rows, hot_documents):
    assert_same_rows(
        collect_repeats(docs, shard_bytes=20_000, hot_documents=hot_documents),
        brute_force.repeats(rows, 50),
    )


@pytest.mark.parametrize("min_bytes", [1, 9, 21])
def test_overlapping_repeats_match_brute_force_on_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("aaab", k=rng.randint(0, 200))))
        for doc_id in range(60)
    ]
    actual = collect_repeats(
        corpora.make_documents_df(spark, rows), min_bytes=min_bytes, hot_documents=10
    )
    assert_same_rows(actual, brute_force.repeats(rows, min_bytes))


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    shared_passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (1, f"<{shared_passage}>"),
        (2, f"[{shared_passage}]"),
        (3, f"({shared_passage[:49]})"),
        (4, shared_passage[:25]),
        (5, shared_passage[25:]),
    ]
    trimmed_df = remove_repeats(corpora.make_documents_df(spark, rows))
    assert_same_rows(
        trimmed_df.select("doc_id", "text"), [(2, "[]"), rows[0], *rows[2:]]
    )


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    # The two accented letters on each side differ in only one of their two bytes.
    shared_passage = corpora.generate_text(random.Random(0), 20)
    docs = corpora.make_documents_df(
        spark,
        [(1, f"é{shared_passage}é"), (2, f"xĩ{shared_passage}èy"), (3, None), (4, "")],
    )
    trimmed_df = remove_repeats(docs)
    assert_same_rows(trimmed_df.drop("text"), docs.drop("text"))
    assert_same_rows(
        trimmed_df.filter("doc_id > 1").select("doc_id", "text"),
        [(2, "xy"), (3, None), (4, "")],
    )
