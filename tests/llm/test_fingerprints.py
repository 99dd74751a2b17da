"""Tests that fuzzy fingerprints match edited texts and distinguish unrelated ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.fingerprints import with_fingerprints, with_similarity
from roadtally.llm.kernels import piecewise_hash
from roadtally.llm.support import arrays
from tests.comparing import assert_same_rows
from tests.llm import corpora


def fingerprint(text: str | None) -> str:
    return piecewise_hash.compute_fingerprints(
        *arrays.from_binary(pa.array([text], pa.string()), np.uint8), pieces=96
    )[0]


def likeness(left: str, right: str) -> float:
    return piecewise_hash.likeness(fingerprint(left), fingerprint(right))


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
@settings(deadline=None)
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert piecewise_hash.edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("n_words", [40, 500, 40_000])
def test_similarity_tracks_fraction_of_shared_text(n_words):
    rng = random.Random(n_words)
    text = corpora.generate_text(rng, n_words)
    other_text = corpora.generate_text(rng, n_words)
    edit_length = len(text) // 3
    assert likeness(text, f"A new opening. {text}") > 0.85
    assert 0.45 < likeness(text, text[:-edit_length] + other_text[:edit_length]) < 0.85
    assert 0.3 < likeness(text, text + other_text) < 0.7
    assert likeness(text, other_text) < 0.25
    assert likeness(text, text * 8) == 0


def test_fingerprint_covers_end_of_repetitive_text():
    repetitive_text = "la " * 5_000
    assert (
        0.1
        < likeness(
            repetitive_text,
            repetitive_text[:12_000] + corpora.generate_text(random.Random(0), 500),
        )
        < 1
    )
    assert len(fingerprint(repetitive_text)) < 600


def test_fingerprint_depends_only_on_text(docs, rows):
    fingerprints_df = with_fingerprints(docs, {"score": "text"})
    assert fingerprints_df.columns == docs.columns
    assert_same_rows(
        fingerprints_df.select("doc_id", "score"),
        [(doc_id, fingerprint(text or "")) for doc_id, text in rows],
    )
    assert_same_rows(
        with_similarity(fingerprints_df, {"rank": ("score", "score")}).select("rank"),
        [(1.0,)] * len(rows),
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs_df = spark.createDataFrame(
        [(fingerprint("a"), None)], "first string, second string"
    )
    assert (
        with_similarity(pairs_df, {"likeness": ("first", "second")}).first().likeness
        is None
    )
