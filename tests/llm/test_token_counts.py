"""Tests that token counts from the compiled transducer match the reference tokenizer library."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roadtally.llm.kernels.state_scan import count_emitted_tokens
from roadtally.llm.kernels.transducer import CountingTransducer
from roadtally.llm.queries import COUNTING_TOKENIZER
from roadtally.llm.stages import TRAINING_TOKENIZER
from roadtally.llm.support.tokens import tokenizer_path
from roadtally.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\x1c\x85'srevltdm1é!<|=-.\0語",
    "  ",
    "<|endoftext|>",
    "<|end",
    "the",
    "ing",
    "ation",
    "0000",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def machine() -> CountingTransducer:
    return CountingTransducer(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )


def assert_counts_match(
    transducer: CountingTransducer, texts: list[str], chunk_length: int
) -> None:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    counts = count_emitted_tokens(
        transducer, code_points, np.array([len(text) for text in texts]), chunk_length
    )
    assert counts.tolist() == [
        len(ids) for ids in brute_force.token_ids(COUNTING_TOKENIZER, texts)
    ]


@given(st.lists(TEXTS, min_size=1, max_size=20), st.sampled_from([1, 2, 5, 64]))
@example(
    [
        "x " + fragment * 3_333 + " y"
        for fragment in ("a", "=", " ", "\n", "01", "ÃÂ", "'", "<|")
    ],
    50,
)
@settings(deadline=None, max_examples=150)
def test_counts_are_independent_of_chunk_boundaries(machine, texts, chunk_length):
    assert_counts_match(machine, texts, chunk_length)


def test_counts_match_for_random_token_sequences_after_cache_reset(machine):
    tokenizer = brute_force.tokenizer(COUNTING_TOKENIZER)
    texts = tokenizer.decode_batch(
        np.random.default_rng(0)
        .integers(tokenizer.get_vocab_size(), size=(1_500, 6))
        .tolist()
    )
    assert_counts_match(machine, texts[:100], 16)
    machine.forget()
    assert_counts_match(machine, texts, 16)


def test_counts_match_reference_tokenizer_for_every_row(docs, rows):
    encoded = brute_force.token_ids(COUNTING_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert_same_rows(count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)), expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    (expected,) = brute_force.token_ids(COUNTING_TOKENIZER, ["a\ufffd"])
    assert count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ).first().n_tokens == len(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(spark.range(0), tokenizer_path(TRAINING_TOKENIZER))
