"""Tests that token IDs round-trip through rANS-encoded files and that corruption is detected."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.kernels import rans
from roadtally.llm.queries import COUNTING_TOKENIZER
from roadtally.llm.stages import TRAINING_TOKENIZER
from roadtally.llm.support.tokens import TokenEncoder, tokenizer_path
from roadtally.llm.token_files import read_tokens, write_tokens
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora

TEXT_FRAGMENTS = [*" \n\x0b\u00a0.,;:!?'sAJaÉΣ1\u030c\u0301\0", "<|endoftext|>", "Word"]


def generate_zipf_symbols(size: int) -> tuple[np.ndarray, rans.FrequencyTable]:
    symbols = np.random.default_rng(size).zipf(1.3, size) % 70_000
    return symbols, rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=1))


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_encoding_matches_reference_tokenizer(spark, name):
    encoder = TokenEncoder.load(spark, tokenizer_path(name), end_id=2)

    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            max_size=20,
        )
    )
    @settings(deadline=None)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
        ]
        assert actual == [
            [*expected_ids, 2] for expected_ids in brute_force.token_ids(name, texts)
        ]

    assert_ids_match()


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 1_025, 50_001])
def test_frame_decodes_in_full_and_from_any_checkpoint(size):
    symbols, table = generate_zipf_symbols(size)
    frame = rans.encode(symbols, table)
    for start, stop in [
        (0, None),
        (size // 2, None),
        (size // 3, size - size // 4),
        (max(size - 1, 0), size + 9),
    ]:
        assert (
            rans.decode(frame, table, start, stop).tolist()
            == symbols[start:stop].tolist()
        )


def test_single_repeated_symbol_compresses_to_small_frame():
    symbols = np.full(100_000, 3)
    table = rans.FrequencyTable.from_counts(np.bincount(symbols))
    frame = rans.encode(symbols, table)
    assert len(frame) < 2_000 and np.array_equal(rans.decode(frame, table), symbols)


def test_frame_size_is_close_to_entropy_bound():
    symbols, table = generate_zipf_symbols(300_000)
    counts = np.unique(symbols, return_counts=True)[1]
    assert (
        len(rans.encode(symbols, table))
        < 1.03 * -np.sum(counts * np.log2(counts / len(symbols))) / 8
    )


def test_rejects_corrupt_frame_mismatched_table_and_unknown_symbol():
    symbols, table = generate_zipf_symbols(5_000)
    frame = rans.encode(symbols, table)
    for offset in (0, 10, 40, len(frame) // 2, len(frame) - 1):
        # Flip one bit to simulate corruption.
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(
                frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :], table
            )
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(frame, generate_zipf_symbols(6_000)[1])
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([0]), table)


def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, docs, rows, encoder):
    write_tokens(docs, str(tmp_path / "tokens"), encoder, block_tokens=3_000)
    actual = sorted(
        read_tokens(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    encoded = brute_force.token_ids(TRAINING_TOKENIZER, [text for _, text in rows])
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
            for row in actual
        ],
        [(doc_id, len(ids) + 1, [*ids, 2]) for (doc_id, _), ids in zip(rows, encoded)],
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=brute_force.rank
    )
    assert [row.start for row in actual] == list(
        itertools.accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]


def test_token_range_read_matches_filtered_full_read(spark, tmp_path, encoder):
    write_tokens(
        corpora.make_documents_df(spark, corpora.odd_rows()),
        str(tmp_path / "tokens"),
        encoder,
    )
    full_df = read_tokens(spark, str(tmp_path / "tokens"))
    range_rows = read_tokens(
        spark, str(tmp_path / "tokens"), first_token=2_000, last_token=9_000
    ).collect()
    assert range_rows
    assert_same_rows(range_rows, full_df.filter("start BETWEEN 2000 AND 9000"))
