"""Tests that sequence packing follows first-fit decreasing and includes every token exactly once."""

from __future__ import annotations

import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.kernels.first_fit import first_fit_decreasing
from roadtally.llm.packing import pack_sequences
from roadtally.llm.stages import TRAINING_TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora


@given(st.lists(st.integers(1, 20)))
@settings(deadline=None)
def test_tournament_tree_bin_assignments_match_linear_scan(sizes):
    free_space, expected = [20] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            bin_index
            for bin_index, available in enumerate(free_space)
            if available >= sizes[item]
        )
        free_space[expected[item]] -= sizes[item]
    assert dict(enumerate(first_fit_decreasing(np.array(sizes, int), 20))) == expected


def test_every_token_is_packed_exactly_once(docs, rows, encoder):
    sequences = pack_sequences(
        docs, encoder, capacity=300, group_bytes=50_000, pad_id=9
    ).collect()
    pieces = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offsets = list(
            itertools.accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert (
            offsets == [*(piece.offset for piece in sequence.pieces), sequence.n_tokens]
            and offsets[-1] <= 300
        )
        assert ids[offsets[-1] :] == (
            [] if offsets[-1].bit_count() == 1 else [9] * (300 - offsets[-1])
        )
        pieces += [
            (
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                ids[piece.offset :][: piece.length],
            )
            for piece in sequence.pieces
        ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    encoded = [
        [*ids, 2]
        for ids in brute_force.token_ids(TRAINING_TOKENIZER, [text for _, text in rows])
    ]
    assert_same_rows(
        pieces,
        [
            (doc_id, start, len(ids), ids[start : start + 300])
            for (doc_id, _), ids in zip(rows, encoded)
            for start in range(0, len(ids), 300)
        ],
    )


def test_packing_has_little_padding_and_is_independent_of_partitioning(spark, encoder):
    rng = random.Random(0)
    rows = [
        (doc_id, corpora.generate_text(rng, rng.randint(1, 300)))
        for doc_id in range(1_000)
    ]
    single_partition, multi_partition = (
        pack_sequences(
            corpora.make_documents_df(spark, rows, n), encoder, 512, 400_000
        ).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert np.mean([sequence.n_tokens for sequence in single_partition]) > 0.98 * 512


def test_many_duplicate_rows_are_all_packed_with_unique_sequence_ids(spark, encoder):
    sequences = pack_sequences(
        corpora.make_documents_df(spark, [(1, "a")] * 3_000),
        encoder,
        64,
        group_bytes=5_000,
    ).collect()
    assert sum(len(sequence.pieces) for sequence in sequences) == 3_000
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
