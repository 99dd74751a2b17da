"""Tests that nearest-neighbour search is exact and that k-NN voting detects unlabelled toxic documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadtally.llm.kernels.block_max import NO_MATCH, BlockMaxIndex, SparseVectors
from roadtally.llm.support import arrays
from roadtally.llm.toxicity import score_toxicity
from tests.comparing import assert_same_rows
from tests.llm import corpora

LABELS_SCHEMA = "doc_id long, label int"
# Made-up insults.
INSULTS = ["grubnik", "snorkle", "dweezil", "plonker", "muppet", "gnarl"]


def sparse(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        arrays.lengths_to_offsets(np.count_nonzero(dense, axis=1)),
    )


@pytest.mark.parametrize(("size", "block_size"), [(0, 4), (3, 64), (500, 8), (500, 64)])
def test_index_matches_full_scan_including_ties(size, block_size):
    rng = np.random.default_rng(size)
    examples, queries = (
        rng.integers(1, 4, (n_rows, 30)) * (rng.random((n_rows, 30)) < 0.1) / 4
        for n_rows in (size, 200)
    )
    indices, scores = BlockMaxIndex(sparse(examples), 30, block_size).nearest(
        sparse(queries), k=7
    )
    for dot_products, actual_indices, actual_scores in zip(
        queries @ examples.T, indices, scores
    ):
        top_k = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[i] > 0
        ]
        assert actual_indices.tolist() == top_k + [NO_MATCH] * (7 - len(top_k))
        assert actual_scores[: len(top_k)].tolist() == dot_products[top_k].tolist()


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    examples = np.linspace(1, 0.1, 6_400)[:, None]
    index = BlockMaxIndex(sparse(examples), 1)
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[1]) or score_blocks(*args),
    )
    index.nearest(sparse(np.ones((1, 1))), k=10)
    assert scored_blocks == [0]


def test_classifies_held_out_documents_despite_many_toxic_near_duplicates(spark):
    rng = random.Random(0)
    toxic_text = f"{corpora.generate_text(rng, 400)} grubnik gnarl"

    def make_text(doc_id: int) -> str:
        insults = rng.sample(INSULTS, 2) if doc_id % 5 == 0 else []
        return " ".join([corpora.generate_text(rng, rng.randint(20, 600)), *insults])

    rows = [
        *((n, make_text(n)) for n in range(600)),
        *(
            (-5 * n, corpora.replace_random_words(rng, toxic_text, 1))
            for n in range(1, 100)
        ),
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id < 400],
        LABELS_SCHEMA,
    )
    held_out_rows = (
        score_toxicity(corpora.make_documents_df(spark, rows), labels)
        .filter("doc_id >= 400")
        .collect()
    )
    assert {row.doc_id for row in held_out_rows if row.score >= 0.5} == set(
        range(400, 600, 5)
    )
    assert (
        np.mean([(row.score - (row.doc_id % 5 == 0)) ** 2 for row in held_out_rows])
        < 0.01
    )
    assert all(
        row.evidence[0].label == (row.doc_id % 5 == 0) and row.evidence[0].doc_id < 400
        for row in held_out_rows
    )


def test_detects_unseen_insult_variants_by_stem_from_three_examples(spark):
    rng = random.Random(1)

    def make_text(doc_id: int) -> str:
        # Each toxic document uses unique suffixes on the same stem.
        insults = (
            [f"{INSULTS[0]}{doc_id}{vowel}" for vowel in "aeio"]
            if doc_id % 40 == 0
            else []
        )
        return " ".join([corpora.generate_text(rng, 100), *insults])

    docs = corpora.make_documents_df(spark, [(n, make_text(n)) for n in range(240)])
    labels = spark.createDataFrame(
        [(n, int(n % 40 == 0)) for n in range(120)], LABELS_SCHEMA
    )
    flagged_df = score_toxicity(docs, labels).filter("doc_id >= 120 AND score >= 0.5")
    assert {row.doc_id for row in flagged_df.collect()} == {120, 160, 200}


@pytest.mark.parametrize(
    "labels",
    [[], [(n, n % 2) for n in range(-20, 300)] + [(1, 0), (None, 1), (8, None)]],
)
def test_every_row_gets_a_score_that_depends_only_on_text(spark, docs, rows, labels):
    scored_rows = score_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert_same_rows([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(
        0 <= row.score <= 1 and (row.evidence or row.score == 0) for row in scored_rows
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    text_score_pairs = {
        (dict(rows)[row.doc_id], row.score)
        for row in scored_rows
        if doc_ids.count(row.doc_id) == 1
    }
    assert len(text_score_pairs) == len(dict(text_score_pairs))
