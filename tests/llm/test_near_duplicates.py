"""Tests that the Jaccard join's token-group matrix misses no similar pairs, regardless of how sets are grouped."""

from __future__ import annotations

import itertools
import random

import pytest

from roadtally.llm.near_duplicates import JaccardJoin
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates around the threshold, a chain of successive edits, and texts dominated by a shared passage."""
    rng = random.Random(2)
    base_text = corpora.generate_text(rng, 150)
    shared_passage = corpora.generate_text(rng, 80)
    texts = [
        *(
            corpora.replace_random_words(rng, base_text, rng.randint(1, 5))
            for _ in range(150)
        ),
        *itertools.accumulate(
            range(40),
            lambda text, _: corpora.replace_random_words(rng, text, 2),
            initial=corpora.generate_text(rng, 150),
        ),
        *(
            f"{shared_passage} {corpora.generate_text(rng, rng.randint(4, 14))}"
            for _ in range(60)
        ),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts + texts[::3]))


def test_components_match_brute_force(docs, rows):
    assert_same_rows(
        JaccardJoin(4, 0.85).components(docs), brute_force.components(rows, 4, 0.85)
    )


@pytest.mark.parametrize("group_size", [4, 1_000])
def test_components_are_independent_of_group_size(spark, group_size):
    components_df = JaccardJoin(4, 0.85, group_size).components(
        corpora.make_documents_df(spark, make_near_duplicate_rows())
    )
    assert_same_rows(
        components_df, brute_force.components(make_near_duplicate_rows(), 4, 0.85)
    )


def test_components_match_brute_force_for_small_sets_at_low_threshold(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(0, 9))),
        )
        for doc_id in range(200)
    ]
    components_df = JaccardJoin(1, 0.6, group_size=5).components(
        corpora.make_documents_df(spark, rows)
    )
    assert_same_rows(components_df, brute_force.components(rows, 1, 0.6))


def test_pairs_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = make_near_duplicate_rows()
    first_id_by_set = {}
    shingle_sets = [brute_force.shingle_set(text, 5) for _, text in rows]
    expected = [
        (doc_id, len(shingles), first_id_by_set.setdefault(shingles, doc_id))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    pairs_df, membership_df = JaccardJoin(group_size=10).pairs(
        corpora.make_documents_df(spark, rows)
    )
    assert_same_rows(membership_df, expected)
    ids = list(first_id_by_set.values())
    assert_same_rows(
        pairs_df,
        [
            (ids[a], ids[b], jaccard)
            for a, b, jaccard in brute_force.find_similar_pairs(
                list(first_id_by_set), 0.8
            )
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(size, " ".join(f"w{i}" for i in range(size))) for size in (14, 17, 20, 24)]
    components_df = JaccardJoin(1, 0.85).components(
        corpora.make_documents_df(spark, rows)
    )
    assert_same_rows(
        components_df, [(14, 14, 14), (17, 17, 17), (20, 20, 17), (24, 24, 24)]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    text_a, text_b, text_c = (corpora.generate_text(rng, 200) for _ in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (6, None), (7, "")]
    duplicates = [
        (1, text_a),
        (2, corpora.replace_random_words(rng, text_a, 1)),
        (None, text_b),
        (None, text_c),
    ]
    docs = corpora.make_documents_df(spark, expected + duplicates)
    deduplicated_df = JaccardJoin().keep_one(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.5}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JaccardJoin(**settings)
