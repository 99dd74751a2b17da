"""Test that the positional index finds exactly the same phrases as a brute-force scan."""

from __future__ import annotations

import random

import pytest

from roadtally.llm import decontamination
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora

ITEMS_SCHEMA = "item_id long, text string"


def make_benchmark_items() -> list[tuple]:
    """Build items with reformatted excerpts of the edge-case documents, short or empty texts, and duplicate or null IDs."""
    texts = [text for _, text in corpora.odd_rows() if text and len(text) > 400]
    excerpts = [
        (i % 9 + 5, " -- ".join(text.title().split()[-25:]))
        for i, text in enumerate(texts[::3])
    ]
    return [
        *excerpts,
        excerpts[0],
        (100, "ba de"),
        (101, "X"),
        (102, "ab " * 12),
        (None, "fi"),
        (103, ""),
        (104, None),
    ]


def test_matches_brute_force_and_drops_only_contaminated_rows(
    spark, tmp_path, docs, rows
):
    index = decontamination.write_index(
        docs, str(tmp_path / "index"), segment_bytes=8_000
    )
    matches = decontamination.find_matches(
        index,
        spark.createDataFrame(make_benchmark_items(), ITEMS_SCHEMA),
        block_bytes=2_000,
    )
    expected = brute_force.measure_contamination(
        rows, make_benchmark_items(), window=10
    )
    assert_same_rows(decontamination.compute_contamination(index, matches), expected)
    clean_docs = decontamination.drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [row for row, stats in zip(rows, expected) if not stats[2]],
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_matches_brute_force_with_only_frequent_words(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 40))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 7))))
        for item_id in range(40)
    ]
    decontamination.write_index(
        corpora.make_documents_df(spark, rows), str(tmp_path / "index")
    )
    index = decontamination.read_index(spark, str(tmp_path / "index"))
    matches = decontamination.find_matches(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), window=4, slop=slop
    )
    assert_same_rows(
        decontamination.compute_contamination(index, matches),
        brute_force.measure_contamination(rows, items, 4, slop),
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [(["a b", "c d"], [(1, "b c")]), (["a b"], []), ([None, "?"], [(1, "a")])],
)
def test_no_matches_across_document_boundaries_or_without_words(
    spark, tmp_path, texts, items
):
    index = decontamination.write_index(
        corpora.make_documents_df(spark, list(enumerate(texts)), 1),
        str(tmp_path / "index"),
    )
    assert decontamination.find_matches(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), slop=2
    ).isEmpty()
