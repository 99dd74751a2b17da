"""Tests that co-training learns from few labels and generalizes by exchanging pseudo-labels between views."""

from __future__ import annotations

import random

import pytest

from roadtally.llm import quality
from tests.comparing import assert_same_rows
from tests.llm import corpora

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " | ".join(words),
]


def test_filter_drops_held_out_corrupted_text_and_keeps_clean_text(spark):
    rng = random.Random(0)
    texts = [corpora.generate_text(rng, rng.randint(10, 400)) for _ in range(800)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text.split()))
        for n, text in enumerate(texts)
    ]
    docs = corpora.make_documents_df(spark, rows)
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = quality.co_train(docs, labels, max_labelled=150)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(800) if n % 4
    }
    assert all(view.pseudo_labels > 100 for view in model.views)


def test_content_view_learns_unlabelled_spam_pattern_from_source_pseudo_labels(spark):
    # Labelled spam is uppercase. Most unlabelled spam is partly uppercase and misspelled; the rest is only misspelled.
    rng, rows = random.Random(1), []
    for doc_id in range(1_500):
        text = corpora.generate_text(rng, 150)
        is_spam = doc_id % 3 == 0
        uppercased = text.upper() if doc_id < 300 else text[:300].upper() + text[300:]
        spam_text = (
            uppercased
            if doc_id < 300
            else (uppercased if doc_id < 1_400 else text)
            .replace("a", "@")
            .replace("e", "3")
        )
        rows.append(
            (doc_id, spam_text if is_spam else text, "spam" if is_spam else "news")
        )
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )

    def compute_mean_content_score(exchanges: int) -> float:
        model = quality.co_train(docs, labels, ["source"], exchanges)
        content_only_model = quality.QualityModel(
            model.views, (1.0, 0.0, 0.0), model.fields
        )
        scored_df = quality.with_quality(
            docs.filter("doc_id >= 1400 AND source = 'spam'"), content_only_model
        )
        return scored_df.groupBy().avg("quality").first()[0]

    assert (
        compute_mean_content_score(exchanges=0)
        > 0.5
        > compute_mean_content_score(exchanges=3)
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(n, 1) for n in range(99)],
        [*((n, n % 2) for n in range(300)), (None, 1), (8, None)],
    ],
)
def test_every_row_gets_a_score(spark, docs, rows, labels):
    model = quality.co_train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), exchanges=1
    )
    scored_rows = quality.with_quality(docs, model).collect()
    assert_same_rows([row[:2] for row in scored_rows], rows)
    has_negative_labels = any(label == 0 for _, label in labels)
    assert all(
        (0 if has_negative_labels else 0.5) <= row.quality <= 1 for row in scored_rows
    )
