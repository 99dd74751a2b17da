"""End-to-end tests for the report queries and pipeline stages on a sample corpus."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from roadtally.llm import corpus, queries, stages
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora

STAGES = [
    ("quality", stages.drop_low_quality),
    ("copies", stages.drop_near_duplicates),
    ("passages", stages.cut_repeated_passages),
    ("leaks", stages.drop_contaminated),
    ("sequences", stages.pack),
]


def read_pairs(path: str, key: str = "doc_id") -> list[tuple]:
    return list(zip(*pq.read_table(path, columns=[key, "text"]).to_pydict().values()))


@pytest.fixture(scope="module")
def sample(sample_archive) -> list[tuple]:
    return sorted(read_pairs(f"{sample_archive}/documents.parquet"))


@pytest.fixture(scope="module")
def sample_ids(sample) -> dict[int, np.ndarray]:
    encoded = brute_force.token_ids(
        stages.TRAINING_TOKENIZER, [text for _, text in sample]
    )
    return {
        doc_id: np.array([*ids, 2], "<u4") for (doc_id, _), ids in zip(sample, encoded)
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["benchmark overlap", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_archive, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_archive}/{name}.parquet'"
        )
    actual = query(spark, sample_archive)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_repeated_passages_counts_and_hashes_match_brute_force(
    spark, sample_archive, sample
):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force.repeats(sample, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_archive), expected)


def test_stored_and_packed_token_checksums_match_reference_tokenizer(
    spark, sample_archive, sample_ids
):
    offsets = np.cumsum([0, *map(len, sample_ids.values())]).tolist()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(sample_ids.items(), offsets)
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_archive), expected)
    pieces = queries.packed_pieces(spark, sample_archive).collect()
    assert sum(piece.length for piece in pieces) == offsets[-1]
    assert all(
        zlib.crc32(sample_ids[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )


def test_long_documents_are_flagged(spark, sample_archive, sample):
    encoded = brute_force.token_ids(
        queries.COUNTING_TOKENIZER, [text for _, text in sample]
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(sample, encoded)
    ]
    assert_same_rows(queries.token_counts(spark, sample_archive), expected)


def test_language_model_beats_baseline_on_held_out_documents(
    spark, sample_archive, sample
):
    scored_rows = queries.language_model_scores(spark, sample_archive).collect()
    train_rows = [row for row in sample if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(actual, brute_force.add_one_scores(train_rows, sample))
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_has_high_held_out_recall_for_both_classes(
    spark, sample_archive, query, kind
):
    larger_archive = sample_archive.replace("sf0.01", "sf0.1")
    held_out_df = (
        query(spark, larger_archive)
        .filter("held_out")
        .join(corpus.load_labels(spark, larger_archive, kind), "doc_id")
    )
    recalls = (
        held_out_df.groupBy("label").agg(avg(expr("int(predicted = label)"))).collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def assert_stages_agree_with_brute_force(
    spark, data_dir: str, output_dir: str
) -> list[list[tuple]]:
    """Validate each stage against its actual input. Return the raw documents and each cleaning stage's output."""
    sequences_df = stages.run_stages(spark, STAGES, data_dir, output_dir)
    table_paths = [
        f"{data_dir}/documents.parquet",
        *(f"{output_dir}/{name}" for name, _ in STAGES[:-1]),
    ]
    raw, filtered, deduplicated, trimmed, decontaminated = snapshots = list(
        map(read_pairs, table_paths)
    )
    assert len({tuple(spark.read.parquet(path).dtypes) for path in table_paths}) == 1
    assert set(deduplicated) <= set(filtered) <= set(raw)
    components = {
        component for *_, component in brute_force.components(filtered, 5, 0.8)
    }
    assert {doc_id for doc_id, _ in deduplicated} == components
    assert not brute_force.find_similar_pairs(
        [brute_force.shingle_set(text, 5) for _, text in deduplicated], 0.8
    )
    expected_trimmed = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, *_, kept_bytes in brute_force.repeats(deduplicated, 50)
    ]
    assert_same_rows(
        [(doc_id, text or "") for doc_id, text in trimmed], expected_trimmed
    )
    contamination = brute_force.measure_contamination(
        trimmed, read_pairs(f"{data_dir}/benchmark.parquet", "item_id"), 10
    )
    assert_same_rows(
        decontaminated,
        [row for row, (_, _, n_hit, _) in zip(trimmed, contamination) if not n_hit],
    )
    encoded = brute_force.token_ids(
        stages.TRAINING_TOKENIZER, [text for _, text in decontaminated]
    )
    assert sum(
        row.n_tokens for row in sequences_df.select("n_tokens").collect()
    ) == sum(len(ids) + 1 for ids in encoded)
    return snapshots


def test_every_cleaning_stage_reduces_sample_size(spark, tmp_path, sample_archive):
    snapshots = assert_stages_agree_with_brute_force(
        spark, sample_archive, str(tmp_path)
    )
    sizes = [sum(len(text) for _, text in snapshot) for snapshot in snapshots]
    assert all(
        0.75 * before < after < before for before, after in zip(sizes, sizes[1:])
    )


def test_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path, docs):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", expr("int(length(text) != 3001) AS quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_rows = [(1, corpora.odd_rows()[-2][1]), (None, None)]
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_stages_agree_with_brute_force(spark, str(tmp_path), f"{tmp_path}/output")
