"""Reports that apply one operator to a whole corpus directory. Large outputs are summarized as counts and digests.

Reports that can be expressed in SQL are followed by an independent reference query in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    substring,
)

from roadtally.llm import (
    corpus,
    decontamination,
    language_model,
    quality,
    repeats,
    stages,
    token_files,
)
from roadtally.llm.near_duplicates import JaccardJoin
from roadtally.llm.support.tokens import tokenizer_path
from roadtally.llm.token_counts import count_tokens
from roadtally.llm.toxicity import score_toxicity
from roadtally.session import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_prediction(
    scored: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, holding out a fifth of the labels for evaluation."""
    held_out = _in_fold(0, 5)
    labels = corpus.load_labels(spark, data_dir, "toxic").filter(~held_out)
    return _with_prediction(
        score_toxicity(corpus.load_documents(spark, data_dir), labels),
        held_out,
        "evidence",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the labels for evaluation."""
    docs = corpus.load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = quality.co_train(
        docs, corpus.load_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(quality.with_quality(docs, model, "score"), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and baseline score, holding out a seventh of them from training."""
    docs = corpus.load_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        corpus.load_documents(spark, data_dir),
        path,
        stages.load_training_encoder(spark),
    )
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each piece with the checksum of the token ids at its offset in the sequence."""
    sequences = stages.pack(spark, corpus.load_documents(spark, data_dir), data_dir)
    token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context length."""
    counts = count_tokens(
        corpus.load_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in substrings of 50+ bytes duplicated from an earlier one, and hash the rest."""
    return repeats.find_repeats(
        corpus.load_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word window of a benchmark item, and hash the matched item ids."""
    index = decontamination.write_index(
        corpus.load_documents(spark, data_dir), new_scratch_path(spark, "phrase-index")
    )
    matches = decontamination.find_matches(
        index, corpus.load_benchmark(spark, data_dir), window=10
    )
    return decontamination.compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and Jaccard similarity >= 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        corpus.load_documents(spark, data_dir)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]) AS shingles
    FROM texts
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
