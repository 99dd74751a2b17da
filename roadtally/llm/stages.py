"""Pipeline stages from a raw corpus to packed sequences. Each takes the session, documents and corpus directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadtally.llm import corpus, decontamination, packing, quality, repeats
from roadtally.llm.near_duplicates import JaccardJoin
from roadtally.llm.support.tokens import TokenEncoder, tokenizer_path
from roadtally.session import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def load_training_encoder(spark: SparkSession) -> TokenEncoder:
    """Load the training data tokenizer from ``TOKENIZER_DIR``."""
    return TokenEncoder.load(spark, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Co-train the quality classifier on these documents, and drop those that it rejects."""
    return quality.filter_by_quality(
        docs, quality.co_train(docs, corpus.load_labels(spark, data_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate component, using five-word shingles and Jaccard similarity >= 0.8."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in a document with a smaller id and update ``n_chars``. Keeps all rows."""
    return repeats.remove_repeats(docs, min_bytes=50).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    index = decontamination.write_index(docs, new_scratch_path(spark, "phrase-index"))
    matches = decontamination.find_matches(
        index, corpus.load_benchmark(spark, data_dir), window=10
    )
    return decontamination.drop_contaminated(docs, matches)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row per sequence."""
    return packing.pack_sequences(docs, load_training_encoder(spark), SEQUENCE_TOKENS)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages in order. Each result is written to ``output_dir/NAME`` and read back for the next stage."""
    docs = corpus.load_documents(spark, data_dir)
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
