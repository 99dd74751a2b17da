"""Loaders for corpus tables, each stored as ``NAME.parquet`` in the corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtally.sources import folders
from roadtally.sources.archive import table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file would be read by one task, so it is repartitioned across the available cores.
    """
    path = table_path(data_dir, "documents")
    docs_df = spark.read.parquet(path)
    return (
        folders.repartition_small_input(docs_df, path, "doc_id")
        if folders.is_file(spark, path)
        else docs_df
    )


def load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Load ``doc_id`` and ``label`` for labelled documents. ``label_col`` selects ``quality`` or ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evaluation items (``item_id``, ``text``) that must be excluded from the training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
