"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from roadtally.llm.support import tasks

_HASH_BUCKETS = 1 << 40


def sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id`` and ``label`` by id hash, and mark the result for broadcast.

    A label is valid if it is 0 or 1, its document is in ``docs``, and that document has no conflicting label.
    """
    valid_labels = tasks.store(
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .select(
            "doc_id", "label", pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)).alias("lot")
        )
    )
    # Pre-filter by hash bucket so that only likely candidates reach the single task that selects the lowest.
    sample_fraction = (2 * limit + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(col("lot") < sample_fraction * _HASH_BUCKETS)
        .orderBy("lot", "doc_id")
        .limit(limit)
    )
    return broadcast(tasks.store(sampled_labels.drop("lot")))
