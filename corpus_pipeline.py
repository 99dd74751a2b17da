"""Pipeline that transforms a raw corpus into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.llm import stages
from roadtally.session import new_scratch_path

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``data_dir`` and return the sequences. Stage outputs are persisted to shared scratch storage."""
    return stages.run_stages(spark, STAGES, data_dir, new_scratch_path(spark, "corpus"))
