"""Collect input and shuffle row counts from Spark stage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Row counts summed over all executed stages."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield metrics for all stages run in a ``with`` block, including streaming. They are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # Stage info may be missing because Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
