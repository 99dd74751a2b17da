"""Replay a stored table to streaming jobs in its original arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from roadtally.functions.clock import timestamp_ntz_lit
from roadtally.sources import folders

# Approximate row limit per replay batch. It bounds how much input a stateful job processes at once.
MAX_BATCH_ROWS = 500_000_000


def _compute_batch_boundaries(
    rows: DataFrame, arrival_col: str, at_least: int
) -> list[datetime]:
    """Return the inclusive upper arrival bounds of roughly equal-sized batches, omitting the final batch's."""
    quantiles = [index / at_least for index in range(1, at_least + 1)]
    row_count, upper_bounds = rows.agg(
        count("*"), percentile_approx(arrival_col, quantiles, 20 * at_least)
    ).first()
    required_batches = math.ceil(row_count / MAX_BATCH_ROWS)
    return (
        _compute_batch_boundaries(rows, arrival_col, required_batches)
        if required_batches > at_least
        else (upper_bounds or [])[:-1]
    )


def arrival_batch_id(rows: DataFrame, arrival_col: str, at_least: int) -> Column:
    """Return a batch ID expression that buckets ``arrival_col`` into ``at_least`` or more consecutive ranges."""
    boundaries = _compute_batch_boundaries(rows, arrival_col, at_least)

    def bisect(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(
            col(arrival_col) <= timestamp_ntz_lit(boundaries[middle]),
            bisect(low, middle),
        ).otherwise(bisect(middle + 1, high))

    return bisect(0, len(boundaries))


def split_by_arrival(
    rows: DataFrame, arrival_col: str, num_loads: int
) -> list[DataFrame]:
    """Split a table into consecutive loads for a batch job, using range filters that push down to the file scan."""
    upper_bounds = rows.agg(
        percentile_approx(
            arrival_col,
            [index / num_loads for index in range(1, num_loads)],
            20 * num_loads,
        )
    ).first()[0]
    bounds = [None, *(upper_bounds or []), None]
    arrival_time = col(arrival_col)
    unbounded = lit(True)
    return [
        rows.filter(
            (arrival_time > timestamp_ntz_lit(low) if low else unbounded)
            & (arrival_time <= timestamp_ntz_lit(high) if high else unbounded)
        )
        for low, high in pairwise(bounds)
    ]


class Replay:
    """Stage ``rows`` once in a new ``folder`` and move them to its ``inbox`` one batch at a time.

    ``batch_id_expr`` is an integer expression. Iterating yields each batch ID once its files are in the inbox,
    so the consumer can catch up before the next batch is moved. An empty table yields one empty batch.
    """

    def __init__(self, rows: DataFrame, batch_id_expr: Column, folder: str) -> None:
        self.inbox = f"{folder}/inbox"
        self._waiting = f"{folder}/waiting"
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        rows.withColumn("delivery", batch_id_expr).write.partitionBy(
            "delivery"
        ).parquet(self._waiting)
        folders.create(self._spark, self.inbox)
        self.deliveries = sorted(
            map(
                int,
                folders.list_partition_values(self._spark, self._waiting, "delivery"),
            )
        )

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return folders.stream_parquet(self._spark, self.inbox, self._schema)

    def __iter__(self) -> Iterator[int]:
        if not self.deliveries:
            yield 0
        for batch_id in self.deliveries:
            folders.move(
                self._spark,
                f"{self._waiting}/delivery={batch_id}",
                f"{self.inbox}/delivery-{batch_id}",
            )
            yield batch_id
