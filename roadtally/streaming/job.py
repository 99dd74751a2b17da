"""Base class for streaming jobs, and helpers to start, await and stop their queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import cached_property
from threading import Event
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from roadtally.functions.clock import TEN_MINUTES, format_interval
from roadtally.session import scoped_settings, get_shuffle_partition_count
from roadtally.sources import folders

# Maximum difference between event time and arrival time, in either direction, for a reading to count as on time.
TOLERANCE = TEN_MINUTES

# Polling interval for detecting a stop request or a failure in a job's other queries.
_POLL_SECONDS = 1

_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def is_on_time() -> Column:
    """Return whether the event time is within the tolerance of the arrival time, or null if it is missing."""
    return F.abs(col("received_at") - col("event_time")) <= lit(TOLERANCE)


def _build_stream_config(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    settings = {
        # Every state partition writes files in every batch. The partition count is fixed when a query first starts.
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark)),
        # With an isolated class loader, a query recompiles all its generated code on every start.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if folders.is_local_filesystem(spark, checkpoint_dir):
        # A plain rename is atomic on a local filesystem, and the default manager spawns several shell commands per file.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return settings


def start_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> list[StreamingQuery]:
    """Start one query per writer, each with its own checkpoint under ``checkpoint_dir``.

    With a trigger ``interval``, queries run until stopped. Otherwise they process the available data and terminate.
    """
    trigger = (
        {"processingTime": format_interval(interval)}
        if interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        with scoped_settings(
            spark, _build_stream_config(spark, checkpoint_dir)
        ), folders.limit_listing_parallelism(spark):
            for name, writer in writers.items():
                queries.append(
                    writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
                    .trigger(**trigger)
                    .start()
                )
    except BaseException:
        stop_queries(queries)
        raise
    return queries


def await_queries(
    queries: Sequence[StreamingQuery], stop_event: Event | None = None
) -> None:
    """Wait for all queries to finish, or stop them once ``stop_event`` is set. If one fails, stop the rest and raise."""
    running = list(queries)
    try:
        while running and not (stop_event and stop_event.is_set()):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_queries(running)


def stop_queries(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries. An interrupted batch is reprocessed on restart."""
    for query in queries:
        query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under one ``folder``."""

    # DDL schema of the output table.
    schema: ClassVar[str]
    # SQL settings applied only to this job's queries.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"
        self.progress = f"{folder}/progress"

    @cached_property
    def columns(self) -> list[str]:
        """Column names of the output table."""
        return StructType.fromDDL(self.schema).names

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.spark.read.schema(self.schema).parquet(self.table_path)

    def append_to_table(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row to the output table exactly once."""
        return (
            df.select(*self.columns)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job. It runs until stopped if given a trigger ``interval``, otherwise until caught up."""
        with scoped_settings(self.spark, self.settings):
            return start_queries(
                self.spark, self.writers(stream), self.progress, interval
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        await_queries(self.start(stream))
