"""Data quality audits for the ingestion of sensor events into the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    when,
)

from roadtally.functions.clock import TEN_MINUTES, date_of, seconds_between
from roadtally.functions.measures import normalize_zone
from roadtally.operators import percentiles
from roadtally.operators.decoding import decode
from roadtally.schemas import EVENT_FIELDS

# Lag values are almost all distinct, so finer bins would make the histogram as large as the input.
_LAG_BINS = 64


def audit_folders(lines: DataFrame) -> DataFrame:
    """Count files, lines, malformed lines, truncated files and wrongly partitioned events per raw lake folder."""
    partition_cols = ["folder_date", "folder_zone"]
    text = col("line_text")
    in_wrong_partition = (date_of() != col("folder_date")) | (
        normalize_zone() != col("folder_zone")
    )
    file_stats = (
        decode(lines, "line_text")
        .groupBy(*partition_cols, "file_name")
        .agg(
            count("*").alias("lines"),
            count("reason").alias("malformed"),
            max_by((text != "") & ~text.endswith("}"), "line_no").alias("torn"),
            count_if(isnull("reason") & in_wrong_partition).alias("misfiled"),
        )
    )
    return file_stats.groupBy(*partition_cols).agg(
        count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("malformed").alias("malformed_lines"),
        count_if("torn").alias("torn_files"),
        F.sum("misfiled").alias("misfiled_events"),
    )


def reconcile(topic_events: DataFrame, lake_events: DataFrame) -> DataFrame:
    """Reconcile the lake with the topic: count matched, missing, duplicate and lake-only events per date and zone."""
    all_events = topic_events.select(
        *EVENT_FIELDS, lit(True).alias("in_topic")
    ).unionByName(lake_events.select(*EVENT_FIELDS, lit(False).alias("in_topic")))
    event_counts = all_events.groupBy(*EVENT_FIELDS).agg(
        count_if("in_topic").alias("sent"), count_if(~col("in_topic")).alias("stored")
    )
    topic_count = col("sent")
    lake_count = col("stored")
    matched_count = least(topic_count, lake_count)
    return event_counts.groupBy(
        date_of().alias("event_date"), normalize_zone().alias("zone")
    ).agg(
        F.sum(topic_count).alias("topic_count"),
        F.sum(lake_count).alias("lake_count"),
        F.sum(matched_count).alias("matched_count"),
        F.sum(topic_count - matched_count).alias("missing_count"),
        F.sum(when(topic_count > 0, lake_count - matched_count).otherwise(0)).alias(
            "duplicate_count"
        ),
        F.sum(when(topic_count == 0, lake_count).otherwise(0)).alias("lake_only_count"),
    )


def summarize_ingested_offsets(landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize ingested messages per topic partition. Fewer distinct offsets than messages indicates duplicates."""
    offset_cols = ["msg_partition", "msg_offset"]
    messages = landed.select(*offset_cols, lit(True).alias("landed")).unionByName(
        quarantined.select(*offset_cols, lit(False).alias("landed"))
    )
    return messages.groupBy("msg_partition").agg(
        count_if("landed").alias("landed_count"),
        count_if(~col("landed")).alias("quarantined_count"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def find_offset_gaps(messages: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each topic partition.

    A topic has too few partitions to parallelize well, so consecutive offsets are compared within blocks of
    ``block_size`` offsets. Only each block's first and last offsets are then compared across the whole partition.
    """
    offset = col("msg_offset")
    prev_offset = col("before")
    next_offset = col("after")
    block_window = Window.partitionBy("msg_partition", "block").orderBy(offset)
    # A block's last offset can only be followed by the first offset of a later block.
    is_boundary = prev_offset.isNull() | next_offset.isNull()
    cross_block_window = Window.partitionBy(
        "msg_partition", when(~is_boundary, col("block"))
    ).orderBy(offset)
    return (
        messages.select(
            "msg_partition",
            offset,
            call_function("div", offset, lit(block_size)).alias("block"),
        )
        .withColumns(
            {
                "before": F.lag(offset).over(block_window),
                "after": lead(offset).over(block_window),
            }
        )
        .filter(is_boundary | (next_offset - 1 > offset))
        .withColumn(
            "after", coalesce(next_offset, lead(offset).over(cross_block_window))
        )
        .filter(next_offset - 1 > offset)
        .select(
            "msg_partition",
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - 1 - offset).alias("missing_count"),
        )
    )


def compute_arrival_lags(
    readings: DataFrame, late_after: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute exact percentiles of arrival lag, in seconds, per received date and zone."""
    lag = col("lag")
    lags = (
        readings.filter(isnotnull("event_time"))
        .select(
            date_of("received_at").alias("received_date"),
            normalize_zone().alias("zone"),
            seconds_between(col("event_time"), col("received_at")).alias("lag"),
        )
        .withColumn("late_count", (lag > late_after.total_seconds()).cast("int"))
        .withColumn("early_count", (lag < 0).cast("int"))
    )
    lag_percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    return percentiles.values_at_ranks(
        lags,
        ["received_date", "zone"],
        "lag",
        {
            name: percentiles.nearest_rank(percentile)
            for name, percentile in lag_percentiles.items()
        },
        sums=["late_count", "early_count"],
        resolution=_LAG_BINS,
    ).withColumnRenamed("n", "reading_count")
