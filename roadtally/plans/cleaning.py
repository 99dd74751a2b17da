"""Jobs that write cleaned copies of the readings and republish readings to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, when

from roadtally.functions.json_text import event_to_json
from roadtally.operators import validation
from roadtally.sources import folders
from roadtally.sources.topic import Topic


def split_by_range(
    readings: DataFrame, road_types: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and out-of-range readings to a new ``output_path``, and read both back.

    The ``outcome=valid`` and ``outcome=quarantine`` partitions are written in a single pass.
    """
    spark = readings.sparkSession
    flagged = validation.flag_out_of_range(readings, road_types)
    outcome = when(greatest(*validation.RANGE_FLAGS), "quarantine").otherwise("valid")
    flagged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        output_path
    )

    def read_partition(name: str, schema_source: DataFrame) -> DataFrame:
        folders.create(spark, f"{output_path}/outcome={name}")
        return spark.read.schema(schema_source.schema).parquet(
            f"{output_path}/outcome={name}"
        )

    return read_partition("valid", readings), read_partition("quarantine", flagged)


def write_latest_versions(readings: DataFrame, output_path: str) -> DataFrame:
    """Write the latest version of each reading to a new ``output_path``, and read the table back."""
    latest = validation.get_latest_versions(readings)
    latest.write.parquet(output_path)
    return readings.sparkSession.read.schema(latest.schema).parquet(output_path)


def publish(readings: DataFrame, topic: Topic) -> None:
    """Publish each reading to the topic as a JSON message. Values that JSON can't represent are serialized as null."""
    topic.publish(readings.select(event_to_json().alias("payload")))
