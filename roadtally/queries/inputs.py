"""Shared inputs for the named queries: the archived topic and lake, a run timestamp and a serving database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from roadtally.session import new_scratch_path
from roadtally.sources import archive, lake
from roadtally.sources.database import Database
from roadtally.sources.topic import FolderTopic

# Default run timestamp written to output tables. Fixed so that results are reproducible.
RUN_TIME = datetime(2026, 2, 16)


def archived_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the archived messages."""
    return FolderTopic(archive.table_path(data_dir, "topic_messages"))


def restore_lake(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lake to a new folder of text files, and return its path."""
    folder = new_scratch_path(spark, "lake")
    lake.restore(archive.load(spark, data_dir, "lake_lines"), folder)
    return folder


def serving_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to a new embedded database."""
    return Database.from_settings(spark) or Database.embedded(spark)
