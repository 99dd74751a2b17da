"""JDBC access to the SQL database that serves the dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roadtally.session import is_single_process

# Prefix of the session settings for the serving database: ``url``, and any JDBC property such as ``user``.
CONFIG_PREFIX = "spark.roadtally.serving."


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` with its connection ``properties``, used by at most ``connections`` tasks per table."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new, empty in-memory Derby database in the driver JVM, for trying out jobs without a server."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"executors can't reach an embedded database; set {CONFIG_PREFIX}url"
            )
        return cls(f"jdbc:derby:memory:serving{uuid.uuid4().hex};create=true")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session settings, or None if no URL is set."""
        properties = {
            name.removeprefix(CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONFIG_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(url, properties) if url else None

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A missing table is created; an existing one is truncated, not dropped."""
        options = self._options(
            dbtable=table,
            truncate="true",
            numPartitions=self.connections,
            batchsize=10_000,
        )
        df.write.format("jdbc").options(**options).save(mode="overwrite")

    def read(
        self,
        spark: SparkSession,
        table: str,
        partitioning: tuple[str, int, int] | None = None,
    ) -> DataFrame:
        """Read a table. ``partitioning`` gives a numeric column and its approximate bounds for a parallel read."""
        options = self._options(
            dbtable=table, fetchsize=10_000, preferTimestampNTZ="true"
        )
        if self.url.startswith("jdbc:derby:"):
            # Spark maps string columns to CLOB, which Derby can't compare in pushed-down predicates.
            options.setdefault("pushDownPredicate", "false")
        if partitioning:
            column, lower, upper = partitioning
            options.update(
                partitionColumn=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return spark.read.format("jdbc").options(**options).load()

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        options = self._options(query=f"SELECT COUNT(*) AS row_total FROM {table}")
        return int(spark.read.format("jdbc").options(**options).load().first()[0])

    def _options(self, **defaults: str | int) -> dict[str, str | int]:
        return {"url": self.url, **defaults, **self.properties}
