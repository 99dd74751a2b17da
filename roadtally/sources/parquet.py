"""Partitioned, Snappy-compressed Parquet tables that support safe job reruns.

Updates use Spark's dynamic partition overwrite, which replaces the written partitions once all tasks have succeeded
and leaves other partitions untouched. Any Parquet reader sees the same rows as this module does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructType

from roadtally.operators.keyed import without_keys
from roadtally.session import materialize, get_shuffle_partition_count
from roadtally.sources import folders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return a hash bucket ID for partitioning tables without a date. A table's ``num_buckets`` must never change."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class ParquetTable:
    """A partitioned Parquet table at ``path`` with an explicit ``schema``.

    Set ``sparse`` if each partition holds only a few rows. Opening files then dominates the write cost, so partitions
    are distributed across all cores. Otherwise, Spark sizes write tasks by bytes and splits skewed partitions.
    ``rows_per_file`` limits the number of rows in each output file; 0 means no limit.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    sparse: bool = False
    rows_per_file: int = 0

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """Map each string partition column to the data column that stores raw values unsafe for folder names."""
        return {
            name: f"_{name}"
            for name in self.partition_by
            if self._fields[name].dataType == StringType()
        }

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return folders.exists(self.spark, self.path)

    def read(self, with_file: bool = False) -> DataFrame:
        """Read the table, optionally with a ``file_path`` column. Raises if the table doesn't exist."""
        return self._read([self.path], with_file)

    def _read(self, paths: Sequence[str], with_file: bool = False) -> DataFrame:
        stored_schema = [
            self.schema,
            *(f"{raw_col} string" for raw_col in self._spellings.values()),
        ]
        return (
            self.spark.read.schema(", ".join(stored_schema))
            .option("basePath", self.path)
            .parquet(*paths)
            .withColumns(
                {
                    name: coalesce(raw_col, name)
                    for name, raw_col in self._spellings.items()
                }
            )
            .select(
                *self._fields.names, *(["_metadata.file_path"] if with_file else [])
            )
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read()
            if self.exists()
            else folders.empty_dataframe(self.spark, self.schema)
        )

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read the date or numeric partitions whose values occur in ``df``, without listing other partitions' files."""
        if not self.exists():
            return folders.empty_dataframe(self.spark, self.schema)
        (column,) = self.partition_by
        values = (
            df.select(coalesce(col(column).cast("string"), lit(_NULL_PARTITION)))
            .distinct()
            .collect()
        )
        affected = {value for (value,) in values} & set(
            folders.list_partition_values(self.spark, self.path, column)
        )
        if not affected:
            return folders.empty_dataframe(self.spark, self.schema)
        with folders.limit_listing_parallelism(self.spark):
            return self._read(
                [f"{self.path}/{column}={value}" for value in sorted(affected)]
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._write(folders.repartition_for_write(df, self.partition_by), "append")

    def replace_folders(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in ``df``.

        Pass ``shuffle=False`` if ``df`` is already repartitioned for writing.
        """
        self._write(self._by_folder(df) if shuffle else df, "overwrite")

    def replace_where(self, predicate: Column, df: DataFrame) -> None:
        """Overwrite the partitions matching ``predicate`` with ``df``. Those with no new rows get an empty file."""
        previous_files = []
        if self.exists():
            partitions = (
                self.read(with_file=True)
                .filter(predicate)
                .groupBy(*self.partition_by)
                .agg(F.min("file_path"))
            )
            previous_files = [unquote(row[-1]) for row in partitions.collect()]
        self.replace_folders(df)
        for file_path in previous_files:
            if folders.exists(self.spark, file_path):
                empty_df = folders.empty_dataframe(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(
                    file_path.rpartition("/")[0], "overwrite", compression="snappy"
                )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the partitions affected by ``changes`` with the result of ``merge_fn(existing, changes)``.

        If ``merge_fn`` is idempotent, a merge interrupted at any point can be safely retried.
        """
        if self.exists():
            folders.recover_interrupted_overwrite(self.spark, self.path)
            changes = materialize(changes)
        merged = merge_fn(self.read_folders_of(changes), changes)
        # String partition columns may need two writes, and the second must not read files that the first has replaced.
        self.replace_folders(materialize(merged) if self._spellings else merged)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``changes``, replacing existing rows with the same keys. The keys must determine the partition."""
        self.merge(
            changes,
            lambda existing, updates: without_keys(existing, updates, keys).unionByName(
                updates
            ),
        )

    def _by_folder(self, df: DataFrame) -> DataFrame:
        if self.sparse:
            return df.repartition(
                get_shuffle_partition_count(self.spark), *self.partition_by
            )
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str) -> None:
        """Write ``df``, adding raw value columns only for partitions whose values are unsafe for folder names."""
        df = df.select(*self._fields.names)
        if not self._spellings:
            self._save(df, mode)
            return
        safe_values = {
            name: folders.safe_partition_value(col(name)) for name in self._spellings
        }
        is_safe = array(*safe_values.values()) == array(*safe_values)
        observation = Observation()
        self._save(
            df.observe(observation, count_if(~is_safe).alias("unfit")).filter(is_safe),
            mode,
        )
        if observation.get["unfit"]:
            unsafe = df.filter(~is_safe).withColumns(
                {raw_col: col(name) for name, raw_col in self._spellings.items()}
            )
            self._save(unsafe.withColumns(safe_values), mode)

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            maxRecordsPerFile=self.rows_per_file, partitionOverwriteMode="dynamic"
        )
        writer.parquet(self.path, mode, list(self.partition_by), compression="snappy")
