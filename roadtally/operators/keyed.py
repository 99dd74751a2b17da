"""Key-based filtering, joins, deduplication and aggregation. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadtally.session import materialize

# A key with more rows than this is considered hot and is salted across tasks.
HOT_KEY_THRESHOLD = 100_000
# Maximum number of hot keys to broadcast. Any remaining key has less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 10_000
_FILTER_SLOTS = 1 << 22
# Bloom filter size in 64-bit words. Each key sets four bits in one word, selected by its hash at these bit offsets.
_BLOOM_WORDS = 1 << 21
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)


class KeyFilter:
    """Approximate membership filter that splits rows, without shuffling them, by whether their key is in ``wanted``.

    Keys are hashed into a fixed number of slots, so the broadcast size is bounded regardless of key cardinality. False
    positives are possible.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]) -> None:
        self._slot = pmod(xxhash64(*keys), lit(_FILTER_SLOTS))
        self._taken = broadcast(wanted.select(self._slot.alias("_slot")).distinct())

    def passed(self, rows: DataFrame, also: Column | None = None) -> DataFrame:
        """Return, in a single pass, the rows whose key may be in the filter or that satisfy the ``also`` predicate."""
        if also is None:
            return rows.join(self._taken, self._slot == col("_slot"), "left_semi")
        probed = rows.join(self._taken, self._slot == col("_slot"), "left")
        return probed.filter(isnotnull("_slot") | also).drop("_slot")

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(self._taken, self._slot == col("_slot"), "left_anti")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows that are definitely unique by ``keys``.

    Only key hashes are shuffled. Duplicate hashes go into a fixed-size Bloom filter, which bounds the broadcast size.
    The false positive rate grows as the filter fills, but there are no false negatives.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    word_index = pmod("_hash", lit(_BLOOM_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_slot")).agg(
            bit_or(mask).alias("_word")
        )
    )
    probed = hashed.join(broadcast(bloom_filter), word_index == col("_slot"), "left")
    is_candidate = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(is_candidate).select(*rows.columns), probed.filter(
        ~is_candidate
    ).select(*rows.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys don't occur in ``others``, using a null-safe anti join."""
    return null_safe_join(rows, others.select(*keys), keys, "left_anti")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order``. Optionally add the key's row count as ``count_as``.

    Uses an aggregate instead of a window, so hot keys are reduced before the shuffle. The aggregation is sort-based,
    so it is fastest with the highest-cardinality key first.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    count_cols = [count_as] if count_as else []
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_winner"),
        *(count("*").alias(name) for name in count_cols),
    )
    return latest.select(*keys, "_winner.*", *count_cols).select(
        *rows.columns, *count_cols
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    spread_by: str,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without sending a hot key to a single task.

    The largest groups over ``crowd`` rows get their aggregates from a broadcast join and are salted by ``spread_by``.
    """
    hot_key_aggs = (
        rows.groupBy(*keys)
        .agg(
            count("*").alias("_crowd"), *(agg.alias(name) for name, agg in aggs.items())
        )
        .filter(col("_crowd") > crowd)
        .orderBy(desc("_crowd"))
        .limit(_MAX_HOT_KEYS)
    )
    salted_window = Window.partitionBy(*keys, "_share")
    return (
        null_safe_join(rows, broadcast(hot_key_aggs), keys, "left")
        .withColumn("_share", when(isnotnull("_crowd"), col(spread_by)))
        .withColumns(
            {
                name: coalesce(name, agg.over(salted_window))
                for name, agg in aggs.items()
            }
        )
        .drop("_crowd", "_share")
    )
