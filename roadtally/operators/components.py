"""Connected components of many graphs at once.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from roadtally.session import materialize


def find_connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the ``graph_keys`` columns, ``node`` and ``root``, where ``root`` is any neighbour smaller than
    ``node``. The smallest node of each component has no output row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges, graph_keys):
        edges = materialize(_small_star(_large_star(edges, graph_keys), graph_keys))
    return edges


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = array(
        struct("node", lit(True).alias("is_larger")),
        struct(col("root").alias("node"), lit(False).alias("is_larger")),
    )
    nodes = (
        edges.select(*graph_keys, inline(endpoints))
        .groupBy(*graph_keys, "node")
        .agg((bool_or("is_larger") & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _min_neighbours(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges, graph_keys).withColumnRenamed(
        "node", "root"
    )
    return edges.join(min_neighbours, [*graph_keys, "root"], "left").select(
        *graph_keys, "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_neighbours(edges, graph_keys), [*graph_keys, "node"])
        .select(*graph_keys, source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
