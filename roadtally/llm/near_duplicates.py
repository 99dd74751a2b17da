"""An exact Jaccard self-join on word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets, and prune sets with too many unshared shingles to match anything.
2. Cluster similar sets around a common leader, and split each cluster (``family``) into groups of bounded size.
3. Store the union of each group's shingles. The unions form the matrix, whose rarest tokens identify the candidate
   groups that could contain a match.
4. Bound a set's similarity to all members of a candidate group by its overlap with the union. Verify only if it passes.

Grouping affects only performance. Texts are split on ASCII whitespace, with A to Z lowercased, and shingles are
compared by a 64-bit hash. A text shorter than the shingle size yields one shingle. A null text, or one without words,
matches nothing. Rows are compared by text even if their ids are duplicated or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    nullif,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadtally import session
from roadtally.llm.kernels.token_groups import TokenGroup, connected_components
from roadtally.llm.support import arrays, sharing, tasks, texts
from roadtally.operators.components import find_connected_components
from roadtally.operators.keyed import KeyFilter

# A set is identified by the smallest node among its rows, so a component's smallest node holds its smallest id.
_NODE_TYPE = "struct<rank long, row_key long>"
# ``smallest`` is the size of a group's smallest set, and ``reach`` is the size of the largest set it could match.
_GROUP_SCHEMA = (
    "group long, part long, clan long, parts long, smallest long, reach long, tokens array<long>, members binary,"
    f" links array<struct<node {_NODE_TYPE}, root {_NODE_TYPE}>>"
)
_VOTES_PER_SET = 16
_SHINGLES_PER_SHARD = 1_000_000
_TOKENS_PER_MEMBER = 512
_GROUP_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    A group holds about ``group_size`` sets, fewer if they are large. This bounds task size without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    group_size: int = 1500

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.group_size < 1 or not 0 < self._fraction <= 1:
            raise ValueError(
                "shingle_words and group_size must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        component_id = nullif(col("root.rank"), lit(tasks.NULL_ID_RANK))
        return self._rooted_rows(docs).select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one copy of the row with the smallest id per component, with all columns."""
        node_counts = self._rooted_rows(docs).groupBy("node", "root").count()
        duplicates = node_counts.filter("node != root OR count > 1").select(
            "node.*", expr("node = root").alias("stays")
        )
        duplicates = tasks.store(duplicates)
        keyed = tasks.to_keyed_rows(docs)
        join_keys = ["rank", "row_key"]
        repeated_roots = duplicates.filter("stays")
        unique_rows = keyed.join(
            session.broadcast_if_small(duplicates, duplicates.count()),
            join_keys,
            "anti",
        )
        repeated_rows = keyed.join(
            session.broadcast_if_small(repeated_roots, repeated_roots.count()),
            join_keys,
            "semi",
        )
        return unique_rows.unionByName(repeated_rows.dropDuplicates(join_keys)).select(
            "doc.*"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the set membership of each row.

        A set is identified by its smallest document id. Pairs have ``first_id``, ``second_id`` and ``jaccard``, and
        membership rows have ``doc_id``, ``n_shingles`` and ``set_id``. The number of pairs is quadratic in the number
        of near-duplicates of a text, which :meth:`components` avoids.
        """
        rows, groups = self._index(docs, by_clan=False)
        self_pairs = groups.select(
            col("group").alias("ours"), col("group").alias("theirs")
        )
        candidates = _with_members(
            _find_candidate_pairs(groups, self._fraction).unionByName(self_pairs),
            groups,
        )
        schema = "first_id long, second_id long, jaccard double"
        matches = tasks.map_partitions(
            candidates, partial(_find_similar_pairs, self._fraction), schema
        )
        membership = rows.select(
            "doc_id", "n_shingles", col("set.rank").alias("set_id")
        )
        return _restore_null_ids(matches, "first_id", "second_id"), _restore_null_ids(
            membership, "set_id"
        )

    def _rooted_rows(self, docs: DataFrame) -> DataFrame:
        rows, groups = self._index(docs, by_clan=True)
        candidates = _with_members(
            _find_candidate_pairs(groups, self._fraction), groups
        )
        cross_edges = tasks.map_partitions(
            candidates,
            partial(_find_spanning_edges, self._fraction),
            f"node {_NODE_TYPE}, root {_NODE_TYPE}",
        )
        edges = cross_edges.unionByName(groups.select(inline("links"))).filter(
            "node != root"
        )
        oriented_edges = edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        roots = find_connected_components(oriented_edges, []).withColumnRenamed(
            "node", "set"
        )
        return rows.join(roots, "set", "left").withColumn(
            "root", coalesce("root", "set")
        )

    def _index(self, docs: DataFrame, by_clan: bool) -> tuple[DataFrame, DataFrame]:
        """Return all rows, each with its own ``node`` and its ``set`` node, and the materialized groups."""
        docs = tasks.select_texts(docs)
        extract_shingles = partial(_build_shingle_sets, self.shingle_words)
        rows = _summarize_shingle_sets(docs, extract_shingles)
        sets = tasks.store(
            rows.groupBy("digest", "n_shingles").agg(F.min("node").alias("set"))
        )
        n_shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
        n_shards = tasks.shard_count(docs.sparkSession, n_shingles, _SHINGLES_PER_SHARD)
        shared_keys = sharing.find_shared_keys(docs, extract_shingles, n_shards)
        members = _select_candidate_sets(
            docs, sets, shared_keys, extract_shingles, self._fraction
        )
        parts = _partition_sets(members, self.group_size, by_clan)
        groups = tasks.map_partitions(
            parts, partial(_build_groups, self._fraction, by_clan), _GROUP_SCHEMA
        )
        return rows.join(sets, ["digest", "n_shingles"]), tasks.store(groups)


def _build_shingle_sets(size: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = texts.Words.of(column, texts.LOWER_WHITESPACE_TABLE)
    return texts.sorted_sets(*texts.hash_shingles(words.hashes(), words.offsets, size))


def _restore_null_ids(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: nullif(col(name), lit(tasks.NULL_ID_RANK)) for name in columns}
    )


def _summarize_shingle_sets(
    docs: DataFrame, extract_shingles: sharing.KeySetExtractor
) -> DataFrame:
    """Materialize ``doc_id``, ``node``, ``n_shingles`` and a ``digest`` shared only by equal, non-empty sets."""

    def summarize_batch(batch: pa.RecordBatch) -> tasks.Columns:
        shingles, offsets = extract_shingles(batch["text"])
        sets_with_nodes = zip(
            np.split(shingles, offsets[1:-1]), _struct_to_matrix(batch["node"])
        )
        digests = [
            xxhash.xxh3_128_digest(hashes if len(hashes) else node)
            for hashes, node in sets_with_nodes
        ]
        return {
            "doc_id": batch["doc_id"],
            "node": batch["node"],
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }

    keyed = docs.withColumn(
        "node", struct(tasks.rank().alias("rank"), tasks.row_key().alias("row_key"))
    )
    return tasks.store(
        tasks.map_texts(
            keyed,
            summarize_batch,
            f"doc_id long, node {_NODE_TYPE}, n_shingles long, digest binary",
        )
    )


def _select_candidate_sets(
    docs: DataFrame,
    sets: DataFrame,
    shared_keys: sharing.SharedKeys,
    extract_shingles: sharing.KeySetExtractor,
    threshold: Fraction,
) -> DataFrame:
    """Materialize ``node``, ``size`` and shared ``tokens`` for sets that share enough shingles with the corpus."""
    n_shared = length("shared") / 4
    join_keys = ["rank", "row_key"]
    candidates = tasks.store(
        sets.select("set", "set.*", "n_shingles")
        .join(shared_keys.by_row(), "row_key")
        .filter(
            n_shared * threshold.denominator >= col("n_shingles") * threshold.numerator
        )
    )
    keyed = docs.withColumns({"rank": tasks.rank(), "row_key": tasks.row_key()})
    candidate_docs = (
        KeyFilter(candidates, join_keys)
        .passed(keyed)
        .join(candidates.hint("merge"), join_keys)
        .dropDuplicates(join_keys)
    )

    def select_shared_shingles(batch: pa.RecordBatch) -> tasks.Columns:
        shingles, offsets = extract_shingles(batch["text"])
        is_shared = sharing.is_shared(
            shingles, arrays.segment_ids(np.diff(offsets)), batch["shared"]
        )
        shared_offsets = arrays.lengths_to_offsets(
            arrays.segment_sums(is_shared, offsets, np.int64)
        )
        tokens = arrays.to_lists(shingles[is_shared].view(np.int64), shared_offsets)
        return {"node": batch["set"], "size": np.diff(offsets), "tokens": tokens}

    return tasks.store(
        tasks.map_texts(
            candidate_docs,
            select_shared_shingles,
            f"node {_NODE_TYPE}, size long, tokens array<long>",
        )
    )


def _partition_sets(members: DataFrame, group_size: int, by_clan: bool) -> DataFrame:
    """Cluster the sets and split clusters into bounded parts. ``by_clan`` replicates each leader to all of its parts.

    Each of a set's smallest tokens votes for the set containing it that has the lowest fraction of unshared shingles,
    and the winner is the leader. Edits and boilerplate affect few votes, so near-duplicates almost always agree.
    """
    priority = struct((1 - F.size("tokens") / col("size")).alias("own_share"), "node")
    load = greatest(F.size("tokens") / _TOKENS_PER_MEMBER, lit(1.0))
    sampled_tokens = members.select(
        "node",
        priority.alias("standing"),
        load.alias("load"),
        explode(F.slice("tokens", 1, _VOTES_PER_SET)).alias("token"),
    )
    token_leaders = sampled_tokens.groupBy("token").agg(
        F.min("standing").alias("favourite")
    )
    set_leaders = tasks.store(
        sampled_tokens.drop("standing")
        .join(tasks.store(token_leaders), "token")
        .groupBy("node", "load", "favourite")
        .agg((-count("*")).alias("against"))
        .groupBy("node", "load")
        .agg(F.min(struct("against", "favourite"))["favourite"]["node"].alias("leader"))
    )
    clusters = tasks.store(
        set_leaders.groupBy("leader").agg(
            ceil(F.sum("load") / group_size).alias("parts")
        )
    )
    salt = pmod(xxhash64("node"), "parts")
    assignments = set_leaders.join(clusters, "leader").select(
        "node", "leader", "parts", salt.alias("number")
    )
    if by_clan:
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        leaders = clusters.select(
            col("leader").alias("node"), "leader", "parts", all_salts.alias("number")
        )
        assignments = assignments.filter("node != leader").unionByName(leaders)
    assignments = assignments.select(
        "node",
        "parts",
        shiftright(xxhash64("leader", "number"), 1).alias("part"),
        xxhash64("leader").alias("family"),
        (col("node") == col("leader")).alias("leads"),
    )
    return (
        assignments.join(members.hint("merge"), "node")
        .repartition("part")
        .sortWithinPartitions("part", "node")
    )


def _struct_to_matrix(column: pa.StructArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in column.flatten()])


def _nodes_to_struct(nodes: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [nodes[:, 0].copy(), nodes[:, 1].copy()], ["rank", "row_key"]
    )


def _build_groups(
    threshold: Fraction, by_clan: bool, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    rows, buffered_bytes = [], 0
    for part in tasks.group_by_sorted_keys(batches, "part"):
        rows += _split_part_into_groups(part, threshold, by_clan)
        buffered_bytes += part.nbytes
        if buffered_bytes > _GROUP_BATCH_BYTES:
            yield _rows_to_columns(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> tasks.Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _split_part_into_groups(
    part: pa.RecordBatch, threshold: Fraction, by_clan: bool
) -> Iterator[dict]:
    """Yield one group, or up to two with ``by_clan``: the sets connected to the leader within the part, and the rest.

    Groups connected to the same leader share a ``clan`` id. They are known to be connected, so they are never compared.
    """
    tokens, offsets = arrays.from_lists(part["tokens"])
    nodes = _struct_to_matrix(part["node"])
    full_group = TokenGroup.of(nodes, part["size"].to_numpy(), np.diff(offsets), tokens)
    in_leader_component = np.zeros(len(part), bool)
    if by_clan:
        roots = connected_components(
            len(part), *full_group.links(full_group, threshold)[:2]
        )
        in_leader_component = roots == roots[part["leads"].index(True).as_py()]
        full_group = replace(full_group, nodes=nodes[roots])
    part_id, cluster_id, n_parts = (
        part[name][0].as_py() for name in ("part", "family", "parts")
    )
    for is_leader_group in np.unique(in_leader_component).tolist():
        mask = in_leader_component == is_leader_group
        group = full_group if mask.all() else full_group.subgroup(mask)
        node_root_pairs = zip(nodes[mask].tolist(), group.nodes.tolist())
        yield {
            "group": 2 * part_id + is_leader_group,
            "part": part_id,
            "clan": cluster_id if is_leader_group else 2 * part_id,
            "parts": n_parts if is_leader_group else 0,
            "smallest": group.sizes.min(),
            "reach": group.largest_partner(threshold),
            "tokens": group.union,
            "members": group.to_bytes(),
            "links": [
                (tuple(node), tuple(root))
                for node, root in node_root_pairs
                if node != root
            ],
        }


def _build_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the token-group matrix entries through which a group could match another group."""
    matrix = groups.select("group", explode("tokens").alias("token"))
    shared_tokens = (
        matrix.groupBy("token").agg(count("*").alias("n_groups")).filter("n_groups > 1")
    )
    tokens_by_group = (
        matrix.join(tasks.store(shared_tokens), "token")
        .groupBy("group")
        .agg(collect_list(struct("token", "n_groups")).alias("common"))
    )
    has_min_overlap = (
        F.size("common").cast("long") * threshold.denominator
        >= col("smallest") * threshold.numerator
    )
    passthrough_cols = ["group", "part", "clan", "parts", "smallest", "reach"]
    candidates = groups.join(tokens_by_group.hint("merge"), "group").filter(
        has_min_overlap
    )

    def select_probes(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in batches:
            probes = [
                TokenGroup.from_bytes(members.as_py()).probes(
                    *_struct_to_matrix(token_counts.values).T, threshold
                )
                for members, token_counts in zip(batch["members"], batch["common"])
            ]
            yield {"probes": probes} | {name: batch[name] for name in passthrough_cols}

    schema = (
        ", ".join(f"{name} long" for name in passthrough_cols) + ", probes array<long>"
    )
    group_probes = tasks.map_partitions(
        candidates.select(*passthrough_cols, "members", "common"), select_probes, schema
    )
    return tasks.store(
        group_probes.select(*passthrough_cols, explode("probes").alias("token"))
    )


def _find_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the group pairs (``ours``, ``theirs``) that share a probe token and have compatible set sizes.

    Only the group from the smaller ``clan`` is on the left side of the join. This avoids joining a token's largest
    ``clan``, which may have very many groups, with itself.
    """
    probes = _build_probes(groups, threshold).withColumn(
        "order", struct("parts", "clan")
    )
    max_order_by_token = tasks.store(
        probes.groupBy("token").agg(F.max("order").alias("top"))
    )
    left_probes = probes.join(max_order_by_token, "token").filter("order < top")
    return (
        left_probes.alias("ours")
        .join(probes.alias("theirs"), "token")
        .filter("ours.order < theirs.order AND ours.part != theirs.part")
        .filter("ours.smallest <= theirs.reach AND theirs.smallest <= ours.reach")
        .select(col("ours.group").alias("ours"), col("theirs.group").alias("theirs"))
        .distinct()
    )


def _with_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    for side in ("theirs", "ours"):
        members = groups.select(
            col("group").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(members.hint("merge"), side)
    return pairs.select(
        "ours_members", "theirs_members", (col("ours") == col("theirs")).alias("same")
    )


def _deserialize_group_pairs(
    batches: tasks.Batches,
) -> Iterable[tuple[TokenGroup, TokenGroup, bool]]:
    for batch in batches:
        for left, right, is_self_pair in zip(*batch.columns):
            yield TokenGroup.from_bytes(left.as_py()), TokenGroup.from_bytes(
                right.as_py()
            ), is_self_pair.as_py()


def _find_spanning_edges(
    threshold: Fraction, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield a spanning forest of the matches in each group pair, with at most one edge per member."""
    for left, right, _ in _deserialize_group_pairs(batches):
        matches = left.links(right, threshold)
        if len(matches.ours):
            nodes, indices = np.unique(
                np.vstack([left.nodes, right.nodes]), axis=0, return_inverse=True
            )
            indices = indices.astype(np.int32).ravel()
            roots = connected_components(
                len(nodes),
                indices[matches.ours],
                indices[len(left.nodes) + matches.theirs],
            )
            is_non_root = roots != np.arange(len(nodes))
            yield {
                "node": _nodes_to_struct(nodes[is_non_root]),
                "root": _nodes_to_struct(nodes[roots[is_non_root]]),
            }


def _find_similar_pairs(
    threshold: Fraction, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for left, right, is_self_pair in _deserialize_group_pairs(batches):
        matches = left.links(right, threshold)
        left_idx, right_idx, overlaps = (
            (column[matches.ours < matches.theirs] for column in matches)
            if is_self_pair
            else matches
        )
        ids = np.sort([left.nodes[left_idx, 0], right.nodes[right_idx, 0]], axis=0)
        union_sizes = left.sizes[left_idx] + right.sizes[right_idx] - overlaps
        yield {
            "first_id": ids[0],
            "second_id": ids[1],
            "jaccard": overlaps / union_sizes,
        }
