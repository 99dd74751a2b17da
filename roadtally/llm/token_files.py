"""Write a corpus as entropy-coded token ids, and read it back.

A token directory contains three Parquet tables, which Spark commits per task on any file system:

- ``frequencies``: the global rANS frequency table, computed over all documents and used to encode every block.
- ``blocks``: one row per independent rANS frame, with the ids and lengths of the complete documents it contains.
- ``shards``: the token offset of each shard, where a shard is a ``doc_id`` range. This table is written last.

Each row is written as a separate document. Rows with the same id are ordered by a hash of their text, and null ids
sort last. A null or empty text is encoded as just the end-of-document token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from roadtally.llm.kernels import rans
from roadtally.llm.support import arrays, tasks
from roadtally.llm.support.tokens import TokenEncoder

_BLOCK_SCHEMA = "shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, frame binary"
_FREQUENCY_SCHEMA = "token int, frequency int"
_SHARD_SCHEMA = "shard int, tokens_before long"

# Frames are large and incompressible, so Parquet has to check the row group size after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    block_tokens: int = 1 << 21,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize every text and write the token ids to a new directory at ``path``, in ascending ``doc_id`` order.

    A shard covers about ``shard_bytes`` of text. A block holds up to ``block_tokens`` ids, or one oversized document.
    """
    spark = docs.sparkSession
    tokenized_df = _tokenize_in_order(
        tasks.select_utf8_texts(docs), encoder, shard_bytes
    )
    table = rans.FrequencyTable.from_counts(_count_tokens(tokenized_df, encoder))

    def encode_shard(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        token_offset = 0
        for block in tasks.rebatch(
            batches, "ids", block_tokens * encoder.dtype.itemsize
        ):
            ids, offsets = arrays.from_binary(block["ids"], encoder.dtype)
            yield {
                "shard": block["shard"][:1],
                "first_token": [token_offset],
                "n_tokens": [len(ids)],
                "doc_ids": [block["doc_id"].to_pylist()],
                "doc_tokens": [np.diff(offsets)],
                "frame": [rans.encode(ids, table)],
            }
            token_offset += len(ids)

    frequencies = pa.table(
        {"token": np.arange(encoder.n_ids), "frequency": table.frequencies}
    )
    spark.createDataFrame(frequencies, _FREQUENCY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    tasks.map_partitions(tokenized_df, encode_shard, _BLOCK_SCHEMA).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(f"{path}/blocks")
    shard_sizes = sorted(
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_offsets = arrays.lengths_to_offsets(
        np.array([size for _, size in shard_sizes], np.int64)
    ).tolist()
    shards = [(shard, offset) for (shard, _), offset in zip(shard_sizes, shard_offsets)]
    spark.createDataFrame(shards, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_tokens(
    spark: SparkSession, path: str, first_token: int = 0, last_token: int | None = None
) -> DataFrame:
    """Decode a token directory block by block, without a shuffle.

    Returns one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. A token range selects the documents that start within it, and only the
    segments containing them are decoded. A corrupt block fails the job.
    """
    frequencies = _read_dense_array(spark, f"{path}/frequencies", _FREQUENCY_SCHEMA)
    shard_offsets = np.maximum.accumulate(
        _read_dense_array(spark, f"{path}/shards", _SHARD_SCHEMA)
    )
    end = np.iinfo(np.int64).max if last_token is None else last_token + 1

    def decode_blocks(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        table = rans.FrequencyTable(frequencies)
        for batch in batches:
            for shard, block_offset, _, doc_ids, doc_tokens, frame in zip(
                *batch.columns
            ):
                offsets = arrays.lengths_to_offsets(doc_tokens.values.to_numpy())
                starts = (
                    shard_offsets[shard.as_py()] + block_offset.as_py() + offsets[:-1]
                )
                low, high = np.searchsorted(starts, [first_token, end])
                ids = rans.decode(frame.as_py(), table, offsets[low], offsets[high])
                yield {
                    "doc_id": doc_ids.values[low:high],
                    "start": starts[low:high],
                    "n_tokens": doc_tokens.values[low:high],
                    "ids": arrays.to_binary(
                        ids, offsets[low : high + 1] - offsets[low]
                    ),
                }

    first_shard = int(
        np.searchsorted(
            shard_offsets, shard_offsets[shard_offsets <= first_token].max(initial=0)
        )
    )
    blocks_df = _read_blocks(spark, path).filter(
        col("shard").between(first_shard, int(np.sum(shard_offsets < end)) - 1)
    )
    return tasks.map_partitions(
        blocks_df, decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _read_dense_array(spark: SparkSession, path: str, schema: str) -> np.ndarray:
    """Read a table with one value per token or shard into a dense array."""
    return _to_dense_array(spark.read.schema(schema).parquet(path), 0)


def _to_dense_array(pairs_df: DataFrame, min_size: int) -> np.ndarray:
    indices, values = (column.to_numpy() for column in pairs_df.toArrow().columns)
    dense = np.zeros(max(min_size, indices.max(initial=-1) + 1), np.int64)
    dense[indices] = values
    return dense


def _tokenize_in_order(
    docs: DataFrame, encoder: TokenEncoder, shard_bytes: int
) -> DataFrame:
    """Return a checkpointed DataFrame of ``shard``, ``doc_id`` and ``ids``, with one sorted partition per shard."""
    n_shards = tasks.shard_count(
        docs.sparkSession, tasks.total_text_bytes(docs), shard_bytes
    )
    sort_keys = [asc_nulls_last("doc_id"), "row_key"]
    sorted_df = (
        docs.withColumn("row_key", tasks.row_key())
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("shard"), "doc_id", "text")
    )

    def tokenize(batch: pa.RecordBatch) -> tasks.Columns:
        ids = arrays.to_binary(*encoder.encode(batch["text"]))
        return {"shard": batch["shard"], "doc_id": batch["doc_id"], "ids": ids}

    return tasks.store(
        tasks.map_texts(sorted_df, tokenize, "shard int, doc_id long, ids binary")
    )


def _count_tokens(tokenized_df: DataFrame, encoder: TokenEncoder) -> np.ndarray:
    def count_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        counts = np.zeros(encoder.n_ids, np.int64)
        for batch in tasks.rebatch(batches, "ids", tasks.BATCH_BYTES):
            counts += np.bincount(
                arrays.from_binary(batch["ids"], encoder.dtype)[0],
                minlength=encoder.n_ids,
            )
        yield {"token": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = tasks.map_partitions(
        tokenized_df.select("ids"), count_partition, "token int, count long"
    )
    return _to_dense_array(
        partial_counts_df.groupBy("token").sum("count"), encoder.n_ids
    )
