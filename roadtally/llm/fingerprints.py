"""Fuzzy hashing: fingerprints of about 100 characters per document, used to estimate document similarity."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadtally.llm.kernels import piecewise_hash
from roadtally.llm.support import arrays, tasks


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], n_chunks: int = 96
) -> DataFrame:
    """Add context-triggered piecewise hashes. ``columns`` maps each output column to its input text column.

    Each signature has about ``n_chunks / 2`` to ``n_chunks`` characters and covers the entire text. Identical texts
    have identical fingerprints, and null is hashed as an empty string. All rows and other columns are preserved; an
    existing column with the same name as an output column is replaced.
    """
    tasks.distribute_package(df.sparkSession)

    @arrow_udf("string")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for batch in tasks.rebatch(
            iter([pa.record_batch({"text": texts})]), "text", tasks.BATCH_BYTES
        ):
            fingerprints += piecewise_hash.compute_fingerprints(
                *arrays.from_binary(batch["text"], np.uint8), n_chunks
            )
        return pa.array(fingerprints, pa.string())

    return df.withColumns(
        {name: compute_fingerprint(text_col) for name, text_col in columns.items()}
    )


def with_similarity(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add similarity scores from 0 to 1. ``columns`` maps each output column to a pair of fingerprint columns.

    The score approximates the fraction of the longer text that also appears in the other, in the same order. It is 1 for
    identical fingerprints, 0 if the lengths differ too much for a common block size, and null if either input is null.
    """
    tasks.distribute_package(df.sparkSession)

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                None if None in pair else piecewise_hash.likeness(*pair)
                for pair in pairs
            ],
            pa.float64(),
        )

    return df.withColumns(
        {name: compute_similarity(*pair) for name, pair in columns.items()}
    )
