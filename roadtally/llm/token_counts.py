"""Count the tokens in each document without materializing them."""

from __future__ import annotations

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadtally.llm.kernels.state_scan import count_emitted_tokens
from roadtally.llm.kernels.transducer import CountingTransducer
from roadtally.llm.support import arrays, tasks

# To bound memory usage, a worker clears its cache once it has compiled more transitions than this.
_MAX_CACHED_TRANSITIONS = 1_800_000
_BATCH_BYTES = 3 << 20


@functools.lru_cache(maxsize=1)
def _get_local_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_length: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, in one pass and without a shuffle.

    ``tokenizer_path`` must point to a byte-level BPE ``tokenizers`` JSON file; other types are rejected. Counts match
    that library's with no special tokens added; a special token string within a text counts as one token. Texts are
    split into chunks of ``chunk_length`` code points that are counted in parallel, which doesn't affect the result.

    A null or empty text has no tokens. Duplicate rows and null ids are preserved.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Fail fast on an unsupported tokenizer, before any task starts.
    _get_local_transducer(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        transducer = _get_local_transducer(broadcast_definition.value)
        if len(transducer) > _MAX_CACHED_TRANSITIONS:
            transducer.forget()
        data, offsets = arrays.from_binary(batch["text"], np.uint8)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")
        lengths = pc.utf8_length(batch["text"]).to_numpy()
        n_tokens = count_emitted_tokens(transducer, code_points, lengths, chunk_length)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_tokens": n_tokens,
        }

    schema = "doc_id long, n_bytes long, n_tokens long"
    return tasks.map_texts(
        tasks.select_utf8_texts(docs), count_batch, schema, _BATCH_BYTES
    )
