"""Encode text as token ids using a ``tokenizers`` file, with a per-worker cache of encoded words."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roadtally.llm.support import arrays
from roadtally.llm.support.int_map import MISSING, IntMap
from roadtally.llm.support.texts import WHITESPACE_TABLE, Words

_MAX_CACHED_WORDS = 1_900_000
_MAX_CACHED_IDS = 16_000_000

_IS_LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])
_TRAILING_PUNCTUATION = ".,;:!?"
# The lowest UTF-8 lead byte that can start a combining mark.
_FIRST_COMBINING_LEAD_BYTE = 0xCC


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenEncoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the tokenizer file."""

    definition: Broadcast
    end_id: int
    n_ids: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> TokenEncoder:
        """Load a ``tokenizers`` JSON file. ``end_id`` is appended to every document."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition), end_id, max(max_id, end_id) + 1
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids and their offsets, appending ``end_id`` but no other special tokens."""
        ids, offsets = _get_local_tokenizer(self.definition.value).encode(texts)
        return np.insert(
            ids.astype(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """Produces the same ids as ``tokenizers``, caching them per word if the tokenizer encodes words independently."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        def splits_on(char: str) -> bool:
            expected = self._pieces("ab") + self._pieces(char) + self._pieces("cd")
            return self._pieces(f"ab{char}cd") == expected and not any(
                char in token for token in added_tokens
            )

        self._by_word = all(
            splits_on(space) and not self._pieces(space) for space in " \t\n\x0b\x0c\r"
        )
        self._is_mark = np.zeros(256, bool)
        self._is_mark[
            [ord(char) for char in _TRAILING_PUNCTUATION if splits_on(char)]
        ] = True
        self._folds_case = self._pieces("Ab") == self._pieces("ab") and not any(
            token[0].isalpha() for token in added_tokens
        )
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _forget(self) -> None:
        # Maps a word's hash to the offset (upper 32 bits) and count (lower 32 bits) of its token ids in the pool.
        self._entries = IntMap()
        self._pool = np.empty(1 << 16, np.uint32)
        self._pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._ask_library(texts.fill_null(""))
        words = self._cache_units(Words.of(texts, WHITESPACE_TABLE))
        entries = self._look_up(words)
        lengths = entries & 0xFFFFFFFF
        return (
            arrays.gather(self._pool, entries >> 32, lengths),
            arrays.lengths_to_offsets(lengths)[words.offsets],
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return arrays.from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    def _cache_units(self, words: Words) -> Words:
        """Let ``Word,`` reuse the cache entry for ``word`` if the tokenizer lowercases and splits off punctuation."""
        data = words.data.copy()
        starts = words.starts
        ends = words.starts + words.lengths
        if self._folds_case:
            data[
                starts[
                    _IS_LETTER[data[starts]]
                    & (data[starts + 1] < _FIRST_COMBINING_LEAD_BYTE)
                ]
            ] |= 0x20
        has_trailing_punctuation = (
            self._is_mark[data[ends - 1]] & _IS_LETTER[data[ends - 2]]
        )
        unit_offsets = arrays.lengths_to_offsets(has_trailing_punctuation + 1)
        unit_starts = np.empty(unit_offsets[-1], np.int64)
        unit_lengths = np.ones(unit_offsets[-1], np.int64)
        unit_starts[unit_offsets[1:] - 1] = ends - 1
        unit_starts[unit_offsets[:-1]] = starts
        unit_lengths[unit_offsets[:-1]] = words.lengths - has_trailing_punctuation
        return Words(data, unit_starts, unit_lengths, unit_offsets[words.offsets])

    def _look_up(self, words: Words) -> np.ndarray:
        if len(self._entries) > _MAX_CACHED_WORDS or self._pooled > _MAX_CACHED_IDS:
            self._forget()
        hashes = words.hashes()
        entries = self._entries.get(hashes)
        cache_misses = np.flatnonzero(entries == MISSING)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        ids, offsets = self._ask_library(words.strings(cache_misses[first_indices]))
        new_entries = ((self._pooled + offsets[:-1]) << 32) | np.diff(offsets)
        if self._pooled + len(ids) > len(self._pool):
            self._pool = np.concatenate(
                [self._pool, np.empty(len(self._pool) // 2 + len(ids), np.uint32)]
            )
        self._pool[self._pooled : self._pooled + len(ids)] = ids
        self._pooled += len(ids)
        self._entries.add(new_hashes, new_entries)
        entries[cache_misses] = new_entries[inverse]
        return entries


@functools.lru_cache(maxsize=1)
def _get_local_tokenizer(definition: str) -> _CachingTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition)
