"""Brute-force Python reference implementations of the operators. Corpora are lists of (doc_id, text)."""

from __future__ import annotations

import functools
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

from tokenizers import Tokenizer

from roadtally.llm.support.tokens import tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, byte count, spans duplicated from earlier documents and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen_rank = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank(row[0])):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank(doc_id))
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank(doc_id):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = spaced_words(text)
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    )


def find_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    """Return the list indices and Jaccard similarity of every pair that meets the threshold."""
    postings = defaultdict(list)
    min_similarity = Fraction(str(threshold))
    pairs = []
    for index, shingles in enumerate(shingle_sets):
        for other_index, intersection_size in Counter(
            other_index for shingle in shingles for other_index in postings[shingle]
        ).items():
            union_size = (
                len(shingles) + len(shingle_sets[other_index]) - intersection_size
            )
            if (
                intersection_size * min_similarity.denominator
                >= min_similarity.numerator * union_size
            ):
                pairs.append((other_index, index, intersection_size / union_size))
        for shingle in shingles:
            postings[shingle].append(index)
    return pairs


def components(rows: list[tuple], shingle_size: int, threshold: float) -> list[tuple]:
    """Return each row's ID, shingle count and connected component ID."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right, _ in find_similar_pairs(shingle_sets, threshold):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    return [
        (doc_id, len(shingles), min((rows[index][0] for index in cluster), key=rank))
        for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters)
    ]


def measure_contamination(
    rows: list[tuple], items: list[tuple], window: int, slop: int = 0
) -> list[tuple]:
    """Return each row's ID, word count, matched word count and matching benchmark item IDs."""
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            phrases_by_first_word[words[start]].add(
                (item_id, tuple(words[start : start + window]))
            )
    results = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                end, limit = start, start + len(phrase) + slop
                for term in phrase:
                    end = (
                        words.index(term, end) + 1
                        if term in words[end:limit]
                        else limit + 1
                    )
                    if end > limit:
                        break
                else:
                    matched_positions.update(range(start, end))
                    item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def add_one_scores(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, token count, in-vocabulary count and log10 probability. ``None`` is the end token."""
    counts = Counter(
        token for _, text in training_rows for token in [*spaced_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    doc_frequencies = [
        (doc_id, [counts[token] for token in [*spaced_words(text), None]])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(training_counts),
            sum(map(bool, training_counts)),
            math.fsum(
                math.log10((count + 1) / smoothed_total) for count in training_counts
            ),
        )
        for doc_id, training_counts in doc_frequencies
    ]
