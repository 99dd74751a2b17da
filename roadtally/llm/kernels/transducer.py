"""Compile a byte-level BPE tokenizer into a deterministic transducer that emits token counts.

The transducer reads code points. Its state holds everything that later input can still affect:

- buffered characters that may be the prefix of a special token,
- the character class of the current pre-token, and the characters that the split pattern can't assign yet, and
- the trailing bytes of that pre-token, whose tokens may still merge with later input.

Each transition emits the number of tokens that it finalizes. The state machine is finite but large, so transitions are
compiled on first use, as in a lazy DFA, and cached in a lookup table.
"""

from __future__ import annotations

import json
from enum import IntEnum

import numpy as np
from tokenizers import pre_tokenizers

from roadtally.llm.support.int_map import MISSING, IntMap

START_STATE = 0
# End-of-text sentinel, one past the last code point. It resets the transducer to START_STATE.
END_SYMBOL = 0x110000

_SYMBOL_BITS = 21
_COUNT_BITS = 24
_NO_MERGE = 1 << 62
# Contractions that the byte-level split pattern treats as separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class _CharClass(IntEnum):
    NONE = 0
    LETTER = 1
    DIGIT = 2
    OTHER = 3
    SPACE = 4
    APOSTROPHE = 5


def _byte_alphabet() -> dict[str, int]:
    """Map each byte-level vocabulary character to its byte. Space and non-printable bytes are encoded from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or not model["vocab"].keys() >= _byte_alphabet().keys()
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


class _MergeRules:
    """Applies BPE merge rules and determines which tokens of an incomplete pre-token are final."""

    def __init__(self, rules: list[list[str] | str]) -> None:
        alphabet = _byte_alphabet()
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        self._ranks = {
            tuple(bytes(alphabet[char] for char in side) for side in pair): rank
            for rank, pair in enumerate(pairs)
        }
        tokens = (left + right for left, right in self._ranks)
        self._beginnings = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self.forget()

    def forget(self) -> None:
        self._token_ends = {b"": 0}

    def token_ends(self, pre_token: bytes) -> int:
        """Return the token end positions of a complete pre-token as a bitset."""
        ends = self._token_ends.get(pre_token)
        if ends is None:
            ends = self._token_ends[pre_token] = self._merge(pre_token)
        return ends

    def _merge(self, pre_token: bytes) -> int:
        get_rank = self._ranks.get
        parts = [pre_token[index : index + 1] for index in range(len(pre_token))]
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            merged = parts[index] = parts[index] + parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank((parts[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, parts[index + 1]), _NO_MERGE)
        ends = position = 0
        for part in parts:
            position += len(part)
            ends |= 1 << position
        return ends

    def settle(self, pre_token: bytes) -> tuple[int, bytes]:
        """Return the number of leading tokens that later input can't change, and the remaining bytes.

        The token covering the next byte must start where the rest of ``pre_token`` is a token prefix, and the bytes
        before a token merge independently of it. A token boundary common to all those cases is therefore final.
        """
        final_ends = self.token_ends(pre_token)
        for start in range(len(pre_token)):
            if pre_token[start:] in self._beginnings:
                final_ends &= self.token_ends(pre_token[:start])
                if not final_ends:
                    return 0, pre_token
        return final_ends.bit_count(), pre_token[max(final_ends.bit_length() - 1, 0) :]


class CountingTransducer:
    """A token-counting transducer built from the contents of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_byte_level_bpe(config)
        self._merges = _MergeRules(config["model"]["merges"])
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special_beginnings = {
            token[:length]
            for token in self._specials
            for length in range(1, len(token))
        }
        self._special_initials = {token[0] for token in self._specials}
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._kinds: dict[str, _CharClass] = {}
        self.forget()

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._transitions)

    def forget(self) -> None:
        """Clear the transition cache. This invalidates all state ids except START_STATE."""
        self._states = [("", _CharClass.NONE, "", b"")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions = IntMap()
        self._merges.forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted token count for each (state, symbol) pair."""
        keys = (states << _SYMBOL_BITS) | symbols
        transitions = self._transitions.get(keys)
        cache_misses = np.flatnonzero(transitions == MISSING)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def _compile(self, state_id: int, symbol: int) -> int:
        unread, char_class, deferred, pending = self._states[state_id]
        at_end = symbol == END_SYMBOL
        unread += "" if at_end else chr(symbol)
        count = 0
        while unread and (at_end or unread not in self._special_beginnings):
            if unread[0] in self._special_initials and (
                special_token := self._special_at(unread)
            ):
                count += self._finish(char_class, deferred, pending) + 1
                unread = unread[len(special_token) :]
                char_class = _CharClass.NONE
                deferred = ""
                pending = b""
            else:
                n_emitted, char_class, deferred, pending = self._read(
                    char_class, deferred, pending, unread[0]
                )
                count, unread = count + n_emitted, unread[1:]
        if at_end:
            return (START_STATE << _COUNT_BITS) | (
                count + self._finish(char_class, deferred, pending)
            )
        n_finalized, pending = self._merges.settle(pending)
        state = (unread, char_class, deferred, pending)
        next_state_id = self._numbers.setdefault(state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(state)
        return (next_state_id << _COUNT_BITS) | (count + n_finalized)

    def _special_at(self, text: str) -> str | None:
        return next((token for token in self._specials if text.startswith(token)), None)

    def _kind_of(self, char: str) -> _CharClass:
        """Classify a character by probing ``tokenizers``, so the result matches that library's Unicode version."""
        if char not in self._kinds:
            samples = {
                _CharClass.LETTER: "a",
                _CharClass.DIGIT: "1",
                _CharClass.OTHER: "!",
            }
            splits = {
                kind: self._splitter.pre_tokenize_str(sample + char)
                for kind, sample in samples.items()
            }
            self._kinds[char] = next(
                (kind for kind in splits if len(splits[kind]) == 1), _CharClass.SPACE
            )
        return self._kinds[char]

    def _count(self, pre_token: bytes) -> int:
        return self._merges.token_ends(pre_token).bit_count()

    def _read(
        self, char_class: _CharClass, deferred: str, pending: bytes, char: str
    ) -> tuple[int, _CharClass, str, bytes]:
        """Advance the split pattern by ``char``. Return the token count of completed pre-tokens and the new state."""
        next_class = self._kind_of(char)
        if char_class is _CharClass.APOSTROPHE:
            candidate = deferred + char
            if candidate in _CONTRACTIONS:
                return self._count(candidate.encode()), _CharClass.NONE, "", b""
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                return 0, char_class, candidate, b""
            if deferred == "'":
                return self._read(_CharClass.OTHER, "", b"'", char)
            count, *state = self._read(
                _CharClass.LETTER, "", deferred[1:].encode(), char
            )
            return count + 1, *state
        if char_class is _CharClass.SPACE:
            # The last character of a whitespace run is split off, and only a plain space joins the next pre-token.
            if next_class is _CharClass.SPACE:
                return 0, char_class, char, pending + deferred.encode()
            if deferred == " ":
                return self._count(pending), next_class, "", b" " + char.encode()
        elif char_class is next_class:
            return 0, char_class, "", pending + char.encode()
        count = self._count(pending) + self._count(deferred.encode())
        if next_class is _CharClass.SPACE:
            return count, next_class, char, b""
        if char == "'":
            return count, _CharClass.APOSTROPHE, char, b""
        return count, next_class, "", char.encode()

    def _finish(self, char_class: _CharClass, deferred: str, pending: bytes) -> int:
        """Count the tokens still buffered at the end of the text or before a special token."""
        if char_class is _CharClass.APOSTROPHE:
            return 1 + self._count(deferred[1:].encode())
        return self._count(pending + deferred.encode())
