"""Multi-pattern glob matching with a bit-parallel automaton (Shift-And).

Each pattern has a start state and one state per symbol it consumes. The states of all patterns are
packed into 64-bit words. For each input byte, the active states are shifted by one, masked to the
transitions that accept the byte, and combined with those that have a ``*`` self-loop. There is no
backtracking, so matching time is linear in the text length for any set of patterns.

``?`` matches one character other than ``/``, ``*`` any sequence of such characters, and ``**`` any
sequence at all. A backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Sequence

import numpy as np

from tillsight.llm.texts import TextBuffer, is_utf8_continuation

NO_MATCH = -1

# Texts are matched in batches whose state vectors total about this many 64-bit words.
_WORDS_PER_GROUP = 1 << 17

_SYMBOL = re.compile(r"\*\*|\\.|.", re.DOTALL)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Glob patterns compiled into per-byte transition and self-loop bitmasks."""

    def __init__(self, patterns: Sequence[str]):
        all_bytes = np.arange(256)
        is_non_slash = all_bytes != ord("/")
        is_continuation = is_utf8_continuation(all_bytes)
        n_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._enters, self._keeps = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        self._pattern_of_state = np.full(64 * n_words + 1, NO_MATCH)

        state = -1
        for pattern_index, pattern in enumerate(patterns):
            # Start states have no incoming transition, so no bits leak from the previous pattern.
            state += 1
            _set_bit(self._initial, ..., state)
            for symbol in _SYMBOL.findall(pattern):
                if symbol in ("*", "**"):
                    _set_bit(
                        self._keeps, is_non_slash if symbol == "*" else all_bytes, state
                    )
                elif symbol == "?":
                    state += 1
                    _set_bit(self._enters, is_non_slash & ~is_continuation, state)
                    _set_bit(self._keeps, is_continuation, state)
                else:
                    for byte in symbol[-1].encode():
                        state += 1
                        _set_bit(self._enters, byte, state)
            _set_bit(self._final, ..., state)
            self._pattern_of_state[state] = pattern_index

    def first_match(self, texts: TextBuffer) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        lengths = np.diff(texts.offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_WORDS_PER_GROUP // len(self._initial), 1)
        for start in range(0, len(texts), batch_size):
            batch = longest_first[start : start + batch_size]
            accepted = (
                self._run(texts.data, texts.offsets[batch], lengths[batch])
                & self._final
            )
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_indices]
            lowest_state = 64 * word_indices + np.bitwise_count(
                ~bits & bits - np.uint64(1)
            )
            matches[batch] = np.where(
                bits != 0, self._pattern_of_state[lowest_state], NO_MATCH
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts in lockstep and return their end states. Texts must be sorted longest first."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts.tolist()):
            active = states[:count]
            input_bytes = data[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = (
                shifted & self._enters[input_bytes] | active & self._keeps[input_bytes]
            )
        return states


def _set_bit(masks: np.ndarray, rows, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)
