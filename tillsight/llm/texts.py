"""Contiguous UTF-8 byte buffers for text columns, and vectorized word splitting."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import expand_ranges
from tillsight.llm.hashing import PrefixHashes, mix64

_ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_IS_WORD_BYTE = bytes(byte in _ASCII_WORD_BYTES or byte > 127 for byte in range(256))
_IS_NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a zero-copy view of a string or binary column. Nulls are treated as empty."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def wrapped(self, prefix: bytes, suffix: bytes) -> Self:
        """Return a buffer with ``prefix`` and ``suffix`` added to every text."""
        prefix, suffix, separator = (
            pa.scalar(b, pa.large_binary()) for b in (prefix, suffix, b"")
        )
        return self.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask > continues_run[:-1]),
            np.flatnonzero(mask > continues_run[1:]) + 1,
        )

    def between_blanks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return self.runs(self.translated(_IS_NOT_WHITESPACE).view(bool))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Copy byte ranges into a new array. Ranges must be sorted and non-overlapping."""
        boundaries = np.append(np.column_stack([starts, ends]), len(self.data))
        return (
            TextBuffer(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def in_characters(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their texts."""
        continuations = np.flatnonzero(is_utf8_continuation(self.data))
        text_starts = self.offsets[text_indices]
        num_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - num_continuations


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words (runs of letters and digits) in a text buffer.

    Attributes:
        starts: Start byte offset of each word.
        ends: Exclusive end byte offset of each word.
        offsets: Index of each text's first word, followed by the total word count.
        codes: Vocabulary index of each word.
        vocabulary: Distinct spellings, each lowercased, so a spelling is processed only once.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: TextBuffer

    @classmethod
    def of(cls, texts: TextBuffer) -> Self:
        """Split texts on whitespace, punctuation, symbols and emoji."""
        is_word = texts.translated(_IS_WORD_BYTE).view(bool)
        is_word[_find_multibyte_symbols(texts.data)] = False
        starts, ends = texts.runs(is_word)
        encoded = texts.cut(starts, ends).dictionary_encode()
        vocabulary = TextBuffer.of(_lower_case(encoded.dictionary))
        codes = encoded.indices.to_numpy()
        return cls(starts, ends, starts.searchsorted(texts.offsets), codes, vocabulary)

    def __len__(self) -> int:
        return len(self.codes)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a hash of each lowercased word."""
        offsets = self.vocabulary.offsets
        vocabulary_hashes = PrefixHashes(self.vocabulary.data).of(
            offsets[:-1], offsets[1:]
        )
        return mix64(vocabulary_hashes)[self.codes]


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _find_multibyte_symbols(data: np.ndarray) -> np.ndarray:
    """Locate symbol and emoji bytes (U+0080-00BF, 2000-2BFF, 3000-303F and 1F000-1FFFF)."""
    lead_positions = np.flatnonzero((data[:-1] == 0xC2) | (data[:-1] >= 0xE2))
    first = data[lead_positions]
    second = data[lead_positions + 1]
    sizes = (
        2 * (first == 0xC2)
        + 3 * ((first == 0xE2) & (second < 0xB0) | (first == 0xE3) & (second == 0x80))
        + 4 * ((first == 0xF0) & (second == 0x9F))
    )
    return expand_ranges(lead_positions, np.minimum(sizes, len(data) - lead_positions))


def _lower_case(words: pa.LargeBinaryArray) -> pa.Array:
    try:
        return pc.utf8_lower(words.cast(pa.large_string()))
    except pa.ArrowInvalid:
        # Spark strings can contain invalid UTF-8.
        return pc.utf8_lower(
            pa.array([w.decode(errors="replace") for w in words.to_pylist()])
        )
