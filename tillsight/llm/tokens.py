"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tillsight.llm.arrays import lengths_to_offsets, expand_ranges
from tillsight.llm.batches import blocks, split_by_size
from tillsight.llm.frames import select_id_and_text
from tillsight.llm.texts import TextBuffer

ID_BYTES = 4

# Input bytes per tokenizer call, limited because it uses about 100x the input size in memory.
_ENCODE_BYTES = 1 << 16

# Each task caches token ids for the first distinct words it sees, up to this many bytes of words.
_KNOWN_BYTES = 2 << 20

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into chunks of up to ``max_tokens``.

    A null or empty text yields only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are dropped.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: Local path or Spark-readable URI of a ``tokenizers`` JSON file. Its contents
            are sent to the tasks. No special tokens are added.
        max_tokens: Maximum number of tokens per chunk.
        end_id: End-of-document token id.

    Returns:
        ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
        ``doc_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = _read_tokenizer_definition(docs.sparkSession, tokenizer_file)
    tokenize = partial(
        _tokenize_into_chunks,
        definition=definition,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    return select_id_and_text(docs).mapInArrow(tokenize, _CHUNK_SCHEMA)


class Encoder:
    """A tokenizer wrapper that caches token ids per word when that does not change the output.

    Byte-level BPE with the default split pattern always starts a new token at a space or newline
    before a non-whitespace character, so texts are split there. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Each task has one core, so extra threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        self._starts_word = np.zeros(256, bool)
        self._token_bytes = None
        if self._is_plain_byte_level():
            # Disable the model's own word cache: it is redundant here and would outlive the task.
            self._tokenizer.model._resize_cache(0)
            added_tokens = self._tokenizer.get_added_tokens_decoder()
            added_tokens = {
                token_id: token.content.encode()
                for token_id, token in added_tokens.items()
            }
            self._starts_word[:] = True
            self._starts_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(token[0] for token in added_tokens.values()),
                ]
            ] = False
            # The byte-level vocabulary represents each byte of a token as one character.
            id_to_token = {
                token_id: token
                for token, token_id in self._tokenizer.get_vocab().items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))

    def encode(
        self, column: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text token offsets of each block."""
        text_blocks = [
            (block, TextBuffer.of(column[block])) for block in blocks(column)
        ]
        words, word_offsets = zip(*(self._words(texts) for _, texts in text_blocks))
        codes, ids_by_word = self._looked_up(words)
        for (block, _), offsets in zip(text_blocks, word_offsets):
            block_codes = codes[: offsets[-1]].combine_chunks()
            codes = codes[offsets[-1] :]
            ids = ids_by_word.take(block_codes)
            yield block, ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            expected.items() <= settings.items()
            and self._tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
            and not any(
                {" ", "\n"} & set(t.content) or t.lstrip or t.rstrip
                for t in added_tokens
            )
        )

    def _word_starts(self, texts: TextBuffer) -> np.ndarray:
        """Locate the spaces and newlines that start a token regardless of the preceding text."""
        separators = np.flatnonzero(
            (texts.data[:-1] == ord(" ")) | (texts.data[:-1] == ord("\n"))
        )
        is_interior = np.ones(len(texts.data) + 1, bool)
        is_interior[texts.offsets] = False
        return separators[
            self._starts_word[texts.data[separators + 1]] & is_interior[separators + 1]
        ]

    def _words(self, texts: TextBuffer) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into words, returning the words and each text's offset into them."""
        split_points = self._word_starts(texts)
        insert_indices = split_points.searchsorted(texts.offsets)
        words = TextBuffer(
            texts.data, np.insert(split_points, insert_indices, texts.offsets)
        )
        return words.to_arrow().cast(pa.binary()), insert_indices + np.arange(
            len(insert_indices)
        )

    def _looked_up(
        self, words: Iterable[pa.Array]
    ) -> tuple[pa.ChunkedArray, pa.LargeListArray]:
        """Return dictionary indices and token ids per distinct word, encoding only cache misses."""
        num_cached = len(self._known_words)
        chunks = (
            pa.chunked_array([self._known_words, *words]).dictionary_encode().chunks
        )
        distinct_words = chunks[-1].dictionary
        ids_by_word = pa.concat_arrays(
            [self._known_ids, *self._ids_of(distinct_words[num_cached:])]
        )
        cache_size = (
            TextBuffer.of(distinct_words).offsets[1:].searchsorted(_KNOWN_BYTES)
        )
        self._known_words, self._known_ids = (
            distinct_words[:cache_size],
            ids_by_word[:cache_size],
        )
        return (
            pa.chunked_array([chunk.indices for chunk in chunks])[num_cached:],
            ids_by_word,
        )

    def _ids_of(self, words: pa.BinaryArray) -> Iterator[pa.LargeListArray]:
        encode = self._encoded if self._token_bytes is None else self._encoded_in_runs
        for block in split_by_size(
            np.diff(TextBuffer.of(words).offsets), _ENCODE_BYTES
        ):
            yield encode(
                [word.decode(errors="replace") for word in np.asarray(words[block])]
            )

    def _encoded_in_runs(self, texts: list[str]) -> pa.LargeListArray:
        """Encode concatenated words, which is twice as fast, then split the ids by byte offset."""
        words = TextBuffer.of(pa.array(texts, pa.string()))
        can_concatenate = np.isin(words.offsets[1:], self._word_starts(words))
        runs = TextBuffer(words.data, np.append(0, words.offsets[1:][~can_concatenate]))
        ids = self._encoded(runs.to_arrow().cast(pa.large_string()).to_pylist()).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            token_offsets.searchsorted(words.offsets), ids
        )

    def _encoded(self, texts: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _read_tokenizer_definition(spark: SparkSession, file: str) -> str:
    if "://" in file:
        return spark.read.text(file, wholetext=True).first().value
    with open(file, encoding="utf-8") as f:
        return f.read()


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], definition: str, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        for block, ids, offsets in encoder.encode(batch["text"]):
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // max_tokens)
            doc_indices = np.arange(len(chunk_counts)).repeat(chunk_counts)
            starts = expand_ranges(0, chunk_counts) * max_tokens
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
            id_buffer = TextBuffer(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ID_BYTES
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": id_buffer.to_arrow().cast(pa.binary()),
                }
            )
