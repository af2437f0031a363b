"""Tokenize text using a Hugging Face ``tokenizers`` file, encoding each distinct word only once."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from duewatch.errors import InputError
from duewatch.llm.arrays import sizes_to_offsets
from duewatch.llm.texts import (
    NON_WHITESPACE_TABLE,
    Texts,
    binary_array,
    list_array,
    slices_by_size,
)
from duewatch.sources.files import StoredPath

_TEXT_BATCH_BYTES = 4 << 20
_WORD_BATCH_BYTES = 1 << 10
_CACHE_BYTES = 32 << 20
# Delimiter for encoding many words in one call. It cannot occur in a word, which would be split before the tab.
_SEPARATOR = "|\t|"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PROBE_TEXT = (
    "It's 12  o'clock,\n\nin the New York\tcafé \u0301x ΟΔΟΣ . \r\n 東京 a\u00a0 b !\n"
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, defaulting to the local directory in the TOKENIZER_DIR env var."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def _find_word_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Text is split before ASCII whitespace that follows a visible character, so words keep their leading whitespace.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (texts.classes(NON_WHITESPACE_TABLE)[1:] == 0) & (
        texts.data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (texts.data > 0x7F)) + 1
    is_boundary[
        after_multibyte[
            np.isin(texts.data[after_multibyte - 2], _UNICODE_SPACE_PENULTIMATE_BYTES)
        ]
    ] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without padding or truncation.

    Most tokenizers never merge across the start of whitespace, so a text can be encoded word by word. If a probe text
    or the added tokens show that a tokenizer does, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self.by_word = self._splits_at_words()
        if self.by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _splits_at_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        ):
            return False
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        words = (
            binary_array(probe.data, _find_word_offsets(probe))
            .cast(pa.string())
            .to_pylist()
        )
        return self._ids(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, words))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        joined = (
            _SEPARATOR.join([*strings[rows], ""])
            for rows in slices_by_size(words, _WORD_BATCH_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, joined)), np.uint32)
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return list_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = [
                np.array(self._ids(text), np.uint32) for text in column.to_pylist()
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        texts = Texts.of(column)
        offsets = _find_word_offsets(texts)
        words = binary_array(texts.data, offsets).dictionary_encode()
        ids = self._ids_of_distinct(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(offsets, texts.bounds)
        ].astype(np.int64)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already parallelizes the work.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A broadcast tokenizer for use in Spark tasks, with its end-of-document token ID."""

    definition: Broadcast
    n_ids: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentTokenizer":
        definition = StoredPath(spark, path).read_text()
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, appending the end token to each row, and yield (batch slice, token IDs, row offsets)."""
        for batch in batches:
            for rows in slices_by_size(batch["text"], _TEXT_BATCH_BYTES):
                ids, offsets = _get_worker_encoder(self.definition.value).encode(
                    batch["text"][rows]
                )
                yield batch[rows], np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))
                pa.default_memory_pool().release_unused()
