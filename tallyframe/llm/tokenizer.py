"""Run a ``tokenizers`` tokenizer in Spark tasks, caching the token IDs of each word."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyframe.llm.batches import (
    to_binary_array,
    flatten_binary,
    concat_ranges,
    lengths_to_offsets,
)

# Token ID columns are binary, packed as little-endian uint32: the layout trainers memory-map.
PACKED_ID = np.dtype("<u4")
# Bytes of text to encode per batch. Intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 4 << 20

_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_TRIAL_TEXT = "It's  a trial: 12 345 naïve Words.\n\n  Done?\r\n\tyes   end "


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow non-whitespace in UTF-8 bytes."""
    ends_word = data > 0x20
    ends_word[1:] &= (data[1:] < 0x80) | ~_MAY_BE_WIDE_SPACE[data[:-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_boundary


class Encoder:
    """Caching tokenizer wrapper that encodes without added special tokens, truncation or padding.

    Assumes no token spans a boundary from `find_word_boundaries`, so a text can be encoded by
    concatenating the token IDs of its words. This is validated on a sample text, and tokenizers
    that fail, such as those that prepend a space, are rejected.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, self.id_type)
        self._offsets = np.zeros(1, np.int64)
        ids, _ = self.encode(pa.array([_TRIAL_TEXT]))
        if (
            ids.tolist()
            != self.tokenizer.encode(_TRIAL_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed token IDs to text, keeping special tokens. Nulls are treated as empty."""
        data, offsets = flatten_binary(packed)
        sequences = (
            data[start:stop].view(PACKED_ID).tolist()
            for start, stop in pairwise(offsets)
        )
        texts = (
            self.tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
        )
        return pa.array(texts, pa.string())

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        self._make_room()
        cache_indices = np.full(len(words), -1)
        positions = pc.index_in(self._words, value_set=words)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, self.id_type))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _make_room(self) -> None:
        """Evict the newest entries from an oversized cache; frequent words tend to appear early."""
        while (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._ids) > 16 * _REMEMBERED_WORDS
        ):
            new_size = 3 * len(self._words) // 4
            self._words, self._offsets = (
                self._words[:new_size],
                self._offsets[: new_size + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the local tokenizer file at ``path`` and return a getter for its `Encoder`.

    Executors do not need their own copy of the file. Each worker lazily builds one encoder and
    reuses it across tasks.
    """
    definition = Path(path).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        worker_state.encoder = worker_state.encoder or Encoder(worker_state.definition)
        return worker_state.encoder

    return get_encoder
