"""Vectorised helpers for the Arrow record batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a size.

    The default suits narrow rows, but a batch of texts has several copies in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 << 20)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches about every ``max_bytes`` of text, after the row that reaches the limit."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if start < stop:
                yield batch.slice(start, stop - start)
    # Workers are reused across tasks, so their pools would otherwise retain their peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's row index, its id, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
