"""Word shingle sets, represented as sorted 64-bit hashes and built from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyframe.llm.batches import (
    concat_ranges,
    lengths_to_offsets,
    split_words,
    split_batches_by_bytes,
)

_BATCH_BYTES = 1 << 20
# Odd multiplier for the polynomial hash that combines the word hashes of a shingle.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes for each text."""
    row_indices, codes, words = split_words(pc.ascii_lower(texts))
    unique_words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Zero-pad each text so shingles never span two texts and short texts still fill a shingle.
    padded = np.zeros(len(codes) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(codes)) + row_indices * shingle_words] = hashes[codes]
    shingles = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[shift : shift + len(shingles)]
    word_counts = np.bincount(row_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + shingle_words)[:-1]
    stops = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    )
    return [
        np.concatenate((arr[:1], arr[1:][arr[1:] != arr[:-1]]))
        for arr in sorted_shingles
    ]


def summarise_sets(
    shingle_words: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the ``size``, ``digest`` and ``probes`` of its shingle set.

    Probes are the shingles in a fixed fraction of the hash space. That fraction is one third
    larger than the fraction of a set that may be missing from a matching set.
    """
    max_probe_hash = min((100 - percent) * (1 << 64) // 75, (1 << 64) - 1) - (1 << 63)
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], shingle_words)
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column(
                "probes",
                _to_list_array([hashes[hashes <= max_probe_hash] for hashes in sets]),
            )
        )


def with_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        sets = _to_list_array(shingle_sets(batch["text"], shingle_words))
        yield batch.drop_columns("text").append_column("shingles", sets)


def count_shared(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Compute the shingle intersection and union sizes for each pair of nodes.

    ``sets`` has columns ``(node, shingles)``. Returns ``(a, b, n_shared, n_either)``.
    """
    pairs, sets = pairs.select(["a", "b"]).sort_by("a"), sets.sort_by("node")
    left_rows, right_rows = (
        sets["node"].to_numpy().searchsorted(col.to_numpy()) for col in pairs.columns
    )
    sizes = pc.list_value_length(sets["shingles"]).to_numpy()
    encoded = pc.list_flatten(sets["shingles"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    last_seen_row = np.full(len(encoded.dictionary), -1)
    counts = []
    unique_left_rows, starts = np.unique(left_rows, return_index=True)
    for left_row, neighbours in zip(unique_left_rows, np.split(right_rows, starts[1:])):
        last_seen_row[codes[offsets[left_row] : offsets[left_row + 1]]] = left_row
        is_shared = (
            last_seen_row[codes[concat_ranges(offsets[neighbours], sizes[neighbours])]]
            == left_row
        )
        counts.append(
            np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[neighbours])[:-1], dtype=np.int64
            )
        )
    intersection_sizes = np.concatenate(counts)
    union_sizes = sizes[left_rows] - intersection_sizes + sizes[right_rows]
    return pairs.append_column("n_shared", [intersection_sizes]).append_column(
        "n_either", [union_sizes]
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(arr) for arr in arrays]), np.concatenate(arrays)
    )
