"""Bin-pack documents into training sequences: pair large pieces, then best-fit the rest.

Pieces of equal length are interchangeable, so the packing plan is computed from a length
histogram, whose size is bounded by the capacity. Each piece is then assigned a position based on
its row number among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyframe.cluster import get_parallelism
from tallyframe.llm.batches import (
    to_binary_array,
    concat_ranges,
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_batches_by_bytes,
)
from tallyframe.llm.storage import materialize_to_parquet
from tallyframe.llm.tokenizer import BATCH_BYTES, PACKED_ID, broadcast_encoder
from tallyframe.operators.running import RangePartitioner, add_row_numbers


class Placement(NamedTuple):
    """Maps a range of equal-length pieces, numbered from 1, to consecutive sequence ids."""

    length: int
    first_number: int
    last_number: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and return ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. ``ids``
    is packed as `PACKED_ID`. A null or empty text yields only ``eos_id``. Duplicate rows and rows
    with a null ``doc_id`` are treated as regular documents. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            ids, offsets = encoder().encode(batch["text"])
            ids = np.insert(ids.astype(PACKED_ID), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, from 0 with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. The result is
    independent of input partitioning, except that pieces tied on all three required columns may
    swap positions.
    """
    spark = pieces.sparkSession
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = [
        placement._asdict() for placement in plan_sequences(histogram, capacity)
    ]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = spark.createDataFrame(pa.Table.from_pylist(placements, schema))

    # A third of all pieces may be full-length, so number each length by hash range to avoid skew.
    piece_hash = xxhash64("doc_id", "piece").alias("mixed")
    partitioner = RangePartitioner.by(
        shiftright("mixed", 64 - get_parallelism(spark).bit_length())
    )
    wrapped = pieces.select(struct("*").alias("row"), "length", piece_hash)
    numbered = add_row_numbers(wrapped, ["length"], ["mixed"], "number", partitioner)
    return (
        numbered.join(broadcast(plan), "length")
        .filter("number BETWEEN first_number AND last_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) div per_sequence AS sequence_id",
            "first_offset + (number - first_number) % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, offsets, doc_ids)`` with packed ids and piece start offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute piece placements from a histogram of piece lengths.

    Sequences with the same layout are planned as one range. Each length adds at most three
    ranges, so the plan size is bounded by the capacity regardless of the number of pieces.
    """
    packer = _Packer(histogram, capacity)
    for length in sorted(histogram, reverse=True):
        place = packer.match if 3 * length > capacity else packer.best_fit
        while packer.left[length]:
            place(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter(histogram)
        self.placements: list[Placement] = []
        self._with_gap: dict[int, list[range]] = defaultdict(list)
        self._n_sequences = 0

    def match(self, length: int) -> None:
        """Pair the longest remaining pieces with the longest large pieces that still fit."""
        for other_length in range(
            min(length, self.capacity - length), self.capacity // 3, -1
        ):
            n_pairs = min(self.left[length], self.left[other_length]) // (
                2 if other_length == length else 1
            )
            if n_pairs:
                self._fill(
                    self._open(n_pairs), self.capacity, Counter([length, other_length])
                )
                return
        self._fill(self._open(self.left[length]), self.capacity, {length: 1})

    def best_fit(self, length: int) -> None:
        """Place pieces in the smallest gap that fits, which remains the best fit until full."""
        gap = next(
            (gap for gap in range(length, self.capacity) if self._with_gap[gap]), None
        )
        per_sequence = min((gap or self.capacity) // length, self.left[length])
        n_required = self.left[length] // per_sequence
        sequences = self._with_gap[gap].pop() if gap else self._open(n_required)
        if sequences[n_required:]:
            self._with_gap[gap].append(sequences[n_required:])
        self._fill(sequences[:n_required], gap or self.capacity, {length: per_sequence})

    def _open(self, count: int) -> range:
        self._n_sequences += count
        return range(self._n_sequences - count, self._n_sequences)

    def _fill(
        self, sequences: range, gap: int, counts_by_length: Mapping[int, int]
    ) -> None:
        for length, per_sequence in counts_by_length.items():
            last_number = self.left[length]
            self.left[length] -= per_sequence * len(sequences)
            first_number = self.left[length] + 1
            offset = self.capacity - gap
            self.placements.append(
                Placement(
                    length,
                    first_number,
                    last_number,
                    sequences[0],
                    per_sequence,
                    offset,
                )
            )
            gap -= per_sequence * length
        self._with_gap[gap].append(sequences)
