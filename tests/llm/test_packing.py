import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import packing, queries
from tallyframe.llm.tokenizer import get_vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    to_multiset,
    build_edge_case_documents,
    load_sample_documents,
    with_conflicting_columns,
)

WORD_VOCABULARY_FILE = get_vocabulary_path(queries.WORD_VOCABULARY)


def get_planned_sequences(lengths, capacity):
    sequences = defaultdict(list)
    for run in packing.plan_sequences(Counter(lengths), capacity):
        for i in range(run.last_number - run.first_number + 1):
            piece_lengths = sequences[run.first_sequence + i // run.per_sequence]
            assert run.first_offset + i % run.per_sequence * run.length == sum(
                piece_lengths
            )
            piece_lengths.append(run.length)
    return sorted(sequences.values())


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            sequence_lengths[-1] += large_lengths.pop(len(candidates) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (
                seq_length
                for seq_length in sequence_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def compute_expected_pieces(documents, capacity):
    reference_tokenizer = Tokenizer.from_file(WORD_VOCABULARY_FILE)
    for doc_id, text in documents:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def get_sequence_lengths(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_pairs_large_pieces_and_packs_small_pieces_by_best_fit():
    assert get_planned_sequences([7, 6, 5, 5, 4, 4, 3, 2], 10) == [
        [4, 2],
        [5, 5],
        [6, 4],
        [7, 3],
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    sequences = get_planned_sequences(lengths, 30)
    assert sorted(
        length for piece_lengths in sequences for length in piece_lengths
    ) == sorted(lengths)
    assert sorted(map(sum, sequences)) == pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**13 // (length + 300) for length in range(1, 2049)}
    assert len(packing.plan_sequences(histogram, 2048)) < 10 * 2048


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    documents = build_edge_case_documents()
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, documents)),
        WORD_VOCABULARY_FILE,
        256,
    )
    placed_df = packing.place_pieces(with_conflicting_columns(pieces_df), 256)
    rows = placed_df.collect()
    get_sequence_lengths(rows, 256)
    token_bytes_by_sequence = dict(
        packing.assemble_sequences(placed_df).select("sequence_id", "ids").collect()
    )
    assert to_multiset(
        (
            *row[:4],
            bytes(
                token_bytes_by_sequence[row.sequence_id][4 * row.offset :][
                    : 4 * row.length
                ]
            ),
        )
        for row in rows
    ) == to_multiset(compute_expected_pieces(documents, 256))


def test_empty_input_returns_no_pieces(spark):
    assert packing.place_pieces(
        queries.pieces_with_checksums(create_documents_df(spark, []))
    ).isEmpty()


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        packing.place_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10
        )


def test_sample_documents_pack_within_one_percent_of_lower_bound(
    spark, medium_tables, lost_shuffles
):
    rows = queries.packed_pieces(spark, medium_tables).collect()
    expected = compute_expected_pieces(load_sample_documents(medium_tables), 2048)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece_fields, zlib.crc32(token_bytes))
        for *piece_fields, token_bytes in expected
    )
    sequence_lengths = get_sequence_lengths(rows, 2048)
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048
