from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tallyframe.llm import chunk_reuse, queries, tokenizer
from tests.llm.corpus import (
    create_documents_df,
    to_multiset,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)

BYTE_VOCABULARY_FILE = tokenizer.get_vocabulary_path(queries.BYTE_VOCABULARY)
WORD_VOCABULARY_FILE = tokenizer.get_vocabulary_path(queries.WORD_VOCABULARY)
EDGE_CASE_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 ᠎  　'sa1.éΣİ́😀", "  ", "<|endoftext|>"]


@pytest.fixture(
    scope="module",
    params=[BYTE_VOCABULARY_FILE, WORD_VOCABULARY_FILE],
    ids=["bytes", "words"],
)
def encoder(request):
    return tokenizer.Encoder(Path(request.param).read_text(encoding="utf-8"))


def assert_encoding_matches_reference(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def encode_to_bytes(reference_tokenizer, text):
    return np.array(
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_encoding_matches_reference(encoder, [generate_text(300, seed)])


def test_rejects_unsupported_tokenizers(spark):
    prefix_space_tokenizer = Tokenizer.from_file(BYTE_VOCABULARY_FILE)
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="independently"):
        tokenizer.Encoder(prefix_space_tokenizer.to_str())
    with pytest.raises(ValueError, match="byte-level"):
        chunk_reuse.encode(create_documents_df(spark, []), WORD_VOCABULARY_FILE)


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(2000, 1).encode()

    def get_offsets_from_end(text):
        return [
            len(text) - offset
            for offset in chunk_reuse.chunk_offsets(np.frombuffer(text, "u1"), 256)
        ]

    assert (
        get_offsets_from_end(passage)[-20:]
        == get_offsets_from_end(b"moved by a preface " + passage)[-20:]
    )


@pytest.mark.parametrize("chunk_bytes", [8, 512])
def test_chunk_reuse_matches_reference_tokenizer(spark, chunk_bytes):
    passage = generate_text(900, 1) + "".join(
        np.random.default_rng(0).choice(EDGE_CASE_FRAGMENTS, 3000)
    )
    documents = [
        (i, generate_text(i, i) + apply_random_edits(passage, i % 3, i))
        for i in range(9)
    ] + build_edge_case_documents()
    encoded_df = chunk_reuse.encode(
        with_conflicting_columns(create_documents_df(spark, documents)),
        BYTE_VOCABULARY_FILE,
        chunk_bytes,
    )
    rows = encoded_df.withColumn(
        "text", chunk_reuse.decode(spark, col("ids"), BYTE_VOCABULARY_FILE)
    ).collect()
    reference_tokenizer = Tokenizer.from_file(BYTE_VOCABULARY_FILE)
    assert to_multiset(
        (row.doc_id, bytes(row.ids), row.text) for row in rows
    ) == to_multiset(
        (doc_id, encode_to_bytes(reference_tokenizer, text), text or "")
        for doc_id, text in documents
    )
    assert all(row.n_tokens == len(row.ids) // 4 for row in rows)
    assert all(row.n_reused > 0 for row in rows if row.doc_id in range(9))


def test_empty_input_returns_no_rows(spark):
    assert chunk_reuse.encode(
        create_documents_df(spark, []), BYTE_VOCABULARY_FILE
    ).isEmpty()


def test_sample_documents_round_trip(spark, medium_tables, lost_shuffles):
    reference_tokenizer = Tokenizer.from_file(BYTE_VOCABULARY_FILE)
    expected = [
        (
            doc_id,
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in load_sample_documents(medium_tables)
        for token_bytes in [encode_to_bytes(reference_tokenizer, text)]
    ]
    assert to_multiset(
        queries.token_round_trip(spark, medium_tables).drop("n_reused")
    ) == to_multiset(expected)
