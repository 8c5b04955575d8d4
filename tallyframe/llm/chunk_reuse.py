"""Byte-level BPE encoding and decoding, where text shared between documents is encoded once.

Content-defined chunking with a rolling hash splits identical passages into identical chunks,
regardless of position. Each duplicate chunk is encoded once, in isolation. A chunk boundary can
fall inside a word, where the chunk's tokens differ from the document's. The document is therefore
re-encoded from each boundary to the first offset where both encodings are guaranteed to match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct
from tokenizers import Tokenizer, pre_tokenizers

from tallyframe.llm.batches import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_batches_by_bytes,
)
from tallyframe.llm.documents import (
    KEY,
    collect_annotations,
    key_columns,
    join_annotations,
    join_text,
)
from tallyframe.llm.storage import materialize_to_parquet, temporary_tables
from tallyframe.llm.tokenizer import (
    BATCH_BYTES,
    PACKED_ID,
    Encoder,
    broadcast_encoder,
    find_word_boundaries,
)

# The gear hash adds a fixed random value per byte and shifts, giving it a 32-byte window.
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full document, returning ``(doc_id, ids, n_tokens, n_reused)``.

    ``ids`` is packed as `PACKED_ID`, and ``n_reused`` counts the tokens from shared chunks. The
    target chunk size, ``chunk_bytes``, does not affect the ids. The tokenizer must be byte-level
    and have no normaliser. ``round_trip`` adds a ``decoded`` text column, which avoids the
    second Python worker per task that `decode` would start.

    Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null or empty text produces no ids. Other columns are ignored.
    """
    _token_sizes(Tokenizer.from_file(tokenizer_path))
    configure_arrow_batch_size(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    with temporary_tables(docs.sparkSession) as write_temp_table:
        chunks = write_temp_table(
            docs.select(*key_columns(), "text").mapInArrow(
                partial(_split_into_chunks, chunk_bytes),
                "id long, variant int, start int, stop int, digest binary",
            )
        )
        location_cols = [*KEY, "start", "stop"]
        canonical_chunks = (
            chunks.groupBy("digest")
            .agg(count("*").alias("uses"), F.min(struct(*location_cols)).alias("first"))
            .filter("uses > 1")
            .select("digest", "first.*")
        )
        chunks_to_encode = write_temp_table(
            collect_annotations(canonical_chunks, "chunks", "start", "stop", "digest")
        )
        encoded = join_text(chunks_to_encode, docs).mapInArrow(
            partial(_encode_chunks, encoder), "digest binary, ids binary"
        )
        occurrences = chunks.distinct().join(write_temp_table(encoded), "digest")
        reusable = materialize_to_parquet(
            collect_annotations(occurrences, "chunks", "start", "ids")
        )
    schema = "doc_id long, ids binary, n_tokens long, n_reused long"
    return (
        join_annotations(docs, reusable, "note")
        .selectExpr("doc_id", "text", "sort_array(note.chunks) AS chunks")
        .mapInArrow(
            partial(_encode_documents, encoder, round_trip),
            f"{schema}, decoded string" if round_trip else schema,
        )
    )


def decode(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode packed ``ids`` to text, including special tokens. Null decodes to an empty string."""
    encoder = broadcast_encoder(spark, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        return encoder().decode(packed_ids)

    return decode_ids(ids)


def chunk_offsets(text: np.ndarray, chunk_bytes: int) -> list[int]:
    """Return chunk start offsets and the final end offset, all on UTF-8 character boundaries."""
    rolling_hash = _GEAR.take(text)
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash[:-1] < (1 << 32) // chunk_bytes) + 1
    candidates = candidates[(text[candidates] & 0xC0) != 0x80].tolist()
    boundaries = [
        pos
        for prev, pos in pairwise([0, *candidates])
        if 8 * (pos - prev) >= chunk_bytes
    ]
    return [0, *boundaries, len(text)] if len(text) else []


def _split_into_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        data, offsets = flatten_binary(batch["text"])
        chunks = [
            (row, start, stop, xxhash.xxh3_128_digest(text[start:stop]))
            for row, text in enumerate(np.split(data, offsets[1:-1]))
            for start, stop in pairwise(chunk_offsets(text, chunk_bytes))
        ]
        if chunks:
            rows, starts, stops, digests = zip(*chunks)
            columns = {name: batch[name].take(pa.array(rows)) for name in KEY}
            columns |= {
                "start": pa.array(starts, pa.int32()),
                "stop": pa.array(stops, pa.int32()),
            }
            yield pa.record_batch(columns | {"digest": pa.array(digests)})


def _encode_chunks(
    encoder: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        chunk_texts = [
            text[chunk["start"] : chunk["stop"]]
            for text, chunks in zip(texts, batch["chunks"].to_pylist())
            for chunk in chunks
        ]
        ids = to_binary_array(*encoder().encode(pa.array(chunk_texts)))
        yield pa.record_batch(
            {"digest": batch["chunks"].flatten().field("digest"), "ids": ids}
        )


def _encode_documents(
    shared: Callable[[], Encoder], round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = shared()
    token_sizes = _token_sizes(encoder.tokenizer)
    empty_ids = np.empty(0, encoder.id_type)
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        # Split each document into pairs of text to encode and the reused ids that follow it.
        gaps, reused_ids, pair_offsets = [], [], [0]
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        for text, chunks in zip(texts, batch["chunks"].to_pylist()):
            cursor = 0
            for start, stop, ids in _find_reusable_spans(
                text, chunks, encoder.id_type, token_sizes
            ):
                gaps.append(text[cursor:start])
                reused_ids.append(ids)
                cursor = stop
            gaps.append(text[cursor:])
            reused_ids.append(empty_ids)
            pair_offsets.append(len(gaps))
        gap_ids, gap_offsets = encoder.encode(pa.array(gaps))
        segments = [
            ids
            for pair in zip(np.split(gap_ids, gap_offsets[1:-1]), reused_ids)
            for ids in pair
        ]
        reused_offsets = lengths_to_offsets([len(ids) for ids in reused_ids])[
            pair_offsets
        ]
        offsets = gap_offsets[pair_offsets] + reused_offsets
        columns = {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(np.concatenate(segments, dtype=PACKED_ID), offsets),
            "n_tokens": np.diff(offsets),
            "n_reused": np.diff(reused_offsets),
        }
        if round_trip:
            columns["decoded"] = encoder.decode(columns["ids"])
        yield pa.record_batch(columns)


def _find_reusable_spans(
    text: bytes, chunks: list[dict] | None, id_type: np.dtype, token_sizes: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(start, stop, ids)`` for the span of each chunk that matches the document's encoding.

    Matching tokens near a chunk boundary are not enough, since a later BPE merge can still differ.
    The encodings match exactly from an offset that is both a token boundary in the chunk and a
    word boundary in the document. A chunk with fewer than two such offsets is re-encoded in full,
    together with the adjacent text.
    """
    if not chunks:
        return
    is_word_boundary = find_word_boundaries(np.frombuffer(text, np.uint8))
    is_word_boundary[0] = is_word_boundary[-1] = True
    for chunk in chunks:
        ids = np.frombuffer(chunk["ids"], id_type)
        offsets = chunk["start"] + lengths_to_offsets(token_sizes[ids])
        aligned = np.flatnonzero(is_word_boundary[offsets])
        if len(aligned) > 1:
            yield offsets[aligned[0]], offsets[aligned[-1]], ids[
                aligned[0] : aligned[-1]
            ]


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    is_byte_level = isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
    if tokenizer.normalizer is not None or not is_byte_level:
        raise ValueError(
            "chunk reuse needs a byte-level tokenizer without a normaliser"
        )
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
