"""Remove repeated passages using a sparse suffix array built by distributed prefix doubling.

A *window* is a substring of ``min_bytes`` bytes within one text. Sorting one suffix per byte would
shuffle the corpus dozens of times over, so suffixes start only at *anchors*, content-defined
positions selected by winnowing. Every window has an anchor near its start, at the same offset in
equal windows. The bytes from one anchor to the next form a *phrase*, which acts as one symbol of
a suffix. Identical texts are deduplicated first.

1. Spark sorts the suffixes by their first phrase, and then by pairs of ranks 1, 2, 4, ...
   phrases apart, re-ranking after each sort. A suffix is dropped once it is unique, and finalized
   once its rank covers its entire *core*: the phrases that all its windows contain.
2. Equal windows have equal cores, so only the *margins*, the few bytes around the core, remain to
   be compared. This is done for all windows of an anchor at once, and window by window where a
   match ends.

There are no false negatives. Phrases and margins are compared by 64-bit fingerprints, so a false
positive requires a hash collision between two windows that are otherwise equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tallyframe.llm.batches import (
    concat_ranges,
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_batches_by_bytes,
)
from tallyframe.llm.documents import (
    KEY,
    collect_annotations,
    key_columns,
    replace_text,
    split_by_annotations,
    temp_column_name,
    join_annotations,
    join_text,
)
from tallyframe.llm.ranking import RANK_BITS, rank_duplicate_keys
from tallyframe.llm.storage import (
    Materializer,
    materialize_to_parquet,
    temporary_tables,
)

# Anchors are selected by a hash of this many bytes: two 64-bit words times two odd multipliers.
_GRAM = 16
_MIXERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_BLOCK_BYTES = 1 << 20

Columns = tuple[np.ndarray, ...]


def find_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)``: each text's repeated spans and remaining bytes.

    A UTF-8 byte is repeated if it lies in a window of ``min_bytes`` (at least 48) that also occurs
    at another position in any text. All occurrences count, including the first. ``spans`` holds
    the maximal ``(start, stop)`` ranges of such bytes, in order.

    Each input row produces one output row, even if its ``doc_id`` is null. Duplicate rows count as
    repeats of each other. Null text is treated as empty. Other columns are ignored.
    """
    docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    spans = coalesce("note.spans", array())
    return join_annotations(docs, _find_repeated_spans(docs, min_bytes), "note").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("note.spans"), whole_characters=False)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each document, preserving all columns.

    Characters that only partly overlap a span are kept, so texts remain valid UTF-8. Documents
    whose entire text is removed are dropped; texts that were already null or empty are unchanged.
    """
    annotation_col = temp_column_name()
    spans = col(annotation_col)["spans"]
    annotated = join_annotations(
        docs, _find_repeated_spans(docs, min_bytes), annotation_col
    )
    is_fully_repeated = get(spans, 0)["stop"] - get(spans, 0)["start"] == octet_length(
        "text"
    )
    remaining = annotated.filter(spans.isNull() | ~is_fully_repeated)
    return replace_text(remaining, _remove_spans(spans, whole_characters=True)).drop(
        annotation_col
    )


def rank_suffixes(phrases: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(KEY, place, rank)`` for suffixes whose first ``reach`` phrases are duplicated.

    ``phrases`` must have one ``(KEY, place, reach, phrase)`` row per phrase position in each text,
    with ``place + reach`` non-decreasing within a text. Suffixes share a rank when those leading
    phrases are equal.
    """
    ranked = rank_duplicate_keys(phrases, ["phrase"], materialize).drop("frequency")
    finalized = []
    for level in count():
        prefix_len = 1 << level
        global_rank = (col("rank") + (level << RANK_BITS)).alias("rank")
        finalized.append(
            ranked.filter(col("reach") <= prefix_len).select(*KEY, "place", global_rank)
        )
        active = ranked.filter(col("reach") > prefix_len)
        if active.isEmpty():
            return reduce(DataFrame.union, finalized)
        # The halves of the last pair overlap so that it ends at `reach`. If a suffix's second half
        # was already dropped as unique, the suffix is unique too and the inner join drops it.
        offset = least(lit(prefix_len), col("reach") - prefix_len)
        second_halves = ranked.filter(col("reach") >= prefix_len).select(
            *KEY,
            _position_join_key(col("place")).alias("later"),
            col("rank").alias("later_rank"),
        )
        pairs = active.withColumns(
            {"offset": offset, "later": _position_join_key(col("place") + offset)}
        )
        pairs = pairs.join(second_halves, ["later", *KEY]).drop("later")
        ranked = rank_duplicate_keys(
            pairs, ["rank", "later_rank", "offset"], materialize
        ).drop("frequency")


def _position_join_key(position: Column) -> Column:
    """Combine a position with its text's id into a nearly unique join key.

    This lets a sort-merge join resolve almost every comparison on this key alone.
    """
    return shiftleft("id", 16).bitwiseXOR(position)


def _find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return a materialized ``spans`` annotation for each document that contains repeats."""
    if min_bytes < 3 * _GRAM:
        raise ValueError(f"min_bytes must be {3 * _GRAM} or more")
    configure_arrow_batch_size(docs.sparkSession)
    splitter = _PhraseSplitter(min_bytes)
    with temporary_tables(docs.sparkSession) as materialize:

        def flat_map_texts(
            df: DataFrame, step: Callable[..., Columns], fields: str
        ) -> DataFrame:
            return materialize(_map_texts(df, step, fields.split())).select(
                *KEY, inline("items")
            )

        def group_and_join_text(df: DataFrame, *fields: str) -> DataFrame:
            return join_text(
                materialize(collect_annotations(df, "items", *fields)), docs
            )

        duplicate_spans, texts = _split_exact_duplicates(docs, min_bytes, materialize)
        phrases = flat_map_texts(texts, splitter.phrases, "place reach phrase")
        suffixes = group_and_join_text(
            rank_suffixes(phrases, materialize), "place", "rank"
        )
        anchor_spans = flat_map_texts(
            suffixes, splitter.stretches, "start stop rank tail margins"
        )
        span_matches = rank_duplicate_keys(
            anchor_spans.drop("tail"), ["margins", "rank"], materialize
        )

        # If spans share a core but have different margins, a match ends within their windows.
        distinct_spans = anchor_spans.dropDuplicates(["rank", "margins"]).drop(
            "margins", "stop"
        )
        partial_matches = group_and_join_text(
            rank_duplicate_keys(distinct_spans, ["rank", "tail"], materialize),
            "start",
            "rank",
        )
        windows = flat_map_texts(
            partial_matches, splitter.windows, "start rank margins"
        )
        window_matches = rank_duplicate_keys(windows, ["margins", "rank"], materialize)

        matches = span_matches.unionByName(
            window_matches.withColumn("stop", col("start") + min_bytes)
        )
        doc_spans = collect_annotations(
            matches.select(duplicate_spans.columns).union(duplicate_spans),
            "spans",
            "start",
            "stop",
        )
        return materialize_to_parquet(
            doc_spans.mapInArrow(_merge_spans, doc_spans.schema)
        )


def _split_exact_duplicates(
    docs: DataFrame, min_bytes: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return full-text spans for exact duplicates, and one keyed row per distinct text."""
    docs = docs.select("doc_id", "text").filter(octet_length("text") >= min_bytes)
    digest = struct(
        *(xxhash64(lit(half), "text").alias(half) for half in ("high", "low"))
    )
    size = octet_length("text").cast("long")
    hashed = materialize(
        docs.select(*key_columns(), digest.alias("digest"), size.alias("stop"))
    )
    digest_groups = hashed.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")
    )
    duplicates = materialize(
        hashed.join(materialize(digest_groups.filter("n > 1")), "digest")
        .drop("digest")
        .distinct()
    )
    duplicate_docs, unique_docs = split_by_annotations(docs, duplicates, "copy")
    canonical_docs = duplicate_docs.filter("copy.id <=> copy.first_id").select(
        *key_columns(), "text"
    )
    texts = canonical_docs.dropDuplicates(KEY).union(
        unique_docs.select(*key_columns(), "text")
    )
    return duplicates.select(*KEY, lit(0).alias("start"), "stop"), texts


@dataclass(frozen=True)
class _PhraseSplitter:
    """Splits a text into phrases and into the windows that belong to each anchor."""

    window: int

    @property
    def _spacing(self) -> int:
        """Number of leading positions in a window from which its anchor is selected."""
        return 1 << ((self.window // 3).bit_length() - 1)

    @property
    def _common(self) -> int:
        """Number of bytes, starting at an anchor, that all of its windows contain."""
        return self.window - self._spacing + 1

    def phrases(self, text: bytes) -> Columns:
        """Return each phrase's position, core length in phrases, and fingerprint."""
        _, anchors, core_end_idx = self._anchors(text)
        positions = np.arange(len(anchors) - 1)
        return (
            positions,
            core_end_idx[:-1] - positions,
            _fingerprints(text, anchors[:-1], anchors[1:] + _GRAM),
        )

    def stretches(
        self, text: bytes, positions: np.ndarray, ranks: np.ndarray
    ) -> Columns:
        """Return the byte span covered by each ranked anchor's windows.

        The columns are start, stop, rank and two fingerprints: one of the bytes after the core
        that all those windows share, and one of all the bytes around the core.
        """
        window_starts, anchors, core_end_idx = self._anchors(text)
        has_window = window_starts[positions] + self.window <= len(text)
        positions = positions[has_window]
        ranks = ranks[has_window]
        starts = window_starts[positions]
        stops = np.minimum(window_starts[positions + 1] - 1 + self.window, len(text))
        core_starts = anchors[positions]
        core_ends = anchors[core_end_idx[positions]] + _GRAM
        tail_hashes = _fingerprints(text, core_ends, core_starts + self._common)
        return (
            starts,
            stops,
            ranks,
            tail_hashes,
            _hash_margins(text, starts, core_starts, core_ends, stops),
        )

    def windows(self, text: bytes, starts: np.ndarray, ranks: np.ndarray) -> Columns:
        """Return the start, rank and margin fingerprint of each window in the given spans."""
        window_starts, anchors, core_end_idx = self._anchors(text)
        positions = window_starts.searchsorted(starts)
        counts = (
            np.minimum(window_starts[positions + 1], len(text) - self.window + 1)
            - starts
        )
        starts = concat_ranges(starts, counts)
        positions = positions.repeat(counts)
        core_starts = anchors[positions]
        core_ends = anchors[core_end_idx[positions]] + _GRAM
        margin_hashes = _hash_margins(
            text, starts, core_starts, core_ends, starts + self.window
        )
        return starts, ranks.repeat(counts), margin_hashes

    def _anchors(self, text: bytes) -> Columns:
        """Return each anchor's first window start, offset, and index of its core's last anchor."""
        lookahead = self._spacing + _GRAM - 1
        minimizers = np.empty(len(text) - lookahead + 1, np.uint32)
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        for start in range(0, len(minimizers), _BLOCK_BYTES):
            block = words[start : start + _BLOCK_BYTES + lookahead - 8].copy()
            hashes = (block[:-8] * _MIXERS[0] + block[8:] * _MIXERS[1]) & ~_LOW_HALF
            # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
            hashes |= np.arange(start, start + len(hashes), dtype=np.uint64)
            for level in range(self._spacing.bit_length() - 1):
                hashes = np.minimum(hashes[: -(1 << level)], hashes[1 << level :])
            minimizers[start : start + len(hashes)] = hashes & _LOW_HALF
        window_starts = np.concatenate(
            ([True], minimizers[1:] != minimizers[:-1])
        ).nonzero()[0]
        anchors = minimizers[window_starts].astype(np.int64)
        core_end_idx = (
            window_starts.searchsorted(anchors + (self._common - lookahead), "right")
            - 1
        )
        return window_starts, anchors, core_end_idx


def _fingerprints(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    bounds = zip(starts.tolist(), stops.tolist())
    hashes = [xxh3_64_intdigest(text[start:stop]) for start, stop in bounds]
    return np.array(hashes, np.uint64).view(np.int64)


def _hash_margins(text: bytes, *bounds: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(
            text[start:core_start] + text[core_end:stop], core_start - start
        )
        for start, core_start, core_end, stop in zip(
            *(offsets.tolist() for offsets in bounds)
        )
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _map_texts(
    df: DataFrame, step: Callable[..., Columns], fields: list[str]
) -> DataFrame:
    """Apply ``step`` to each text and its existing ``items``, if any, to produce new ``items``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
            arguments = [batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()]
            if "items" in batch.schema.names:
                split_indices = np.cumsum(batch["items"].value_lengths())[:-1]
                input_fields = batch["items"].flatten().flatten()
                arguments += [
                    np.split(field.to_numpy(), split_indices) for field in input_fields
                ]
            columns = list(zip(*map(step, *arguments)))
            items = pa.StructArray.from_arrays(
                [np.concatenate(parts) for parts in columns], fields
            )
            offsets = lengths_to_offsets([len(part) for part in columns[0]])
            yield batch.select(KEY).append_column(
                "items", pa.ListArray.from_arrays(offsets, items)
            )

    item_ddl = ", ".join(f"{field}: long" for field in fields)
    return df.mapInArrow(
        map_batches, f"id long, variant int, items array<struct<{item_ddl}>>"
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    for batch in batches:
        spans = batch["spans"]
        # Shift each row into its own offset range so that all rows can be processed in one pass.
        row_offsets = spans.value_parent_indices().to_numpy() << 32
        starts, stops = (
            np.sort(row_offsets + bound.to_numpy())
            for bound in spans.flatten().flatten()
        )
        is_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, is_gap)]
        stops = stops[np.append(is_gap, True)]
        bounds = [starts & 0xFFFFFFFF, stops & 0xFFFFFFFF]
        merged = pa.StructArray.from_arrays(bounds, fields=list(spans.type.value_type))
        offsets = starts.searchsorted(np.arange(len(batch) + 1) << 32)
        yield batch.set_column(
            len(KEY), "spans", pa.ListArray.from_arrays(offsets, merged, spans.type)
        )


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Remove the byte ``spans`` from ``text``, or return it unchanged if ``spans`` is null."""

    def remove_from_bytes(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = sequence(offset, offset + 3 * direction)
            char_starts = F.filter(
                candidates,
                lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(char_starts, 0), offset)

        starts = array_prepend(
            transform(spans["stop"], lambda stop: align_offset(stop, -1)), 0
        )
        stops = transform(spans["start"], lambda start: align_offset(start, 1))

        def extract_segment(start: Column, stop: Column) -> Column:
            length = coalesce(stop, F.length(data)) - start
            return substring(data, start + 1, length).cast("string")

        return array_join(zip_with(starts, stops, extract_segment), "")

    # Bind the bytes as a lambda argument so the cast runs once per text, not once per span.
    cleaned_text = transform(array(col("text").cast("binary")), remove_from_bytes)[0]
    return when(spans.isNull(), col("text")).otherwise(cleaned_text)
