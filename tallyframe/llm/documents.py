"""Join sparse annotations back to their documents without shuffling the whole corpus.

An annotation is a row with its document's `KEY`. This join key distinguishes rows even when
``doc_id`` is null or duplicated. Rows with the same id and text share a key and its annotations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

KEY = ["id", "variant"]

# The Bloom filter of annotated ids has at most this many 64-bit words, so it is safe to broadcast.
# It saturates at tens of millions of annotations, so more and more false positives get shuffled.
_BLOOM_FILTER_WORDS = 1 << 20


def key_columns() -> list[Column]:
    """Return the expressions that derive the `KEY` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, xxhash64("text")).alias("id"),
        F.hash(doc_id, "text").alias("variant"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def collect_annotations(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Build one annotation per document, with ``fields`` in the unordered array ``output_col``."""
    # Partial aggregation before the shuffle would add a sort without reducing the shuffle size.
    by_document = df.select(*KEY, *fields).repartition(*KEY).groupBy(*KEY)
    return by_document.agg(collect_list(struct(*fields)).alias(output_col))


def join_text(annotations_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each materialized annotation to its document's ``text``, without duplicating rows."""
    candidates, _ = _prefilter_documents(docs, annotations_df)
    return (
        candidates.select(*key_columns(), "text")
        .dropDuplicates(KEY)
        .join(annotations_df, KEY)
    )


def split_by_annotations(
    docs: DataFrame, annotations_df: DataFrame, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the documents in two, adding their materialized annotation or null as ``output_col``.

    The first DataFrame has every annotated document plus a few Bloom filter false positives.
    The second has the remaining documents and is not shuffled. ``output_col`` is a struct.
    """
    candidates, unannotated = _prefilter_documents(docs, annotations_df)
    join_condition = [
        col(output_col)[field] == value for field, value in zip(KEY, key_columns())
    ]
    joined = candidates.join(
        annotations_df.select(struct("*").alias(output_col)), join_condition, "left"
    )
    return joined, unannotated.withColumn(
        output_col, lit(None).cast(annotations_df.schema)
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join annotations to documents by unioning both outputs of `split_by_annotations`."""
    joined, unannotated = split_by_annotations(docs, annotations_df, output_col)
    return joined.union(unannotated)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _prefilter_documents(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split documents into possibly annotated and definitely unannotated."""

    def hash_to_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
        one = lit(1).cast("long")
        bit_a, bit_b = (
            call_function("shiftleft", one, F.hash(doc_id, lit(n))) for n in (0, 1)
        )
        return pmod(xxhash64(doc_id), lit(_BLOOM_FILTER_WORDS)), bit_a.bitwiseOR(bit_b)

    word_col = temp_column_name()
    bits_col = temp_column_name()
    build_word, build_mask = hash_to_word_and_mask(col("id"))
    bloom_filter = annotations_df.groupBy(build_word.alias(word_col)).agg(
        bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = hash_to_word_and_mask(key_columns()[0])
    probed = docs.join(broadcast(bloom_filter), col(word_col) == probe_word, "left")
    is_candidate = col(bits_col).bitwiseAND(probe_mask).eqNullSafe(probe_mask)
    return probed.filter(is_candidate).drop(word_col, bits_col), probed.filter(
        ~is_candidate
    ).drop(word_col, bits_col)
