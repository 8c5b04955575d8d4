import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import pytest
from pyspark.sql.functions import length

from tallyframe.llm import queries, repeats
from tallyframe.llm.ranking import rank_duplicate_keys
from tallyframe.llm.storage import temporary_tables
from tests.helpers import override_spark_conf
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    to_multiset,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)


def compute_expected_repeats(documents, width):
    """Yield (doc_id, byte length, repeated spans, remaining bytes) by counting every window."""
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[offset : offset + width]
        for text in texts
        for offset in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for offset in range(len(text) - width + 1):
            if window_counts[text[offset : offset + width]] > 1:
                keep_mask[offset : offset + width] = bytes(width)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def test_ranks_and_frequencies_are_consistent_across_batches_and_partitions(spark):
    df = spark.range(600).selectExpr("IF(id % 3 = 0, 200, id div 2) AS key", "id")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        with temporary_tables(spark) as store:
            ranked = rank_duplicate_keys(df, ["key"], store).join(df, "id").collect()
    key_counts = Counter(row.key for row in df.collect())
    assert Counter(row.key for row in ranked) == {
        key: n for key, n in key_counts.items() if n > 1
    }
    assert all(row.frequency == key_counts[row.key] for row in ranked)
    keys, ranks = zip(*sorted({(row.key, row.rank) for row in ranked}))
    assert len(set(keys)) == len(keys) and list(ranks) == sorted(set(ranks))


@pytest.mark.parametrize("width", [48, 200])
def test_spans_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 5000)
    rng = random.Random(width)
    source = generate_text(3000, 1).encode("ascii", "ignore").decode()
    texts = [apply_random_edits(generate_text(400, 2), n, n) for n in range(1, 8)]
    # Embed overlapping source substrings, just under and over the window width, at varying offsets.
    for _ in range(150):
        substring = source[rng.randrange(9000) :][
            : width + rng.choice([-1, 0, 1, 2, 30, 90, 400])
        ]
        prefix, suffix = (
            generate_text(rng.choice([0, 1, 40]), rng.random()) for _ in range(2)
        )
        texts += [prefix + substring + suffix] + [substring] * (rng.random() < 0.2)
    texts += [
        "b" * width,
        "c" * (width + 1),
        "de" * width,
        "fgh" * width + "i" + "fgh" * 20,
    ]
    texts += ["".join(rng.choices("jk", [60, 1], k=900)) for _ in range(6)]
    full_text = generate_text(90, 3)
    texts += [full_text, full_text[: width // 2], full_text[width // 2 : width]]
    documents = [*enumerate(texts), *build_edge_case_documents()]
    result = repeats.find_repeats(
        with_conflicting_columns(create_documents_df(spark, documents)), width
    ).collect()
    rows = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )
    assert to_multiset(rows) == to_multiset(compute_expected_repeats(documents, width))


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = generate_text(80, 1)
    # The characters adjacent to the passage differ in one of their two UTF-8 bytes.
    texts = [f"a é{passage}è b", f"c ũ{passage}ê d", passage, "short", "", None]
    docs = with_conflicting_columns(create_documents_df(spark, list(enumerate(texts))))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    cleaned = repeats.remove_repeats(docs)
    assert_columns_preserved(cleaned, docs)
    assert to_multiset(cleaned.select("doc_id", "text", "n_chars")) == to_multiset(
        [
            (0, "a éè b", 6),
            (1, "c ũê d", 6),
            (3, "short", 5),
            (4, "", 0),
            (5, None, None),
        ]
    )


def test_empty_input_produces_no_rows(spark):
    assert repeats.find_repeats(create_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, small_tables, lost_shuffles):
    assert to_multiset(queries.repeated_passages(spark, small_tables)) == to_multiset(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in compute_expected_repeats(
            load_sample_documents(small_tables), 200
        )
    )
