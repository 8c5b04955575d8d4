from hashlib import sha256

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyframe.llm.secret_scan import PLACEHOLDER
from tallyframe.llm.storage import materialize_to_parquet
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    to_multiset,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def create_full_documents_df(spark, documents):
    null_string = lit(None).cast("string")
    columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(
        create_documents_df(spark, documents).withColumns(columns)
    )


def test_each_stage_applies_and_preserves_clean_documents(spark, medium_tables):
    clean_text = generate_text(300, 1)
    passage = generate_text(70, 2)
    # The toxic text and the token are synthetic test data.
    toxic_text = "you stupid idiot, you worthless loser"
    token = sha256(b"made up").hexdigest()[:40]
    unique_edge_cases = list(dict.fromkeys(build_edge_case_documents()))
    with_passage = [
        (4, f"{generate_text(50, 4)}:{passage}:one"),
        (5, f"{generate_text(50, 3)};{passage};two"),
    ]
    without_passage = [
        (doc_id, text.replace(passage, "")) for doc_id, text in with_passage
    ]
    with_secret, redacted = (
        (6, f'the token = "{value}"') for value in (token, PLACEHOLDER)
    )
    near_duplicate = (3, apply_random_edits(clean_text, 3, 1))
    expected_by_stage = [
        [
            (1, clean_text),
            near_duplicate,
            *with_passage,
            with_secret,
            *build_edge_case_documents(),
        ],
        [(1, clean_text), *with_passage, with_secret, *unique_edge_cases],
        [
            (1, clean_text),
            *without_passage,
            with_secret,
            *(row for row in unique_edge_cases if row[0] != -7),
        ],
        [
            (1, clean_text),
            *without_passage,
            redacted,
            *(row for row in unique_edge_cases if row[0] != -7),
        ],
    ]
    docs = input_df = create_full_documents_df(
        spark, [(2, toxic_text), *expected_by_stage[0]]
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs = materialize_to_parquet(stage(spark, docs, medium_tables))
        assert_columns_preserved(docs, input_df)
        assert to_multiset(docs.select("doc_id", "text")) == to_multiset(expected), name
    first_pieces = packing_stage(spark, docs, medium_tables).filter("piece = 0")
    assert to_multiset(first_pieces.select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    create_full_documents_df(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
