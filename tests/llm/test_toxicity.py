import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tallyframe.llm import chain, queries, toxicity
from tallyframe.llm.sampling import bounded_sample
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_sparse_features(matrix):
    rows, columns = np.nonzero(matrix)
    return chain.SparseFeatures(
        rows, columns, matrix[rows, columns].astype(float), *matrix.shape
    )


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    """Fit a toxicity model, holding out documents whose ID is divisible by 4."""
    labels = queries.load(spark, medium_tables, "labels").filter("doc_id % 4 != 0")
    documents = queries.load(spark, medium_tables, "documents")
    return toxicity.fit_from_binary_labels(
        toxicity.sample_labelled_documents(documents, labels)
    )


def test_classifier_chain_uses_earlier_probabilities_as_features():
    inputs = np.random.default_rng(0).integers(0, 2, (400, 2))
    and_target = inputs.all(axis=1)
    xor_target = inputs.sum(axis=1) == 1
    features = to_sparse_features(inputs)
    folds = np.arange(400) % 4

    def compute_accuracy(*targets):
        fitted_chain = chain.fit_chain(
            features, np.column_stack(targets).astype(float), folds
        )
        return np.mean(
            (chain.predict_chain(features, fitted_chain)[-1] > 0.5) == xor_target
        )

    assert compute_accuracy(xor_target) < 0.8
    assert compute_accuracy(and_target, xor_target) == 1


def test_out_of_fold_predictions_have_no_label_leakage():
    target = np.random.default_rng(0).integers(0, 2, 200).astype(float)
    features = to_sparse_features(np.eye(200))
    folds = np.arange(200) % 4
    flipped = np.where(folds == 0, 1 - target, target)
    before, after = (
        chain.predict_out_of_fold(features, labels, folds)
        for labels in (target, flipped)
    )
    assert np.array_equal(before[folds == 0], after[folds == 0])
    assert np.abs(before - 0.5).max() < 0.3


def test_held_out_accuracy(spark, medium_tables, model):
    held_out = queries.load(spark, medium_tables, "documents").filter("doc_id % 4 = 0")
    labels = queries.load(spark, medium_tables, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    confusion_matrix = to_multiset(
        toxicity.score_documents(held_out, model)
        .join(labels, "doc_id")
        .select("label", "toxic")
    )
    assert confusion_matrix[1, True] >= 0.8 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_scores_categories_and_keeps_edge_case_documents(spark, model):
    # The toxic texts are synthetic test data.
    toxic_docs = [
        (1, "You IDIOT, you stupid moron!"),
        (2, "such worthless, disgusting trash"),
    ]
    toxic_docs.append((3, generate_text(3000, 1) + " idiot loser scum trash" * 20))
    docs = with_conflicting_columns(
        create_documents_df(spark, toxic_docs + build_edge_case_documents())
    )
    scores = {
        row.doc_id: row for row in toxicity.score_documents(docs, model).collect()
    }
    assert {doc_id for doc_id, row in scores.items() if row.toxic} == {1, 2, 3}
    assert scores[1].p_insult > 0.5 > scores[1].p_other and scores[2].p_contempt > 0.5
    filtered_df = toxicity.drop_toxic(docs, model)
    assert_columns_preserved(filtered_df, docs)
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        build_edge_case_documents()
    )


def test_sample_is_bounded_and_handles_edge_case_labels(spark):
    docs = create_documents_df(spark, build_edge_case_documents())
    label_rows = [(-1, 1), (-2, None), (-5, 0), (-5, 1), (-6, 0), (None, 1), (99, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert toxicity.sample_labelled_documents(docs, labels, max_rows=2).count() == 2
    sample = toxicity.sample_labelled_documents(docs, labels)
    assert to_multiset(sample.select("doc_id", "toxic")) == to_multiset(
        [(-1, 1), (-2, None), (-5, 1), (-6, 0)]
    )
    assert (
        toxicity.score_documents(docs, toxicity.fit_from_binary_labels(sample))
        .dropna()
        .count()
        == 11
    )


def test_untrained_model_flags_no_documents(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = toxicity.fit_from_binary_labels(
        empty_df.withColumn("toxic", lit(1))
    )
    docs = create_documents_df(spark, [(1, "any text"), (2, None)])
    assert toxicity.drop_toxic(docs, untrained_model).count() == 2
    assert toxicity.drop_toxic(empty_df, untrained_model).isEmpty()


def test_bounded_sample_selects_rows_with_smallest_hashes(spark):
    df = spark.range(5000)
    assert to_multiset(bounded_sample(df, 10, "id")) == to_multiset(
        df.orderBy(xxhash64("id")).limit(10)
    )
