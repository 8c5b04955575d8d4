from collections import Counter

from pyspark.sql.functions import avg, col

from tallyframe.llm import quality, queries
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    create_documents_df,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    line = generate_text(9, 1)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{line} x {line} y",
        f"{line}\n\n \n \n{line}\n{line}\r",
        "<a|b> 5%",
    ]
    documents = [*enumerate(texts), *build_edge_case_documents()]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, documents))
    )
    assert not uses_python_udf(metrics_df)
    assert to_multiset(row[:6] for row in metrics_df.collect()) == to_multiset(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in documents
    )


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    clean_text = generate_text(100, 1)
    # Each text after the first has a different, deliberate quality defect.
    texts = [
        clean_text,
        "too short",
        clean_text.replace(" ", "### "),
        "#" * 5,
        clean_text + "\nsame" * 6,
    ]
    texts.append(clean_text + "".join(f"\nw{n}\nw{n}" for n in range(30)))
    quality.write_quality_metrics(
        create_documents_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_kept_ids(policy):
        return {
            row.doc_id
            for row in quality.apply_policy(metrics_df, policy).collect()
            if row.kept
        }

    assert get_kept_ids(quality.BASE_POLICY) == {0, 2, 4, 5}
    assert get_kept_ids(quality.CURRENT_POLICY) == {0, 4}
    ablations = {
        row[:2]: row[2:] for row in quality.compute_ablations(metrics_df).collect()
    }
    single_word_mask = quality.rule_bitmask(["too_few_words", "short_lines"])
    assert ablations[2, "many_symbols"] == (2, 1, 100, 0, single_word_mask)
    assert ablations[1, "many_symbols"][:2] == (2, 0)
    assert [ablations[version, "too_few_words"][1] for version in (1, 2)] == [2, 1]
    assert ablations[2, "repeated_lines"][:2] == (2, 1)
    assert ablations[2, "too_few_words"][3] == quality.rule_bitmask(["short_lines"])
    assert ablations[2, "many_digits"] == (0, 0, 0, None, None)


def test_empty_input_produces_empty_metrics(spark):
    assert quality.compute_ablations(
        quality.write_quality_metrics(create_documents_df(spark, []))
    ).isEmpty()


def test_sample_verdicts_match_sql_and_labels(spark, medium_tables):
    verdicts = queries.quality_verdicts(spark, medium_tables)
    assert_matches_sql(
        verdicts.select(verdicts.columns[:7]), queries.BASE_QUALITY_SQL, medium_tables
    )
    labelled = verdicts.join(queries.load(spark, medium_tables, "labels"), "doc_id")
    pass_rate = avg(col("kept").cast("int"))
    pass_rate_by_label = dict(
        labelled.filter("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.2
