import random
from collections import Counter
from itertools import chain, combinations

import pytest

from tallyframe.llm import jaccard, prefix_filter, queries
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    to_multiset,
    find_connected_components,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
    split_words,
)


def compute_shingles_and_edges(documents, shingle_size, threshold_pct):
    """Return each document's shingle set and all index pairs that meet the Jaccard threshold."""
    shingle_sets = []
    for _, text in documents:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )

    def meets_threshold(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_threshold(shingle_sets[i], shingle_sets[j])
    ]
    return list(map(frozenset, shingle_sets)), edges


def compute_expected_clusters(documents, shingle_size=5, threshold_pct=75):
    """Yield (document ID, shingle count, minimum ID in cluster, cluster size) per document."""
    shingle_sets, edges = compute_shingles_and_edges(
        documents, shingle_size, threshold_pct
    )
    for (doc_id, _), shingles, component in zip(
        documents, shingle_sets, find_connected_components(len(shingle_sets), edges)
    ):
        member_ids = {documents[i][0] for i in component} - {None}
        yield doc_id, len(shingles), min(member_ids, default=None), len(component)


def assert_join_matches_brute_force(spark, documents, shingle_size=5, threshold_pct=75):
    shingle_sets, edges = compute_shingles_and_edges(
        documents, shingle_size, threshold_pct
    )
    set_ids = {
        shingles: min(
            {
                doc[0]
                for doc, doc_shingles in zip(documents, shingle_sets)
                if doc_shingles == shingles
            }
            - {None},
            default=None,
        )
        for shingles in filter(None, shingle_sets)
    }
    degrees = Counter(chain.from_iterable(edges))
    expected_members = [
        (*cluster_row, set_ids.get(shingle_sets[i], cluster_row[0]), degrees[i])
        for i, cluster_row in enumerate(
            compute_expected_clusters(documents, shingle_size, threshold_pct)
        )
    ]
    expected_pairs = []
    for left, right in {
        frozenset((shingle_sets[i], shingle_sets[j]))
        for i, j in edges
        if shingle_sets[i] != shingle_sets[j]
    }:
        pair_ids = sorted(
            (set_ids[left], set_ids[right]), key=lambda set_id: (set_id is None, set_id)
        )
        expected_pairs.append(
            (*pair_ids, len(left & right), len(left & right) / len(left | right))
        )

    docs_df = with_conflicting_columns(create_documents_df(spark, documents))
    join_result = jaccard.similarity_join(docs_df, shingle_size, threshold_pct)
    assert to_multiset(join_result.members.drop("kept")) == to_multiset(
        expected_members
    )
    assert to_multiset(join_result.pairs) == to_multiset(expected_pairs)


def build_near_duplicate_documents():
    original = generate_text(200, 1)
    words = split_words(generate_text(400, 2))
    # Cover a cluster near the threshold, a chain of sliding windows, and pairs with a Jaccard
    # similarity of exactly 75% and 60%.
    texts = [apply_random_edits(original, 1 + i % 7, i) for i in range(120)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += ["a b c d e f g", "A B\tc d e f g h", "i j k l m n o", "i j k l m n o p q"]
    texts += ["ONE", "one two", "É", "é", "z " * 5, "z " * 50]
    texts += [f"{generate_text(40, seed)} {original}" for seed in range(10, 30)]
    return [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        *build_edge_case_documents(),
    ]


def build_high_overlap_documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(24)]
    weights = [1 / (i + 2) for i in range(24)]
    texts = (
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(3, 14)))
        for _ in range(300)
    )
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark):
    documents = build_near_duplicate_documents()
    clusters_df = jaccard.find_duplicate_clusters(
        with_conflicting_columns(create_documents_df(spark, documents))
    )
    assert to_multiset(clusters_df.drop("kept")) == to_multiset(
        compute_expected_clusters(documents)
    )


@pytest.mark.parametrize("percent", [60, 75])
def test_high_overlap_sets_with_shared_prefixes_match_brute_force(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(prefix_filter, "_BLOCK_GROUPS", 4)
    documents = build_high_overlap_documents(percent)
    clusters_df = jaccard.find_duplicate_clusters(
        create_documents_df(spark, documents), 1, percent
    )
    assert to_multiset(clusters_df.drop("kept")) == to_multiset(
        compute_expected_clusters(documents, 1, percent)
    )


def test_similarity_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_PART_MEMBERS", 4)
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    original = generate_text(200, 1)
    duplicates = [
        (900, original),
        (901, original),
        (901, original),
        (None, apply_random_edits(original, 1, 900)),
    ]
    assert_join_matches_brute_force(
        spark, build_near_duplicate_documents() + duplicates
    )


def test_similarity_join_on_high_overlap_sets_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_BLOCK_GROUPS", 4)
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 200)
    assert_join_matches_brute_force(spark, build_high_overlap_documents(1), 1, 60)


def test_similarity_join_handles_empty_input(spark):
    assert_join_matches_brute_force(spark, [])


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(300, 1)
    expected_rows = [
        (2, text),
        (5, None),
        (5, None),
        (6, ""),
        (7, ""),
        (3, "the same id, another text"),
    ]
    duplicate_rows = [(2, text), (3, apply_random_edits(text, 2, 1)), (None, text)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    deduplicated_df = jaccard.drop_near_copies(docs_df)
    assert_columns_preserved(deduplicated_df, docs_df)
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )


def test_deduplication_handles_empty_input(spark):
    assert jaccard.drop_near_copies(create_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, medium_tables, lost_shuffles):
    clusters_df = queries.near_copy_classes(spark, medium_tables)
    assert to_multiset(clusters_df.drop("kept")) == to_multiset(
        compute_expected_clusters(load_sample_documents(medium_tables))
    )
    assert clusters_df.filter("kept != (doc_id = component_id)").isEmpty()
