"""Test that approximate results are within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.operators.similarity import find_similar_curves
from tallyframe.operators.sketches import estimate_frequent_words
from tallyframe.plans import names, rendering, text
from tallyframe.sources.tables import load
from tests import brute_force
from tests.awkward import make_name_row
from tests.helpers import create_df, read_table_rows


def test_distinct_words(spark, any_tables):
    words_by_group = defaultdict(list)
    for _, _, arrived_at, line in read_table_rows(any_tables, "text_lines"):
        for word in brute_force.split_words(line):
            for period in (f"{arrived_at:%Y-%m-%d}", "all"):
                words_by_group[period, word[0]].append(word)
    rows = text.approx_distinct_words(spark, any_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(w)) for key, w in words_by_group.items()
    )
    for row in rows:
        assert row.distinct_words == pytest.approx(
            len(set(words_by_group[row[:2]])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("one_in", [1000, 100])
def test_frequent_words(spark, any_tables, one_in):
    lines = read_table_rows(any_tables, "text_lines")
    counts = Counter(
        word for *_, line in lines for word in brute_force.split_words(line)
    )
    threshold = counts.total() / one_in
    rows = estimate_frequent_words(
        load(spark, any_tables, "text_lines").repartition(5), one_in
    ).collect()
    assert {row.token for row in rows} >= {
        word for word, n in counts.items() if n >= threshold
    }
    for row in rows:
        assert row.n_tokens == counts.total()
        assert counts[row.token] >= threshold / 2
        assert 0 <= row.n_estimate - counts[row.token] <= threshold / 2


def test_name_count_quantiles(spark, any_tables):
    year_columns = list(zip(*read_table_rows(any_tables, "name_counts")))[2:]
    counts_by_year = {
        str(1900 + offset): [n for n in counts if n and n > 0]
        for offset, counts in enumerate(year_columns)
    }
    expected = {
        (year, pct, len(counts), np.percentile(counts, pct, method="inverted_cdf"))
        for year, counts in counts_by_year.items()
        for pct in (50, 90, 99)
        if counts
    }
    quantiles = names.approx_name_count_quantiles(spark, any_tables)
    assert sorted(quantiles.collect()) == sorted(expected)


@pytest.mark.parametrize("block_size", [256, 8])
def test_similar_curves(spark, any_tables, block_size):
    curves = brute_force.compute_yearly_counts(any_tables)
    normalized_curves = {
        name: curve / np.linalg.norm(curve)
        for name, curve in curves.items()
        if curve.any()
    }
    index_by_name = {name: i for i, name in enumerate(normalized_curves)}
    unit_vectors = np.array(list(normalized_curves.values()))
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    top5_threshold = np.sort(cosines)[:, -5]
    rows = find_similar_curves(
        load(spark, any_tables, "name_counts"), block_size=block_size
    ).collect()
    assert Counter(name for name, _ in {row[:2] for row in rows}) == dict.fromkeys(
        normalized_curves, 5
    )
    query_idx, match_idx = (
        [index_by_name[row[side]] for row in rows] for side in (0, 1)
    )
    np.testing.assert_allclose(
        [row.similarity for row in rows], cosines[query_idx, match_idx], atol=1e-12
    )
    assert (
        np.mean(cosines[query_idx, match_idx] >= top5_threshold[query_idx] - 0.05)
        >= 0.9
    )


@pytest.mark.parametrize("n_names", [0, 1, 3])
def test_similar_curves_returns_all_pairs_for_small_inputs(spark, n_names):
    rows = [make_name_row(1, f"N{n}", y1950=n + 1) for n in range(n_names)]
    name_counts = create_df(spark, rows, "name_counts")
    assert find_similar_curves(name_counts).count() == n_names * (n_names - 1)


def test_capped_share(spark, any_tables):
    exact = rendering.render_cost_summary(spark, any_tables)
    estimates = rendering.approx_capped_share(spark, any_tables)
    rows = estimates.join(exact, "work_id", "full").collect()
    errors = np.abs(
        [row.capped_share - row.capped_pixels / row.n_pixels for row in rows]
    )
    assert errors.max() <= 0.15 and np.mean(errors <= 0.05) >= 0.95
    assert sorted(estimates.collect()) == sorted(row[:3] for row in rows)
