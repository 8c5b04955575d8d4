import unicodedata
from collections import defaultdict

from tallyframe.plans.names import name_accent_variants, name_spelling_groups
from tests import brute_force
from tests.helpers import to_multiset


def normalize_name(name: str) -> str:
    base_chars = (
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    )
    return "".join(c.upper() if c.isascii() else c for c in base_chars).strip(" ")


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) < 6 or len(longer) - len(shorter) > 1:
        return False
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_accent_variants_match_brute_force(spark, any_tables):
    variants_by_key = defaultdict(list)
    for name, counts in brute_force.compute_yearly_counts(any_tables).items():
        variants_by_key[normalize_name(name)].append((-counts.sum(), name))
    expected = [
        (
            key,
            len(variants),
            -sum(negated_total for negated_total, _ in variants),
            min(variants)[1],
        )
        for key, variants in variants_by_key.items()
    ]
    assert any(variant_count > 1 for _, variant_count, _, _ in expected)
    assert to_multiset(name_accent_variants(spark, any_tables)) == to_multiset(expected)


def test_spelling_groups_match_brute_force(spark, any_tables):
    yearly_counts = brute_force.compute_yearly_counts(any_tables)
    groups = brute_force.find_connected_components(
        yearly_counts, lambda a: (b for b in yearly_counts if is_one_edit_apart(a, b))
    )
    expected = [
        (
            name,
            min(group),
            len(group),
            sum(yearly_counts[member].sum() for member in group),
        )
        for group in groups
        for name in group
    ]
    assert max(map(len, groups)) > 2
    assert to_multiset(name_spelling_groups(spark, any_tables)) == to_multiset(expected)
