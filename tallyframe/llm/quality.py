"""Rule-based quality filtering: metrics are computed once, and policies read a failure bitmask.

Changing a policy or measuring the impact of a rule never requires rescanning the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from tallyframe.llm.storage import materialize_to_parquet

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8

# Failure condition per rule. Append only: a rule's position is its bit in persisted bitmasks.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_digits": "4 * n_digits > word_chars",
    "short_lines": "n_words < 3 * n_lines",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        n_minor = bit_count(failures.bitwiseAND(rule_bitmask(self.minor)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "odd_word_length", "mostly_capitals"),
    minor=("repeated_lines", "many_digits", "short_lines"),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return the output of `compute_quality_metrics` with a ``failures`` bitmask.

    ``path`` must not already exist. If omitted, metrics go to the shared scratch directory.
    """
    bit_exprs = (
        f"IF({condition}, {rule_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return materialize_to_parquet(
        compute_quality_metrics(docs).withColumn(
            "failures", expr(" | ".join(bit_exprs))
        ),
        path,
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics the rules use, computed on full texts without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    All metrics are 0 for a null or empty text. Other columns are ignored.
    """
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(_WINDOW_WORDS))
    n_ngrams = f"greatest(size(words) - {_WINDOW_WORDS - 1}, 0)"
    # Each array gets its own column, since inside a lambda it would be recomputed per element.
    array_cols = {
        "words": regexp_extract_all("text", lit(_WORD), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)),
        "windows": expr(
            f"transform(slice(words, 1, {n_ngrams}), (w, i) -> concat_ws(' ', {ngram_words}))"
        ),
        "sorted": expr(
            """IF(size(array_distinct(windows)) = size(windows), array(),
                  sort_array(transform(windows, (content, place) -> struct(content, place))))"""
        ),
        "repeats": expr("""sort_array(filter(sorted, (w, i) ->
                   w.content = get(sorted, i - 1).content OR w.content = get(sorted, i + 1).content
               ).place)"""),
    }
    df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    for name, array_col in array_cols.items():
        df = df.withColumn(name, array_col)

    def count_chars(char_class: str) -> Column:
        return length(
            array_join(regexp_extract_all("text", lit(f"{char_class}+"), 0), "")
        )

    covered_words = f"transform(repeats, (at, i) -> least({_WINDOW_WORDS}, get(repeats, i + 1) - at))"
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            f"aggregate({covered_words}, 0, (total, more) -> total + more)"
        ),
        "n_lines": size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("[0-9]"),
    }
    return df.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the quality metrics."""
    passes_policy = policy.keeps(col("failures"))
    return metrics.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the impact of each ``rule`` per ``policy_version``. Empty input returns no rows.

    ``n_failing`` counts documents that fail the rule. Removing the rule would keep ``n_regained``
    more documents, totalling ``words_regained`` words. ``always_with`` and ``ever_with`` are
    bitmasks of the other rules failed by all and by any of the failing documents, respectively.
    """
    failure_counts = metrics.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failures = col("failures")

    def ablate_rule(policy: Policy, rule: str) -> Column:
        other_failures = failures.bitwiseAND(~rule_bitmask([rule]))
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            when(other_failures != failures, other_failures).alias("others"),
            (policy.keeps(other_failures) & ~policy.keeps(failures)).alias(
                "is_regained"
            ),
        )

    ablations = inline(
        array(*(ablate_rule(policy, rule) for policy in policies for rule in RULES))
    )
    return (
        failure_counts.select("n_docs", "n_words", ablations)
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(others IS NULL, 0, n_docs)) AS n_failing"),
            expr("sum(IF(is_regained, n_docs, 0)) AS n_regained"),
            expr("sum(IF(is_regained, n_words, 0)) AS words_regained"),
            bit_and("others").alias("always_with"),
            bit_or("others").alias("ever_with"),
        )
    )
