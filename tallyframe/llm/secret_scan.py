"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each one on its length, character class
transitions, dictionary word coverage, document path and surrounding words. It is trained on
labelled findings and then applied as a SQL expression, so a scan needs neither a Python UDF nor a
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyframe.cluster import scratch_dir
from tallyframe.llm.documents import replace_text
from tallyframe.llm.sampling import bounded_sample
from tallyframe.llm.storage import materialize_to_parquet

PLACEHOLDER = "[SECRET]"
CONTEXT_CHARS = 48

# Candidates are private key blocks, long runs of key or token characters, and values after = or :.
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=:,\\-]{32,16384}?-----END [A-Z ]{1,40}-----"
_LONG_TOKEN = r"[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}+(?![\w=])"
_ASSIGNED_VALUE = r"""(?<=[=:]\s?["']?)(?!//)[^\s"'=:,;@&<>()\[\]{}]{6,}+"""
_CANDIDATE = rf"(?<![\w+/-])(?:{_KEY_BLOCK}|{_LONG_TOKEN}|{_ASSIGNED_VALUE})"

# Common words in identifiers, paths and placeholders.
_DICTIONARY = """
    access account admin api application assets auth build cache change client config connection
    content controller create data database default demo docs dummy environ error example factory
    file get handler here image index insert install internal key library local main manager me
    message module name none null number package password path placeholder private process project
    provider public read replace request required resource response sample secret server service
    session set settings source static string system test token type update user value version your
""".split()
# Key prefixes used by well-known issuers.
_ISSUER_PREFIXES = (
    r"^(AIza|A[KS]IA[0-9A-Z]{16}|eyJ|gh[oprsu]_|sk_live_|xox[abp]-|-----BEGIN)"
)
# Context and path keywords that indicate what a value is used for.
_CREDENTIAL_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_CHECKSUM_WORDS = (
    r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\d|uuid|(\b|_)id\b"
)
_EXAMPLE_WORDS = "dummy|example|fake|placeholder|sample"
_SETTINGS_PATHS = r"config|credential|deploy|\.env|secret|settings"
_LOW_RISK_PATHS = r"docs?/|example|fixture|\.lock|readme|test"


@dataclass(frozen=True)
class Forest:
    """A random forest compiled to SQL that maps a ``features`` array to a secret probability."""

    sql: str

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the predicted probability as ``score``. See `fit_forest` for the input schema."""
        featurized = findings.select(
            struct("*").alias("row"), _finding_features().alias("features")
        )
        scored = featurized.select(
            col("row").withField("score", expr(self.sql)).alias("row")
        )
        return scored.select("row.*")


def fit_forest(
    findings: DataFrame, max_rows: int = 50_000, n_trees: int = 24, max_depth: int = 8
) -> Forest:
    """Train a random forest on up to ``max_rows`` distinct findings, sampled by hash.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path``, and the label
    ``is_secret``. Rows with a null value or label are dropped; other nulls are treated as empty.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(columns).dropna(subset=["value", "is_secret"]).distinct()
    sample = materialize_to_parquet(bounded_sample(labelled, max_rows, *columns))
    if sample.isEmpty():
        raise ValueError("there are no labelled findings to train on")
    train_df = sample.select(
        array_to_vector(_finding_features()).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0).fit(
        train_df
    )
    with scratch_dir(findings.sparkSession, "forest") as temp_dir:
        model.save(f"{temp_dir}/model")
        node_rows = findings.sparkSession.read.parquet(
            f"{temp_dir}/model/data"
        ).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    return Forest(
        f"({' + '.join(_tree_to_sql(nodes, tree_id) for tree_id in range(n_trees))}) / {n_trees}"
    )


def scan(
    docs: DataFrame,
    forest: Forest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row for secrets and return ``(doc_id, n_candidates, n_secrets, secrets, text)``.

    ``secrets`` lists the candidates that score above ``threshold``, in order, as ``(sha256,
    length, score)``; in ``text`` they are replaced by `PLACEHOLDER`. ``path_col`` names the source
    path column, or is None if there is none; a missing path is treated as empty.

    Duplicate rows and rows with null ids are scanned like any other. Null text stays null and has
    no candidates. Other columns are ignored.
    """
    required_cols = ["doc_id", "text", path_col] if path_col else ["doc_id", "text"]
    scored = _score_candidates(docs.select(required_cols), forest, path_col)

    def summarize_finding(finding: Column) -> Column:
        value = finding["value"]
        fields = {
            "sha256": sha2(value, 256),
            "length": F.length(value),
            "score": finding["score"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    secrets = F.filter("findings", lambda finding: finding["score"] > threshold)
    return scored.select(
        "row.doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        transform(secrets, summarize_finding).alias("secrets"),
        _redacted_text(threshold).alias("text"),
    )


def redact(
    docs: DataFrame,
    forest: Forest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact secrets in ``text`` as `scan` does, preserving all rows and columns."""
    redacted_row = col("row").withField("text", _redacted_text(threshold))
    redacted_df = _score_candidates(docs, forest, path_col).select(
        redacted_row.alias("row")
    )
    return replace_text(redacted_df.select("row.*"), col("text"))


def _score_candidates(
    docs: DataFrame, forest: Forest, path_col: str | None
) -> DataFrame:
    """Return each ``row`` with its scored ``findings`` and the text around them as ``gaps``."""
    text = coalesce("row.text", lit(""))
    df = docs.select(struct("*").alias("row"))
    df = df.withColumn("values", regexp_extract_all(text, lit(_CANDIDATE), 0))
    n_values = size("values")
    df = df.withColumn(
        "gaps", when(n_values > 0, split(text, _CANDIDATE)).otherwise(array())
    )

    def extract_features(value: Column, index: Column) -> Column:
        # A long identifier is itself a candidate, but must still count as context for its value.
        preceding = get("gaps", index - 1), get("values", index - 1), get("gaps", index)
        before = concat_ws("", *preceding)
        after = get("gaps", index + 1)
        return _build_features(
            value, before, after, col("row")[path_col] if path_col else lit("")
        )

    score_lambda = f"(value, features) -> struct(value, {forest.sql} AS score)"
    featurized = df.withColumn("described", transform("values", extract_features))
    return featurized.withColumn(
        "findings", expr(f"zip_with(values, described, {score_lambda})")
    )


def _redacted_text(threshold: float) -> Column:
    def append_finding(gap: Column, finding: Column) -> Column:
        replacement = when(finding["score"] > threshold, PLACEHOLDER).otherwise(
            finding["value"]
        )
        return concat_ws("", gap, replacement)

    redacted = array_join(zip_with("gaps", "findings", append_finding), "")
    return when(size("findings") > 0, redacted).otherwise(col("row.text"))


def _finding_features() -> Column:
    return _build_features(*map(col, ["value", "before", "after", "path"]))


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    value, before, after, path = (
        coalesce(text, lit("")) for text in (value, before, after, path)
    )
    before, after = F.right(before, lit(CONTEXT_CHARS)), F.left(
        after, lit(CONTEXT_CHARS)
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def is_preceded_by(keywords: str) -> Column:
        """Check whether either of the two words before the value contains a keyword."""
        return before.rlike(rf"(?i)({keywords})\w*\W*(\w+\W+)?$")

    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    features = [
        length,
        # Character transitions
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate("[0-9](?=[0-9])"),
        match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        match_rate("(?i)[b-df-hj-np-tv-z](?=[jkqvxz])|[jkqvxz](?=[b-df-hj-np-tv-z])"),
        match_rate(r"(.)(?=\1)"),
        # Value format
        value.rlike(_ISSUER_PREFIXES),
        value.rlike("^[0-9a-fA-F-]+$"),
        # Dictionary coverage
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        # Path
        lower(path).rlike(_SETTINGS_PATHS),
        lower(path).rlike(_LOW_RISK_PATHS),
        # Surrounding context
        is_preceded_by(_CREDENTIAL_WORDS),
        is_preceded_by(_CHECKSUM_WORDS),
        lower(concat_ws(" ", before, after)).rlike(_EXAMPLE_WORDS),
        before.rlike(r"""[=:]\s?["']?$"""),
        before.rlike(r"://[^\s/]+:$") & after.startswith("@"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _tree_to_sql(
    nodes: Mapping[tuple[int, int], Row], tree_id: int, node_id: int = 0
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{1 - node.impurityStats[0] / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    threshold = node.split.leftCategoriesOrThreshold[0]
    return f"IF(features[{node.split.featureIndex}] <= {threshold!r}D, {left}, {right})"
