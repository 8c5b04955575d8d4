"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = [
    "an",
    "ber",
    "ci",
    "dó",
    "é",
    "fu",
    "gü",
    "Ha",
    "ing",
    "ko",
    "字",
    "mi",
    "ß",
    "tion",
]
# Names that collide with the operators' intermediate columns.
_CONFLICTING_COLUMNS = (
    "id variant row node note rank size words values score features count a.b".split()
)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).rstrip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and very long texts, duplicate rows and an ID collision."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "one"),
        (-5, generate_text(60, -5)),
        (-5, generate_text(60, -5)),
        (-6, generate_text(70, 1006)),
        (-6, generate_text(70, 1007)),
        (None, generate_text(80, 1008)),
        (None, None),
        (-7, "x" * 3000),
        (-8, "a b   c\u0085 \0 😀 é <|endoftext|> İ ΑΣ it's  \n\n  end "),
        (2**62, generate_text(30_000, 1009)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document]
) -> DataFrame:
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert [
        result_df.first()[name] for name in _CONFLICTING_COLUMNS
    ] == _CONFLICTING_COLUMNS


def load_sample_documents(tables_dir: str) -> list[Document]:
    columns = pq.read_table(
        f"{tables_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
