"""Toxicity scoring with a classifier chain: one linear model per category, feeding later ones.

The features are *terms*: lowercase words and their prefixes, which serve as language-agnostic
stems. The models are fitted on a bounded sample of labelled documents and then score full texts
within each partition, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from tallyframe.llm.batches import (
    to_binary_array,
    flatten_binary,
    concat_ranges,
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_words,
    split_batches_by_bytes,
)
from tallyframe.llm.chain import SparseFeatures, fit_chain, predict_chain
from tallyframe.llm.sampling import bounded_sample
from tallyframe.llm.storage import temporary_tables

# Common abusive English words by category. Only used to categorize texts already labelled toxic.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash vermin worthless".split(),
}

_STEM_LENGTHS = (4, 5, 6)
_BATCH_BYTES = 1 << 20
# Minimum log-likelihood ratio for a term's association with flagged texts, versus chance.
_MIN_EVIDENCE = 5.0
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier chain holding each category's weights for the terms and preceding categories."""

    categories: tuple[str, ...]
    terms: pa.Array
    chain: list[np.ndarray]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""

        @arrow_udf(
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>"
        )
        def toxicity(texts: pa.Array) -> pa.Array:
            predictions = [
                predict_chain(_count_terms(batch["text"], self.terms), self.chain)
                for batch in split_batches_by_bytes(
                    [pa.record_batch({"text": texts})], _BATCH_BYTES
                )
            ]
            return pa.StructArray.from_arrays(np.hstack(predictions), self.categories)

        return toxicity(text)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the label columns for up to ``max_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, and null IDs are dropped. Rows with the same ID
    are deduplicated by taking the maximum of each label and of the text.
    """
    label_cols = [name for name in labels.columns if name not in ("doc_id", "text")]
    matched_df = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    deduped_df = matched_df.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in label_cols)
    )
    sample_df = bounded_sample(deduped_df, max_rows, "doc_id")
    labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return labelled_df.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))


def fit_model(
    sample_df: DataFrame,
    categories: Sequence[str],
    max_terms: int = 2048,
    n_folds: int = 4,
) -> ToxicityModel:
    """Fit a classifier chain on the output of `sample_labelled_documents`.

    Each column in ``categories`` must be 0, 1, or null if unknown. List the overall label last so
    it can use all the others as features. Only counts for the ``max_terms`` most discriminative
    terms are collected to the driver. Identical texts are assigned to the same fold. A category
    with no labels predicts 0.5 for every text.
    """
    configure_arrow_batch_size(sample_df.sparkSession)
    targets = array(*(col(name).cast("double") for name in categories))
    with temporary_tables(sample_df.sparkSession) as materialize:
        sample_df = materialize(
            sample_df.select(
                "text", targets.alias("targets"), xxhash64("text").alias("hash")
            )
            .withColumn("is_flagged", array_max("targets") > 0)
            .dropna(subset="is_flagged")
        )
        terms = (
            _select_discriminative_terms(sample_df, max_terms)
            .toArrow()["term"]
            .combine_chunks()
        )
        schema = "hash long, targets array<double>, columns array<long>, values array<double>"
        feature_table = (
            sample_df.mapInArrow(partial(_featurize_batches, terms), schema)
            .toArrow()
            .sort_by("hash")
        )
    rows = pc.list_parent_indices(feature_table["columns"]).to_numpy()
    columns, values, labels = (
        pc.list_flatten(feature_table[name]).to_numpy()
        for name in ("columns", "values", "targets")
    )
    features = SparseFeatures(rows, columns, values, len(feature_table), len(terms))
    folds = feature_table["hash"].to_numpy() % n_folds
    chain = fit_chain(features, labels.reshape(-1, len(categories)), folds)
    return ToxicityModel(tuple(categories), terms, chain)


def fit_from_binary_labels(
    sample_df: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> ToxicityModel:
    """Derive category labels from the binary ``toxic`` label, then call `fit_model`.

    A toxic text belongs to every category whose seed words it contains, or else to ``other``.
    """
    is_toxic = col("toxic").cast("boolean")
    text = coalesce("text", lit(""))
    seed_matches = {
        name: text.rlike(rf"(?i)\b({'|'.join(words)})\b")
        for name, words in seed_words.items()
    }
    labels = {
        name: when(is_toxic, is_match).otherwise(is_toxic)
        for name, is_match in seed_matches.items()
    }
    is_other = is_toxic & ~array_max(array(*labels))
    return fit_model(
        sample_df.withColumns(labels).withColumn("other", is_other),
        [*labels, "other", "toxic"],
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per category, ``toxic`` and ``kept``.

    A text is toxic if the last category's probability exceeds ``threshold``. Each input row
    produces one output row, including duplicates and rows with a null ``doc_id``. Null or empty
    text is scored as having no vocabulary terms. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored_df = docs.select("doc_id", model.probabilities(col("text")).alias("p"))
    probability_cols = [col("p")[name].alias(f"p_{name}") for name in model.categories]
    is_toxic = col("p")[model.categories[-1]] > threshold
    return scored_df.select(
        "doc_id", *probability_cols, is_toxic.alias("toxic"), (~is_toxic).alias("kept")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_documents` marks as toxic, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        model.probabilities(col("text"))[model.categories[-1]] <= threshold
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and dictionary code, plus term arrays indexed by that code.

    There is one array of full words and one per stem length, with nulls for words that are
    too short.
    """
    data, offsets = flatten_binary(texts)
    cleaned_texts = to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
        pa.string()
    )
    rows, codes, words = split_words(cleaned_texts)
    words = pc.utf8_lower(pc.utf8_trim(words, "«»‘’“”„…¡¿"))
    lengths = pc.utf8_length(words)
    term_arrays = [words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        term_arrays.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return rows, codes, term_arrays


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> DataFrame:
    """Select the terms most associated with flagged texts, ranked by log-likelihood ratio."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            rows, codes, term_arrays = _extract_terms(batch["text"])
            is_flagged = batch["is_flagged"].to_numpy(zero_copy_only=False)
            for terms in term_arrays:
                encoded = terms.dictionary_encode(null_encoding="encode")
                n_terms = len(encoded.dictionary)
                doc_term_keys = pc.unique(
                    rows * n_terms + encoded.indices.to_numpy()[codes]
                ).to_numpy()
                doc_indices, term_indices = np.divmod(doc_term_keys, max(n_terms, 1))
                doc_freq = np.bincount(term_indices, minlength=n_terms)
                flagged_freq = np.bincount(
                    term_indices[is_flagged[doc_indices]], minlength=n_terms
                )
                yield pa.record_batch(
                    {"term": encoded.dictionary, "n": doc_freq, "flagged": flagged_freq}
                )

    n_flagged, n_rows = sample_df.agg(count_if("is_flagged"), count("*")).first()
    base_rate = (n_flagged + 1) / (n_rows + 2)
    doc_freq = col("n")
    flagged_freq = col("flagged")
    log_likelihood_ratio = flagged_freq * log(
        flagged_freq / doc_freq / base_rate
    ) + coalesce(
        (doc_freq - flagged_freq)
        * log((doc_freq - flagged_freq) / doc_freq / (1 - base_rate)),
        lit(0),
    )
    return (
        sample_df.mapInArrow(count_documents, "term string, n long, flagged long")
        .dropna()
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged"))
        .filter(
            (flagged_freq > base_rate * doc_freq)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term")
    )


def _count_terms(texts: pa.Array, terms: pa.Array) -> SparseFeatures:
    """Compute term frequencies, normalized by the square root of each text's word count.

    A few matches therefore carry more weight in a short text than in a long one.
    """
    rows, codes, term_arrays = _extract_terms(texts)
    term_indices = np.stack(
        [pc.index_in(arr, value_set=terms).fill_null(-1) for arr in term_arrays], axis=1
    )
    terms_per_word = (term_indices >= 0).sum(axis=1)
    matches = np.flatnonzero((terms_per_word > 0)[codes])
    counts = terms_per_word[codes[matches]]
    columns = term_indices[term_indices >= 0][
        concat_ranges(lengths_to_offsets(terms_per_word)[codes[matches]], counts)
    ]
    doc_term_keys, term_freq = np.unique(
        rows[matches].repeat(counts) * len(terms) + columns, return_counts=True
    )
    doc_indices, columns = np.divmod(doc_term_keys, max(len(terms), 1))
    n_words = np.bincount(rows, minlength=len(texts))
    return SparseFeatures(
        doc_indices,
        columns,
        term_freq / np.sqrt(n_words[doc_indices]),
        len(texts),
        len(terms),
    )


def _featurize_batches(
    terms: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        features = _count_terms(batch["text"], terms)
        offsets = features.rows.searchsorted(np.arange(len(batch) + 1))
        yield (
            batch.select(["hash", "targets"])
            .append_column(
                "columns", pa.ListArray.from_arrays(offsets, features.columns)
            )
            .append_column("values", pa.ListArray.from_arrays(offsets, features.values))
        )
