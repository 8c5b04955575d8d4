"""Predict the mean birth year for a given name from its suffix.

The model is a table holding the name count and the sum of mean birth years for each suffix.
A prediction starts from the global estimate and is refined by successively longer suffixes,
each weighted by its name count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    lit,
    right,
    rint,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
)

from tallyframe.cluster import materialize
from tallyframe.operators.keyed import join_summary
from tallyframe.operators.names import (
    build_decade_sum_exprs,
    drop_null_names,
    sum_positive_counts,
)
from tallyframe.operators.wide import YEARS
from tallyframe.sinks.files import overwrite_table

# Smoothing weight of the shorter suffix's estimate, as a pseudo-count of names.
_PRIOR_WEIGHT = 2.0
_HOLDOUT_MODULUS = 5


def compute_mean_years(sheets: DataFrame) -> DataFrame:
    """Return ``(given_name, mean_year)`` for each name with a positive count."""
    year_sum = expr(
        " + ".join(build_decade_sum_exprs(sheets, "{year}D * greatest({cell}, 0)"))
    )
    mean_year = try_divide(year_sum, sum_positive_counts(sheets))
    means_df = (
        drop_null_names(sheets).groupBy("given_name").agg(mean_year.alias("mean_year"))
    )
    return means_df.filter(col("mean_year").isNotNull())


def _name_suffix(length: int) -> Column:
    return right(upper(trim("given_name")), lit(length))


def _explode_suffixes() -> Column:
    """Explode the ``tail`` column into one row per suffix, including the empty suffix."""
    return expr("explode(transform(sequence(0, length(tail)), n -> right(tail, n)))")


def fit_suffix_model(names_df: DataFrame, longest_ending: int = 4) -> DataFrame:
    """Aggregate ``(given_name, mean_year)`` rows into the model ``(ending, n_names, year_sum)``.

    Suffixes are limited to ``longest_ending`` characters.
    """
    # Round to whole years so the sums do not depend on aggregation order.
    return (
        names_df.groupBy(_name_suffix(longest_ending).alias("tail"))
        .agg(count("*").alias("n_names"), F.sum(rint("mean_year")).alias("year_sum"))
        .withColumn("ending", _explode_suffixes())
        .groupBy("ending")
        .agg(F.sum("n_names").alias("n_names"), F.sum("year_sum").alias("year_sum"))
    )


def predict_years(names_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_year`` based on ``given_name``, including for names unseen in training."""

    def update_estimate(estimate: Column, suffix_stats: Column) -> Column:
        weighted_sum = suffix_stats["year_sum"] + estimate * _PRIOR_WEIGHT
        return weighted_sum / (suffix_stats["n_names"] + _PRIOR_WEIGHT)

    stats_by_length = sort_array(
        collect_list(struct(F.length("ending"), "n_names", "year_sum"))
    )
    midpoint_year = lit((YEARS[0] + YEARS[-1]) / 2)
    max_suffix_length = model.agg(F.max(F.length("ending"))).first()[0] or 0
    with_suffix_df = names_df.withColumn("tail", _name_suffix(max_suffix_length))
    estimates_df = (
        with_suffix_df.select("tail")
        .distinct()
        .withColumn("ending", _explode_suffixes())
        .join(model, "ending")
        .groupBy("tail")
        .agg(
            aggregate(stats_by_length, midpoint_year, update_estimate).alias("estimate")
        )
    )
    predicted = coalesce("estimate", midpoint_year).alias("predicted_year")
    return join_summary(with_suffix_df, estimates_df, ["tail"], "left").select(
        *names_df.columns, predicted
    )


def train_era_model(
    sheets: DataFrame, output: str, longest_ending: int = 4
) -> DataFrame:
    """Train on an 80% split of the names, save the model, and score all names.

    Returns ``(given_name, mean_year, held_out, predicted_year)``.
    """
    is_holdout = crc32(col("given_name").cast("binary")) % _HOLDOUT_MODULUS == 0
    names_df = materialize(
        compute_mean_years(sheets).withColumn("held_out", is_holdout)
    )
    model = fit_suffix_model(names_df.filter("NOT held_out"), longest_ending)
    return predict_years(names_df, overwrite_table(model, output))
