"""Reports over typed name sheets: ``(sheet_id, given_name, <one column per year>)``.

Names are matched exactly. A *total* sums all cells, including negative corrections, and is null
if every cell is null. *People* and a name's *count* sum only the positive cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    reverse,
    struct,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.operators.keyed import top_per_key
from tallyframe.operators.wide import (
    group_years_by_decade,
    explode_cells,
    build_year_array,
    get_year_columns,
    year_label,
    get_year_range,
)


def drop_null_names(sheets: DataFrame) -> DataFrame:
    return sheets.filter(col("given_name").isNotNull())


def build_decade_sum_exprs(
    sheets: DataFrame, template: str = "greatest({cell}, 0L)"
) -> list[str]:
    """Build one SQL sum per decade, applying ``template`` to each ``{cell}`` and its ``{year}``.

    A single sum over all columns would generate a method too large for the JVM to compile.
    """
    columns = get_year_columns(sheets)
    terms_by_decade = (
        (template.format(cell=f"`{columns[year]}`", year=int(year)) for year in decade)
        for decade in group_years_by_decade(sheets)
    )
    return [f"sum({' + '.join(decade)})" for decade in terms_by_decade]


def sum_positive_counts(sheets: DataFrame) -> Column:
    """Return an aggregate expression that sums the positive cells across all years."""
    return expr(" + ".join(build_decade_sum_exprs(sheets)))


def count_people_per_name(sheets: DataFrame) -> DataFrame:
    """Return ``(given_name, people)`` aggregated over all years."""
    return (
        drop_null_names(sheets)
        .groupBy("given_name")
        .agg(sum_positive_counts(sheets).alias("people"))
    )


def build_name_curves(sheets: DataFrame) -> DataFrame:
    """Return ``(given_name, counts)``, where ``counts`` is an array of yearly counts.

    Aggregating in wide format shuffles one row per name and task instead of one per cell.
    """
    counts = build_year_array(sheets, "sum(greatest({}, 0))")
    return drop_null_names(sheets).groupBy("given_name").agg(counts.alias("counts"))


def sum_array(column: str) -> Column:
    """Sum the elements of an array column, treating null elements as 0."""
    return expr(f"aggregate({column}, 0L, (total, n) -> total + coalesce(n, 0))")


def compute_name_totals(sheets: DataFrame) -> DataFrame:
    """Return ``(given_name, total)`` aggregated over all sheets and years."""
    columns_sql = ", ".join(f"`{name}`" for name in get_year_columns(sheets).values())
    sum_sql = " + ".join(build_decade_sum_exprs(sheets, "coalesce({cell}, 0L)"))
    total = expr(f"if(count(coalesce({columns_sql})) > 0, {sum_sql}, NULL)")
    return drop_null_names(sheets).groupBy("given_name").agg(total.alias("total"))


def get_top_names(sheets: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's ``k`` most common names, with their ``share`` of that year's people."""
    counts = explode_cells(
        materialize(build_name_curves(sheets)), "counts", "given_name"
    ).filter("n > 0")
    top_names = top_per_key(counts, ["position"], [desc("n"), "given_name"], k)
    people_per_year = counts.groupBy("position").agg(F.sum("n").alias("people"))
    share = (col("n") / col("people")).alias("share")
    return top_names.join(people_per_year, "position").select(
        year_label(get_year_range(sheets)), "place", "given_name", "n", share
    )


def get_top_yearly_movers(sheets: DataFrame, k: int = 5) -> DataFrame:
    """Return each year's top ``k`` names by year-over-year increase and top ``k`` by decrease."""
    counts = explode_cells(build_name_curves(sheets), "counts", "given_name", "counts")
    delta = col("n") - get("counts", col("position") - 1)
    changes = counts.withColumn("delta", delta).filter("delta != 0").drop("counts")
    with_direction = changes.withColumn(
        "direction", when(col("delta") > 0, "up").otherwise("down")
    )
    movers = top_per_key(
        with_direction,
        ["position", "direction"],
        [F.abs("delta").desc(), "given_name"],
        k,
    )
    return movers.select(
        year_label(get_year_range(sheets)),
        "direction",
        "place",
        "given_name",
        "n",
        "delta",
    )


def name_profiles(sheets: DataFrame) -> DataFrame:
    """Return the first, last, peak and median birth year of each name with a positive count."""
    years = get_year_range(sheets)
    curves = build_name_curves(sheets).filter(array_max("counts") > 0)
    name_stats = curves.withColumns(
        {
            "people": sum_array("counts"),
            "peak_count": array_max("counts"),
            "in_use": col("counts").cast("array<boolean>"),
        }
    )

    def update_median_state(acc: Column, count: Column) -> Column:
        running_total = acc["seen"] + count
        year = acc["year"] + (running_total * 2 < col("people")).cast("int")
        return struct(running_total.alias("seen"), year.alias("year"))

    def find_index(array: Column | str, value) -> Column:
        return array_position(array, value).cast("int") - 1

    initial_state = struct(
        lit(0).cast("bigint").alias("seen"), lit(years[0]).alias("year")
    )
    return name_stats.select(
        "given_name",
        "people",
        (years[0] + find_index("in_use", True)).alias("first_year"),
        (years[-1] - find_index(reverse("in_use"), True)).alias("last_year"),
        "peak_count",
        (years[0] + find_index("counts", col("peak_count"))).alias("peak_year"),
        aggregate("counts", initial_state, update_median_state)["year"].alias(
            "median_year"
        ),
    )


def compute_yearly_diversity(sheets: DataFrame) -> DataFrame:
    """Compute each year's name count, entropy and fewest names needed to cover half its people.

    Names with equal counts are interchangeable here, so the windows run over a histogram.
    A year with P people has fewer than sqrt(2P) distinct counts, regardless of name cardinality.
    """
    counts = explode_cells(build_name_curves(sheets), "counts").filter("n > 0")
    histogram = counts.groupBy("position", "n").agg(F.count("*").alias("names"))
    year_window = Window.partitionBy("position")
    people_in_bin = col("n") * col("names")
    cumulative = histogram.withColumns(
        {
            "people": F.sum(people_in_bin).over(year_window),
            "ahead": F.sum(people_in_bin).over(year_window.orderBy(desc("n")))
            - people_in_bin,
        }
    )
    share = col("n") / col("people")
    names_needed = expr("(people - 2 * ahead + 2 * n - 1) div (2 * n)")
    summary = cumulative.groupBy("position").agg(
        F.sum("names").alias("n_names"),
        F.sum(people_in_bin).alias("people"),
        F.sum(-col("names") * share * log2(share)).alias("entropy_bits"),
        F.sum(greatest(least("names", names_needed), lit(0))).alias("names_for_half"),
    )
    return summary.select(year_label(get_year_range(sheets)), *summary.columns[1:])


def compute_cell_quantiles(
    sheets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return percentiles of each year's positive cells as ``(year, pct, n_cells, estimate)``.

    Cell values are small, low-cardinality integers, so a histogram works better than a quantile
    sketch: it is equally mergeable, faster to build and exact.
    """
    cells = explode_cells(
        sheets.select(build_year_array(sheets).alias("cells")), "cells"
    ).filter("n > 0")
    year_window = Window.partitionBy("position")
    count_exprs = {
        "n_cells": F.sum("count").over(year_window),
        "up_to": F.sum("count").over(year_window.orderBy("n")),
    }
    return (
        cells.groupBy("position", "n")
        .count()
        .withColumns(count_exprs)
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("up_to * 100 >= n_cells * pct")
        .groupBy("position", "pct", "n_cells")
        .agg(F.min("n").cast("bigint").alias("estimate"))
        .select(year_label(get_year_range(sheets)), "pct", "n_cells", "estimate")
    )
