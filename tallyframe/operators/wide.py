"""Operators for wide count tables: key columns plus one column per year (``1900`` or ``y1900``)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode_outer, split

from tallyframe.operators.keyed import sort_by_key, sum_by_key

# Name sheet schema: the name column header and the range of birth years.
NAME_LABEL = "JMÉNO"
YEARS = range(1900, 2017)

Years = Iterable[int | str]


def get_year_columns(wide: DataFrame, years: Years | None = None) -> dict[str, str]:
    """Map each four-digit year in ``years`` (default: all available) to its column name."""
    available = {
        name[-4:]: name for name in wide.columns if re.fullmatch(r"y?[0-9]{4}", name)
    }
    selected = list(available) if years is None else [str(year) for year in years]
    if missing := [year for year in selected if year not in available]:
        raise ValueError(f"the table has no column for the years {missing}")
    return {year: available[year] for year in selected}


def get_key_columns(wide: DataFrame) -> list[str]:
    """Return the names of all non-year columns."""
    year_columns = set(get_year_columns(wide).values())
    return [name for name in wide.columns if name not in year_columns]


def get_year_range(wide: DataFrame) -> range:
    """Return the range from the table's earliest year to its latest, inclusive."""
    years = [int(year) for year in get_year_columns(wide)]
    return range(min(years), max(years) + 1)


def group_years_by_decade(wide: DataFrame) -> list[list[str]]:
    """Return the table's years, sorted and grouped by decade."""
    return [
        list(years)
        for _, years in groupby(sorted(get_year_columns(wide)), lambda year: year[:3])
    ]


def build_year_array(wide: DataFrame, template: str = "{}") -> Column:
    """Build an array by applying the SQL ``template`` to each year column in `get_year_range`.

    Parsing a single SQL expression avoids the hundreds of JVM calls the Column API would need.
    """
    columns = get_year_columns(wide, get_year_range(wide)).values()
    return expr(
        "array(" + ", ".join(template.format(f"`{name}`") for name in columns) + ")"
    )


def year_label(years: Iterable[int], position: Column | str = "position") -> Column:
    """Return a ``year`` column with the four-digit year at 0-based ``position`` in ``years``."""
    labels = split(lit(",".join(f"{year:04d}" for year in years)), ",")
    return get(labels, position).alias("year")


def explode_cells(df: DataFrame, array_column: str, *id_columns: str) -> DataFrame:
    """Explode an array column into one ``(*id_columns, position, n)`` row per element.

    Uses an outer explode because an inner one makes Catalyst infer a filter that evaluates each
    array two more times.
    """
    exploded = df.select(
        *id_columns, posexplode_outer(array_column).alias("position", "n")
    )
    return exploded.filter(col("position").isNotNull())


def cells_to_columns(df: DataFrame, key: str, years: range) -> DataFrame:
    """Expand the ``cells`` array into a wide table with one count column per year."""
    return df.selectExpr(
        f"`{key}`", *(f"cells[{i}] AS `{year}`" for i, year in enumerate(years))
    )


def drop_positions(
    df: DataFrame, positions: Sequence[int] = (1, 2, -2, -1)
) -> DataFrame:
    """Drop columns by position. The defaults reduce a raw export to the name sheet schema."""
    return df.drop(*(df.columns[position] for position in positions))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows where ``column`` starts with the literal ``prefix`` (case- and accent-sensitive)."""
    return df.filter(col(column).startswith(prefix))


def select_years(wide: DataFrame, years: Years | None = None) -> DataFrame:
    """Select the key columns and the given years, raising ``ValueError`` if a year is missing."""
    return wide.select(*get_key_columns(wide), *get_year_columns(wide, years).values())


def filter_years(long_df: DataFrame, years: Years) -> DataFrame:
    """Filter a long-format table to the given years."""
    return long_df.filter(col("year").isin([str(year) for year in years]))


def unpivot_years(wide: DataFrame) -> DataFrame:
    """Unpivot the year columns into ``(*keys, year, n)`` rows, keeping zeros and nulls."""
    columns = get_year_columns(wide)
    keys = get_key_columns(wide)
    cells = expr("array(" + ", ".join(f"`{name}`" for name in columns.values()) + ")")
    long_df = explode_cells(wide.select(*keys, cells.alias("cells")), "cells", *keys)
    return long_df.select(*keys, year_label(map(int, columns)), col("n").cast("bigint"))


def sum_year_columns(wide: DataFrame, years: Years | None = None) -> DataFrame:
    """Aggregate to one row with a ``sum(<year>)`` column per year, null if it has no values."""
    columns = get_year_columns(wide, years).items()
    return wide.selectExpr(
        *(f"sum(`{name}`) AS `sum({year})`" for year, name in columns)
    )


def people_per_year(wide: DataFrame) -> DataFrame:
    """Return ``(year, total)`` sorted by year, or no rows if the input is empty.

    Aggregates in wide format so that only the single row of totals is unpivoted.
    """
    sum_exprs = (
        f"sum(`{name}`) AS `{year}`" for year, name in get_year_columns(wide).items()
    )
    totals = (
        wide.selectExpr("count(*) AS n_rows", *sum_exprs)
        .filter("n_rows > 0")
        .drop("n_rows")
    )
    return sort_by_key(unpivot_years(totals).withColumnRenamed("n", "total"), "year")


def count_people_with_prefix(
    wide: DataFrame,
    prefix: str = "MA",
    years: Years = (2016,),
    name: str = "given_name",
) -> DataFrame:
    """Return ``(year, total)`` for names starting with ``prefix``, or no rows if none match.

    Years are selected before unpivoting to allow column pruning in the scan.
    """
    matching = select_years(filter_prefix(wide, name, prefix), years)
    return sum_by_key(unpivot_years(matching), "year", "n")
