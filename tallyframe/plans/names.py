"""Queries over the typed name sheets (``name_counts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallyframe.cluster import scratch_path
from tallyframe.jobs import names as jobs
from tallyframe.jobs.register import load_sheets, register_table
from tallyframe.models.era import train_era_model
from tallyframe.models.forecast import train_forecast_model
from tallyframe.models.generations import train_generation_model
from tallyframe.operators import names, prefixes, similarity, spelling
from tallyframe.sources.tables import load

# Shared CTEs: unpivoted cells, counts per name and year, and total people per name.
CELLS_SQL = r"""
cells AS (
    SELECT sheet_id, given_name, label[2:] AS year, n::BIGINT AS n
    FROM name_counts UNPIVOT INCLUDE NULLS (n FOR label IN (COLUMNS('^y\d{4}$')))
), counts AS (
    SELECT given_name, year, sum(greatest(n, 0))::BIGINT AS n
    FROM cells WHERE given_name IS NOT NULL GROUP BY ALL
), bearers AS (SELECT given_name, sum(n)::BIGINT AS people FROM counts GROUP BY ALL)"""


def _load_sheets(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "name_counts")


def name_counts_unpivot(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the long-format table: one row per cell, partitioned by year."""
    output_path = scratch_path(spark, "long-table")
    jobs.write_long_table(_load_sheets(spark, tables), output_path)
    return jobs.read_long_table(spark, output_path)


NAME_COUNTS_UNPIVOT_SQL = f"WITH {CELLS_SQL} SELECT * FROM cells"


def name_prefix_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 2016 counts for names starting with MA and export them as CSV."""
    return jobs.extract_prefix(
        _load_sheets(spark, tables), scratch_path(spark, "extract")
    )


NAME_PREFIX_EXTRACT_SQL = """
SELECT sheet_id, given_name, y2016::BIGINT AS y2016
FROM name_counts WHERE starts_with(given_name, 'MA')"""


def name_totals_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a report of totals per name, sorted and numbered by name in byte order."""
    return jobs.report_name_totals(
        _load_sheets(spark, tables), scratch_path(spark, "name-totals")
    )


NAME_TOTALS_SORTED_SQL = f"""WITH {CELLS_SQL}
SELECT given_name, sum(n)::BIGINT AS total, row_number() OVER (ORDER BY given_name) AS row_no
FROM cells WHERE given_name IS NOT NULL GROUP BY given_name"""


def name_register_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the sheets into the register in two incremental loads and return the resulting table."""
    sheets = _load_sheets(spark, tables)
    output_path = scratch_path(spark, "register")
    is_first_batch = col("sheet_id") <= int(
        sheets.agg(avg("sheet_id")).collect()[0][0] or 0
    )
    load_sheets(sheets.filter(is_first_batch), output_path)
    load_sheets(sheets.filter(~is_first_batch), output_path)
    return register_table(spark, output_path).read()


NAME_REGISTER_MERGE_SQL = f"""WITH {CELLS_SQL}, sums AS (
    SELECT given_name, year, count(DISTINCT sheet_id) AS n_sheets, coalesce(sum(n), 0) AS n
    FROM cells WHERE given_name IS NOT NULL GROUP BY ALL
)
SELECT given_name, n_sheets, list(n::BIGINT ORDER BY year) AS counts FROM sums GROUP BY ALL"""


def prefix_totals_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Count the matching names and people for each request in ``prefix_requests``."""
    requests = load(spark, tables, "prefix_requests")
    return prefixes.compute_prefix_request_totals(requests, _load_sheets(spark, tables))


PREFIX_TOTALS_BATCH_SQL = f"""WITH {CELLS_SQL}, matches AS (
    SELECT * FROM prefix_requests LEFT JOIN bearers ON starts_with(given_name, name_prefix)
)
SELECT request_id, count(DISTINCT given_name) AS n_names,
       (sum(n) FILTER (year::INTEGER BETWEEN coalesce(first_year, 0) AND coalesce(last_year, 9999))
       )::BIGINT AS total
FROM matches LEFT JOIN cells USING (given_name) GROUP BY request_id"""


def prefix_year_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up yearly totals by two-character prefix, by initial and across all names."""
    return prefixes.roll_up_by_prefix(_load_sheets(spark, tables))


PREFIX_YEAR_ROLLUP_SQL = f"""WITH {CELLS_SQL}
SELECT left(given_name, size) AS name_prefix, year, sum(n)::BIGINT AS total
FROM cells JOIN range(3) AS sizes(size) ON length(given_name) >= size GROUP BY ALL"""


def top_names_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most common names per birth year, with their share of the yearly total."""
    return names.get_top_names(_load_sheets(spark, tables))


TOP_NAMES_PER_YEAR_SQL = f"""WITH {CELLS_SQL}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY n DESC, given_name)::INTEGER AS place,
       given_name, n, n / sum(n) OVER (PARTITION BY year) AS share
FROM counts WHERE n > 0 QUALIFY place <= 10"""


def name_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each name's total count and its first, last, peak and median birth year."""
    return names.name_profiles(_load_sheets(spark, tables))


NAME_PROFILES_SQL = f"""WITH {CELLS_SQL}, history AS (
    SELECT given_name, people, year::INTEGER AS year, n,
           sum(n) OVER (PARTITION BY given_name ORDER BY year) AS so_far
    FROM counts JOIN bearers USING (given_name) WHERE n > 0
)
SELECT given_name, people, min(year) AS first_year, max(year) AS last_year, max(n) AS peak_count,
       first(year ORDER BY n DESC, year) AS peak_year,
       min(year) FILTER (2 * so_far >= people) AS median_year
FROM history GROUP BY ALL"""


def name_yearly_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each year's top five names by year-over-year increase and top five by decrease."""
    return names.get_top_yearly_movers(_load_sheets(spark, tables))


NAME_YEARLY_MOVERS_SQL = f"""WITH {CELLS_SQL}, changes AS (
    SELECT *, n - lag(n) OVER (PARTITION BY given_name ORDER BY year) AS delta FROM counts
)
SELECT year, if(delta > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY year, delta > 0 ORDER BY abs(delta) DESC, given_name
       )::INTEGER AS place, given_name, n, delta
FROM changes WHERE delta <> 0 QUALIFY place <= 5"""


def name_diversity_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compute name diversity and concentration metrics per birth year."""
    return names.compute_yearly_diversity(_load_sheets(spark, tables))


NAME_DIVERSITY_PER_YEAR_SQL = f"""WITH {CELLS_SQL}, ranked AS (
    SELECT year, n, sum(n) OVER (PARTITION BY year)::BIGINT AS people,
           row_number() OVER by_size AS place, sum(n) OVER by_size AS so_far
    FROM counts WHERE n > 0 WINDOW by_size AS (PARTITION BY year ORDER BY n DESC, given_name)
)
SELECT year, count(*) AS n_names, people, sum(-n / people * log2(n / people)) AS entropy_bits,
       min(place) FILTER (2 * so_far >= people) AS names_for_half
FROM ranked GROUP BY year, people"""


def name_accent_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Sum name counts across spellings that differ only in accents, case or padding."""
    return spelling.group_accent_variants(_load_sheets(spark, tables))


def name_spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group names transitively by single-character differences and count the people per group."""
    return spelling.group_similar_spellings(_load_sheets(spark, tables))


def approx_name_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of cell values per year as a baseline for outlier detection."""
    return names.compute_cell_quantiles(_load_sheets(spark, tables))


def approx_similar_name_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Find each name's five approximate nearest neighbours by popularity curve."""
    return similarity.find_similar_curves(_load_sheets(spark, tables))


def name_curve_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster names into eight generations by their distribution over birth decades."""
    return train_generation_model(
        _load_sheets(spark, tables), scratch_path(spark, "generations")
    )


def name_count_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each name's 2016 count from prior years and return it with the actual count."""
    return train_forecast_model(
        _load_sheets(spark, tables), scratch_path(spark, "forecast")
    )


def name_era_from_spelling(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each name's mean birth year from spelling alone and return it with the actual mean."""
    return train_era_model(_load_sheets(spark, tables), scratch_path(spark, "eras"))
