"""Queries over the logs of previous counting runs (``count_log_lines``, ``count_run_lines``).

The ``compact-counts`` command reads the same log format directly from the hourly directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.jobs.counting import compact_log, consolidate_runs
from tallyframe.operators.count_logs import (
    compute_hourly_growth,
    find_gaps_and_duplicates,
    parse_log,
)
from tallyframe.operators.count_runs import compare_runs
from tallyframe.sources.tables import load

_UPDATES = r"""
updates AS (
    SELECT run_id, regexp_extract(line, '^\((.+),([0-9]{1,18})\)$', 1) AS count_key,
           regexp_extract(line, '([0-9]+)\)$', 1)::BIGINT AS n, hour_folder
    FROM count_log_lines WHERE regexp_full_match(line, '\(.+,[0-9]{1,18}\)')
)"""


def count_log_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the log to the latest count per run and key, and return the written table."""
    return compact_log(
        load(spark, tables, "count_log_lines"), scratch_path(spark, "latest")
    )


COUNT_LOG_LATEST_SQL = f"""WITH {_UPDATES}
SELECT * FROM updates
QUALIFY row_number() OVER (PARTITION BY run_id, count_key ORDER BY n DESC, hour_folder) = 1"""


def count_log_hourly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hourly increase in each key's count."""
    return compute_hourly_growth(parse_log(load(spark, tables, "count_log_lines")))


COUNT_LOG_HOURLY_GROWTH_SQL = f"""WITH {_UPDATES}, standing AS (
    SELECT DISTINCT run_id, count_key, hour_folder,
           max(n) OVER (PARTITION BY run_id, count_key ORDER BY hour_folder) AS n
    FROM updates
)
SELECT *, n - lag(n) OVER (PARTITION BY run_id, count_key ORDER BY hour_folder) AS growth
FROM standing"""


def count_log_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of updates that were lost or duplicated by restarts."""
    return find_gaps_and_duplicates(parse_log(load(spark, tables, "count_log_lines")))


COUNT_LOG_GAPS_SQL = f"""WITH {_UPDATES}, seen AS (
    SELECT run_id, count_key, n, count(*) AS copies FROM updates GROUP BY ALL
), repeats AS (
    SELECT *, n - row_number() OVER (PARTITION BY run_id, count_key ORDER BY n) AS island
    FROM seen WHERE copies > 1
)
SELECT run_id, count_key, n + 1 AS first_n,
       lead(n) OVER (PARTITION BY run_id, count_key ORDER BY n) - 1 AS last_n, 'lost' AS kind
FROM seen QUALIFY last_n >= first_n
UNION ALL
SELECT run_id, count_key, min(n), max(n), 'repeated' FROM repeats GROUP BY run_id, count_key, island
"""

_FINALS = f"""{_UPDATES.replace("count_log_lines", "count_run_lines")}, finals AS (
    SELECT run_id, count_key, max(n) AS n FROM updates GROUP BY ALL
)"""


def count_log_run_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare final counts across runs with the same input and output directory."""
    counts = parse_log(load(spark, tables, "count_run_lines"))
    return compare_runs(load(spark, tables, "count_runs"), counts)


COUNT_LOG_RUN_COMPARISON_SQL = f"""WITH {_FINALS}, runs AS (
    SELECT *, min(run_id) OVER same AS first_run, count(*) OVER same AS group_runs FROM count_runs
    WINDOW same AS (PARTITION BY output_folder, input_id, if(input_id IS NULL, run_id, NULL))
), group_keys AS (
    SELECT DISTINCT first_run, count_key FROM runs JOIN finals USING (run_id)
), grid AS (
    SELECT *, count(*) OVER (PARTITION BY first_run, count_key, n) AS same_value
    FROM runs LEFT JOIN group_keys USING (first_run) LEFT JOIN finals USING (run_id, count_key)
), outcomes AS (
    SELECT run_id, output_folder, input_id, first_run, group_runs, count(n) AS n_keys,
           list(n ORDER BY count_key) AS outcome,
           count(count_key) FILTER (2 * same_value <= group_runs) AS minority_keys
    FROM grid GROUP BY ALL
)
SELECT run_id, output_folder, input_id, n_keys, group_runs,
       count(*) OVER (PARTITION BY first_run, outcome) AS agreeing_runs, minority_keys
FROM outcomes"""


def count_runs_consolidate(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return totals per output directory and key from each input's latest finished run."""
    runs = load(spark, tables, "count_runs")
    log_lines = load(spark, tables, "count_run_lines")
    return consolidate_runs(runs, log_lines, scratch_path(spark, "totals"))


COUNT_RUNS_CONSOLIDATE_SQL = f"""WITH {_FINALS}, latest AS (
    SELECT * FROM count_runs WHERE finished_at IS NOT NULL AND input_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY output_folder, input_id ORDER BY finished_at DESC, run_id DESC
    ) = 1
)
SELECT output_folder, count_key, count(*) AS n_inputs, try_cast(sum(n) AS BIGINT) AS total
FROM latest JOIN finals USING (run_id) GROUP BY ALL"""
