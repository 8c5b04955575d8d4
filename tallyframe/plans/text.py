"""Queries over plain text (``text_lines``).

The table stores one row per file line. The commands ``count-initials`` and ``count-words`` run the
same counting jobs on directories of text files; ``count-initials`` also supports streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, substring_index

from tallyframe.cluster import scratch_path
from tallyframe.jobs import counting as jobs
from tallyframe.operators import listing, mentions, sketches, words
from tallyframe.plans.names import CELLS_SQL
from tallyframe.sources.lines import extract_hour_folder, read_lines
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming import counting as streams

# Shared CTE with one row per token.
WORDS_SQL = r"""
words AS (
    SELECT *, left(token, 1) AS initial FROM (
        SELECT file_id, line_no, arrived_at, (generate_subscripts(found, 1) - 1)::INTEGER AS pos,
               unnest(found) AS token
        FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS found FROM text_lines)
    )
)"""


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "text_lines")


def _load_initials_stream(spark: SparkSession, tables: str) -> DataFrame:
    return streams.extract_initials(load_stream(spark, tables, "text_lines"))


def text_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each token with its position in the line and its first character."""
    return words.add_initial(
        words.tokenize(_load_lines(spark, tables).drop("arrived_at"))
    )


TEXT_TOKENS_SQL = f"WITH {WORDS_SQL} SELECT * EXCLUDE (arrived_at) FROM words"


def initial_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count words per initial in a batch job and read back its hourly output directory."""
    output = scratch_path(spark, "initials")
    jobs.count_initials(_load_lines(spark, tables), output)
    return jobs.read_counts(spark, output, "initial")


INITIAL_COUNTS_JOB_SQL = (
    f"WITH {WORDS_SQL} SELECT initial, count(*) AS n FROM words GROUP BY ALL"
)


def word_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the batch word count job and read back its hourly output directory."""
    output = scratch_path(spark, "words")
    jobs.count_words(_load_lines(spark, tables), output)
    return jobs.read_counts(spark, output, "token")


WORD_COUNTS_JOB_SQL = (
    f"WITH {WORDS_SQL} SELECT token, count(*) AS n FROM words GROUP BY ALL"
)


def initial_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final count per initial from a stream that writes once per micro-batch."""
    output = scratch_path(spark, "initials")
    stream = _load_initials_stream(spark, tables)
    streams.start_changed_counts(stream, "initial", output).awaitTermination()
    return (
        jobs.read_counts(spark, output, "initial")
        .groupBy("initial")
        .agg(F.max("n").alias("n"))
    )


INITIAL_COUNTS_STREAM_SQL = INITIAL_COUNTS_JOB_SQL


def _write_updates(spark: SparkSession, tables: str) -> str:
    output = scratch_path(spark, "updates")
    stream = _load_initials_stream(spark, tables)
    streams.start_count_updates(stream, "initial", output).awaitTermination()
    return output


def initial_updates_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return all output of a stream that emits the updated count of each token's initial."""
    return jobs.read_counts(spark, _write_updates(spark, tables), "initial")


INITIAL_UPDATES_STREAM_SQL = f"""WITH {WORDS_SQL}
SELECT initial, row_number() OVER (PARTITION BY initial) AS n FROM words"""


def rolling_output_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line and byte counts of each rolling output file of the count update stream."""
    lines = read_lines(spark, _write_updates(spark, tables), recursive=True)
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    sizes = lines.groupBy("file_path").agg(
        count("*").alias("n_lines"), F.sum(octet_length("line") + 1).alias("n_bytes")
    )
    return sizes.select(
        extract_hour_folder("file_path"), file_name, "n_lines", "n_bytes"
    )


def word_counts_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Process all text as a stream, upserting word counts, and return the stored table."""
    output = scratch_path(spark, "word-table")
    streams.start_word_counts(
        load_stream(spark, tables, "text_lines"), output
    ).awaitTermination()
    return streams.word_table(spark, output).read()


WORD_COUNTS_UPSERT_STREAM_SQL = f"""WITH {WORDS_SQL}
SELECT token, count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM words GROUP BY token"""


def initial_running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running count of each token's initial, in arrival order."""
    return words.compute_running_initial_counts(_load_lines(spark, tables))


INITIAL_RUNNING_COUNTS_SQL = f"""WITH {WORDS_SQL}
SELECT file_id, line_no, pos, initial,
       row_number() OVER (PARTITION BY initial ORDER BY arrived_at, file_id, line_no, pos) AS n
FROM words"""


def initial_hourly_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill a counting job's hourly directories from stored text and return the output lines."""
    return jobs.backfill_hours(
        _load_lines(spark, tables), scratch_path(spark, "backfill")
    )


INITIAL_HOURLY_FOLDERS_SQL = f"""WITH {WORDS_SQL}, hourly AS (
    SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS hour_folder, initial,
           sum(count(*)) OVER (PARTITION BY initial ORDER BY hour_folder)::BIGINT AS n
    FROM words GROUP BY hour_folder, initial
)
SELECT *, '(' || initial || ',' || n || ')' AS line FROM hourly"""


def top_words_per_initial(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent words for each initial."""
    return words.get_top_words(_load_lines(spark, tables))


TOP_WORDS_PER_INITIAL_SQL = f"""WITH {WORDS_SQL}
SELECT initial, row_number() OVER (PARTITION BY initial ORDER BY n DESC, token)::INTEGER AS place,
       token, n, n / sum(n) OVER (PARTITION BY initial) AS share
FROM (SELECT initial, token, count(*) AS n FROM words GROUP BY ALL) QUALIFY place <= 10"""


def name_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Count each registered name's occurrences as a token and the files that contain it."""
    return mentions.name_mentions(
        load(spark, tables, "name_counts"), _load_lines(spark, tables)
    )


NAME_MENTIONS_SQL = f"""WITH {WORDS_SQL}, {CELLS_SQL}
SELECT given_name, people, count(token) AS mentions, count(DISTINCT file_id) AS n_files
FROM bearers LEFT JOIN words ON token = given_name GROUP BY ALL"""


def initial_shares_compared(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the distribution of initials between text tokens and people in the name register."""
    return mentions.compute_initial_shares(
        _load_lines(spark, tables), load(spark, tables, "name_counts")
    )


INITIAL_SHARES_COMPARED_SQL = f"""WITH {WORDS_SQL}, {CELLS_SQL}, paired AS (
    SELECT initial, coalesce(n, 0) AS n_tokens, coalesce(total, 0)::BIGINT AS people
    FROM (SELECT initial, count(*) AS n FROM words GROUP BY ALL) FULL JOIN (
        SELECT left(given_name, 1) AS initial, sum(people) AS total
        FROM bearers WHERE given_name <> '' GROUP BY ALL
    ) USING (initial)
)
SELECT *, n_tokens / nullif(sum(n_tokens) OVER (), 0) AS token_share,
       people / nullif(sum(people) OVER (), 0) AS people_share
FROM paired"""


def text_folder_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Count the files and lines in each input directory, with and without subdirectories."""
    line_tables = (
        load(spark, tables, t) for t in ("text_lines", "csv_lines", "export_lines")
    )
    return listing.compute_folder_sizes(
        load(spark, tables, "input_files"), *line_tables
    )


TEXT_FOLDER_SCAN_SQL = """WITH all_lines AS (
    SELECT file_id FROM text_lines UNION ALL SELECT file_id FROM csv_lines
    UNION ALL SELECT file_id FROM export_lines
), cuts AS (
    SELECT file_path, (SELECT count(*) FROM all_lines l WHERE l.file_id = f.file_id) AS n,
           unnest(range(1, length(file_path) + 1)) AS cut
    FROM input_files f
), folders AS (
    SELECT left(file_path, cut - 1) AS folder, n, NOT contains(file_path[cut + 1:], '/') AS own
    FROM cuts WHERE file_path[cut] = '/'
)
SELECT folder, count(*) FILTER (own) AS own_files, sum(if(own, n, 0))::BIGINT AS own_lines,
       count(*) AS all_files, sum(n)::BIGINT AS all_lines
FROM folders GROUP BY folder"""


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct word count per initial, for each day and overall."""
    return sketches.distinct_words(_load_lines(spark, tables))


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all tokens, with estimated counts."""
    return sketches.estimate_frequent_words(_load_lines(spark, tables))
