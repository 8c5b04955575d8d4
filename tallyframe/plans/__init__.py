"""Named queries that take a SparkSession and a directory of Parquet tables and return a DataFrame.

A plan applies an operator or job to the tables in `tallyframe.sources.tables`. Jobs write to
a new directory under ``spark.checkpoint.dir``, and streams run until all input is processed.

Plans that can be expressed in plain SQL have a ``<PLAN>_SQL`` constant with a DuckDB reference
query. It favours readability over performance, and the tests compare its result with the plan's.
"""
