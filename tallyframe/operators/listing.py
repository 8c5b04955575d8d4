"""Reports over a listing of input files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    when,
)

from tallyframe.operators.keyed import count_by_key, union_inputs


def compute_folder_sizes(files: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Count files and lines per folder, without (``own_*``) and with (``all_*``) subfolders."""
    lines = union_inputs(*(table.select("file_id") for table in line_tables))
    file_line_counts = files.join(
        count_by_key(lines, "file_id"), "file_id", "left"
    ).fillna(0, ["n"])
    depth, level = col("depth"), col("level")
    return (
        file_line_counts.withColumn("depth", size(split("file_path", "/")) - 1)
        .withColumn("level", explode(when(depth > 0, sequence(lit(1), depth))))
        .groupBy(expr("substring_index(file_path, '/', level)").alias("folder"))
        .agg(
            count_if(level == depth).alias("own_files"),
            F.sum(when(level == depth, col("n")).otherwise(0)).alias("own_lines"),
            count("*").alias("all_files"),
            F.sum("n").alias("all_lines"),
        )
    )
