"""Read text files into DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    instr,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyframe.cluster import materialize, get_parallelism
from tallyframe.folders import get_common_parent
from tallyframe.operators.keyed import union_inputs
from tallyframe.operators.splits import with_file_line_numbers

Paths = str | Sequence[str]

_BATCH_BYTES_PER_TASK = 128 << 20


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scan_text(spark: SparkSession, paths: Paths, recursive: bool) -> DataFrame:
    """Scan text, splitting on line feeds only; by default Spark also splits on carriage returns."""
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup=recursive).text(
        paths
    )
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line"
    )


def read_lines(spark: SparkSession, paths: Paths, recursive: bool = False) -> DataFrame:
    """Read files and directories as ``(file_path, line)``, with subdirectories if ``recursive``.

    A file under two input paths is read twice; a single recursive listing would deduplicate it.
    """
    scan_inputs = to_path_list(paths) if recursive else [to_path_list(paths)]
    scans = (_scan_text(spark, scan_input, recursive) for scan_input in scan_inputs)
    return union_inputs(*scans).select("file_path", "line")


def read_split_lines(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read text as ``(file_id, split, line_no, line)``; see `tallyframe.operators.splits`.

    ``file_id`` is the path relative to the inputs' common parent. Part files in a ``file_id=<id>``
    directory, as written by `tallyframe.jobs.sheets.prepare_exports`, form one file with that id.
    """
    root = get_common_parent(spark, to_path_list(paths))
    relative_path = substr("file_path", instr("file_path", root) + len(root))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    path = when(col("file_path").contains("%"), decoded_path).otherwise(relative_path)
    is_part_file = col("file_path").contains("/file_id=")
    # If the input is itself a ``file_id=`` directory, the resulting id is empty.
    logical_path = regexp_replace(
        "path", r"(^|/)file_id=([^/]*)/.*|^(?!.*file_id=).*", "$1$2"
    )
    file_id = when(is_part_file, logical_path).otherwise(col("path")).alias("file_id")
    offset = lpad(col("file_block_start").cast("string"), 15, "0")
    line_no = monotonically_increasing_id().alias("line_no")

    def read_source(index: int, source: str) -> DataFrame:
        split = concat_ws(
            "-", lit(f"{index:04d}"), when(is_part_file, col("path")), offset
        )
        lines = _scan_text(spark, source, recursive).withColumn("path", path)
        return lines.select(file_id, split.alias("split"), line_no, "line")

    return union_inputs(
        *(
            read_source(index, source)
            for index, source in enumerate(to_path_list(paths))
        )
    )


def read_numbered_lines(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read ``(file_id, line_no, line)`` like `read_split_lines`, with actual file line numbers.

    This materializes the input, so use it only when every line needs its number.
    """
    lines = materialize(read_split_lines(spark, paths, recursive))
    return with_file_line_numbers(lines, lines.withColumn("n_lines", lit(1)))


def extract_hour_folder(path_col: str) -> Column:
    """Extract the innermost ``yyyy-MM-dd--HH`` directory name, or an empty string if absent."""
    return regexp_extract(path_col, r"\A.*/(\d{4}-\d\d-\d\d--\d\d)/", 1).alias(
        "hour_folder"
    )


def read_hour_folders(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the output directories of counting runs as ``(run_id, hour_folder, line)``.

    ``run_id`` is the path of the run's output directory.
    """
    return union_inputs(
        *(
            read_lines(spark, path, recursive=True).select(
                lit(path).alias("run_id"), extract_hour_folder("file_path"), "line"
            )
            for path in to_path_list(paths)
        )
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that by default limits micro-batches to about one split per task.

    Files of any age are read; Spark normally skips those over a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    )


def read_line_stream(
    spark: SparkSession, paths: Paths, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_path, line)`` from files arriving in ``paths`` or their subdirectories."""
    reader = create_file_stream_reader(spark, files_per_batch).options(
        lineSep="\n", recursiveFileLookup=True
    )
    return union_inputs(
        *(
            reader.text(path).select("_metadata.file_path", col("value").alias("line"))
            for path in to_path_list(paths)
        )
    )
