"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output directory already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def require_no_overlap(spark: SparkSession, inputs: Iterable[str], output: str) -> None:
    """Raise if the output would overwrite an input or be read as input by the next run."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    target = qualify_path(output)
    for source in map(qualify_path, inputs):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"the output {target} and the input {source} overlap")


def get_common_parent(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return the deepest directory containing all ``paths``, URL-encoded, with a trailing slash."""

    def get_nearest_dir(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        hadoop_path = fs.makeQualified(hadoop_path)
        while not hadoop_path.isRoot() and not fs.isDirectory(hadoop_path):
            hadoop_path = hadoop_path.getParent()
        return hadoop_path.toUri().getRawPath()

    return posixpath.commonpath(list(map(get_nearest_dir, paths))).rstrip("/") + "/"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. ``target`` must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    require_absent(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_dir(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def atomic_output_dir(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path and rename it to the new directory ``output`` only on success."""
    require_absent(spark, output)
    with temporary_dir(
        spark, posixpath.dirname(output.rstrip("/")), "_staging"
    ) as staging_dir:
        yield f"{staging_dir}/output"
        move(spark, f"{staging_dir}/output", output)
