"""Versioned Parquet tables with idempotent writes.

Each commit is an ordinary Spark write to its own ``version=<n>`` directory and becomes visible
once Spark writes the ``_SUCCESS`` marker. Readers therefore never see partial writes, and a
micro-batch that uses its batch ID as the version is committed exactly once. A table has a single
writer and consecutive versions starting at 0, so the latest is found without a directory listing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from tallyframe import folders
from tallyframe.operators.keyed import prefilter_by_key_hash, union_inputs

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return folders.exists(spark, f"{path}/_SUCCESS")


def write_once(rows: DataFrame, path: str, **options) -> None:
    """Write ``rows`` unless a previous write to the same path succeeded."""
    if has_success_marker(rows.sparkSession, path):
        # A replayed micro-batch must still be executed, or its state would not advance.
        rows.write.save(format="noop", mode="append")
    else:
        rows.write.save(path, mode="overwrite", **_SUCCESS_MARKER_OPTIONS, **options)


class AppendTable:
    """A versioned table containing the rows of all its commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(range(self.next_version()))

    def next_version(self) -> int:
        upper = 1
        while self.has(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper - 1), True, upper // 2, key=lambda v: not self.has(v)
        )

    def has(self, version: int) -> bool:
        return has_success_marker(self.spark, self._folder(version))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` unless the version is already committed."""
        version_path = self._folder(self.next_version() if version is None else version)
        write_once(self._conform(rows), version_path, format="parquet")

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the given version with ``rows``."""
        writer = self._conform(rows).write.options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(self._folder(version), mode="overwrite")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        selected_versions = self.versions() if versions is None else versions
        if not selected_versions:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls).filter("false")
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, selected_versions)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(rows[field.name].cast(field.dataType) for field in self.schema)
        )


class KeyedTable:
    """A merge-on-read table that exposes the latest row per key.

    An upsert writes only its own rows. Compaction is tiered: every ``compact_every`` commits are
    merged into one, as are every ``compact_every`` such merges, and so on. Both the rewrites per
    row and the layers merged per read are therefore logarithmic in the number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self.changes = AppendTable(spark, f"{path}/changes", schema)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys, unless the version is already committed."""
        version = self.changes.next_version() if version is None else version
        self.changes.append(rows, version)
        stop, span = version + 1, self.compact_every
        while stop % span == 0:
            if not self._merged(span).has(version // span):
                self._merged(span).append(
                    self._latest(stop - span, stop), version // span
                )
            span *= self.compact_every

    def read(self, keys_of: DataFrame | None = None, exact: bool = True) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``keys_of``.

        With ``exact=False``, the filter avoids a shuffle but may return a few false positives.
        """
        return self._latest(0, self.changes.next_version(), keys_of, exact)

    def _merged(self, span: int) -> AppendTable:
        """Return the compaction tier in which each version covers ``span`` commits."""
        path = f"{self.path}/merged-{span}" if span > 1 else self.changes.path
        return AppendTable(self.changes.spark, path, self.changes.schema)

    def _layers(self, start: int, stop: int) -> Iterator[DataFrame]:
        """Yield the fewest stored layers that cover versions ``[start, stop)``, oldest first."""
        while start < stop:
            span, next_span = 1, self.compact_every
            while start % next_span == 0 and start + next_span <= stop:
                span = (
                    next_span
                    if self._merged(next_span).has(start // next_span)
                    else span
                )
                next_span *= self.compact_every
            yield self._merged(span).read([start // span])
            start += span

    def _latest(
        self,
        start: int,
        stop: int,
        keys_of: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        layers = list(self._layers(start, stop))
        if not layers:
            return self.changes.read([])
        rows = union_inputs(
            *(layer.withColumn("_age", lit(-i)) for i, layer in enumerate(layers))
        )
        if keys_of is not None and exact:
            rows = rows.join(keys_of.select(*self.keys), self.keys, "left_semi")
        elif keys_of is not None:
            rows = prefilter_by_key_hash(rows, keys_of, self.keys[0])
        columns = self.changes.schema.names
        if len(layers) > 1:
            latest = min_by(struct(*(c for c in columns if c not in self.keys)), "_age")
            rows = (
                rows.groupBy(*self.keys)
                .agg(latest.alias("_row"))
                .select(*self.keys, "_row.*")
            )
        return rows.select(*columns)
