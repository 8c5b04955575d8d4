"""Compare a DataFrame with the result of a DuckDB reference query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _sort_rows(table: pa.Table) -> pa.Table:
    excluded_type_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in excluded_type_checks)
    ]
    return table.sort_by([(key, "ascending") for key in sort_keys])


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _sort_rows(result_df.toArrow())
    expected = _sort_rows(run_sql(sql, tables_dir))
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-14, err_msg=name
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")
