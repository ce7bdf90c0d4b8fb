"""Helpers for building tables and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabvote.sources.small import create_local_df


def create_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB can wrongly infer that a column contains no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def load_saved_params(data_dir: str) -> dict:
    return json.loads(read_table(data_dir, "param_file")["json_text"][0].as_py())


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, value is None
    return 1, round(value, 4) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that DataFrames, Arrow tables or lists of tuples are equal as multisets, within a float tolerance."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_rows(r), key=_sort_key)
        for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the reference SQL result."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema
    has_single_precision = any(
        type_name.endswith("float") for _, type_name in actual_schema
    )
    assert_same_rows(actual, expected, 1e-6 if has_single_precision else 1e-9)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
