"""Missing-value profiling and completeness validation for model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    stack,
    when,
)

from tabvote.functions.columns import constant, is_missing, normalize_nan


class IncompleteDataError(ValueError):
    """Raised when required values are missing. ``missing`` holds the count for every checked column."""

    def __init__(self, missing: dict[str, int], checked_rows: int):
        super().__init__(missing, checked_rows)
        self.missing = missing
        self.checked_rows = checked_rows

    def __str__(self) -> str:
        counts = ", ".join(
            f"{name}: {count}" for name, count in self.missing.items() if count
        )
        return f"values are missing among {self.checked_rows} rows ({counts})"


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), total: bool = False
) -> DataFrame:
    """Count missing values in one aggregation as (by, column_name, cells, missing), with an optional ``total`` row."""
    counts = array(*(count_if(is_missing(df, name)) for name in columns))
    profile_df = df.groupBy(*by).agg(
        F.count("*").alias("cells"), counts.alias("counts")
    )
    row_count = col("cells")
    missing_counts = [col("counts")[index] for index in range(len(columns))]
    entries = [(name, row_count, count) for name, count in zip(columns, missing_counts)]
    if total:
        entries.append(("total", row_count * len(columns), sum(missing_counts)))
    stack_args = [
        value
        for name, cell_count, count in entries
        for value in (lit(name), cell_count, count)
    ]
    return profile_df.select(
        *by,
        stack(lit(len(entries)), *stack_args).alias("column_name", "cells", "missing"),
    )


def require_complete(
    df: DataFrame, columns: Sequence[str], may_hold_nan: bool = True
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``IncompleteDataError`` if a value is null or NaN. Rows are never dropped.

    With ``may_hold_nan=False``, Spark skips reading non-nullable columns.
    """
    checked_rows, missing_counts = _count_missing(df, columns, may_hold_nan).first()
    if any(missing_counts):
        raise IncompleteDataError(dict(zip(columns, missing_counts)), checked_rows)
    return df


def completeness_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the ``require_complete`` check as rows of (feature, checked_rows, missing_rows, batch_passes)."""
    missing_by_column = map_from_arrays(
        constant(list(columns), "array<string>"), "missing"
    )
    return (
        _count_missing(df, columns, may_hold_nan=True)
        .select("*", explode(missing_by_column).alias("feature", "missing_rows"))
        .select(
            "feature",
            "checked_rows",
            "missing_rows",
            (array_max("missing") == 0).alias("batch_passes"),
        )
    )


def _count_missing(
    df: DataFrame, columns: Sequence[str], may_hold_nan: bool
) -> DataFrame:
    row_count = F.count("*")
    missing_counts = (
        row_count - F.count(normalize_nan(df, name) if may_hold_nan else name)
        for name in columns
    )
    return df.agg(
        row_count.alias("checked_rows"), array(*missing_counts).alias("missing")
    )


def missing_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the names of the columns that are null or NaN in each row."""
    return array_compact(
        array(*(when(normalize_nan(df, name).isNull(), name) for name in columns))
    )
