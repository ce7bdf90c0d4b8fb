"""Column expression helpers for literals, missing values and dates."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_json,
    isnan,
    lit,
    nullif,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

SECONDS_PER_DAY = 86_400


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def constant(value: list | tuple | dict, data_type: DataType | str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def null_if_nan(column: Column | str) -> Column:
    return when(~isnan(column), as_column(column))


def null_if_empty(column: Column | str) -> Column:
    return nullif(as_column(column), lit(""))


def normalize_nan(df: DataFrame, name: str) -> Column:
    """Replace NaN with null for model input. Empty strings are kept as a valid category."""
    return (
        null_if_nan(name)
        if isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        else col(name)
    )


def observed(df: DataFrame, name: str) -> Column:
    """Normalize all missing values in a raw column (null, NaN, empty string) to null."""
    return (
        null_if_empty(name)
        if isinstance(df.schema[name].dataType, StringType)
        else normalize_nan(df, name)
    )


def is_missing(df: DataFrame, name: str) -> Column:
    return observed(df, name).isNull()


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
