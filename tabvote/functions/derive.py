"""Expressions that derive features from raw fields. None of them trims or case-folds text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    substring,
    try_element_at,
)

from tabvote.functions.columns import as_column, null_if_empty


def extract_token(column: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match of ``pattern``, or null if there is no match."""
    return null_if_empty(regexp_extract(column, pattern, 1))


def collapse_categories(
    column: Column | str, allowed: Sequence[str], default: str
) -> Column:
    """Keep values in ``allowed`` and map all others, including null, to ``default``."""
    # A map lookup references the column once, so an expensive input such as a regex is evaluated once per row.
    category_map = create_map(
        *(lit(text) for category in allowed for text in (category, category))
    )
    return coalesce(try_element_at(category_map, as_column(column)), lit(default))


def sum_columns(columns: Sequence[Column | str], offset: int = 0) -> Column:
    """Return the sum of the columns plus ``offset``, or null if any column is null."""
    return sum(map(as_column, columns), lit(offset))


def equals_flag(column: Column | str, value: object) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return as_column(column).eqNullSafe(value).cast("int")


def prefix_or_default(column: Column | str, length: int, default: str) -> Column:
    """Return the first ``length`` code points, or ``default`` for a null or empty string."""
    return coalesce(null_if_empty(substring(column, 1, length)), lit(default))
