"""Long-format value counts, used to compute medians, modes and dictionaries for many columns in one scan.

Each row, or "cell", has the schema (tally, keys, number_value, text_value, value_rows). Sorting by number_value, then
text_value, gives each source column's natural order. Missing values are kept with both set to null, so groups with no
observed values still appear. Counts are additive across batches.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tabvote.functions.columns import observed, normalize_nan
from tabvote.operators.frames import sum_per_key
from tabvote.sources.small import create_local_df

VALUE_COLUMNS = ("number_value", "text_value")


@dataclass(frozen=True)
class ValueCountSpec:
    """A column whose values are counted, grouped by ``keys``.

    Empty strings count as missing unless ``keep_empty`` is set. ``needs_keys`` excludes rows with a missing key.
    """

    column: str
    keys: tuple[str, ...] = ()
    keep_empty: bool = False
    needs_keys: bool = False

    @property
    def name(self) -> str:
        return f"{self.column} by {', '.join(self.keys)}" if self.keys else self.column


def cells_of(
    df: DataFrame,
    specs: Sequence[ValueCountSpec],
    spec_names: Collection[str] | None = None,
) -> DataFrame:
    """Unpivot to one cell per row and spec, optionally limited to ``spec_names``. Keys a spec doesn't use are null."""
    null_keys = {
        key: lit(None).cast(df.schema[key].dataType).alias(key)
        for spec in specs
        for key in spec.keys
    }

    def build_cell(spec: ValueCountSpec) -> Column:
        data_type = df.schema[spec.column].dataType
        null_value = lit(None)
        value = (
            normalize_nan(df, spec.column)
            if spec.keep_empty
            else observed(df, spec.column)
        )
        number_value = value if isinstance(data_type, NumericType) else null_value
        text_value = (
            null_value if isinstance(data_type, (FloatType, DoubleType)) else value
        )
        spec_name = lit(spec.name)
        if spec.needs_keys:
            spec_name = when(
                reduce(and_, (observed(df, key).isNotNull() for key in spec.keys)),
                spec_name,
            )
        return struct(
            spec_name.alias("tally"),
            *(
                key if key in spec.keys else null_key
                for key, null_key in null_keys.items()
            ),
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
        )

    cells = [
        build_cell(spec)
        for spec in specs
        if spec_names is None or spec.name in spec_names
    ]
    return df.select(inline(array(*cells)), lit(1).alias("value_rows")).where(
        "tally IS NOT NULL"
    )


def count_values(cells: DataFrame) -> DataFrame:
    """Sum the counts of duplicate cells. With map-side aggregation, a dominant value shuffles only one row per task."""
    return sum_per_key(cells, [*group_columns(cells), *VALUE_COLUMNS])


def with_placeholder_counts(cells: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add a zero-count cell for each ungrouped column, so that empty input still produces a result for it."""
    placeholders_df = create_local_df(
        cells.sparkSession,
        [(name, 0) for name in columns],
        "tally string, value_rows int",
    )
    return cells.unionByName(placeholders_df.coalesce(1), allowMissingColumns=True)


def group_columns(cells: DataFrame) -> list[str]:
    """Return the grouping columns. Keys come first because sorts are faster with a high-cardinality leading column."""
    return [
        *(
            name
            for name in cells.columns
            if name not in ("tally", *VALUE_COLUMNS, "value_rows")
        ),
        "tally",
    ]


def is_observed() -> Column:
    return col("number_value").isNotNull() | col("text_value").isNotNull()


def value_as_string() -> Column:
    return coalesce("text_value", col("number_value").cast("string"))
