"""Modes and sorted vocabularies for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tabvote.operators.tallies import (
    VALUE_COLUMNS,
    ValueCountSpec,
    cells_of,
    count_values,
    group_columns,
    is_observed,
    value_as_string,
    with_placeholder_counts,
)
from tabvote.sources.files import checkpoint


def column_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's most frequent non-missing value as (column_name, mode_value, mode_rows, observed)."""
    cells_df = with_placeholder_counts(
        cells_of(df, list(map(ValueCountSpec, columns))), columns
    )
    return compute_modes(cells_df).withColumnRenamed("tally", "column_name")


def compute_modes(cells_df: DataFrame) -> DataFrame:
    """Compute mode_value (as a string), mode_rows and observed per group. Ties resolve to the smallest value."""
    keys = group_columns(cells_df)
    row_count = when(is_observed(), col("value_rows")).otherwise(0)
    return (
        count_values(cells_df)
        .groupBy(*keys)
        .agg(
            F.min(struct((-row_count).alias("rarity"), *VALUE_COLUMNS)).alias(
                "commonest"
            ),
            F.sum(row_count).alias("observed"),
        )
        .select(*keys, "commonest.*", "observed")
        .select(
            *keys,
            value_as_string().alias("mode_value"),
            (-col("rarity")).alias("mode_rows"),
            "observed",
        )
    )


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build each column's sorted vocabulary as a table of (feature, category, code, cardinality).

    Assigning codes with a window would send a whole vocabulary through one task. Instead, the distinct values are
    range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    """
    cells_df = cells_of(
        df, [ValueCountSpec(name, keep_empty=True) for name in columns]
    ).withColumnRenamed("tally", "feature")
    sorted_df = (
        cells_df.where(is_observed())
        .select("feature", *VALUE_COLUMNS)
        .distinct()
        .orderBy("feature", *VALUE_COLUMNS)
    )
    # Range partition bounds are sampled, so checkpoint to give both downstream branches the same numbering.
    numbered_df = checkpoint(
        sorted_df.select(
            "feature",
            value_as_string().alias("category"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("number"),
        )
    )
    ranges_df = numbered_df.groupBy("feature", "range").agg(
        count("*").alias("size"), F.max("number").alias("last")
    )
    feature_window = Window.partitionBy("feature")
    offsets_df = ranges_df.select(
        "feature",
        "range",
        (F.sum("size").over(feature_window.orderBy("range")) - 1 - col("last")).alias(
            "shift"
        ),
        F.sum("size").over(feature_window).alias("cardinality"),
    )
    # Safe to broadcast: there is at most one offset per shuffle partition plus one per column, at any data size.
    joined_df = numbered_df.join(broadcast(offsets_df), ["feature", "range"])
    return joined_df.select(
        "feature",
        "category",
        (col("number") + col("shift")).alias("code"),
        "cardinality",
    )
