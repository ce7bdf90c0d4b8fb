"""Approximate statistics from fixed-size sketches. Each scans once and shuffles one small sketch per task and group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tabvote.functions.columns import observed
from tabvote.operators.tallies import ValueCountSpec

# 2^14 registers give a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14
# The count error of a frequent-items sketch with m counters over n rows is at most this factor times n / m.
FREQUENT_ITEMS_ERROR = 3.5
GLOBAL_GROUP_KEY = "all"


def approx_medians(
    df: DataFrame, specs: Sequence[ValueCountSpec], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate medians as (feature, group_key, observed, approx_median). ``group_key`` is slash-separated."""
    cells = [
        struct(
            lit(spec.column).alias("feature"),
            (concat_ws("/", *spec.keys) if spec.keys else lit(GLOBAL_GROUP_KEY)).alias(
                "group_key"
            ),
            observed(df, spec.column).cast("double").alias("value"),
        )
        for spec in specs
    ]
    median = percentile_approx("value", 0.5, math.ceil(1 / rank_error))
    return (
        df.select(inline(array(*cells)))
        .groupBy("feature", "group_key")
        .agg(count("value").alias("observed"), median.alias("approx_median"))
    )


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with HyperLogLog, as (column_name, observed, approx_distinct)."""
    estimates = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("observed"),
            hll_sketch_estimate(hll_sketch_agg(name, HLL_LOG2_REGISTERS)).alias(
                "approx_distinct"
            ),
        )
        for name in columns
    ]
    return (
        _select_observed_as_strings(df, columns)
        .agg(array(*estimates).alias("estimates"))
        .select(inline("estimates"))
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find frequent values, as (column_name, category, observed, approx_rows).

    Every value with a relative frequency of at least ``support`` is reported, and none below ``support / 2``.
    """
    threshold = 0.75 * support
    max_error = 0.25 * support
    sketch_args = lit(math.ceil(2 / support)), lit(
        math.ceil(2 * FREQUENT_ITEMS_ERROR / max_error)
    )
    return (
        _select_observed_as_strings(df, columns)
        .unpivot([], None, "column_name", "value")
        .where(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("observed"),
            call_function("approx_top_k", col("value"), *sketch_args).alias("top"),
        )
        .select(
            "column_name", "observed", inline("top").alias("category", "approx_rows")
        )
        .where(col("approx_rows") >= threshold * col("observed"))
        .select("column_name", "category", "observed", "approx_rows")
    )


def _select_observed_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(observed(df, name).cast("string").alias(name) for name in columns)
    )
