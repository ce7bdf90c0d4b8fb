"""Cell-level and aggregate imputation reports for the passenger tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tabvote.concurrency import run_all
from tabvote.functions.columns import is_missing, observed
from tabvote.operators.frames import ORIGIN_COLUMN, split_by_origin
from tabvote.operators.impute import ImputationRule, Imputer, MedianRule
from tabvote.plans.passengers import (
    IMPUTATION_RULES,
    FEATURE_SPEC,
    learn_fill_values,
    raw_passengers,
    with_derived_features,
)
from tabvote.sources.small import create_local_df

# Numeric fill values within this absolute tolerance are treated as equal.
SAME_VALUE_TOLERANCE = 1e-9


def imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing cell, with its imputed value and the statistic used."""
    raw_df = raw_passengers(spark, data_dir)

    def build_cell_struct(rule: ImputationRule) -> Column:
        fill_value = col(f"{rule.column}_fill")
        null_value = lit(None)
        number_value, text_value = (
            (fill_value, null_value)
            if isinstance(rule, MedianRule)
            else (null_value, fill_value)
        )
        return struct(
            _feature_if_missing(raw_df, rule),
            number_value.alias("number_value"),
            text_value.alias("text_value"),
            col(f"{rule.column}_filled_by").alias("filled_by"),
        )

    fills_df = learn_fill_values(raw_df).with_fills(_get_incomplete_rows(raw_df))
    return fills_df.select(
        ORIGIN_COLUMN,
        FEATURE_SPEC.id,
        inline(array(*map(build_cell_struct, IMPUTATION_RULES))),
    ).dropna(subset="feature")


def impute_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute fares with the median per ticket (a skewed, high-cardinality key), falling back to the global median."""
    fares_df = raw_passengers(spark, data_dir).select(
        ORIGIN_COLUMN, FEATURE_SPEC.id, "ticket", "fare"
    )
    imputer = Imputer.fit(
        fares_df, [MedianRule("fare", ("ticket",), fallback=True, many_groups=True)]
    )
    return imputer.with_fills(fares_df).select(
        ORIGIN_COLUMN,
        FEATURE_SPEC.id,
        coalesce(observed(fares_df, "fare"), "fare_fill").alias("fare"),
        when(col("fare_filled_by") == "group_median", col("fare_fill")).alias(
            "ticket_median"
        ),
        is_missing(fares_df, "fare").alias("was_missing"),
    )


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputed values change when the imputer is also fitted on scoring rows, per feature and table."""
    raw_df = raw_passengers(spark, data_dir)
    train_imputer, combined_imputer = run_all(
        spark, learn_fill_values, [split_by_origin(raw_df)[0], raw_df]
    )

    def build_diff_struct(rule: ImputationRule) -> Column:
        train_fill = col(f"{rule.column}_leak_free")
        combined_fill = col(f"{rule.column}_fill")
        abs_diff = (
            F.abs(train_fill - combined_fill)
            if isinstance(rule, MedianRule)
            else lit(None)
        )
        is_changed = (
            abs_diff > SAME_VALUE_TOLERANCE
            if isinstance(rule, MedianRule)
            else train_fill != combined_fill
        )
        return struct(
            _feature_if_missing(raw_df, rule),
            abs_diff.alias("shift"),
            is_changed.alias("changed"),
        )

    incomplete_df = _get_incomplete_rows(raw_df)
    train_fill_columns = (
        col(f"{rule.column}_fill").alias(f"{rule.column}_leak_free")
        for rule in IMPUTATION_RULES
    )
    fills_df = combined_imputer.with_fills(
        train_imputer.with_fills(incomplete_df).select(
            *incomplete_df.columns, *train_fill_columns
        )
    )
    missing_cells_df = fills_df.select(
        ORIGIN_COLUMN, inline(array(*map(build_diff_struct, IMPUTATION_RULES)))
    ).dropna(subset="feature")
    origin_feature_pairs = [
        (origin, rule.column) for origin in (True, False) for rule in IMPUTATION_RULES
    ]
    return (
        missing_cells_df.withColumn("is_cell", lit(True))
        .unionByName(
            create_local_df(
                spark, origin_feature_pairs, f"{ORIGIN_COLUMN} boolean, feature string"
            ),
            allowMissingColumns=True,
        )
        .groupBy("feature", ORIGIN_COLUMN)
        .agg(
            count("is_cell").alias("missing_cells"),
            count_if("changed").alias("changed_cells"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
        )
    )


def _get_incomplete_rows(raw_df: DataFrame) -> DataFrame:
    return with_derived_features(
        raw_df.where(
            reduce(or_, (is_missing(raw_df, rule.column) for rule in IMPUTATION_RULES))
        )
    )


def _feature_if_missing(raw_df: DataFrame, rule: ImputationRule) -> Column:
    return when(is_missing(raw_df, rule.column), rule.column).alias("feature")
