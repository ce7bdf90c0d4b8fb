"""Data profiling for the raw passenger tables: missing values, frequencies, cardinalities and medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, split, when

from tabvote.functions.derive import collapse_categories
from tabvote.operators import categories, completeness, medians, sketches
from tabvote.operators.frames import ORIGIN_COLUMN
from tabvote.operators.impute import Imputer
from tabvote.plans.passengers import (
    AGE_RULE,
    COMMON_TITLES,
    FARE_RULE,
    OTHER_TITLE,
    raw_passengers,
    with_derived_features,
)
from tabvote.sources.tables import PASSENGERS_SCORE, PASSENGERS_TRAIN, RECORD_COLUMNS

MISSING_TITLE = "(none)"
RAW_CATEGORICAL_COLUMNS = ("pclass", "sex", "embarked", "cabin", "ticket", "full_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and in total for both raw tables."""
    train_profile_df, score_profile_df = (
        completeness.null_profile(
            table.load(spark, data_dir), RECORD_COLUMNS, total=True
        ).select(lit(table.name).alias("table_name"), "*")
        for table in (PASSENGERS_TRAIN, PASSENGERS_SCORE)
    )
    return train_profile_df.unionByName(score_profile_df)


def title_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted title with its row count per table and the category it maps to."""
    return (
        with_derived_features(raw_passengers(spark, data_dir))
        .groupBy(coalesce("raw_title", lit(MISSING_TITLE)).alias("raw_title"))
        .agg(
            count_if(ORIGIN_COLUMN).alias("train_rows"),
            count_if(~col(ORIGIN_COLUMN)).alias("score_rows"),
        )
        .withColumn(
            "title", collapse_categories("raw_title", COMMON_TITLES, OTHER_TITLE)
        )
        .select("raw_title", "title", "train_rows", "score_rows")
    )


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of six columns across both tables. Cardinality ranges from three values to nearly unique."""
    return categories.column_mode(
        raw_passengers(spark, data_dir), RAW_CATEGORICAL_COLUMNS
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median age per class and title, along with each group's fill value."""
    imputer = Imputer.fit(
        with_derived_features(raw_passengers(spark, data_dir)), [AGE_RULE]
    )
    return imputer.with_fills(imputer.groups(AGE_RULE)).select(
        *AGE_RULE.keys,
        "group_rows",
        "observed",
        col("median_value").alias("median_age"),
        col("age_fill").alias("fill_age"),
    )


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age and fare for labelled rows, scoring rows and all rows."""
    origin_filters = {
        "train": col(ORIGIN_COLUMN),
        "score": ~col(ORIGIN_COLUMN),
        "all": lit(True),
    }
    filtered_columns = {
        f"{name} {origin}": when(condition, col(name))
        for name in ("age", "fare")
        for origin, condition in origin_filters.items()
    }
    medians_df = medians.global_median(
        raw_passengers(spark, data_dir).withColumns(filtered_columns),
        list(filtered_columns),
    )
    name_parts = split("column_name", " ")
    return medians_df.select(
        name_parts[0].alias("column_name"),
        name_parts[1].alias("origin"),
        "observed",
        "median_value",
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used for imputation, with a rank error of at most 0.05%."""
    median_specs = [*AGE_RULE.sources.values(), *FARE_RULE.sources.values()]
    return sketches.approx_medians(
        with_derived_features(raw_passengers(spark, data_dir)), median_specs
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical training column, to size vocabularies before building them."""
    train_df = with_derived_features(PASSENGERS_TRAIN.load(spark, data_dir))
    return sketches.approx_cardinalities(
        train_df, [*RAW_CATEGORICAL_COLUMNS, "title", "deck"]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickets, cabins, ports and titles that make up at least 1% of their column."""
    passengers_df = with_derived_features(raw_passengers(spark, data_dir))
    return sketches.approx_frequent_values(
        passengers_df, ["ticket", "cabin", "embarked", "raw_title"]
    )
