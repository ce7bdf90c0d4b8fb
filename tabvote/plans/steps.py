"""Individual pipeline steps, for inspecting intermediate results. Each reads only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.models.linear import LinearModel
from tabvote.operators import frames, impute, metrics
from tabvote.operators.frames import ORIGIN_COLUMN
from tabvote.plans.passengers import (
    AGE_RULE,
    FARE_RULE,
    PORT_RULE,
    FEATURE_SPEC,
    Inputs,
    raw_passengers,
    with_derived_features,
)

SEGMENT_KEY = ("pclass", "sex")


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title extracted from each passenger's name, or null if there is none."""
    return _load_derived_feature(spark, data_dir, "raw_title")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's title after collapsing rare and missing titles."""
    return _load_derived_feature(spark, data_dir, "title")


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each passenger's family aboard."""
    return _load_derived_feature(spark, data_dir, "family_size")


def travelling_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag passengers who have no family aboard."""
    return _load_derived_feature(spark, data_dir, "is_alone")


def decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deck of each passenger's cabin."""
    return _load_derived_feature(spark, data_dir, "deck")


def unfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features before missing values are imputed."""
    return frames.select_features(
        with_derived_features(raw_passengers(spark, data_dir)), FEATURE_SPEC
    )


def filled_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing embarkation ports with the mode."""
    return _select_feature(
        impute.impute_mode(raw_passengers(spark, data_dir), PORT_RULE.column),
        PORT_RULE.column,
    )


def filled_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median by passenger class and title, falling back to the global median."""
    passengers = with_derived_features(raw_passengers(spark, data_dir))
    return _select_feature(
        impute.impute_median_fallback(passengers, AGE_RULE.column, AGE_RULE.keys),
        AGE_RULE.column,
    )


def filled_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the median by passenger class."""
    passengers = raw_passengers(spark, data_dir)
    return _select_feature(
        impute.impute_group_median(passengers, FARE_RULE.column, FARE_RULE.keys),
        FARE_RULE.column,
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled passengers' features, imputed with statistics from both labelled and unlabelled rows."""
    return Inputs.in_folder(data_dir).features(spark)[1].drop(FEATURE_SPEC.label)


def first_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw records of the first five labelled passengers."""
    return frames.preview(
        frames.split_by_origin(raw_passengers(spark, data_dir))[0], FEATURE_SPEC.id
    )


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved logistic regression's accuracy on the labelled rows, by passenger class and sex."""
    return metrics.accuracy(
        _score_labelled_rows(spark, data_dir),
        FEATURE_SPEC.label,
        "predicted",
        SEGMENT_KEY,
    )


def segment_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved logistic regression's log loss on the labelled rows, by passenger class and sex."""
    return metrics.log_loss(
        _score_labelled_rows(spark, data_dir), FEATURE_SPEC.label, "logit", SEGMENT_KEY
    )


def _select_feature(passengers: DataFrame, name: str) -> DataFrame:
    return passengers.select(ORIGIN_COLUMN, FEATURE_SPEC.id, name)


def _load_derived_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _select_feature(with_derived_features(raw_passengers(spark, data_dir)), name)


def _score_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return LinearModel.load(spark, data_dir).transform(
        Inputs.in_folder(data_dir).features(spark)[0]
    )
