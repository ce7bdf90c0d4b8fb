"""Training, validation and test splits of the labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.operators import split
from tabvote.plans.passengers import FEATURE_SPEC
from tabvote.sources.tables import PASSENGERS_TRAIN


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return PASSENGERS_TRAIN.load(spark, data_dir).select(
        FEATURE_SPEC.id, FEATURE_SPEC.label
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded 80/20 split used for all tuning, stratified exactly by label."""
    return split.stratified_split(
        labels(spark, data_dir), FEATURE_SPEC.label, FEATURE_SPEC.id
    )


def stratified_split_3way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 70/15/15 training/validation/test split, with all three sets stratified by label."""
    return split.stratified_split_3way(
        labels(spark, data_dir), FEATURE_SPEC.label, FEATURE_SPEC.id
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of each label by hashing the ID, so assignments stay stable as the table grows."""
    return split.hash_split(labels(spark, data_dir), FEATURE_SPEC.id)
