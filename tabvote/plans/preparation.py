"""Preprocessing of raw passenger data into imputed feature tables."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabvote.concurrency import run_all
from tabvote.operators.completeness import completeness_report
from tabvote.operators.frames import preview, split_by_origin, union_tagged
from tabvote.operators.impute import Imputer
from tabvote.plans.passengers import (
    IMPUTATION_RULES,
    FEATURE_SPEC,
    Inputs,
    build_features,
    learn_fill_values,
    load_csv_lines,
    build_message_features,
    with_derived_features,
)
from tabvote.sources import files
from tabvote.sources.tables import MANIFEST_LINES, PASSENGER_FEED, PASSENGERS_TRAIN
from tabvote.spec import FeatureSpec


class PreparedFeatures(NamedTuple):
    """The saved training and scoring feature tables, with the ordered lists of numeric and categorical features."""

    train: DataFrame
    score: DataFrame
    spec: FeatureSpec

    def stacked(self) -> DataFrame:
        return union_tagged(self.train, self.score)


def run_preparation(
    spark: SparkSession, inputs: Inputs, output_dir: str, train_only: bool = False
) -> PreparedFeatures:
    """Run the preprocessing job, writing both feature tables and the feature spec under ``output_dir``.

    With ``train_only``, the imputer is fitted on labelled rows only, so that no scoring row affects another row,
    and is saved to the same directory. No feature table is written if any feature is still missing after imputation.
    """
    return _prepare(inputs.read(spark, output_dir), output_dir, train_only)


def _prepare(
    raw_df: DataFrame, output_dir: str, train_only: bool = False
) -> PreparedFeatures:
    spark, imputer = raw_df.sparkSession, None
    if train_only:
        learn_fill_values(split_by_origin(raw_df)[0]).save(output_dir)
        imputer = Imputer.load(spark, output_dir, IMPUTATION_RULES)
    train_df, score_df = split_by_origin(build_features(raw_df, imputer))
    tables = {
        "train_features": train_df,
        "score_features": score_df.drop(FEATURE_SPEC.label),
    }
    written_dfs = run_all(
        spark,
        lambda name: files.overwrite_table(tables[name], output_dir, name),
        list(tables),
    )
    files.write_bytes(
        spark,
        files.join(output_dir, "features.json"),
        json.dumps(asdict(FEATURE_SPEC), indent=4).encode(),
    )
    return PreparedFeatures(*written_dfs, FEATURE_SPEC)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine features for the labelled and scoring passengers, fitting the imputer on both tables."""
    return run_preparation(
        spark, Inputs.in_folder(data_dir), files.scratch_path(spark, "features")
    ).stacked()


def prepare_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features without data leakage: fit the imputer on labelled rows, then save, reload and apply it."""
    output_dir = files.scratch_path(spark, "features")
    return run_preparation(
        spark, Inputs.in_folder(data_dir), output_dir, train_only=True
    ).stacked()


def prepare_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine features for each accepted line in the table of raw CSV lines.

    Use ``run_preparation`` to read directly from labelled and unlabelled CSV paths.
    """
    output_dir = files.scratch_path(spark, "features")
    return _prepare(
        load_csv_lines(MANIFEST_LINES.load(spark, data_dir), output_dir), output_dir
    ).stacked()


def summarise(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Return the first five labelled rows, each with both tables' row counts and the feature count."""
    return preview(train_df.drop(FEATURE_SPEC.label), FEATURE_SPEC.id).withColumns(
        {
            "train_rows": lit(train_df.count()).cast("bigint"),
            "score_rows": lit(score_df.count()).cast("bigint"),
            "feature_count": lit(len(FEATURE_SPEC.features)),
        }
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final preprocessing summary."""
    return summarise(*Inputs.in_folder(data_dir).features(spark))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive title, family_size, is_alone and deck for each feed message, without imputation."""
    derived_df = with_derived_features(PASSENGER_FEED.load(spark, data_dir))
    return derived_df.select(
        "message_id",
        FEATURE_SPEC.id,
        "raw_title",
        "title",
        "family_size",
        "is_alone",
        "deck",
    ).distinct()


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed completeness after imputing with training statistics, whether or not the check passes."""
    imputer = learn_fill_values(PASSENGERS_TRAIN.load(spark, data_dir))
    messages_df = build_message_features(PASSENGER_FEED.load(spark, data_dir), imputer)
    return completeness_report(
        messages_df.select("message_id", *FEATURE_SPEC.features).distinct(),
        FEATURE_SPEC.features,
    )
