"""Model-specific encodings of the passenger features. All encoders are fitted on labelled rows only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabvote.operators import categories, encoding
from tabvote.operators.dictionaries import encode_with_vocabulary
from tabvote.operators.frames import ORIGIN_COLUMN
from tabvote.operators.split import SPLIT_COLUMN, TRAIN, stratified_split
from tabvote.plans.passengers import (
    FEATURE_SPEC,
    Inputs,
    build_features,
    raw_passengers,
    with_categorical_features,
    with_derived_features,
)
from tabvote.sources.tables import PASSENGER_FEED

CODE_COLUMNS = tuple(f"{name}_code" for name in FEATURE_SPEC.categorical)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted training vocabulary for each categorical feature and the high-cardinality ticket column."""
    train_df = _load_categorical_features(spark, data_dir).where(ORIGIN_COLUMN)
    return categories.category_vocabulary(
        train_df, [*FEATURE_SPEC.categorical, "ticket"]
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring categories absent from the training data, with their row counts and replacement values."""
    passengers_df = _load_categorical_features(spark, data_dir)
    train_encoding = encoding.FeatureEncoding.fit(
        passengers_df.where(ORIGIN_COLUMN), categorical=FEATURE_SPEC.categorical
    )
    unseen_df = encoding.count_unseen_categories(
        passengers_df.where(~col(ORIGIN_COLUMN)), train_encoding
    )
    return unseen_df.withColumnRenamed("unseen_rows", "score_rows")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical features and the ticket, using -1 for values unseen in training."""
    passengers_df = _load_categorical_features(spark, data_dir)
    train_df = passengers_df.where(ORIGIN_COLUMN)
    encoded_df = encoding.ordinal_encode(train_df, FEATURE_SPEC.categorical).transform(
        passengers_df
    )
    codes_df = encoded_df.select(
        ORIGIN_COLUMN, FEATURE_SPEC.id, *CODE_COLUMNS, "ticket"
    )
    ticket_vocabulary_df = categories.category_vocabulary(train_df, ["ticket"])
    return encode_with_vocabulary(
        codes_df, "ticket", ticket_vocabulary_df, "ticket_code"
    ).drop("ticket")


def ordinal_encode_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed messages as embedding indices, using the training mode for unseen or missing values."""
    encoded_df = _encode_feed(spark, data_dir, encoding.ordinal_encode_mode)
    return encoded_df.select("message_id", *CODE_COLUMNS, "replaced")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode feed messages with the training vocabularies. Unseen or missing values encode as all zeros."""
    return _encode_feed(spark, data_dir, encoding.one_hot_encode).drop(
        *FEATURE_SPEC.categorical
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features of all passengers with the training mean and standard deviation."""
    features_df = build_features(raw_passengers(spark, data_dir))
    scaler = encoding.standard_scale(
        features_df.where(ORIGIN_COLUMN), FEATURE_SPEC.numeric
    )
    return scaler.transform(features_df).select(
        ORIGIN_COLUMN, FEATURE_SPEC.id, *FEATURE_SPEC.numeric
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model input: scaled numerics, then one-hot indicators. Column metadata names each position."""
    return _encode_features(spark, data_dir, encoding.design_matrix)


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree model input: unscaled numerics, then category codes marked as nominal in the column metadata."""
    return _encode_features(spark, data_dir, encoding.tree_features)


def pack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neural network input: scaled float32 numerics, category codes and the label."""
    packed_df = _encode_features(spark, data_dir, encoding.pack_features)
    return packed_df.withColumn("y", col(FEATURE_SPEC.label).cast("float")).drop(
        FEATURE_SPEC.label
    )


def holdout_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and holdout splits as network input, fitting the encoder on the training split only."""
    labelled_df, _ = Inputs.in_folder(data_dir).features(spark)
    split_df = stratified_split(labelled_df, FEATURE_SPEC.label, FEATURE_SPEC.id)
    return (
        encoding.pack_features(split_df.where(col(SPLIT_COLUMN) == TRAIN), FEATURE_SPEC)
        .transform(split_df)
        .drop(*FEATURE_SPEC.features)
    )


def _load_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_categorical_features(raw_passengers(spark, data_dir))


def _encode_features(
    spark: SparkSession, data_dir: str, fit_encoder: Callable[..., encoding.Encoder]
) -> DataFrame:
    features_df = build_features(raw_passengers(spark, data_dir))
    return (
        fit_encoder(features_df.where(ORIGIN_COLUMN), FEATURE_SPEC)
        .transform(features_df)
        .drop(*FEATURE_SPEC.features)
    )


def _encode_feed(
    spark: SparkSession, data_dir: str, fit_encoder: Callable[..., encoding.Encoder]
) -> DataFrame:
    messages_df = (
        with_derived_features(PASSENGER_FEED.load(spark, data_dir))
        .select("message_id", *FEATURE_SPEC.categorical)
        .distinct()
    )
    return fit_encoder(
        _load_categorical_features(spark, data_dir).where(ORIGIN_COLUMN),
        FEATURE_SPEC.categorical,
    ).transform(messages_df)
