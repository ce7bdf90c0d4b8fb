"""Streaming ingestion, feature preparation and scoring of passengers from CSV lines or messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.models.ensemble import Ensemble
from tabvote.operators.frames import distinct
from tabvote.plans.passengers import (
    CSV_FIELDS,
    RAW_COLUMNS,
    FEATURE_SPEC,
    complete_messages,
    load_or_fit_imputer,
    incomplete_messages,
    build_message_features,
)
from tabvote.plans.rescoring import latest_per_passenger
from tabvote.plans.scoring import predict_with_ensemble
from tabvote.sources import files
from tabvote.sources.csv_files import (
    filter_accepted_lines,
    match_headers,
    parse_lines,
    rejected_lines,
)
from tabvote.sources.tables import MANIFEST_LINES, PASSENGER_FEED, PASSENGERS_TRAIN
from tabvote.streaming.job import StreamJob, deduplicate_stream


def ingest_job(lines: DataFrame, output: str, multi_line: bool = True) -> StreamJob:
    """Build a stateless job that appends valid CSV lines to ``passengers`` and rejected lines to ``quarantine``."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_lines(
            match_headers(batch_df, CSV_FIELDS, multi_line, strict=False), CSV_FIELDS
        )

    return (
        StreamJob(lines, output, parse_batch)
        .append_to("quarantine", rejected_lines)
        .append_to(
            "passengers",
            lambda parsed_df: filter_accepted_lines(parsed_df).select(*RAW_COLUMNS),
        )
    )


def build_feature_job(
    messages: DataFrame, labelled: DataFrame, output: str
) -> StreamJob:
    """Build a job that imputes messages with fixed fill values, deduplicates them and appends them to ``features``.

    Messages that are still incomplete after imputation go to ``quarantine`` instead.
    """
    imputer = load_or_fit_imputer(labelled, output)
    return (
        StreamJob(
            deduplicate_stream(build_message_features(messages, imputer), "message_id"),
            output,
        )
        .append_to("quarantine", incomplete_messages)
        .append_to("features", complete_messages)
    )


def build_prediction_job(
    messages: DataFrame, labelled: DataFrame, ensemble: Ensemble, output: str
) -> StreamJob:
    """Build a job that scores each passenger's latest complete message and upserts the result into ``predictions``.

    Incomplete messages go to ``quarantine``. The table merges handle duplicate and late messages, so the stream is
    stateless.
    """

    def score_latest(features: DataFrame) -> DataFrame:
        return predict_with_ensemble(
            ensemble,
            latest_per_passenger(complete_messages(features)),
            [FEATURE_SPEC.id, "message_id", "sent_at"],
        )

    imputer = load_or_fit_imputer(labelled, output)
    return (
        StreamJob(build_message_features(messages, imputer), output)
        .merge_into(
            "quarantine",
            distinct,
            lambda features: incomplete_messages(features).distinct(),
        )
        .merge_into("predictions", latest_per_passenger, score_latest)
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available CSV lines and return the typed passenger table."""
    lines = MANIFEST_LINES.stream(spark, MANIFEST_LINES.path(data_dir))
    return (
        ingest_job(lines, files.scratch_path(spark, "stream"))
        .catch_up()
        .read("passengers")
    )


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return the feature table, imputed from the labelled passengers."""
    job = build_feature_job(
        *_load_feed_and_labelled(spark, data_dir), files.scratch_path(spark, "stream")
    )
    return job.catch_up().read("features")


def stream_ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return each passenger's latest labels and vote from the saved models."""
    ensemble = Ensemble.load(spark, data_dir)
    job = build_prediction_job(
        *_load_feed_and_labelled(spark, data_dir),
        ensemble,
        files.scratch_path(spark, "stream"),
    )
    return job.catch_up().read("predictions").drop("sent_at")


def _load_feed_and_labelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return PASSENGER_FEED.stream(
        spark, PASSENGER_FEED.path(data_dir)
    ), PASSENGERS_TRAIN.load(spark, data_dir)
