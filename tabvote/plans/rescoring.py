"""Incrementally update the predictions table by rescoring only the passengers that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabvote.models.base import Classifier
from tabvote.models.linear import LinearModel
from tabvote.operators.frames import distinct, latest_per_key, split_by_origin
from tabvote.plans.passengers import (
    FEATURE_SPEC,
    Inputs,
    build_features,
    complete_messages,
    load_or_fit_imputer,
    incomplete_messages,
    build_message_features,
)
from tabvote.sources import files
from tabvote.sources.incremental import IncrementalTable
from tabvote.sources.tables import PASSENGER_FEED

PREDICTIONS_SCHEMA = "passenger_id bigint, sent_at timestamp, message_id bigint, logit double, survived int"


def latest_per_passenger(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, [FEATURE_SPEC.id], ["sent_at", "message_id"])


def run_rescoring(
    spark: SparkSession, inputs: Inputs, feed_path: str, model: Classifier, output: str
) -> DataFrame:
    """Score feed messages, upsert them into the predictions table under ``output`` and return that table.

    The first run scores all unlabelled passengers. After that, only each passenger's latest complete message is scored,
    and incomplete messages are quarantined. Each row stores its message's ``sent_at``, so the upsert is idempotent and
    handles out-of-order messages.
    """
    labelled, unlabelled = split_by_origin(inputs.read(spark, output))
    imputer = load_or_fit_imputer(labelled, output)
    predictions = IncrementalTable(
        spark,
        files.join(output, "predictions"),
        PREDICTIONS_SCHEMA,
        latest_per_passenger,
    )
    if not predictions.exists():
        null_message_columns = {
            "sent_at": lit(None).cast("timestamp"),
            "message_id": lit(None).cast("bigint"),
        }
        predictions.commit(
            _score(
                model,
                build_features(unlabelled, imputer).withColumns(null_message_columns),
            )
        )

    changes = build_message_features(PASSENGER_FEED.read(spark, feed_path), imputer)
    quarantine = IncrementalTable(
        spark, files.join(output, "quarantine"), changes.schema, distinct
    )
    quarantine.commit(incomplete_messages(changes).distinct())
    predictions.commit(_score(model, latest_per_passenger(complete_messages(changes))))
    return predictions.read().drop("sent_at")


def rescore_changed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved logistic regression's predictions for the unlabelled passengers after merging in the feed."""
    model = LinearModel.load(spark, data_dir)
    output = files.scratch_path(spark, "rescoring")
    return run_rescoring(
        spark, Inputs.in_folder(data_dir), PASSENGER_FEED.path(data_dir), model, output
    )


def _score(model: Classifier, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        FEATURE_SPEC.id,
        "sent_at",
        "message_id",
        "logit",
        col("predicted").alias(FEATURE_SPEC.label),
    )
