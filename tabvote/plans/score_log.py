"""Derive labels, majority votes, rankings and exports from the logits logged by earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, struct, when

from tabvote.functions import logits
from tabvote.operators import voting
from tabvote.operators.metrics import accuracy
from tabvote.plans.passengers import FEATURE_SPEC
from tabvote.plans.scoring import unpivot_labels
from tabvote.plans.splits import labels
from tabvote.sources import files
from tabvote.sources.submissions import read_submissions, write_submissions
from tabvote.sources.tables import MODEL_SCORES
from tabvote.spec import LABEL_COLUMNS

VOTE_KEY = ("run_id", FEATURE_SPEC.id)


def get_latest_labels(scores: DataFrame) -> DataFrame:
    """Return the label from each model family's latest valid score, per run and passenger (batch or streaming).

    A single aggregation selects the latest scores and pivots by family, so no deduplication or join is needed.
    """
    label = logits.logit_to_label("logit")

    def latest_label(family: str) -> Column:
        score = struct("scored_at", "score_id", label.alias("label"))
        return F.max(when(col("model_family") == family, score)).label.alias(
            LABEL_COLUMNS[family]
        )

    return (
        scores.where(label.isNotNull())
        .groupBy(*VOTE_KEY)
        .agg(*map(latest_label, LABEL_COLUMNS))
    )


def get_latest_votes(scores: DataFrame) -> DataFrame:
    """Extend ``get_latest_labels`` with ``voters``, ``votes_for`` and the majority vote as ``survived``."""
    return voting.majority_vote(
        get_latest_labels(scores), list(LABEL_COLUMNS.values()), FEATURE_SPEC.label
    )


def logit_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to a probability and a predicted label."""
    scores = (
        MODEL_SCORES.load(spark, data_dir)
        .select("score_id", "logit")
        .dropDuplicates(["score_id"])
    )
    return scores.select(
        "score_id",
        logits.logit_to_probability("logit").alias("probability"),
        logits.logit_to_label("logit").alias("predicted"),
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label column per model for each run and passenger scored by all three models."""
    return get_latest_labels(MODEL_SCORES.load(spark, data_dir)).dropna()


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted majority vote over the available model labels for each run and passenger."""
    return get_latest_votes(MODEL_SCORES.load(spark, data_dir)).drop(
        *LABEL_COLUMNS.values()
    )


def accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models and their ensemble by accuracy against the true labels."""
    true_labels = labels(spark, data_dir).withColumnRenamed(FEATURE_SPEC.label, "truth")
    labelled_votes = get_latest_votes(MODEL_SCORES.load(spark, data_dir)).join(
        true_labels, FEATURE_SPEC.id
    )
    results = accuracy(
        unpivot_labels(labelled_votes, ["run_id", "truth"]),
        "truth",
        "predicted",
        ["run_id", "model"],
    )
    return results.withColumn(
        "place", rank().over(Window.partitionBy("run_id").orderBy(desc("accuracy")))
    )


def run_score_export(spark: SparkSession, scores_path: str, output: str) -> DataFrame:
    """Write a submission per run for each model and the ensemble, then read them all back."""
    predictions = unpivot_labels(
        get_latest_votes(MODEL_SCORES.read(spark, scores_path)), VOTE_KEY
    )
    write_submissions(
        predictions, FEATURE_SPEC.id, "predicted", output, ["run_id", "model"]
    )
    return read_submissions(
        spark,
        output,
        FEATURE_SPEC.id,
        FEATURE_SPEC.label,
        ["run_id bigint", "model string"],
    )


def predictions_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged labels and majority votes after a round trip through submission files."""
    return run_score_export(
        spark, MODEL_SCORES.path(data_dir), files.scratch_path(spark, "export")
    )
