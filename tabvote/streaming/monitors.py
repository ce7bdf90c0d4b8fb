"""Streaming aggregations for monitoring incoming records, scores and trials."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from tabvote.functions.columns import is_missing, null_if_nan, utc_date
from tabvote.functions.logits import cross_entropy, logit_to_label
from tabvote.operators.completeness import null_profile
from tabvote.operators.frames import sum_per_key
from tabvote.operators.impute import Imputer, fill_cells
from tabvote.operators.medians import (
    count_buckets,
    merge_buckets,
    expand_median_buckets,
)
from tabvote.operators.tallies import count_values
from tabvote.plans.passengers import (
    AGE_RULE,
    IMPUTATION_RULES,
    PORT_RULE,
    FEATURE_SPEC,
    with_derived_features,
)
from tabvote.plans.score_log import VOTE_KEY, get_latest_votes
from tabvote.plans.splits import labels
from tabvote.plans.trial_log import SEARCH_KEY, TIE_BREAK_COLUMNS
from tabvote.sources import files
from tabvote.sources.keyed import BucketedTable
from tabvote.sources.tables import (
    MODEL_SCORES,
    PASSENGER_FEED,
    PASSENGERS_TRAIN,
    RECORD_COLUMNS,
    TRIAL_LOG,
    Table,
)
from tabvote.spec import LABEL_COLUMNS
from tabvote.streaming.job import StreamJob, deduplicate_stream
from tabvote.tuning.winners import COMPLETE, FAILED, PRUNED, best_trial_agg

METRICS_KEY = ("run_id", "model_family", "scored_day")
FILL_VALUES_SCHEMA = "pclass int, title string, group_rows bigint, fill_age double, fill_fare double, fill_embarked string"


def null_profile_job(messages: DataFrame, output: str) -> StreamJob:
    """Build a job that deduplicates messages and maintains missing-value counts per day and column in ``missing``."""
    # Only presence matters, so store flags instead of values to keep the state small.
    presence_flags = (
        when(~is_missing(messages, name), True).alias(name) for name in RECORD_COLUMNS
    )
    presence_df = messages.select(
        "message_id", utc_date("sent_at").alias("sent_day"), *presence_flags
    )

    def profile_batch(batch_df: DataFrame) -> DataFrame:
        return null_profile(
            batch_df, RECORD_COLUMNS, by=["sent_day"]
        ).withColumnRenamed("cells", "messages")

    sum_counts = partial(sum_per_key, keys=["sent_day", "column_name"])
    return StreamJob(deduplicate_stream(presence_df, "message_id"), output).merge_into(
        "missing", sum_counts, profile_batch
    )


def fill_values_job(labelled: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains exact imputation values in the ``fill_values`` table.

    Medians cannot be merged across batches, but counts can. Each batch updates a bounded histogram and appends exact
    value counts. Only the value counts in buckets that contain a median are read back.
    """

    def compute_fill_values(
        bucket_counts: DataFrame, value_counts: DataFrame
    ) -> DataFrame:
        imputer = Imputer.from_counts(
            files.checkpoint(expand_median_buckets(bucket_counts, value_counts)),
            IMPUTATION_RULES,
        )
        groups_df = imputer.groups(AGE_RULE).withColumn(
            PORT_RULE.column, lit(None).cast("string")
        )
        fill_columns = (
            col(f"{rule.column}_fill").alias(f"fill_{rule.column}")
            for rule in IMPUTATION_RULES
        )
        return imputer.with_fills(groups_df).select(
            *AGE_RULE.keys, "group_rows", *fill_columns
        )

    features_df = with_derived_features(labelled).select(
        *AGE_RULE.keys, *(rule.column for rule in IMPUTATION_RULES)
    )
    return (
        StreamJob(
            features_df,
            output,
            prepare=lambda batch_df: count_values(
                fill_cells(batch_df, IMPUTATION_RULES)
            ),
        )
        .append_to(
            "value_counts", lambda value_counts: value_counts, sort_by="number_value"
        )
        .merge_into("bucket_counts", merge_buckets, count_buckets)
        .refresh(
            "fill_values",
            FILL_VALUES_SCHEMA,
            ["bucket_counts", "value_counts"],
            compute_fill_values,
        )
    )


def vote_job(scores: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts the majority vote per run and passenger into ``votes``, including late scores."""
    return StreamJob(
        get_latest_votes(scores).drop(*LABEL_COLUMNS.values()), output
    ).upsert_into("votes", VOTE_KEY)


def build_metrics_job(
    scores: DataFrame, labels_df: DataFrame, output: str
) -> StreamJob:
    """Build a job that deduplicates scores and maintains each model's daily accuracy and log loss in ``metrics``.

    The labels are bucketed at job startup, so each batch reads only the buckets that contain its passengers.
    """
    valid_df = scores.where(null_if_nan("logit").isNotNull()).withColumn(
        "scored_day", utc_date("scored_at")
    )
    deduplicated_df = deduplicate_stream(
        valid_df.select("score_id", *METRICS_KEY, FEATURE_SPEC.id, "logit"), "score_id"
    )
    bucketed_labels = BucketedTable(labels_df, FEATURE_SPEC.id)
    job = StreamJob(
        deduplicated_df, output, prepare=_preaggregate_by_passenger, reread=True
    )
    return job.merge_into(
        "metrics",
        _merge_metrics,
        lambda batch_df: _compute_batch_metrics(
            batch_df, bucketed_labels.rows_for(batch_df)
        ),
    )


def _preaggregate_by_passenger(scores: DataFrame) -> DataFrame:
    """Pre-aggregate each passenger's scores for both possible labels, so hot keys cannot skew the label join."""
    return scores.groupBy(*METRICS_KEY, FEATURE_SPEC.id).agg(
        F.count("*").alias("scored_rows"),
        avg(logit_to_label("logit")).alias("share_of_1"),
        *(
            avg(cross_entropy(lit(label), "logit")).alias(f"loss_if_{label}")
            for label in (0, 1)
        ),
    )


def _compute_batch_metrics(
    passenger_stats_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    is_positive = col(FEATURE_SPEC.label) == 1
    metric_columns = {
        "accuracy": when(is_positive, col("share_of_1")).otherwise(
            1 - col("share_of_1")
        ),
        "log_loss": when(is_positive, col("loss_if_1")).otherwise(col("loss_if_0")),
    }
    return _merge_metrics(
        labels_df.join(passenger_stats_df, FEATURE_SPEC.id).withColumns(metric_columns)
    )


def _merge_metrics(metrics: DataFrame) -> DataFrame:
    row_count = col("scored_rows")
    weighted_means = (
        (F.sum(col(name) * row_count) / F.sum(row_count)).alias(name)
        for name in ("accuracy", "log_loss")
    )
    return metrics.groupBy(*METRICS_KEY).agg(
        F.sum(row_count).alias("scored_rows"), *weighted_means
    )


def search_progress_job(trials: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains each search's trial counts and current ``best`` trial in the ``progress`` table."""
    state_counts = {
        f"{state}_trials": count_if(col("trial_state") == state)
        for state in (COMPLETE, PRUNED, FAILED)
    }
    counts = {"trials": F.count("*")} | state_counts

    def summarise_batch(batch_df: DataFrame) -> DataFrame:
        totals = (count.alias(name) for name, count in counts.items())
        return batch_df.groupBy(*SEARCH_KEY).agg(
            *totals, best_trial_agg(TIE_BREAK_COLUMNS).alias("best")
        )

    def merge_progress(progress_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in counts)
        return progress_df.groupBy(*SEARCH_KEY).agg(
            *totals, F.min("best").alias("best")
        )

    deduplicated_df = deduplicate_stream(
        trials.drop("error_text", "logged_at"), "trial_id"
    )
    return StreamJob(deduplicated_df, output).merge_into(
        "progress", merge_progress, summarise_batch
    )


def read_progress(job: StreamJob) -> DataFrame:
    best_trial_columns = {
        f"best_{name}": col("best")[name] for name in ("trial_no", "score", "params")
    }
    return job.read("progress").withColumns(best_trial_columns).drop("best")


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return missing-value counts per day and column."""
    return (
        null_profile_job(*_get_stream_and_output_path(spark, data_dir, PASSENGER_FEED))
        .catch_up()
        .read("missing")
    )


def stream_imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available labelled rows and return the imputation values per class and title."""
    return (
        fill_values_job(*_get_stream_and_output_path(spark, data_dir, PASSENGERS_TRAIN))
        .catch_up()
        .read("fill_values")
    )


def stream_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available scores and return the majority vote per run and passenger."""
    return (
        vote_job(*_get_stream_and_output_path(spark, data_dir, MODEL_SCORES))
        .catch_up()
        .read("votes")
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available scores and return daily accuracy and log loss per run and model."""
    scores, output = _get_stream_and_output_path(spark, data_dir, MODEL_SCORES)
    return (
        build_metrics_job(scores, labels(spark, data_dir), output)
        .catch_up()
        .read("metrics")
    )


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available trials and return the trial counts and best trial per sweep and model family."""
    return read_progress(
        search_progress_job(
            *_get_stream_and_output_path(spark, data_dir, TRIAL_LOG)
        ).catch_up()
    )


def _get_stream_and_output_path(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[DataFrame, str]:
    return table.stream(spark, table.path(data_dir)), files.scratch_path(
        spark, "stream"
    )
