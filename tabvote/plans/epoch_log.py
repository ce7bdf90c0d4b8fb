"""Learning curves computed from the mini-batch logs of previous neural network fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    posexplode,
    when,
)

from tabvote.functions.columns import null_if_nan
from tabvote.functions.logits import cross_entropy, logit_to_label
from tabvote.models.transformer_training import EARLY_STOPPING_PATIENCE
from tabvote.operators.lookup import build_lookup
from tabvote.operators.medians import group_median
from tabvote.operators.metrics import mark_early_stop
from tabvote.sources.files import materialize
from tabvote.sources.tables import EPOCH_BATCHES

EPOCH_KEY = ("fit_id", "epoch_no", "phase")
MIN_FITS_FOR_PRUNING = 5
PRUNING_TOLERANCE = 1e-9


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy over all examples for each fit, epoch and phase.

    Examples are pre-aggregated per batch, so the arrays are never shuffled. Duplicates of a batch contribute to the
    same sums, which are divided by the number of copies to avoid double counting.
    """
    label = col("example.targets")
    logit = null_if_nan("example.logits")
    is_correct = logit_to_label(logit) == label
    totals = {
        "examples": count(is_correct),
        "loss": F.sum(cross_entropy(label, logit)),
        "correct": count_if(is_correct),
    }
    num_copies = count_if(col("position") == 0)
    return (
        EPOCH_BATCHES.load(spark, data_dir)
        .select(
            "batch_id",
            *EPOCH_KEY,
            posexplode(arrays_zip("targets", "logits")).alias("position", "example"),
        )
        .groupBy("batch_id", *EPOCH_KEY)
        .agg(*((total / num_copies).alias(name) for name, total in totals.items()))
        .where(col("examples") > 0)
        .groupBy(*EPOCH_KEY)
        .agg(
            F.sum("examples").cast("bigint").alias("examples"),
            (F.sum("loss") / F.sum("examples")).alias("log_loss"),
            (F.sum("correct") / F.sum("examples")).alias("accuracy"),
        )
    )


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fit's early stopping epoch, its best epoch up to that point and its accuracy when it stops."""
    curves_df = epoch_metrics(spark, data_dir).where(col("phase") == "val")
    is_best = col("is_best")
    return (
        mark_early_stop(
            curves_df, ["fit_id"], "epoch_no", "log_loss", EARLY_STOPPING_PATIENCE
        )
        .where("reached")
        .groupBy("fit_id")
        .agg(
            F.max("epoch_no").alias("stop_epoch"),
            bool_or("stops").alias("stopped"),
            F.max(when(is_best, col("epoch_no"))).alias("best_epoch"),
            F.max(when(is_best, col("log_loss"))).alias("best_loss"),
            max_by("accuracy", "epoch_no").alias("reported_accuracy"),
        )
    )


def prune_unpromising_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate median pruning per fit: the stop epoch, epochs saved, and best accuracy at the stop and overall.

    A fit is pruned at the first epoch where its best accuracy so far is below the median accuracy of all fits at
    that epoch. No pruning threshold applies to epochs with fewer than five fits.
    """
    val_metrics_df = epoch_metrics(spark, data_dir).where(col("phase") == "val")
    curves_df = materialize(
        val_metrics_df.select("fit_id", "epoch_no", "accuracy"), "curves"
    )
    thresholds_df = group_median(curves_df, ["epoch_no"], "accuracy").where(
        col("observed") >= MIN_FITS_FOR_PRUNING
    )
    curves_df, threshold = build_lookup(thresholds_df).find(
        curves_df, ["epoch_no"], "median_value"
    )

    fit_window = Window.partitionBy("fit_id")
    epoch = col("epoch_no")
    curves_df = curves_df.withColumn(
        "trails",
        threshold - F.max("accuracy").over(fit_window.orderBy(epoch))
        > PRUNING_TOLERANCE,
    )
    curves_df = curves_df.withColumn(
        "pruned_at", F.min(when(col("trails"), epoch)).over(fit_window)
    )
    is_executed = epoch <= coalesce("pruned_at", epoch)
    return curves_df.groupBy("fit_id").agg(
        isnotnull(F.max("pruned_at")).alias("pruned"),
        F.max(when(is_executed, epoch)).alias("stop_epoch"),
        count_if(~is_executed).cast("int").alias("epochs_saved"),
        F.max(when(is_executed, col("accuracy"))).alias("best_at_stop"),
        F.max("accuracy").alias("best_overall"),
    )
