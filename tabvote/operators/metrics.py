"""Accuracy and log loss metrics, and early stopping on loss curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tabvote.functions.columns import null_if_nan
from tabvote.functions.logits import cross_entropy

# Relative tolerance for floating-point error from summation order. Smaller decreases don't count as improvements.
SUMMATION_TOLERANCE = 1e-13


def accuracy(
    df: DataFrame,
    label: str,
    prediction: str | Mapping[str, str],
    by: Sequence[str] = (),
    logit: str | Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute (by, scored_rows, correct, accuracy) over the rows that have a label and a prediction.

    If ``logit`` is given, ``log_loss`` is computed in the same pass. To evaluate several models at once, pass mappings
    of model name to column. The output then starts with ``model``, and a model without a logit has a null loss.
    """
    if isinstance(prediction, str):
        return _aggregate_metrics(df, by, _build_metric_exprs(label, prediction, logit))

    def build_metrics_struct(model: str) -> Column:
        metrics = {"model": lit(model)} | _build_metric_exprs(
            label, prediction[model], (logit or {}).get(model)
        )
        metrics.setdefault("log_loss", lit(None).cast("double"))
        return struct(*(expr.alias(name) for name, expr in metrics.items()))

    # Explode to one row per model after aggregating, so each input row needs only one group lookup for all models.
    metrics_df = df.groupBy(*by).agg(
        inline(array(*map(build_metrics_struct, prediction)))
    )
    return metrics_df.select("model", *metrics_df.drop("model").columns).where(
        "scored_rows > 0"
    )


def _build_metric_exprs(
    label: str, prediction: str, logit: str | None
) -> dict[str, Column]:
    is_correct = col(label) == col(prediction)
    metrics = {"scored_rows": count(is_correct), "correct": count_if(is_correct)}
    metrics["accuracy"] = try_divide(metrics["correct"], metrics["scored_rows"])
    if logit:
        metrics["log_loss"] = avg(cross_entropy(label, null_if_nan(logit)))
    return metrics


def log_loss(
    df: DataFrame, label: str, logit: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute (by, scored_rows, log_loss) over the rows that have a label and a logit."""
    loss = cross_entropy(label, null_if_nan(logit))
    return _aggregate_metrics(
        df, by, {"scored_rows": count(loss), "log_loss": avg(loss)}
    )


def _aggregate_metrics(
    df: DataFrame, by: Sequence[str], metrics: dict[str, Column]
) -> DataFrame:
    # Don't filter invalid rows first: the optimizer would duplicate the whole model expression in the predicate.
    return (
        df.groupBy(*by)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .where("scored_rows > 0")
    )


class EarlyStopResult(NamedTuple):
    """The stopping ``step`` (None if never triggered) and the ``best`` step up to that point, both 1-based."""

    step: int | None
    best: int


def find_early_stop(losses: Sequence[float], patience: int) -> EarlyStopResult:
    """Find the first step at which the minimum loss has not improved for ``patience`` consecutive steps."""
    best_step, min_loss = 0, math.inf
    for step, loss in enumerate(losses, 1):
        if loss < min_loss * (1 - SUMMATION_TOLERANCE):
            best_step = step
        min_loss = min(min_loss, loss)
        if step - best_step >= patience:
            return EarlyStopResult(step, best_step)
    return EarlyStopResult(None, best_step)


def mark_early_stop(
    curves_df: DataFrame, by: Sequence[str], step: str, loss: str, patience: int
) -> DataFrame:
    """Apply the ``find_early_stop`` rule to many loss curves at once.

    Adds ``reached`` (the step is run), ``stops`` (early stopping triggers there) and ``is_best`` (the earliest minimum
    loss among the steps that are run). A curve has one row per epoch or tree, regardless of data size.
    """
    window = Window.partitionBy(*by).orderBy(step)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_improvement = coalesce(
        col(loss) < F.min(loss).over(preceding_window) * (1 - SUMMATION_TOLERANCE),
        lit(True),
    )
    position = col("_position")
    improved_at = when(col("_improves"), position)
    return (
        curves_df.withColumns(
            {"_position": row_number().over(window), "_improves": is_improvement}
        )
        .withColumn("_waited", position - F.max(improved_at).over(running_window))
        .withColumn(
            "_stop", F.min(when(col("_waited") >= patience, position)).over(full_window)
        )
        .withColumn("reached", coalesce(position <= col("_stop"), lit(True)))
        .select(
            *curves_df.columns,
            "reached",
            position.eqNullSafe(col("_stop")).alias("stops"),
            (
                position == F.max(when(col("reached"), improved_at)).over(full_window)
            ).alias("is_best"),
        )
    )
