"""Best-trial selection: the completed trial with the highest score, with ties broken by the earliest trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when

from tabvote.functions.columns import null_if_nan

COMPLETE = "complete"
PRUNED = "pruned"
FAILED = "failed"


def is_eligible_trial() -> Column:
    return (col("trial_state") == COMPLETE) & null_if_nan("score").isNotNull()


def best_trial_agg(tie_break_columns: Sequence[str] = ("trial_no",)) -> Column:
    """Aggregate to a struct of the best trial's rank, tie-break columns, score and params (null if none is eligible).

    Partial results can be merged with ``min``, since the best trial's struct sorts first.
    """
    return F.min(
        when(
            is_eligible_trial(),
            struct(
                (-col("score")).alias("rank"), *tie_break_columns, "score", "params"
            ),
        )
    )


def select_best_trials(
    trials: DataFrame,
    by: Sequence[str],
    tie_break_columns: Sequence[str] = ("trial_no",),
) -> DataFrame:
    """Return the best trial as (by, tie_break_columns, score, params) for each search that has an eligible trial."""
    best_trials_df = (
        trials.where(is_eligible_trial())
        .groupBy(*by)
        .agg(best_trial_agg(tie_break_columns).alias("winner"))
    )
    return best_trials_df.select(*by, "winner.*").drop("rank")


def flag_best_trials(
    trials: DataFrame,
    by: Sequence[str],
    tie_break_columns: Sequence[str] = ("trial_no",),
) -> DataFrame:
    """Add an ``is_best`` column that flags the best trial of each search.

    Intended for a few searches. For a full trial log, use ``select_best_trials``, which avoids a window function.
    """
    rank_window = Window.partitionBy(*by).orderBy(
        is_eligible_trial().desc(), desc("score"), *tie_break_columns
    )
    return trials.withColumn(
        "is_best", is_eligible_trial() & (row_number().over(rank_window) == 1)
    )
