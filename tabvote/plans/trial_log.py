"""Query the trials logged by earlier hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.sources import files
from tabvote.sources.params import read_sweep_documents, write_sweep_documents
from tabvote.sources.tables import TRIAL_LOG
from tabvote.tuning import spaces, winners

SEARCH_KEY = ("sweep_id", "model_family")
TIE_BREAK_COLUMNS = ("trial_no", "trial_id")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its parameters for each sweep and model family."""
    best_trials = winners.select_best_trials(
        TRIAL_LOG.load(spark, data_dir), SEARCH_KEY, TIE_BREAK_COLUMNS
    )
    return best_trials.select(*SEARCH_KEY, "trial_id", "trial_no", "score", "params")


def best_params_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best parameters to one JSON document per sweep and read them back."""
    path = write_sweep_documents(
        best_trial(spark, data_dir), files.scratch_path(spark, "export")
    )
    return read_sweep_documents(spark, path)


def draw_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample seeded random candidates to bring each logged sweep to 30 trials per model family."""
    return spaces.sample_candidates(TRIAL_LOG.load(spark, data_dir), by=["sweep_id"])
