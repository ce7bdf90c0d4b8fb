"""Hyperparameter tuning on the labelled passengers, and the end-to-end pipeline from raw data to submissions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit

from tabvote.concurrency import DEFAULT_PARALLELISM
from tabvote.models.examples import split_examples
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.plans.training import fit_and_submit, load_params
from tabvote.sources import files
from tabvote.sources.params import write_params
from tabvote.sources.small import create_local_df
from tabvote.sources.tables import TRIAL_QUEUE
from tabvote.spec import (
    BOOSTED_TREES,
    COLUMN_PREFIXES,
    DEFAULT_SEED,
    FAMILIES,
    FT_TRANSFORMER,
    LOGISTIC_REGRESSION,
)
from tabvote.tuning.adaptive import adaptive_search
from tabvote.tuning.search import Candidate, HyperparameterSearch, collect_candidates
from tabvote.tuning.spaces import (
    SEARCH_SPACES,
    DEFAULT_NUM_TRIALS,
    SearchSpace,
    sample_candidates,
)
from tabvote.tuning.winners import best_trial_agg

PARAMS_FILE = "best_params.json"
TRIALS_BEFORE_RESTART = 10


@dataclass(frozen=True)
class SearchPlan:
    """Configuration for a hyperparameter search.

    Candidates are read from the ``queue`` table; a family with none gets ``trials`` random samples from its search space.
    An ``adaptive`` search takes no queue and proposes candidates based on previous trials' scores.
    """

    queue: str | None = None
    adaptive: bool = False
    trials: int = DEFAULT_NUM_TRIALS
    seed: int = DEFAULT_SEED
    families: Sequence[str] = FAMILIES
    spaces: Mapping[str, SearchSpace] = field(default_factory=lambda: SEARCH_SPACES)
    parallelism: int = DEFAULT_PARALLELISM

    def __post_init__(self):
        if self.adaptive and self.queue:
            raise ValueError(
                "an adaptive search proposes its own candidates and cannot take a queue"
            )
        if self.trials < 1:
            raise ValueError(f"a search needs at least one trial, not {self.trials}")

    def candidates(self, spark: SparkSession) -> list[Candidate]:
        queue = (
            TRIAL_QUEUE.read(spark, self.queue)
            if self.queue
            else create_local_df(spark, [], TRIAL_QUEUE.schema)
        )
        queued = collect_candidates(
            queue.where(col("model_family").isin(*self.families))
        )
        missing_families = set(self.families) - {
            candidate.model_family for candidate in queued
        }
        if not missing_families:
            return queued
        sampled = sample_candidates(
            queue,
            [],
            self.trials,
            {family: self.spaces[family] for family in missing_families},
            self.seed,
        )
        return queued + collect_candidates(
            sampled.withColumn("candidate_id", lit(None))
        )


def run_tuning(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    plan: SearchPlan | None = None,
    max_trials: int | None = None,
) -> DataFrame:
    """Prepare features, tune each model family on one shared split and return the table of all trials.

    Writes that table and a JSON file of the best parameters under ``output``. A rerun with the same output, data and
    seed runs only the unfinished trials. ``max_trials`` limits how many queued or sampled candidates are evaluated
    per run. The best parameters are written only once every candidate has an outcome.
    """
    labelled, _ = inputs.stored_features(spark, output)
    return _tune(labelled, output, plan or SearchPlan(), max_trials)


def run_all_stages(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    plan: SearchPlan | None = None,
    single_file: bool = False,
) -> DataFrame:
    """The whole flow: tuning, then final fits from the parameter file that tuning wrote, the vote and the submissions.

    A restart finds the finished trials and the network's checkpoints under ``output`` and repeats neither.
    """
    plan = plan or SearchPlan()
    labelled, unlabelled = inputs.stored_features(spark, output)
    trials = _tune(labelled, output, plan).collect()
    best_trial_numbers = {
        trial.model_family: trial.trial_no for trial in trials if trial.is_best
    }
    if unsuccessful_trial := next(
        (trial for trial in trials if trial.model_family not in best_trial_numbers),
        None,
    ):
        raise ValueError(
            f"no trial of {unsuccessful_trial.model_family} completed; one ended with: {unsuccessful_trial.error_text}"
        )
    params = load_params(spark, files.join(output, PARAMS_FILE))
    predictions = fit_and_submit(
        labelled, unlabelled, params, output, plan.seed, single_file
    )
    return predictions.withColumns(
        {
            f"{COLUMN_PREFIXES[family]}_trial": lit(best_trial_numbers[family])
            for family in FAMILIES
        }
    )


def _tune(
    labelled: DataFrame, output: str, plan: SearchPlan, max_trials: int | None = None
) -> DataFrame:
    spark = labelled.sparkSession
    candidates = [] if plan.adaptive else plan.candidates(spark)
    with split_examples(labelled, FEATURE_SPEC, seed=plan.seed) as split:
        search = HyperparameterSearch(
            split, files.join(output, "search_state"), plan.seed, plan.parallelism
        )
        if plan.adaptive:
            candidates = adaptive_search(
                search,
                {family: plan.spaces[family] for family in plan.families},
                plan.trials,
            )
        else:
            search.run(candidates, max_trials)
    trials = files.overwrite_table(search.trials(candidates), output, "trials")
    if all(candidate in search.outcomes for candidate in candidates):
        best_trials = sorted(
            trials.where("is_best").collect(),
            key=lambda trial: FAMILIES.index(trial.model_family),
        )
        params = {trial.model_family: json.loads(trial.params) for trial in best_trials}
        write_params(spark, files.join(output, PARAMS_FILE), params)
    return trials


def get_best_trials_by_family(trials: DataFrame) -> DataFrame:
    """Return the best trial (null if none completed) and the trial count for each model family."""
    summary = trials.groupBy("model_family", "holdout_rows").agg(
        best_trial_agg().alias("winner"), count("*").alias("trials")
    )
    return summary.select(
        "model_family",
        "winner.trial_no",
        "winner.params",
        "winner.score",
        "trials",
        "holdout_rows",
    )


def tune_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model family's best queued candidate by accuracy on a shared hold-out set."""
    return get_best_trials_by_family(_run_queued_trials(spark, data_dir, FAMILIES))


def tune_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's hold-out accuracy for each queued regularization setting."""
    trials = _with_penalty(_run_queued_trials(spark, data_dir, [LOGISTIC_REGRESSION]))
    return trials.select(
        "candidate_id", "trial_no", "c", "holdout_rows", "score", "is_best"
    )


def tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued boosted-tree candidate's hold-out accuracy at the best round found by early stopping."""
    trials = _run_queued_trials(spark, data_dir, [BOOSTED_TREES]).withColumnRenamed(
        "steps", "best_round"
    )
    return trials.select(
        "candidate_id", "trial_no", "holdout_rows", "best_round", "score", "is_best"
    )


def tune_ft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued transformer's outcome: pruned (invalid architecture), failed, or its final hold-out accuracy."""
    trials = _run_queued_trials(spark, data_dir, [FT_TRANSFORMER]).withColumnRenamed(
        "steps", "epochs_run"
    )
    return trials.select(
        "candidate_id", "trial_no", "trial_state", "epochs_run", "score", "is_best"
    )


def tune_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a logistic regression search, resume it from its inputs and stored trials, and return all trials."""
    inputs = Inputs.in_folder(data_dir)
    output = files.scratch_path(spark, "tuning")
    plan = SearchPlan(TRIAL_QUEUE.path(data_dir), families=[LOGISTIC_REGRESSION])
    run_tuning(spark, inputs, output, plan, max_trials=TRIALS_BEFORE_RESTART)
    trials = _with_penalty(run_tuning(spark, inputs, output, plan))
    return trials.select("candidate_id", "trial_no", "c", "attempt", "score", "is_best")


def tune_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Bayesian search over the full search spaces and return all 30 trials per family. Takes hours on a few cores."""
    inputs = Inputs.in_folder(data_dir)
    output = files.scratch_path(spark, "tuning")
    return run_tuning(spark, inputs, output, SearchPlan(adaptive=True)).drop(
        "candidate_id", "attempt"
    )


def tune_train_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best queued candidates' labels, majority vote and trial numbers for each unlabelled passenger."""
    plan = SearchPlan(TRIAL_QUEUE.path(data_dir))
    return run_all_stages(
        spark, Inputs.in_folder(data_dir), files.scratch_path(spark, "flow"), plan
    )


def _run_queued_trials(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> DataFrame:
    plan = SearchPlan(TRIAL_QUEUE.path(data_dir), families=families)
    return run_tuning(
        spark, Inputs.in_folder(data_dir), files.scratch_path(spark, "tuning"), plan
    )


def _with_penalty(trials: DataFrame) -> DataFrame:
    return trials.withColumn("c", get_json_object("params", "$.C").cast("double"))
