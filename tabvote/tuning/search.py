"""Trial execution: each candidate is a distributed fit on the training set, scored by holdout accuracy.

All trials share one cached split. Logistic regression candidates also share data passes, and tree candidates share
binned rows. Trials and epochs are persisted as they finish, so an interrupted search loses little work.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabvote.concurrency import DEFAULT_PARALLELISM, run_concurrently
from tabvote.models.boosting import Booster, BoostingParams
from tabvote.models.ensemble import Params, make_params
from tabvote.models.examples import HoldoutSplit
from tabvote.models.linear import LogisticParams, compute_accuracies, logreg_fit_many
from tabvote.models.transformer_training import (
    InvalidArchitectureError,
    ft_fit_early_stop,
)
from tabvote.sources import files
from tabvote.sources.incremental import IncrementalTable
from tabvote.sources.small import collect_bounded, create_local_df
from tabvote.spec import DEFAULT_SEED
from tabvote.tuning.winners import COMPLETE, FAILED, PRUNED, flag_best_trials

logger = logging.getLogger(__name__)

MAX_TRIALS = 100_000
LOGISTIC_FITS_PER_PASS = 32
MAX_ATTEMPTS_PER_RUN = 2
# Errors attributable to a candidate's parameters. Others may be cluster failures and do not mark the trial as failed.
CANDIDATE_ERRORS = (ValueError, TypeError, ArithmeticError)


class UnfinishedSearchError(RuntimeError):
    """Raised when trials cannot finish because of external failures.

    Finished trials are stored, so a restart runs only the unfinished ones.
    """


class Candidate(NamedTuple):
    """A configuration to evaluate. ``params`` is a JSON string. Only queued candidates have a ``candidate_id``."""

    candidate_id: int | None
    model_family: str
    trial_no: int
    params: str


class TrialResult(NamedTuple):
    """The outcome of a trial.

    ``steps`` is the number of epochs run or the selected boosting round. ``attempt`` increments on search restart.
    """

    trial_state: str
    score: float | None
    steps: int = 0
    error_text: str | None = None
    attempt: int = 1


TRIAL_SCHEMA = (
    "candidate_id bigint, model_family string, trial_no int, params string, "
    "trial_state string, score double, steps int, error_text string, attempt int"
)


def collect_candidates(candidates: DataFrame) -> list[Candidate]:
    """Collect candidates to the driver in evaluation order: by trial number, then model family."""
    rows = collect_bounded(
        candidates.select(*Candidate._fields), MAX_TRIALS, "candidates"
    )
    return sorted(
        (Candidate(*row) for row in rows),
        key=lambda candidate: (candidate.trial_no, candidate.model_family),
    )


class HyperparameterSearch:
    """A search on one holdout split. With ``store_dir``, it resumes from stored trials for the same data and seed."""

    def __init__(
        self,
        split: HoldoutSplit,
        store_dir: str | None = None,
        seed: int = DEFAULT_SEED,
        parallelism: int = DEFAULT_PARALLELISM,
    ):
        self.spark = split.train.spark
        self.split = split
        self.seed = seed
        self.parallelism = parallelism
        self.outcomes: dict[Candidate, TrialResult] = {}
        self._checkpoints = store_dir and files.join(store_dir, "checkpoints")
        self._store = None
        if store_dir:
            search_id = f"{split.train.fingerprint}-{split.holdout.fingerprint}-{seed}"
            self._store = IncrementalTable(
                self.spark, files.join(store_dir, search_id), TRIAL_SCHEMA
            )
            num_fields = len(Candidate._fields)
            for row in collect_bounded(self._store.read(), MAX_TRIALS, "stored trials"):
                self.outcomes[Candidate(*row[:num_fields])] = TrialResult(
                    *row[num_fields:]
                )
        self._attempt = 1 + max(
            (outcome.attempt for outcome in self.outcomes.values()), default=0
        )
        self._boosters: dict[int, Booster] = {}
        self._booster_lock = threading.Lock()

    def run(
        self, candidates: Sequence[Candidate], max_trials: int | None = None
    ) -> None:
        """Evaluate candidates that have no outcome yet, limited to the first ``max_trials`` if set.

        Candidates with identical parameters share one fit. A fit interrupted by an external failure is retried after
        all the others. If it is interrupted again, raise ``UnfinishedSearchError`` so that the best trial is never
        selected from partial results.
        """
        valid, rejected = {}, {}
        for candidate in [
            candidate for candidate in candidates if candidate not in self.outcomes
        ][:max_trials]:
            try:
                valid[candidate] = make_params(
                    candidate.model_family, json.loads(candidate.params)
                )
            except InvalidArchitectureError as error:
                rejected[candidate] = TrialResult(PRUNED, None, error_text=str(error))
            except ValueError as error:
                rejected[candidate] = _make_failed_result(error)
        self._record(rejected)

        unique_params = list(dict.fromkeys(valid.values()))
        logistic_params = [
            params for params in unique_params if isinstance(params, LogisticParams)
        ]
        groups = [
            logistic_params[start:][:LOGISTIC_FITS_PER_PASS]
            for start in range(0, len(logistic_params), LOGISTIC_FITS_PER_PASS)
        ]
        groups += [
            [params]
            for params in unique_params
            if not isinstance(params, LogisticParams)
        ]
        for _ in range(MAX_ATTEMPTS_PER_RUN):
            retry_groups = []
            for group, outcomes in run_concurrently(
                self.spark, self._try_or_lose, groups, self.parallelism
            ):
                if isinstance(outcomes, Exception):
                    retry_groups.append(group)
                    last_error = outcomes
                else:
                    outcomes_by_params = dict(zip(group, outcomes))
                    self._record(
                        {
                            candidate: outcomes_by_params[params]
                            for candidate, params in valid.items()
                            if params in outcomes_by_params
                        }
                    )
            groups = retry_groups
        if groups:
            raise UnfinishedSearchError(
                f"{sum(map(len, groups))} fits were lost; start the search again"
            ) from last_error

    def trials(self, candidates: Sequence[Candidate]) -> DataFrame:
        """Return the finished trials among ``candidates``, with ``holdout_rows`` and a per-family ``is_best`` flag."""
        rows = [
            (*candidate, *self.outcomes[candidate])
            for candidate in candidates
            if candidate in self.outcomes
        ]
        trials_df = create_local_df(self.spark, rows, TRIAL_SCHEMA)
        with_holdout_size_df = trials_df.withColumn(
            "holdout_rows", lit(self.split.holdout.size).cast("bigint")
        )
        return flag_best_trials(
            with_holdout_size_df, ["model_family"], ["trial_no", "candidate_id"]
        )

    def _try_or_lose(self, group: list[Params]) -> list[TrialResult] | Exception:
        try:
            return self._try(group)
        except Exception as error:
            logger.warning("the trial of %s was lost", group[0], exc_info=True)
            return error

    def _try(self, group: list[Params]) -> list[TrialResult]:
        """Evaluate a group, isolating candidate errors so they fail neither the search nor the rest of the group."""
        try:
            return self._fit_and_score(group)
        except CANDIDATE_ERRORS as error:
            if len(group) > 1:
                return [outcome for params in group for outcome in self._try([params])]
            logger.warning("the trial of %s failed", group[0], exc_info=True)
            return [_make_failed_result(error)]

    def _fit_and_score(self, group: list[Params]) -> list[TrialResult]:
        train, holdout = self.split
        if isinstance(group[0], LogisticParams):
            return [
                TrialResult(COMPLETE, score)
                for score in compute_accuracies(logreg_fit_many(train, group), holdout)
            ]
        if isinstance(group[0], BoostingParams):
            with self._booster_lock:
                if (max_bin := group[0].max_bin) not in self._boosters:
                    self._boosters[max_bin] = Booster(train, max_bin, holdout)
            model, scores = self._boosters[max_bin].fit_early_stop(
                group[0], seed=self.seed
            )
            return [
                TrialResult(
                    COMPLETE, scores[len(model.trees) - 1].accuracy, len(model.trees)
                )
            ]
        _, history = ft_fit_early_stop(
            self.split, group[0], seed=self.seed, checkpoints=self._checkpoints
        )
        return [TrialResult(COMPLETE, history[-1].val_accuracy, len(history))]

    def _record(self, outcomes: dict[Candidate, TrialResult]) -> None:
        outcomes = {
            candidate: outcome._replace(attempt=self._attempt)
            for candidate, outcome in outcomes.items()
        }
        rows = [(*candidate, *outcome) for candidate, outcome in outcomes.items()]
        if self._store and rows:
            self._store.commit(
                create_local_df(self.spark, rows, TRIAL_SCHEMA).coalesce(1)
            )
        self.outcomes |= outcomes


def _make_failed_result(error: Exception) -> TrialResult:
    return TrialResult(FAILED, 0.0, error_text=f"{type(error).__name__}: {error}")
