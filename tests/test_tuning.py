import json
import math
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabvote.models import transformer_training
from tabvote.models.boosting import Booster, BoostingParams, gbt_fit
from tabvote.models.examples import split_examples
from tabvote.operators.metrics import accuracy
from tabvote.plans import splits, trial_log, tuning
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.plans.tuning import SearchPlan, run_all_stages, run_tuning
from tabvote.spec import BOOSTED_TREES, FAMILIES, FT_TRANSFORMER, LOGISTIC_REGRESSION
from tabvote.tuning.adaptive import adaptive_search, propose
from tabvote.tuning.search import (
    Candidate,
    TrialResult,
    HyperparameterSearch,
    UnfinishedSearchError,
)
from tabvote.tuning.spaces import (
    COMPACT_SPACES,
    SEARCH_SPACES,
    Choice,
    IntUniform,
    LogUniform,
    Uniform,
    sample_candidates,
)
from tests import brute_force
from tests.support import assert_same_rows, read_table, collect_rows


@pytest.fixture
def tried(monkeypatch) -> list:
    """Record the parameters of every fit that a search starts."""
    fits = []
    fit_and_score = HyperparameterSearch._fit_and_score
    monkeypatch.setattr(
        HyperparameterSearch,
        "_fit_and_score",
        lambda self, group: fits.extend(group) or fit_and_score(self, group),
    )
    return fits


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_sampling_covers_exactly_the_missing_trials_and_is_deterministic(
    spark, data_dir
):
    logged_keys = set(
        collect_rows(
            read_table(data_dir, "trial_log").select(
                ["sweep_id", "model_family", "trial_no"]
            )
        )
    )
    all_keys = {
        (sweep, family, trial_no)
        for sweep, _, _ in logged_keys
        for family in FAMILIES
        for trial_no in range(30)
    }
    candidates = collect_rows(trial_log.draw_candidates(spark, data_dir))
    assert sorted(row[:3] for row in candidates) == sorted(all_keys - logged_keys)
    assert len({row[3] for row in candidates}) == len(candidates)
    assert_same_rows(trial_log.draw_candidates(spark, data_dir), candidates)


def test_samples_are_in_range_uniform_and_independent(spark):
    sweeps_df = spark.range(100).selectExpr(
        "id AS sweep_id", "'' AS model_family", "0 AS trial_no"
    )
    candidates = sample_candidates(sweeps_df, ["sweep_id"]).collect()
    for family, space in SEARCH_SPACES.items():
        samples = [
            json.loads(row.params) for row in candidates if row.model_family == family
        ]
        assert all(params.keys() == space.keys() for params in samples)
        positions = np.array(
            [
                [dist.position_of(params[name]) for params in samples]
                for name, dist in space.items()
            ]
        )
        assert 0 <= positions.min() and positions.max() <= 1
        assert positions.mean(1) == pytest.approx(0.5, abs=0.03)
        assert np.corrcoef(positions) == pytest.approx(np.eye(len(space)), abs=0.08)
    depths = {
        json.loads(row.params)["max_depth"]
        for row in candidates
        if row.model_family == BOOSTED_TREES
    }
    assert json.dumps(sorted(depths)) == json.dumps(list(range(3, 13)))


def test_samples_span_documented_ranges(spark):
    ranges = {
        "num_layers": (2, 5),
        "lr": (1e-5, 1e-3),
        "weight_decay": (1e-6, 1e-3),
        "dropout": (0, 0.4),
    }
    ranges |= {
        "n_estimators": (100, 2000),
        "learning_rate": (0.01, 0.3),
        "num_leaves": (20, 300),
        "max_depth": (3, 12),
    }
    ranges |= {
        "reg_alpha": (1e-8, 10),
        "reg_lambda": (1e-8, 10),
        "colsample_bytree": (0.4, 1),
        "subsample": (0.4, 1),
    }
    ranges |= {"min_child_samples": (5, 100), "C": (1e-4, 100)}
    choices = {
        "embed_dim": {128, 192, 256},
        "num_heads": {4, 8},
        "ff_dim_factor": {2, 4},
    }
    choices |= {"solver": {"liblinear", "lbfgs", "saga"}}
    sweeps_df = spark.range(100).selectExpr(
        "id AS sweep_id", "'' AS model_family", "0 AS trial_no"
    )
    samples = {name: set() for name in ranges | choices}
    for row in sample_candidates(sweeps_df, ["sweep_id"]).collect():
        for name, value in json.loads(row.params).items():
            samples[name].add(value)
    assert {name: samples[name] for name in choices} == choices
    for name, (low, high) in ranges.items():
        assert (
            low <= min(samples[name]) <= (1.1 * low or 0.01)
            and 0.9 * high <= max(samples[name]) <= high
        )


def test_logistic_trial_scores_match_exact_optimum(spark, small):
    split_by_id = {
        passenger_id: split
        for passenger_id, _, split in collect_rows(
            splits.stratified_split(spark, small)
        )
    }
    rows = brute_force.load_feature_rows(small, True)
    train, holdout = (
        [row for row in rows if split_by_id[row[FEATURE_SPEC.id]] == split]
        for split in ("train", "holdout")
    )
    trials = tuning.tune_logreg(spark, small).collect()
    assert len(trials) == 30
    for trial in trials:
        predicted = brute_force.LogisticOptimum(train, trial.c).logits(holdout) > 0
        assert (trial.holdout_rows, trial.score) == (
            len(holdout),
            np.mean(predicted == brute_force.get_labels(holdout)),
        )
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda t: (-t.score, t.trial_no))
    ]

    resumed_df = tuning.tune_resume(spark, small)
    expected = [
        (*trial[:3], 1 if trial.trial_no < 10 else 2, *trial[4:]) for trial in trials
    ]
    assert_same_rows(resumed_df, expected)


def test_transformer_trials_are_marked_pruned_failed_or_complete(spark, tiny):
    trials = sorted(
        tuning.tune_ft(spark, tiny).collect(), key=lambda trial: trial.trial_no
    )
    assert [trial[2:] for trial in trials[1:3]] == [
        ("pruned", 0, None, False),
        ("failed", 0, 0.0, False),
    ]
    complete = [trials[0], trials[3]]
    assert all(
        trial.trial_state == "complete" and 6 <= trial.epochs_run <= 30
        for trial in complete
    )
    assert [trial for trial in trials if trial.is_best] == [
        max(complete, key=lambda trial: trial.score)
    ]


def test_gbt_trials_select_best_round_within_n_estimators(spark, tiny):
    queue = {
        row["candidate_id"]: json.loads(row["params"])
        for row in read_table(tiny, "trial_queue").to_pylist()
    }
    trials = sorted(
        tuning.tune_gbt(spark, tiny).collect(), key=lambda trial: trial.trial_no
    )
    assert [
        1 <= trial.best_round <= queue[trial.candidate_id]["n_estimators"]
        for trial in trials
    ] == [True] * 3
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial.score)
    ]
    params = BoostingParams(
        **queue[trials[0].candidate_id] | {"n_estimators": trials[0].best_round}
    )
    with split_examples(
        Inputs.in_folder(tiny).features(spark)[0], FEATURE_SPEC
    ) as split:
        scored_df = gbt_fit(split.train, params).transform(split.holdout.source)
    assert (
        accuracy(scored_df, FEATURE_SPEC.label, "predicted").first().accuracy
        == trials[0].score
    )


def test_best_trial_per_family_meets_accuracy_threshold(spark, small):
    best_trials = {
        row.model_family: row for row in tuning.tune_all(spark, small).collect()
    }
    queue = set(collect_rows(read_table(small, "trial_queue").drop("candidate_id")))
    assert {family: row.trials for family, row in best_trials.items()} == dict(
        zip(FAMILIES, [4, 3, 30])
    )
    assert all(
        row[:3] in queue and row.score >= 0.70 and row.holdout_rows == 2000
        for row in best_trials.values()
    )


def test_search_records_failed_fits_and_continues(spark, tiny):
    candidates = [
        Candidate(
            1,
            FT_TRANSFORMER,
            0,
            '{"embed_dim": 4, "num_layers": 1, "lr": 1e30, "weight_decay": 1}',
        ),
        Candidate(2, LOGISTIC_REGRESSION, 0, '{"penalty": 1}'),
        Candidate(3, LOGISTIC_REGRESSION, 1, "not JSON"),
        Candidate(4, LOGISTIC_REGRESSION, 2, '{"C": 1}'),
    ]
    with split_examples(
        Inputs.in_folder(tiny).features(spark)[0], FEATURE_SPEC
    ) as split:
        search = HyperparameterSearch(split)
        search.run(candidates)
    trials_df = search.trials(candidates)
    *failed, complete = trials_df.orderBy("candidate_id").collect()
    assert [(row.trial_state, row.score) for row in failed] == [("failed", 0.0)] * 3
    assert [row.error_text.split(":")[0] for row in failed] == [
        "FloatingPointError",
        "ValueError",
        "JSONDecodeError",
    ]
    assert (complete.trial_state, complete.error_text) == ("complete", None)
    best_trials_df = tuning.get_best_trials_by_family(trials_df).select(
        "model_family", "trial_no", "trials"
    )
    assert_same_rows(
        best_trials_df, [(FT_TRANSFORMER, None, 1), (LOGISTIC_REGRESSION, 2, 3)]
    )


def test_duplicate_candidates_are_fitted_once_and_earliest_trial_is_best(
    spark, tiny, tried
):
    candidates = [
        Candidate(trial_no, LOGISTIC_REGRESSION, trial_no, '{"C": 1}')
        for trial_no in (5, 3)
    ]
    with split_examples(
        Inputs.in_folder(tiny).features(spark)[0], FEATURE_SPEC
    ) as split:
        search = HyperparameterSearch(split)
        search.run(candidates)
    assert len(tried) == 1
    assert_same_rows(
        search.trials(candidates).select("trial_no", "is_best"), [(3, True), (5, False)]
    )


def test_restart_skips_finished_trials_unless_data_changes(
    spark, tiny, awkward, tmp_path, tried
):
    queue = read_table(tiny, "trial_queue").filter(
        pc.field("model_family") != LOGISTIC_REGRESSION
    )
    pq.write_table(queue, tmp_path / "queue.parquet")
    plan = SearchPlan(
        str(tmp_path / "queue.parquet"), trials=6, families=[LOGISTIC_REGRESSION]
    )

    def run_search(data_dir: str, **kwargs) -> list[int]:
        trials_df = run_tuning(
            spark, Inputs.in_folder(data_dir), str(tmp_path), plan, **kwargs
        )
        return [trial.attempt for trial in trials_df.orderBy("trial_no").collect()]

    assert (run_search(tiny, max_trials=2), len(tried)) == ([1, 1], 2)
    assert (run_search(tiny), len(tried)) == ([1, 1, 2, 2, 2, 2], 6)
    assert (run_search(tiny), len(tried)) == ([1, 1, 2, 2, 2, 2], 6)
    assert (run_search(awkward), len(tried)) == ([1] * 6, 12)


def test_unfinished_search_does_not_publish_best_params(
    spark, tiny, tmp_path, tried, monkeypatch
):
    plan = SearchPlan(
        trials=2, families=[BOOSTED_TREES, LOGISTIC_REGRESSION], spaces=COMPACT_SPACES
    )
    (tmp_path / "best_params.json").write_text("{}")
    with monkeypatch.context() as patch, pytest.raises(
        UnfinishedSearchError, match="2 fits were lost"
    ):
        patch.setattr(
            Booster,
            "_run_pass",
            lambda *_: spark.sql("SELECT raise_error('executor lost')").collect(),
        )
        run_tuning(spark, Inputs.in_folder(tiny), str(tmp_path), plan)
    assert (tmp_path / "best_params.json").read_text() == "{}"

    tried.clear()
    trials_df = run_tuning(spark, Inputs.in_folder(tiny), str(tmp_path), plan)
    assert [type(params) for params in tried] == [BoostingParams] * 2
    assert collect_rows(trials_df.select("trial_state")) == [("complete",)] * 4
    assert (
        list(json.loads((tmp_path / "best_params.json").read_text())) == plan.families
    )


def test_transformer_trial_resumes_from_last_completed_epoch(
    spark, tiny, tmp_path, monkeypatch
):
    candidate = Candidate(
        1, FT_TRANSFORMER, 0, '{"embed_dim": 4, "num_layers": 1, "epochs": 4}'
    )
    started_epochs = []
    run_epoch = transformer_training._run_epoch

    def fail_third_epoch_once(train, architecture, params, progress, seed):
        started_epochs.append(len(progress.history) + 1)
        if started_epochs == [1, 2, 3]:
            raise ConnectionError("simulated outage")
        return run_epoch(train, architecture, params, progress, seed)

    monkeypatch.setattr(transformer_training, "_run_epoch", fail_third_epoch_once)
    with split_examples(
        Inputs.in_folder(tiny).features(spark)[0], FEATURE_SPEC
    ) as split:
        search = HyperparameterSearch(split, str(tmp_path))
        search.run([candidate])
    assert search.outcomes[candidate].trial_state == "complete"
    assert started_epochs == [1, 2, 3, 3, 4]


def test_pipeline_trains_with_best_params_and_skips_tuning_on_rerun(
    spark, tiny, tmp_path, tried
):
    def run_pipeline():
        plan = SearchPlan(f"{tiny}/trial_queue.parquet")
        return (
            run_all_stages(spark, Inputs.in_folder(tiny), str(tmp_path), plan)
            .orderBy(FEATURE_SPEC.id)
            .toPandas()
        )

    votes, fit_count = run_pipeline(), len(tried)
    best_trials = {
        row["model_family"]: row
        for row in read_table(tmp_path, "trials").to_pylist()
        if row["is_best"]
    }
    params = json.loads((tmp_path / "best_params.json").read_text())
    assert params == {
        family: json.loads(best_trials[family]["params"]) for family in FAMILIES
    }
    best_trial_numbers = tuple(best_trials[family]["trial_no"] for family in FAMILIES)
    assert set(zip(votes.ft_trial, votes.gbt_trial, votes.logreg_trial)) == {
        best_trial_numbers
    }
    optimum = brute_force.LogisticOptimum(
        brute_force.load_feature_rows(tiny, True), params[LOGISTIC_REGRESSION]["C"]
    )
    assert list(votes.logreg_label) == list(
        optimum.logits(brute_force.load_feature_rows(tiny, False)) > 0
    )
    assert len(list(tmp_path.glob("submissions/model=*"))) == 4
    assert run_pipeline().equals(votes)
    assert len(tried) == fit_count


def test_adaptive_proposals_outperform_random_search():
    space = {
        "rate": LogUniform(1e-4, 100),
        "share": Uniform(0, 1),
        "depth": IntUniform(3, 12),
        "kind": Choice(("a", "b")),
    }

    def score(params: dict) -> float:
        errors = [
            math.log10(params["rate"]) / 6,
            params["share"] - 0.2,
            (params["depth"] - 9) / 10,
        ]
        return 0.1 * (params["kind"] == "b") - sum(error**2 for error in errors)

    def find_best_score(seed: int, adaptive: bool) -> float:
        rng, history = np.random.default_rng(seed), []
        for trial_no in range(30):
            params = propose(space, history if adaptive and trial_no >= 10 else [], rng)
            assert all(
                0 <= dist.position_of(params[name]) <= 1 for name, dist in space.items()
            )
            history.append((params, score(params)))
        return max(value for _, value in history)

    assert (
        sum(
            find_best_score(seed, True) > find_best_score(seed, False)
            for seed in range(40)
        )
        >= 28
    )


def test_proposals_for_full_search_spaces_depend_on_previous_scores():
    def get_proposals(direction: int) -> list[Candidate]:
        def fake_run(candidates: list[Candidate]) -> None:
            search.outcomes |= {
                c: TrialResult("complete", 0.5 + direction * c.trial_no / 99)
                for c in candidates
            }

        search = SimpleNamespace(seed=42, outcomes={}, run=fake_run)
        return adaptive_search(search)

    increasing = get_proposals(1)
    decreasing = get_proposals(-1)
    assert len(increasing) == 30 * len(FAMILIES)
    assert all(
        (left == right) == (left.trial_no < 10)
        for left, right in zip(increasing, decreasing)
    )


def test_adaptive_search_is_deterministic_and_resumable(spark, tiny, tmp_path, tried):
    plan = SearchPlan(adaptive=True, trials=2, spaces=COMPACT_SPACES)
    trials = run_tuning(spark, Inputs.in_folder(tiny), str(tmp_path), plan).toArrow()
    states = trials.select(["model_family", "trial_no", "trial_state"])
    assert_same_rows(
        states,
        [(family, trial_no, "complete") for family in FAMILIES for trial_no in (0, 1)],
    )
    assert_same_rows(
        run_tuning(spark, Inputs.in_folder(tiny), str(tmp_path), plan), trials
    )
    assert len(tried) == 6
