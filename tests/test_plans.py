"""Check the physical plan properties that the queries need in order to scale."""

import re

import pytest

from tabvote.operators import completeness
from tabvote.plans import (
    encodings,
    epoch_log,
    score_log,
    scoring,
    splits,
    steps,
    trial_log,
)
from tabvote.plans.passengers import build_features, raw_passengers
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_scanned_columns(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    "query",
    [
        splits.stratified_split,
        splits.stratified_split_3way,
        encodings.design_matrix,
        encodings.holdout_encoding,
        scoring.logreg_predict,
        scoring.ft_tokenize,
    ],
)
def test_fitted_transform_is_jvm_only_projection(spark, tiny, query):
    assert not re.search(
        "Exchange|Join|Window|Python", get_physical_plan(query(spark, tiny))
    )


@pytest.mark.parametrize(
    "query",
    [
        score_log.majority_vote,
        score_log.align_predictions,
        trial_log.best_trial,
        trial_log.draw_candidates,
    ],
)
def test_log_query_partially_aggregates_before_single_shuffle(spark, tiny, query):
    result = query(spark, tiny)
    assert count_shuffles(result) == 1
    assert "partial_" in get_physical_plan(result)
    assert not re.search("Join|Window", get_physical_plan(result))


def test_scoring_scans_only_scoring_table_and_prunes_ticket_column(spark, tiny):
    [columns] = get_scanned_columns(scoring.logreg_predict(spark, tiny))
    assert not columns & {"survived", "ticket"}


def test_single_step_prunes_unused_columns(spark, tiny):
    assert (
        get_scanned_columns(steps.filled_fares(spark, tiny))
        == [{"passenger_id", "pclass", "fare"}] * 2
    )


def test_completeness_check_skips_always_imputed_features(spark, tiny, monkeypatch):
    counts = []
    count_missing = completeness._count_missing
    monkeypatch.setattr(
        completeness,
        "_count_missing",
        lambda *args: counts.append(count_missing(*args)) or counts[-1],
    )
    build_features(raw_passengers(spark, tiny))
    assert (
        get_scanned_columns(counts[0])
        == [{"pclass", "sex", "sibsp", "parch", "fare"}] * 2
    )


def test_validation_phase_filter_is_pushed_down(spark, tiny):
    assert "EqualTo(phase,val)" in get_physical_plan(
        epoch_log.early_stop_epoch(spark, tiny)
    )


def test_ensemble_uses_single_python_eval_node(spark, tiny):
    plan = get_physical_plan(scoring.evaluate_saved_models(spark, tiny))
    assert (
        plan.count("EvalPython"),
        plan.count("sum_of_trees"),
        plan.count("network_logit"),
    ) == (1, 1, 1)


def test_permuted_rows_are_aggregated_before_exploding_by_model(spark, tiny):
    plan = get_physical_plan(scoring.feature_importance(spark, tiny))
    scoring_to_aggregate_plan = plan.partition("ArrowEvalPython")[0].rpartition(
        "HashAggregate"
    )[2]
    assert "Generate" not in scoring_to_aggregate_plan
    assert "lambdafunction" not in plan
