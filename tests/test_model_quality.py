"""Check tree and transformer quality against a logistic baseline and the holdout set, as neither has a unique solution."""

import numpy as np
import pytest

from tabvote.plans import training
from tabvote.plans.passengers import FEATURE_SPEC
from tabvote.spec import ENSEMBLE, FAMILIES
from tests import brute_force


@pytest.mark.parametrize(
    ("query", "data_dir", "allowance"),
    [
        (training.gbt_fit, "tiny", 1.05),
        (training.gbt_fit, "small", 1.05),
        (training.ft_fit, "tiny", 1.15),
        (training.ft_fit, "small", 1.05),
        (training.ft_fit, "medium", 1.05),
    ],
    indirect=["data_dir"],
)
def test_training_loss_is_within_tolerance_of_logistic_baseline(
    spark, query, data_dir, allowance
):
    rows = brute_force.load_feature_rows(data_dir, True)
    labels = brute_force.get_labels(rows)
    predictions = query(spark, data_dir).toPandas().sort_values("passenger_id")
    assert list(predictions.survived) == list(labels)
    assert list(predictions.predicted) == list(predictions.logit > 0)
    baseline_loss = brute_force.mean_log_loss(
        labels, brute_force.fit_logistic_optimum(data_dir).logits(rows)
    )
    assert (
        brute_force.mean_log_loss(labels, predictions.logit)
        <= allowance * baseline_loss
    )
    logit_by_features = {}
    for row, logit in zip(rows, predictions.logit):
        assert logit_by_features.setdefault(
            tuple(row[name] for name in FEATURE_SPEC.features), logit
        ) == pytest.approx(logit)


@pytest.mark.parametrize(
    ("data_dir", "agreement"), [("tiny", 0.80), ("small", 0.85)], indirect=["data_dir"]
)
@pytest.mark.parametrize("query", [training.gbt_submission, training.ft_submission])
def test_submission_mostly_agrees_with_logistic_baseline(
    spark, query, data_dir, agreement
):
    rows = brute_force.load_feature_rows(data_dir, False)
    submission = query(spark, data_dir).toPandas().sort_values("passenger_id")
    assert list(submission.passenger_id) == [row["passenger_id"] for row in rows]
    assert submission.probability.between(0, 1).all()
    assert list(submission.survived) == list(submission.probability > 0.5)
    assert (
        np.mean(
            submission.survived
            == (brute_force.fit_logistic_optimum(data_dir).logits(rows) > 0)
        )
        >= agreement
    )


def test_models_and_ensemble_meet_minimum_holdout_accuracy(spark, small):
    results = training.holdout_model_comparison(spark, small).collect()
    assert {result.model for result in results} == {*FAMILIES, ENSEMBLE}
    for result in results:
        assert result.holdout_rows == 2000
        assert result.accuracy == result.correct / 2000 >= 0.70


def test_ensemble_trains_and_predicts_on_small_edge_case_dataset(spark, awkward):
    votes = (
        training.train_predict_ensemble(spark, awkward)
        .toPandas()
        .sort_values("passenger_id")
    )
    expected = (
        brute_force.fit_logistic_optimum(awkward).logits(
            brute_force.load_feature_rows(awkward, False)
        )
        > 0
    )
    assert list(votes.logreg_label) == list(expected)
    assert votes.drop(columns="passenger_id").isin([0, 1]).all(axis=None)
    assert list(votes.survived) == list(
        votes.ft_label + votes.gbt_label + votes.logreg_label >= 2
    )
