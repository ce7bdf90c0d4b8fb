import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tabvote import FeatureSpec
from tabvote.kernels.blocks import Block, FeatureLayout
from tabvote.kernels.linear import compute_newton_statistics
from tabvote.models import examples, linear
from tabvote.models.examples import Examples
from tabvote.models.linear import LinearModel, LogisticParams, logreg_fit
from tabvote.plans import training
from tests import brute_force
from tests.support import assert_same_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["small", "awkward"], indirect=True
)

SPEC = FeatureSpec("id", "y", ("x", "constant"), ("kind",))


@pytest.fixture
def rows(spark):
    noise = pmod(F.hash("id"), lit(100)) / 25
    x = col("id") % 7
    return spark.range(5000).select(
        "id",
        x.alias("x"),
        lit(0.1).alias("constant"),
        (col("id") % 11).alias("kind"),
        (x > 1 + noise).alias("y"),
    )


@parametrize_data_dirs
def test_weights_match_regularized_optimum(spark, data_dir):
    optimum = brute_force.fit_logistic_optimum(data_dir)
    slots = [*range(len(optimum.terms) - 1), -1]
    assert_same_rows(
        training.logreg_fit(spark, data_dir),
        list(zip(slots, optimum.terms, optimum.weights)),
        1e-6,
    )


@parametrize_data_dirs
def test_submission_probabilities_match_reference(spark, data_dir):
    unlabelled_rows = brute_force.load_feature_rows(data_dir, False)
    logits = brute_force.fit_logistic_optimum(data_dir).logits(unlabelled_rows)
    expected = [
        (row["passenger_id"], 1 / (1 + np.exp(-z)), int(z > 0))
        for row, z in zip(unlabelled_rows, logits)
    ]
    assert_same_rows(training.logreg_submission(spark, data_dir), expected, 1e-6)


def test_batched_newton_statistics_share_term_products(monkeypatch):
    rng = np.random.default_rng(0)
    layout = FeatureLayout(
        np.ones((2, 1)),
        np.full((2, 1), 2.0),
        np.array([[3], [2]]),
        np.array([[1], [0]]),
    )
    codes = rng.integers(-1, 2, (2, 2500))
    labels = rng.integers(0, 2, 2500) * 1.0
    block = Block(layout, rng.normal(size=(2, 2500)), codes, labels, ())
    weights = rng.normal(size=(30, 8))
    expected = np.concatenate(
        [
            compute_newton_statistics(block, model_weights[None])
            for model_weights in weights
        ]
    )
    monkeypatch.delattr("tabvote.kernels.linear._hessians_one_by_one")
    assert compute_newton_statistics(block, weights) == pytest.approx(
        expected, abs=1e-9
    )


def test_high_cardinality_mllib_fallback_matches_newton_solver(rows, monkeypatch):
    with Examples(rows, SPEC) as train:
        newton_model = logreg_fit(train, LogisticParams(C=0.5))
        monkeypatch.setattr(linear, "MAX_NEWTON_TERMS", 0)
        mllib_model = logreg_fit(train, LogisticParams(C=0.5))
    assert mllib_model.weights == pytest.approx(newton_model.weights, abs=1e-3)


def test_executor_aggregation_matches_driver_aggregation(rows, monkeypatch):
    with Examples(rows, SPEC) as train:
        driver_model = logreg_fit(train, LogisticParams())
        for name, value in {
            "MAX_FETCHED_VALUES": 1,
            "CHUNK_VALUES": 50,
            "CHUNKS_PER_GROUP": 2,
        }.items():
            monkeypatch.setattr(examples, name, value)
        assert logreg_fit(train, LogisticParams()).weights == pytest.approx(
            driver_model.weights, abs=1e-9
        )


def test_model_converges_on_separable_data_and_round_trips(spark, rows, tmp_path):
    separable_df = rows.withColumn("y", (col("x") > 2).cast("int"))
    with Examples(separable_df, SPEC) as train:
        logreg_fit(train, LogisticParams(C=100)).save(spark, str(tmp_path))
    assert (
        LinearModel.load(spark, str(tmp_path))
        .transform(separable_df)
        .where("predicted <> y")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("label", "message"),
    [("1", "only one value"), ("id % 3", "0 or 1"), ("nullif(id % 3, 2)", "0 or 1")],
)
def test_fit_rejects_invalid_labels(rows, label, message):
    with pytest.raises(ValueError, match=message), Examples(
        rows.withColumn("y", expr(label)), SPEC
    ) as train:
        logreg_fit(train, LogisticParams())
