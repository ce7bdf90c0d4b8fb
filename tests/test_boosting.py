import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tabvote import FeatureSpec
from tabvote.kernels.histograms import WHOLE, HistogramRequest, TreeRoutingTable
from tabvote.models import boosting
from tabvote.models.boosting import Booster, BoostingParams, gbt_fit, gbt_fit_early_stop
from tabvote.models.examples import Examples, split_examples
from tabvote.models.trees import TreeModel
from tabvote.operators.metrics import accuracy
from tabvote.plans import training
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.spec import BOOSTED_TREES
from tests import brute_force
from tests.support import load_saved_params


@pytest.fixture(scope="module")
def labelled(spark, tiny):
    return Inputs.in_folder(tiny).features(spark)[0]


def test_routing_table_maps_rows_to_leaf_values_at_any_depth():
    # The root sends bin 2 of feature 1 to a leaf, and the other bins to a node that splits on feature 0.
    features = np.array([1, 0, WHOLE, WHOLE, WHOLE])
    offsets = np.array([0, 3, 5, 6, 7])
    tree = TreeRoutingTable(
        features,
        offsets,
        np.array([1, 1, 2, 3, 4, 2, 3, 4], np.uint8),
        np.array([0, 0, 0.5, -1, 2]),
        2,
    )
    bins = np.array([[0, 1, 0, 1, 0, 1], [0, 0, 1, 1, 2, 2], [0] * 6], np.uint16)
    assert tree.leaves(bins).tolist() == [3, 4, 3, 4, 2, 2]
    assert tree.outputs(bins).tolist() == [-1, 2, -1, 2, 0.5, 0.5]
    assert TreeRoutingTable.constant(0.25).leaves(bins).tolist() == [0] * 6
    assert TreeRoutingTable.constant(0.25).outputs(bins).tolist() == [0.25] * 6
    assert tree.outputs(bins[:, :0]).tolist() == []


@pytest.mark.parametrize(
    "rows, histograms", [(0, 5), (50, 5), (1000, 3), (1_000_000, 1)]
)
def test_low_cardinality_features_share_histogram_with_correct_sums(
    monkeypatch, rows, histograms
):
    rng = np.random.default_rng(0)
    bins_per_feature = [2, 300, 3, 4, 5]
    bins = np.array(
        [rng.integers(0, n_bins, rows) for n_bins in (*bins_per_feature, 1)], np.uint16
    )
    derivatives = rng.normal(size=(2, rows))
    stump = TreeRoutingTable(
        np.array([0, WHOLE, WHOLE]),
        np.array([0, 2, 3]),
        np.array([1, 2, 1, 2]),
        np.zeros(3),
        1,
    )
    right_mask = bins[0] == 1
    expected = [
        np.concatenate(
            [
                np.bincount(values[right_mask], weights[right_mask], n_bins)
                for values, n_bins in zip(bins, bins_per_feature)
            ]
        )
        for weights in (*derivatives, np.ones(rows))
    ]
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    sums = HistogramRequest(stump, [2], range(5), bins_per_feature, 1.0, 0).answer(
        bins, np.zeros(rows, np.uint64), derivatives
    )
    assert sums == pytest.approx(np.array(expected)[:, None], abs=1e-8)
    assert len(calls) == 3 * histograms


def test_trees_respect_size_limits(spark, tiny, labelled, tmp_path):
    params = BoostingParams(
        n_estimators=4,
        num_leaves=12,
        max_depth=6,
        min_child_samples=45,
        colsample_bytree=0.6,
    )
    with Examples(labelled, FEATURE_SPEC) as train:
        gbt_fit(train, params).save(spark, str(tmp_path))
    trees = brute_force.read_trees(str(tmp_path))
    rows = brute_force.load_feature_rows(tiny, True)
    assert len(trees) == 4
    for nodes in trees:
        rows_per_leaf = Counter(id(brute_force.find_leaf(nodes, row)) for row in rows)
        assert (
            2
            <= len(rows_per_leaf)
            == sum(node["feature"] is None for node in nodes)
            <= 12
        )
        assert min(rows_per_leaf.values()) >= 45


@pytest.mark.parametrize("trees_per_pass", [1, 6])
def test_exported_trees_reproduce_losses_from_stored_margins(
    labelled, monkeypatch, trees_per_pass
):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    params = BoostingParams(n_estimators=5, max_depth=3, trees_per_pass=trees_per_pass)
    with Examples(labelled, FEATURE_SPEC) as train:
        rounds = list(Booster(train, params.max_bin).rounds(params))
        scores = TreeModel(
            train.encoding, {tree.tree_no: tree.nodes for tree in rounds}
        ).round_scores(train.packs)
    assert [tree.train_loss for tree in rounds] == pytest.approx(
        [score.log_loss for score in scores]
    )


def test_first_tree_is_scaled_by_learning_rate(labelled):
    with Examples(labelled, FEATURE_SPEC) as train:
        prior = math.log(train.positives / (train.size - train.positives))
        low_lr_tree, high_lr_tree = (
            gbt_fit(train, BoostingParams(1, lr, max_depth=2)).trees[1]
            for lr in (0.01, 0.3)
        )
    steps = [
        [node.leaf_value - prior for node in tree if node.feature is None]
        for tree in (low_lr_tree, high_lr_tree)
    ]
    assert steps[1] == pytest.approx([30 * step for step in steps[0]]) and all(steps[0])


@pytest.mark.parametrize("max_bin", [4, 255])
def test_numeric_binning_respects_max_bin(spark, max_bin):
    df = spark.range(1000).selectExpr(
        "id", "double(id div 10) AS x", "id div 10 >= 37 AS y"
    )
    with Examples(df, FeatureSpec("id", "y", ("x",), ())) as train:
        booster = Booster(train, max_bin)
        [[root, *_]] = booster.fit(
            BoostingParams(1, max_depth=1, max_bin=max_bin)
        ).trees.values()
    assert len(booster.binning.edges[0]) == min(max_bin - 1, 100)
    assert (root.threshold == 36) == (max_bin == 255)


def test_row_subsampling_requires_subsample_freq(labelled):
    with Examples(labelled, FEATURE_SPEC) as train:
        booster = Booster(train, 255)
        params = BoostingParams(1, max_depth=1)
        assert (
            booster.fit(replace(params, subsample=0.5)).trees
            == booster.fit(params).trees
        )
        assert (
            booster.fit(replace(params, subsample=0.5, subsample_freq=1)).trees
            != booster.fit(params).trees
        )


def test_categorical_splits_use_category_subsets(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 6 AS kind", "'same' AS single", "id % 6 IN (0, 3, 5) AS y"
    )
    with Examples(df, FeatureSpec("id", "y", (), ("kind", "single"))) as train:
        [[root, *_]] = gbt_fit(
            train, BoostingParams(n_estimators=1, max_depth=1)
        ).trees.values()
    assert root.left_values in (["0", "3", "5"], ["1", "2", "4"])


def test_early_stopping_truncates_model_to_best_round(labelled, monkeypatch):
    calls, original_run_pass = [], Booster._run_pass
    monkeypatch.setattr(
        Booster, "_run_pass", lambda *args: calls.append(1) or original_run_pass(*args)
    )
    params = BoostingParams(
        n_estimators=2000, learning_rate=1.0, max_depth=3, min_child_samples=2
    )
    with split_examples(labelled, FEATURE_SPEC) as split:
        model, scores = gbt_fit_early_stop(split, params, patience=3)
    best = min(scores, key=lambda score: score.log_loss)
    assert [score.tree_no for score in scores] == list(range(1, best.tree_no + 4))
    assert len(model.trees) == best.tree_no
    assert len(calls) <= len(scores) + params.max_depth
    metrics = accuracy(
        model.transform(split.holdout.source),
        FEATURE_SPEC.label,
        "predicted",
        logit="logit",
    ).first()
    assert (metrics.log_loss, metrics.accuracy) == pytest.approx(
        (best.log_loss, best.accuracy)
    )


def test_validation_curve_covers_all_rounds_and_flags_best(spark, small):
    curve = training.gbt_fit_early_stop(spark, small).toPandas().sort_values("round_no")
    assert list(curve.round_no) == list(
        range(1, load_saved_params(small)["boosted_trees"]["n_estimators"] + 1)
    )
    assert list(curve.index[curve.is_best]) == [curve.val_loss.idxmin()]
    assert curve.val_accuracy[curve.is_best].item() >= 0.70


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_regularised_trees_have_expected_leaf_values_and_positive_split_gains(
    spark, data_dir
):
    rows = brute_force.load_feature_rows(data_dir, True)
    learning_rate = load_saved_params(data_dir)[BOOSTED_TREES]["learning_rate"]
    labels = brute_force.get_labels(rows)
    prior = math.log(labels.mean() / (1 - labels.mean()))
    logits = np.full(len(rows), prior)

    def compute_regularised_grad_hess(mask: np.ndarray) -> tuple[float, float]:
        p = 1 / (1 + np.exp(-logits[mask]))
        gradient = (p - labels[mask]).sum()
        return np.sign(gradient) * max(abs(gradient) - 10, 0), (p * (1 - p)).sum() + 10

    def compute_leaf_gain(mask: np.ndarray) -> float:
        gradient, hessian = compute_regularised_grad_hess(mask)
        return gradient**2 / hessian

    trees = (
        training.gbt_penalised_trees(spark, data_dir)
        .orderBy("tree_no")
        .toArrow()
        .to_pylist()
    )
    assert [tree["tree_no"] for tree in trees] == list(range(1, 31))
    for tree in trees:
        nodes, bias, node_masks = tree["nodes"], prior * (tree["tree_no"] == 1), {}
        leaves = [brute_force.find_leaf(nodes, row) for row in rows]
        for node_index, node in reversed(list(enumerate(nodes))):
            if node["feature"] is None:
                node_masks[node_index] = np.array([leaf is node for leaf in leaves])
                gradient, hessian = compute_regularised_grad_hess(
                    node_masks[node_index]
                )
                assert node["leaf_value"] - bias == pytest.approx(
                    -learning_rate * gradient / hessian, abs=1e-9
                )
            else:
                left_mask = node_masks[node["left_node"]]
                right_mask = node_masks[node["right_node"]]
                node_masks[node_index] = left_mask | right_mask
                assert compute_leaf_gain(left_mask) + compute_leaf_gain(
                    right_mask
                ) > compute_leaf_gain(left_mask | right_mask)
        logits += [leaf["leaf_value"] - bias for leaf in leaves]
        assert tree["train_loss"] == pytest.approx(
            brute_force.mean_log_loss(labels, logits)
        )
    baseline_loss = brute_force.mean_log_loss(
        labels, brute_force.fit_logistic_optimum(data_dir).logits(rows)
    )
    assert len(rows) < 5000 or trees[-1]["train_loss"] <= 1.05 * baseline_loss
