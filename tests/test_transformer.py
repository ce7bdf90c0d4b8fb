import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from tabvote import FeatureSpec
from tabvote.kernels.blocks import Block, FeatureLayout, cross_entropy, sigmoid
from tabvote.kernels.dropout import DropoutMaskGenerator
from tabvote.kernels.network import Architecture, Network, train_block
from tabvote.models.examples import Examples, split_examples
from tabvote.models.transformer import TransformerModel
from tabvote.models.transformer_training import (
    InvalidArchitectureError,
    TransformerParams,
    ft_fit,
    ft_fit_early_stop,
    plan_parallelism,
)
from tabvote.operators.metrics import accuracy
from tabvote.plans import training
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

ARCHITECTURE = Architecture(
    numeric=2, categories={"a": 3, "b": 2}, width=4, heads=2, inner_width=8, blocks=2
)
PARAMS = TransformerParams(
    embed_dim=8, num_heads=2, ff_dim_factor=2, num_layers=2, lr=0.003
)


@pytest.fixture(scope="module")
def labelled(spark, tiny):
    return Inputs.in_folder(tiny).features(spark)[0]


@pytest.fixture
def block():
    rng = np.random.default_rng(0)
    layout = FeatureLayout(
        np.zeros((2, 1)), np.ones((2, 1)), np.array([[3], [2]]), np.array([[1], [0]])
    )
    return Block(
        layout,
        rng.normal(size=(2, 6)),
        rng.integers(-1, 2, (2, 6)),
        rng.integers(0, 2, 6) * 1.0,
        (),
    )


@pytest.fixture
def weights():
    return np.random.default_rng(1).normal(
        0, 0.7, sum(map(math.prod, ARCHITECTURE.shapes().values()))
    )


def compute_loss_and_gradient(
    weights: np.ndarray, block: Block, dropout: float = 0.0
) -> tuple[float, np.ndarray]:
    network = Network(ARCHITECTURE, weights, dropout, np.random.default_rng(2))
    logits, backward = network.logits(*network.inputs(block))
    backward((sigmoid(logits) - block.labels) / block.rows)
    return cross_entropy(block.labels, logits).mean(), network.gradient


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradients_match_finite_differences(weights, block, dropout):
    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return compute_loss_and_gradient(perturbed_weights, block, dropout)[0]

    expected = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(weights))
    ]
    assert compute_loss_and_gradient(weights, block, dropout)[1] == pytest.approx(
        expected, abs=1e-5
    )
    assert np.count_nonzero(np.abs(expected) > 1e-4) > len(weights) / 2


def test_optimizer_steps_match_adamw(weights, block):
    state = np.stack([weights, 0 * weights, 0 * weights])
    expected = weights
    exp_avg = 0
    exp_avg_sq = 0
    network = Network(ARCHITECTURE, state[0], 0.0, np.random.default_rng(3))
    for step in (1, 2, 3):
        loss, gradient = compute_loss_and_gradient(expected, block)
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
        )
        expected = expected - 0.01 * (direction + 0.5 * expected)
        result = train_block(network, state[1:], step - 1, block, block.rows, 0.01, 0.5)
        assert result == pytest.approx((loss, step))
    assert state[0] == pytest.approx(expected, abs=1e-8)


def test_chunked_weight_updates_match_unchunked(monkeypatch, weights, block):
    def run_training() -> np.ndarray:
        state = np.stack([weights, weights / 10, weights**2])
        train_block(
            Network(ARCHITECTURE, state[0], 0.3, np.random.default_rng(3)),
            state[1:],
            7,
            block,
            2,
            0.1,
            0.5,
            2,
        )
        return state

    expected = run_training()
    monkeypatch.setattr("tabvote.kernels.network.ADAM_ENTRIES", 50)
    assert np.array_equal(run_training(), expected)


@pytest.mark.parametrize("earlier_draws", [0, 1])
@pytest.mark.parametrize("dropout", [0.05, 0.2357, 1 - 1e-12])
def test_dropout_masks_match_thresholded_random_floats(dropout, earlier_draws):
    reference_rng = np.random.default_rng(6)
    mask_rng = np.random.default_rng(6)
    mask_generator = DropoutMaskGenerator(dropout, mask_rng)
    for rng in (reference_rng, mask_rng):
        rng.random(earlier_draws, np.float32)
    for shape in [(3, 5), (0,), (7, 100_001), (2, 3, 4), (131_072,)]:
        assert np.array_equal(
            mask_generator.draw(shape),
            reference_rng.random(shape, np.float32) >= dropout,
        )


def tile_block(block: Block, times: int) -> Block:
    numbers = np.random.default_rng(4).normal(
        size=(len(block.numbers), times * block.rows)
    )
    return block._replace(
        numbers=numbers,
        codes=np.tile(block.codes, times),
        labels=np.tile(block.labels, times),
    )


def test_replicas_step_independently_and_averaged_model_trains_on_remaining_rows(
    weights, block
):
    block = tile_block(block, 3)

    def train_step(
        initial_state: np.ndarray, steps: int, indices: np.ndarray
    ) -> tuple[np.ndarray, float]:
        state = initial_state.copy()
        batch = Block(
            block.layout, *(values[..., indices] for values in block[1:4]), ()
        )
        network = Network(ARCHITECTURE, state[0], 0.0, np.random.default_rng(0))
        return (
            state,
            len(indices)
            * train_block(network, state[1:], steps, batch, 5, 0.01, 0.5)[0],
        )

    state = np.stack([weights, 0 * weights, 0 * weights])
    order = np.random.default_rng(3).permutation(18)
    states, losses = zip(
        *(train_step(state, 0, indices) for indices in np.split(order[:15], 3))
    )
    expected, last_loss = train_step(np.mean(states, axis=0), 1, order[15:])
    network = Network(ARCHITECTURE, state[0], 0.0, np.random.default_rng(3))
    result = train_block(network, state[1:], 0, block, 5, 0.01, 0.5, replicas=3)
    assert result == pytest.approx(((sum(losses) + last_loss) / 18, 2))
    assert state == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("replicas", [(), (3,)])
@pytest.mark.parametrize("features", [{}, {"numeric": 0}, {"categories": {}}])
def test_single_block_logits_and_gradients_match_without_tokenization(
    monkeypatch, features, replicas
):
    architecture = ARCHITECTURE._replace(blocks=1, **features)
    rng = np.random.default_rng(5)
    weights = rng.normal(
        0, 0.7, (*replicas, sum(map(math.prod, architecture.shapes().values())))
    )
    numbers = rng.normal(size=(*replicas, architecture.numeric, 70))
    d_logits = rng.normal(size=(*replicas, 70))
    categories = (rng.integers(0, 2, (*replicas, 2, 70)) + [[0], [3]])[
        ..., : len(architecture.categories), :
    ]

    def compute_logits_and_gradient() -> np.ndarray:
        network = Network(architecture, weights, 0.3, np.random.default_rng(2))
        logits, backward = network.logits(numbers, categories)
        backward(d_logits)
        return np.concatenate([logits, network.gradient], axis=-1)

    with monkeypatch.context() as patch:
        patch.setattr("tabvote.kernels.network.FEW_EMBEDDINGS", 0)
        expected = compute_logits_and_gradient()
    monkeypatch.delattr(Network, "_tokenize")
    assert compute_logits_and_gradient() == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
@pytest.mark.parametrize("replicas, batch_size", [(3, 5), (2, 1)])
@pytest.mark.parametrize(
    "shape", [{}, {"numeric": 0}, {"categories": {}}, {"heads": 1}, {"heads": 4}]
)
def test_single_block_replica_training_matches_general_path(
    monkeypatch, block, shape, replicas, batch_size, dropout
):
    architecture, block = ARCHITECTURE._replace(blocks=1, **shape), tile_block(
        block, 10
    )
    numeric = slice(architecture.numeric)
    categorical = slice(len(architecture.categories))
    layout = FeatureLayout(
        *(
            values[selector]
            for values, selector in zip(
                block.layout, (numeric, numeric, categorical, categorical)
            )
        )
    )
    block = Block(
        layout, block.numbers[numeric], block.codes[categorical], block.labels, ()
    )
    weights = np.random.default_rng(5).normal(
        0, 0.7, sum(map(math.prod, architecture.shapes().values()))
    )

    def run_training() -> list[float]:
        state = np.stack([weights, weights / 10, weights**2])
        network = Network(architecture, state[0], dropout, np.random.default_rng(2))
        return [
            *train_block(network, state[1:], 7, block, batch_size, 0.1, 0.5, replicas),
            *state.ravel(),
        ]

    with monkeypatch.context() as patch:
        patch.setattr("tabvote.kernels.network.FEW_EMBEDDINGS", 0)
        expected = run_training()
    monkeypatch.delattr(Network, "logits")
    assert run_training() == pytest.approx(expected, abs=1e-9)


def test_replicas_skip_per_embedding_query_and_key_projections(monkeypatch):
    architecture = ARCHITECTURE._replace(blocks=1)
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.7, sum(map(math.prod, architecture.shapes().values())))
    numbers = rng.normal(size=(3, 2, 7))
    categories = rng.integers(0, 2, (3, 2, 7)) + [[0], [3]]
    expected = np.stack(
        [
            Network(architecture, weights).logits(*inputs)[0]
            for inputs in zip(numbers, categories)
        ]
    )
    shapes, original_matmul = [], np.matmul

    def matmul_spy(*args, **kwargs) -> np.ndarray:
        shapes.append((product := original_matmul(*args, **kwargs)).shape)
        return product

    monkeypatch.setattr(np, "matmul", matmul_spy)
    replicas, _ = Network(architecture, weights, 0.0, rng).replicated(3, 7)
    assert replicas.logits(numbers, categories)[0] == pytest.approx(expected, abs=1e-12)
    per_embedding_dims = [
        shape[-2]
        for shape in shapes
        if shape[-1] == len(architecture.token_of_embeddings())
    ]
    assert sum(per_embedding_dims) == architecture.width + architecture.heads


@pytest.mark.parametrize("times", [32, 35])
@pytest.mark.parametrize(
    "shape", [{}, {"numeric": 0}, {"categories": {}}, {"heads": 1}, {"heads": 4}]
)
def test_fused_layers_match_unfused_logits_on_large_batches(
    monkeypatch, block, shape, times
):
    monkeypatch.setattr("tabvote.kernels.network.SCORING_ENTRIES", 0)
    architecture, block = ARCHITECTURE._replace(blocks=1, **shape), tile_block(
        block, times
    )
    numeric = slice(architecture.numeric)
    categorical = slice(len(architecture.categories))
    layout = FeatureLayout(
        *(
            values[selector]
            for values, selector in zip(
                block.layout, (numeric, numeric, categorical, categorical)
            )
        )
    )
    block = Block(
        layout, block.numbers[numeric], block.codes[categorical], block.labels, ()
    )
    weights = np.random.default_rng(5).normal(
        0, 0.7, sum(map(math.prod, architecture.shapes().values()))
    )
    network = Network(architecture, weights)
    expected, _ = network.logits(*network.inputs(block))
    monkeypatch.delattr(Network, "logits")
    assert network.predict(block) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("blocks", [1, 2, 3])
@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"numeric": 0},
        {"categories": {}},
        {"heads": 1},
        {"heads": 4},
        {"inner_width": 2},
    ],
)
def test_deep_network_scores_large_batches_without_tracking_gradients(
    monkeypatch, block, shape, blocks
):
    monkeypatch.setattr("tabvote.kernels.network.SCORING_ENTRIES", 0)
    monkeypatch.setattr("tabvote.kernels.network.FEW_EMBEDDINGS", 0)
    architecture, block = ARCHITECTURE._replace(blocks=blocks, **shape), tile_block(
        block, 200
    )
    numeric = slice(architecture.numeric)
    categorical = slice(len(architecture.categories))
    layout = FeatureLayout(
        *(
            values[selector]
            for values, selector in zip(
                block.layout, (numeric, numeric, categorical, categorical)
            )
        )
    )
    block = Block(
        layout, block.numbers[numeric], block.codes[categorical], block.labels, ()
    )
    block.numbers[:, :3] = 0, 1e6, -1e6
    weights = np.random.default_rng(5).normal(
        0, 0.7, sum(map(math.prod, architecture.shapes().values()))
    )
    network = Network(architecture, weights)
    expected, _ = network.logits(*network.inputs(block))
    monkeypatch.delattr(Network, "logits")
    assert network.predict(block) == pytest.approx(expected, abs=1e-12)


def test_inference_and_training_activations_match_inside_and_outside_grid(weights):
    network = Network(ARCHITECTURE, weights)
    x = np.append(np.arange(-9, 9, 1 / 1024), [1e300, -1e300, np.nan])
    expected = x * network.normal(x)[0]
    network.activate(x, np.empty((3, len(x))))
    assert x == pytest.approx(expected, rel=1e-14, abs=1e-14, nan_ok=True)


@pytest.mark.parametrize("blocks", [1, 2])
def test_peaked_attention_does_not_underflow_to_slow_subnormals(blocks):
    architecture = ARCHITECTURE._replace(blocks=blocks)
    rng = np.random.default_rng(5)
    weights = rng.normal(
        0, 0.7, sum(map(math.prod, architecture.shapes().values()))
    ).astype(np.float32)
    architecture.tensors(weights)["block0.k.weight"] *= 100
    numbers = rng.standard_normal((3, 2, 8), np.float32)
    categories = rng.integers(0, 2, (3, 2, 8)) + [[0], [3]]
    replicas, _ = Network(architecture, weights, 0.0, rng).replicated(3, 8)
    with np.errstate(under="raise"):
        logits, backward = replicas.logits(numbers, categories)
        backward(sigmoid(logits))
    assert np.isfinite(replicas.gradient).all() and replicas.gradient.any()


def test_shards_replicas_and_steps_scale_with_row_count():
    row_counts = [10**power for power in range(5, 10)]
    plans = [plan_parallelism(PARAMS, num_rows, 3000) for num_rows in row_counts]
    assert plans[:3] == [(4, 1), (12, 2), (12, 11)]
    assert 12 < plans[3].shards < plans[4].shards
    assert (
        np.diff(
            [num_rows / math.prod(plan) for num_rows, plan in zip(row_counts, plans)]
        )
        > 0
    ).all()
    assert plan_parallelism(PARAMS, 10**7, 1_000_000) == (120, 1)
    assert plan_parallelism(replace(PARAMS, shards=2), 10**7, 3000) == (2, 1)


def test_fit_is_independent_of_core_count(labelled, monkeypatch):
    def fit_and_predict(num_cores: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with Examples(labelled.repartition(num_cores), FEATURE_SPEC) as train:
            model, _ = ft_fit(train, replace(PARAMS, epochs=3))
        return collect_rows(model.transform(labelled).select(FEATURE_SPEC.id, "logit"))

    assert_same_rows(fit_and_predict(1), fit_and_predict(4), 1e-4)


@pytest.mark.parametrize("rows", [1000, 4000])
def test_sequential_steps_scale_with_row_count(spark, tmp_path, rows):
    df = spark.range(rows).selectExpr(
        "id", "double(id) AS x", "id % 3 AS kind", "id % 2 AS y"
    )
    with Examples(df, FeatureSpec("id", "y", ("x",), ("kind",))) as train:
        _, [epoch] = ft_fit(
            train,
            replace(PARAMS, epochs=1, shards=2, sync_steps=16),
            checkpoints=str(tmp_path),
        )
    [checkpoint_path] = tmp_path.glob("*/epoch-00001.npz")
    assert epoch.rows_seen == rows
    assert np.load(checkpoint_path)["steps"] == pytest.approx(
        rows / 2 / PARAMS.batch_size, abs=1.5
    )


def test_trained_network_is_saved_in_documented_layout(spark, tiny, labelled, tmp_path):
    with Examples(labelled, FEATURE_SPEC) as train:
        ft_fit(train, replace(PARAMS, epochs=2))[0].save(spark, str(tmp_path))
    network = brute_force.SavedWeights(str(tmp_path), PARAMS.num_heads)
    expected = [
        (row["passenger_id"], network.network_logit(row))
        for row in brute_force.load_feature_rows(tiny, True)
    ]
    scored_df = TransformerModel.load(spark, str(tmp_path)).transform(labelled)
    assert_same_rows(scored_df.select("passenger_id", "logit"), expected, 1e-8)


def test_fit_is_deterministic_after_cache_eviction_and_row_reordering(labelled):
    params = replace(PARAMS, epochs=2, shards=2, sync_steps=8)
    with Examples(labelled, FEATURE_SPEC) as train:
        _, history = ft_fit(train, params)
        train.spark.catalog.clearCache()
        assert ft_fit(train, params)[1] == history
        assert ft_fit(train, params, seed=7)[1] != history
    with Examples(
        labelled.repartition(3).sortWithinPartitions(FEATURE_SPEC.label),
        FEATURE_SPEC,
        train.encoding,
    ) as reordered:
        assert ft_fit(reordered, params)[1] == history
    assert [epoch.rows_seen for epoch in history] == [train.size] * 2


def test_restart_ignores_truncated_checkpoint(labelled, tmp_path):
    with Examples(labelled, FEATURE_SPEC) as train:
        baseline_model, baseline_history = ft_fit(train, replace(PARAMS, epochs=5))
        ft_fit(train, replace(PARAMS, epochs=3), checkpoints=str(tmp_path))
        # Truncate the last checkpoint to simulate a crash mid-write.
        [checkpoint_path] = tmp_path.glob("*/epoch-00003.npz")
        checkpoint_path.write_bytes(checkpoint_path.read_bytes()[:1000])
        resumed_model, history = ft_fit(
            train, replace(PARAMS, epochs=5), checkpoints=str(tmp_path)
        )
    assert [(epoch.epoch_no, epoch.attempt) for epoch in history] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert [epoch.train_loss for epoch in history] == [
        epoch.train_loss for epoch in baseline_history
    ]
    assert np.array_equal(resumed_model.weights, baseline_model.weights)


def test_replicated_fit_processes_all_rows_and_resumes_exactly(labelled, tmp_path):
    params = replace(PARAMS, num_layers=1, epochs=2, batch_size=4, sync_steps=4)
    with Examples(labelled, FEATURE_SPEC) as train:
        baseline_model, _ = ft_fit(train, params)
        ft_fit(train, replace(params, epochs=1), checkpoints=str(tmp_path))
        resumed_model, history = ft_fit(train, params, checkpoints=str(tmp_path))
    assert plan_parallelism(params, train.size, len(resumed_model.weights)) == (12, 3)
    assert [(epoch.attempt, epoch.rows_seen) for epoch in history] == [
        (1, train.size),
        (2, train.size),
    ]
    assert history[1].train_loss < history[0].train_loss
    assert np.array_equal(resumed_model.weights, baseline_model.weights)


def test_fit_ignores_checkpoints_from_different_data(labelled, tmp_path):
    with Examples(labelled, FEATURE_SPEC) as train, Examples(
        labelled.where("pclass > 1"), FEATURE_SPEC
    ) as subset:
        ft_fit(train, replace(PARAMS, epochs=1), checkpoints=str(tmp_path))
        _, history = ft_fit(
            subset, replace(PARAMS, epochs=2), checkpoints=str(tmp_path)
        )
    assert [(epoch.attempt, epoch.rows_seen) for epoch in history] == [
        (1, subset.size)
    ] * 2


def test_early_stopping_keeps_last_epoch_weights(labelled):
    with split_examples(labelled, FEATURE_SPEC) as split:
        model, history = ft_fit_early_stop(split, PARAMS, patience=2)
    assert (
        len(history) == min(history, key=lambda epoch: epoch.val_loss).epoch_no + 2 < 30
    )
    metrics = accuracy(
        model.transform(split.holdout.source),
        FEATURE_SPEC.label,
        "predicted",
        logit="logit",
    ).first()
    assert (metrics.log_loss, metrics.accuracy) == pytest.approx(
        (history[-1].val_loss, history[-1].val_accuracy)
    )


def test_holdout_curve_ends_when_patience_is_exhausted(spark, small):
    curve = training.ft_fit_early_stop(spark, small).toPandas().sort_values("epoch_no")
    assert list(curve.index[curve.is_best]) == [curve.val_loss.idxmin()]
    assert list(curve.epoch_no) == list(
        range(1, min(curve.epoch_no[curve.is_best].item() + 5, 30) + 1)
    )
    assert curve.val_accuracy.iloc[-1] >= 0.70


def test_interrupted_fit_resumes_without_losing_epochs(spark, tiny):
    history = (
        training.ft_fit_resume(spark, tiny)
        .toPandas()
        .set_index("epoch_no")
        .sort_index()
    )
    assert dict(history.attempt) == {
        epoch: 1 if epoch <= 10 else 2 for epoch in range(1, 31)
    }
    assert set(history.rows_seen) == {len(brute_force.load_feature_rows(tiny, True))}
    assert max(history.train_loss[11], history.train_loss[30]) < history.train_loss[1]


def test_invalid_parameters_are_rejected():
    with pytest.raises(InvalidArchitectureError):
        TransformerParams(embed_dim=18, num_heads=4, lr=-1)
    with pytest.raises(ValueError, match="lr"):
        TransformerParams(lr=-0.001)
