import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabvote.kernels.blocks import FeatureLayout
from tabvote.kernels.leaves import Node
from tabvote.models.base import ModelNotFoundError
from tabvote.models.ensemble import Ensemble
from tabvote.models.trees import TreeModel
from tabvote.operators.dictionaries import InlineVocabulary
from tabvote.operators.encoding import FeatureEncoding, ColumnScaler
from tabvote.operators.importance import with_permuted_features
from tabvote.plans import scoring
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.spec import ENSEMBLE, FAMILIES
from tests import brute_force
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, create_df, read_table

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["tiny", "awkward"], indirect=True
)


@parametrize_data_dirs
def test_encoder_matches_per_token_reference(spark, data_dir):
    network = brute_force.SavedWeights(data_dir)
    rows = brute_force.load_feature_rows(data_dir, False)
    expected = [(row["passenger_id"], network.embedding(row)) for row in rows]
    assert_same_rows(scoring.ft_encode(spark, data_dir), expected, 1e-8)


@parametrize_data_dirs
def test_transformer_predictions_match_per_token_reference(spark, data_dir):
    network = brute_force.SavedWeights(data_dir)
    rows = brute_force.load_feature_rows(data_dir, False)
    logits = {row["passenger_id"]: network.network_logit(row) for row in rows}
    expected = [
        (passenger_id, z, 1 / (1 + np.exp(-z)), int(z > 0))
        for passenger_id, z in logits.items()
    ]
    assert_same_rows(scoring.ft_predict(spark, data_dir), expected, 1e-8)


@parametrize_data_dirs
def test_ensemble_prediction_matches_majority_vote(spark, data_dir):
    rows = brute_force.load_feature_rows(data_dir, False)
    expected = [
        (row["passenger_id"], *labels)
        for row, labels in zip(rows, brute_force.predict_saved_labels(data_dir, rows))
    ]
    assert_same_rows(scoring.ensemble_predict(spark, data_dir), expected)


@parametrize_data_dirs
def test_evaluation_counts_every_labelled_row(spark, data_dir):
    rows = brute_force.load_feature_rows(data_dir, True)
    labels = brute_force.get_labels(rows)
    logits = brute_force.predict_saved_logits(data_dir, rows).T
    correct_counts = [
        int((predicted == labels).sum())
        for predicted in (*(logits > 0), (logits > 0).sum(0) >= 2)
    ]
    losses = [*(brute_force.mean_log_loss(labels, z) for z in logits), None]
    model_metrics = zip((*FAMILIES, ENSEMBLE), correct_counts, losses)
    expected = [
        (model, len(rows), correct, correct / len(rows), loss)
        for model, correct, loss in model_metrics
    ]
    assert_same_rows(scoring.evaluate_saved_models(spark, data_dir), expected, 1e-8)


def test_scores_do_not_depend_on_batches_or_partitions(spark, tiny, settings):
    ensemble = Ensemble.load(spark, tiny)
    features = Inputs.in_folder(tiny).features(spark)[1]
    expected = ensemble.transform(features).toArrow()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_same_rows(ensemble.transform(features.repartition(5)), expected, 1e-12)


def build_random_tree(
    rng: np.random.Generator, depth: int, nodes: list[Node]
) -> list[Node]:
    node_idx = len(nodes)
    nodes.append(Node(leaf_value=rng.normal()))
    if depth and rng.random() < 0.95:
        left = len(nodes)
        right = len(build_random_tree(rng, depth - 1, nodes))
        build_random_tree(rng, depth - 1, nodes)
        if rng.random() < 0.7:
            nodes[node_idx] = Node(
                str(rng.choice(["x", "y"])), float(rng.integers(20)), None, left, right
            )
        else:
            nodes[node_idx] = Node(
                "kind",
                None,
                [kind for kind in "abcd" if rng.random() < 0.5],
                left,
                right,
            )
    return nodes


def test_random_trees_match_reference_traversal_and_round_trip(spark, tmp_path):
    rng = np.random.default_rng(1)
    trees = {
        10 * i: build_random_tree(rng, depth, [])
        for i, depth in enumerate([0, 1, 6, 8, 9])
    }
    assert max(map(len, trees.values())) > 4 * 64
    rows = [
        {"id": i, "x": i % 21, "y": i / 25, "kind": "abcde"[i % 5]} for i in range(500)
    ]
    reference_trees = [[node._asdict() for node in nodes] for nodes in trees.values()]
    expected = [
        (row["id"], brute_force.sum_leaf_values(reference_trees, row)) for row in rows
    ]

    model = TreeModel(
        FeatureEncoding(
            (ColumnScaler("x"), ColumnScaler("y")),
            (InlineVocabulary("kind", tuple("abcd")),),
        ),
        trees,
    )
    model.save(spark, str(tmp_path))
    for scorer in (model, TreeModel.load(spark, str(tmp_path))):
        assert_same_rows(
            scorer.transform(spark.createDataFrame(rows)).select("id", "logit"),
            expected,
        )


def test_single_leaf_trees_predict_constant(spark, tmp_path):
    single_leaf_trees = {1: [Node(leaf_value=0.5)], 2: [Node(leaf_value=-2.0)]}
    TreeModel(FeatureEncoding((), ()), single_leaf_trees).save(spark, str(tmp_path))
    scored_df = TreeModel.load(spark, str(tmp_path)).transform(spark.range(3))
    assert_same_rows(scored_df.select("logit", "predicted"), [(-1.5, 0)] * 3)


def test_load_error_names_missing_model_or_tensor(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved_"):
        Ensemble.load(spark, str(tmp_path))
    data_dir = write_edge_case_tables(tmp_path, tiny)
    weights = read_table(data_dir, "saved_weights")
    pq.write_table(
        weights.filter(pc.field("tensor") != "block1.ff2.bias"),
        tmp_path / "saved_weights.parquet",
    )
    with pytest.raises(ModelNotFoundError, match="block1.ff2.bias"):
        scoring.ensemble_predict(spark, data_dir)


def test_permutation_importance_rotates_each_feature_by_half_the_rows(spark, awkward):
    rows = brute_force.load_feature_rows(awkward, True)
    labels = brute_force.get_labels(rows)
    rotated_rows = rows[len(rows) // 2 :] + rows[: len(rows) // 2]

    def compute_metrics(feature_rows: list[dict]) -> list[tuple]:
        logits = brute_force.predict_saved_logits(awkward, feature_rows).T
        predictions = [*(logits > 0), (logits > 0).sum(0) >= 2]
        losses = [
            brute_force.mean_log_loss(labels, model_logits) for model_logits in logits
        ] + [None]
        return [
            (np.mean(predicted == labels), loss)
            for predicted, loss in zip(predictions, losses)
        ]

    expected = []
    for feature in FEATURE_SPEC.features:
        permuted_metrics = compute_metrics(
            [
                row | {feature: rotated[feature]}
                for row, rotated in zip(rows, rotated_rows)
            ]
        )
        for model, baseline, permuted in zip(
            [*FAMILIES, ENSEMBLE], compute_metrics(rows), permuted_metrics
        ):
            expected.append(
                (
                    model,
                    feature,
                    len(rows),
                    baseline[0],
                    permuted[0],
                    baseline[1],
                    permuted[1],
                )
            )
    assert_same_rows(scoring.feature_importance(spark, awkward), expected, 1e-7)


def test_noop_permutation_adds_no_rows(spark):
    df = create_df(
        spark,
        "id int, a int, b string",
        (1, 5, "x"),
        (2, None, "x"),
        (3, 5, "y"),
        (4, None, "x"),
    )
    assert sorted(
        map(tuple, with_permuted_features(df, "id", ["a", "b"]).collect())
    ) == [
        (1, 5, "x", [None, "a"]),
        (1, 5, "y", ["b"]),
        (2, None, "x", [None, "a", "b"]),
        (3, 5, "x", ["b"]),
        (3, 5, "y", [None, "a"]),
        (4, None, "x", [None, "a", "b"]),
    ]


def test_permutation_handles_null_or_duplicate_ids_and_null_or_empty_values(spark):
    df = create_df(
        spark,
        "id int, a double, b string",
        (None, None, ""),
        (1, 2.0, None),
        (1, 2.0, None),
    )
    expected = [
        (None, None, "", [None]),
        (None, 2.0, "", ["a"]),
        (None, None, None, ["b"]),
        (1, 2.0, None, [None, "a", "b"]),
        (1, 2.0, None, [None]),
        (1, None, None, ["a"]),
        (1, 2.0, "", ["b"]),
    ]
    assert_same_rows(with_permuted_features(df, "id", ["a", "b"]), expected)
    assert with_permuted_features(df.limit(0), "id", ["a", "b"]).isEmpty()


def test_evaluation_excludes_unlabelled_rows_and_keeps_null_group(spark, tiny):
    ensemble = Ensemble.load(spark, tiny)
    features = Inputs.in_folder(tiny).features(spark)[0].drop(FEATURE_SPEC.label)
    labels = create_df(
        spark,
        "part string, truth int",
        (None, 0),
        (None, 1),
        (None, None),
        ("unlabelled", None),
    )
    df = features.limit(1).crossJoin(labels)
    results = ensemble.evaluate(df, "truth", ["part"])
    assert results.columns == [
        "model",
        "part",
        "scored_rows",
        "correct",
        "accuracy",
        "log_loss",
    ]
    expected = [
        (model, None, 2, 1, 0.5, model == ENSEMBLE) for model in (*FAMILIES, ENSEMBLE)
    ]
    assert_same_rows(
        results.withColumn("log_loss", results.log_loss.isNull()), expected
    )
    assert ensemble.evaluate(df.limit(0), "truth").isEmpty()


def test_large_vocabulary_codes_do_not_overflow():
    layout = FeatureLayout(
        np.zeros((0, 1)), np.ones((0, 1)), np.array([[40_000]]), np.array([[0]])
    )
    assert layout.block(pa.array([[39_999.0, 1.0]])).codes.tolist() == [[39_999]]
