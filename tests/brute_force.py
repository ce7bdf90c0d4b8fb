"""Naive reference implementations of the models, evaluated row by row and token by token, to validate the library."""

import math

import numpy as np

from tabvote.plans.passengers import FEATURE_SPEC
from tabvote.plans.preparation_sql import FEATURES
from tests.support import run_duckdb_query, read_table, load_saved_params


def load_feature_rows(data_dir: str, is_train: bool) -> list[dict]:
    return run_duckdb_query(
        data_dir, f"FROM ({FEATURES}) WHERE is_train = {is_train} ORDER BY passenger_id"
    ).to_pylist()


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["survived"] for row in rows])


def mean_log_loss(labels, logits) -> float:
    return float(np.mean(np.logaddexp(0, logits) - np.multiply(labels, logits)))


class LogisticOptimum:
    """L2-regularised logistic regression, fitted with Newton's method on a dense in-memory matrix."""

    def __init__(self, rows: list[dict], c: float):
        numeric = self._numbers(rows)
        self.means = numeric.mean(0)
        self.deviations = np.where(np.ptp(numeric, 0) > 0, numeric.std(0), 1)
        self.categories = [
            (name, value)
            for name in FEATURE_SPEC.categorical
            for value in sorted({r[name] for r in rows})
        ]
        self.terms = [
            *FEATURE_SPEC.numeric,
            *(f"{name}={value}" for name, value in self.categories),
            "intercept",
        ]
        design = self._design(rows)
        labels = get_labels(rows)
        penalty = np.diag([1.0] * (len(self.terms) - 1) + [0.0])
        self.weights = np.zeros(len(self.terms))
        for _ in range(25):
            p = 1 / (1 + np.exp(-design @ self.weights))
            gradient = penalty @ self.weights + c * design.T @ (p - labels)
            self.weights -= np.linalg.solve(
                penalty + c * (design.T * p * (1 - p)) @ design, gradient
            )
        assert np.abs(gradient).max() < 1e-6

    def logits(self, rows: list[dict]) -> np.ndarray:
        return self._design(rows) @ self.weights

    @staticmethod
    def _numbers(rows: list[dict]) -> np.ndarray:
        return np.array([[row[name] for name in FEATURE_SPEC.numeric] for row in rows])

    def _design(self, rows: list[dict]) -> np.ndarray:
        scaled = (self._numbers(rows) - self.means) / self.deviations
        one_hot = [[r[name] == value for name, value in self.categories] for r in rows]
        return np.column_stack([scaled, one_hot, np.ones(len(rows))])


def fit_logistic_optimum(data_dir: str) -> LogisticOptimum:
    """The optimum on all labelled rows, with the C of the parameter file."""
    return LogisticOptimum(
        load_feature_rows(data_dir, True),
        load_saved_params(data_dir)["logistic_regression"]["C"],
    )


def sum_leaf_values(trees: list[list[dict]], row: dict) -> float:
    return sum(find_leaf(nodes, row)["leaf_value"] for nodes in trees)


def find_leaf(nodes: list[dict], row: dict) -> dict:
    node = nodes[0]
    while node["feature"] is not None:
        value = row[node["feature"]]
        goes_left = (
            value <= node["threshold"]
            if node["left_values"] is None
            else str(value) in node["left_values"]
        )
        node = nodes[node["left_node"] if goes_left else node["right_node"]]
    return node


def read_trees(folder: str) -> list[list[dict]]:
    return read_table(folder, "saved_trees").sort_by("tree_no")["nodes"].to_pylist()


class SavedWeights:
    """Reference inference for the linear model and neural network saved in a model directory."""

    def __init__(self, folder: str, heads: int = 4):
        self.heads = heads
        self.inputs = read_table(folder, "saved_inputs").sort_by("slot").to_pylist()
        rows = read_table(folder, "saved_weights").to_pylist()
        self.tensors = {
            row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in rows
        }

    def linear_logit(self, row: dict) -> float:
        values = []
        for spec in self.inputs:
            value = row[spec["feature"]]
            values += [str(value) == c for c in spec["categories"]] or [
                (value - spec["center"]) / spec["spread"]
            ]
        return self._dense("logreg", np.array(values, float)).item()

    def embedding(self, row: dict) -> list[float]:
        tokens = [
            self.tensors["cls"],
            *(self._token(spec, row[spec["feature"]]) for spec in self.inputs),
        ]
        block = 0
        while f"block{block}.q.weight" in self.tensors:
            tokens = self._block(f"block{block}", tokens)
            block = block + 1
        return tokens[0].tolist()

    def network_logit(self, row: dict) -> float:
        return self._dense(
            "head.out",
            np.maximum(self._norm("head.norm", np.array(self.embedding(row))), 0),
        ).item()

    def _token(self, spec: dict, value) -> np.ndarray:
        if categories := spec["categories"]:
            code = (
                categories.index(str(value))
                if str(value) in categories
                else spec["default_code"]
            )
            return self.tensors[f"cat.{spec['feature']}"][code]
        scaled = (value - spec["center"]) / spec["spread"]
        return (
            scaled * self.tensors["num.weight"][spec["slot"]]
            + self.tensors["num.bias"][spec["slot"]]
        )

    def _block(self, name: str, tokens: list[np.ndarray]) -> list[np.ndarray]:
        q, k, v = (
            np.array([self._dense(f"{name}.{layer}", token) for token in tokens])
            for layer in "qkv"
        )
        head_dim = len(tokens[0]) // self.heads
        outputs = []
        for query, token in zip(q, tokens):
            context = []
            for head in (
                slice(start, start + head_dim)
                for start in range(0, len(token), head_dim)
            ):
                scores = np.exp(k[:, head] @ query[head] / math.sqrt(head_dim))
                context.extend(scores / scores.sum() @ v[:, head])
            x = self._norm(f"{name}.norm1", token + self._dense(f"{name}.out", context))
            hidden = [
                u * (1 + math.erf(u / math.sqrt(2))) / 2
                for u in self._dense(f"{name}.ff1", x).tolist()
            ]
            outputs.append(
                self._norm(f"{name}.norm2", x + self._dense(f"{name}.ff2", hidden))
            )
        return outputs

    def _dense(self, name: str, x) -> np.ndarray:
        return self.tensors[f"{name}.weight"] @ x + self.tensors[f"{name}.bias"]

    def _norm(self, name: str, x: np.ndarray) -> np.ndarray:
        normalised = (x - x.mean()) / math.sqrt(x.var() + 1e-5)
        return (
            normalised * self.tensors[f"{name}.weight"] + self.tensors[f"{name}.bias"]
        )


def predict_saved_logits(data_dir: str, rows: list[dict]) -> np.ndarray:
    """Return the logits of the saved network, trees and linear model for each row."""
    weights = SavedWeights(data_dir)
    trees = read_trees(data_dir)
    return np.array(
        [
            [
                weights.network_logit(row),
                sum_leaf_values(trees, row),
                weights.linear_logit(row),
            ]
            for row in rows
        ]
    )


def predict_saved_labels(data_dir: str, rows: list[dict]) -> list[list[int]]:
    """Return the three saved models' predicted labels and their majority vote for each row."""
    return [
        [*labels, int(sum(labels) >= 2)]
        for labels in (predict_saved_logits(data_dir, rows) > 0).astype(int).tolist()
    ]
