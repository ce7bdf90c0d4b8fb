"""L2-regularised logistic regression on scaled numeric features and one-hot encoded categories.

The objective is half the sum of squared weights plus C times the summed log loss; the intercept is not penalised.
Since no one-hot level is dropped, it is nearly flat in some directions and L-BFGS needs hundreds of passes over the
data for each C. Newton's method needs about ten, shared by all values of C, so it is used when the Hessian is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, SparkSession

from tabvote.functions.columns import constant
from tabvote.kernels.blocks import sum_loss_and_correct
from tabvote.kernels.linear import linear_logits, compute_newton_statistics
from tabvote.models.base import (
    Classifier,
    flatten_tensors,
    load_tensors,
    require_counts,
    require_valid,
    save_tensors,
)
from tabvote.models.examples import Examples
from tabvote.operators.encoding import FeatureEncoding

MAX_NEWTON_TERMS = 256
STEP_TOLERANCE = 1e-4
# Relative changes in the objective below this threshold are rounding noise.
OBJECTIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LogisticParams:
    """Logistic regression hyperparameters. ``solver`` is accepted for compatibility and doesn't affect the optimum."""

    C: float = 1.0
    solver: str = "lbfgs"
    max_iter: int = 2000

    def __post_init__(self):
        require_counts(self, "max_iter")
        require_valid(
            self, C=0 < self.C < math.inf, solver=isinstance(self.solver, str)
        )


class LinearModel(Classifier):
    """A fitted logistic regression. ``weights`` has one entry per encoded term, followed by the intercept."""

    def __init__(self, encoding: FeatureEncoding, weights: np.ndarray):
        super().__init__()
        self.encoding = encoding
        self.weights = weights

    def logit(self) -> Column:
        weights = iter(self.weights.tolist())
        terms = [scale.scaled() * next(weights) for scale in self.encoding.scales]
        for dictionary in self.encoding.dictionaries:
            weights_by_code = constant(
                [next(weights) for _ in dictionary.categories] + [0.0], "array<double>"
            )
            terms.append(weights_by_code[dictionary.code(unknown=len(dictionary))])
        return sum(terms) + next(weights)

    def tensors(self) -> dict[str, np.ndarray]:
        return {
            "logreg.weight": self.weights[None, :-1],
            "logreg.bias": self.weights[-1:],
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, folder)
        save_tensors(spark, folder, self.tensors())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        encoding = FeatureEncoding.load(spark, folder)
        shapes = {"logreg.weight": (1, len(encoding.terms)), "logreg.bias": (1,)}
        return cls(
            encoding,
            flatten_tensors(load_tensors(spark, folder, "logreg."), shapes, folder),
        )


def logreg_fit(train: Examples, params: LogisticParams) -> LinearModel:
    return logreg_fit_many(train, [params])[0]


def logreg_fit_many(
    train: Examples, candidates: Sequence[LogisticParams]
) -> list[LinearModel]:
    """Fit one model per candidate parameter set."""
    train.require_both_labels()
    solve = (
        _solve_by_newton
        if len(train.encoding.terms) < MAX_NEWTON_TERMS
        else _solve_by_lbfgs
    )
    return [
        LinearModel(train.encoding, weights) for weights in solve(train, candidates)
    ]


def compute_accuracies(
    models: Sequence[LinearModel], examples: Examples
) -> list[float]:
    """Compute each model's accuracy in a single pass. The models and examples must use the same encoding."""
    weights = np.stack([model.weights for model in models])
    _, num_correct = examples.total(
        lambda block: sum_loss_and_correct(block.labels, linear_logits(block, weights)),
        (2, len(models)),
    )
    return (num_correct / examples.size).tolist()


class _NewtonSearch:
    """Newton solver state for one candidate. Backtracks by halving any step that increases the objective."""

    def __init__(self, params: LogisticParams, start: np.ndarray):
        self.params = params
        self.weights = self._accepted = start
        self._objective = math.inf
        self._passes = 0
        self.done = False

    def advance(self, sums: np.ndarray) -> None:
        self._passes += 1
        penalty = np.append(np.full(len(self.weights) - 1, 1 / self.params.C), 0)
        objective = sums[-1, -1] + penalty @ self.weights**2 / 2
        if objective > self._objective * (1 + OBJECTIVE_TOLERANCE):
            self.weights = (self.weights + self._accepted) / 2
        else:
            gradient = sums[-1, :-1] + penalty * self.weights
            step = np.linalg.solve(sums[:-1, :-1] + np.diag(penalty), gradient)
            self._accepted, self._objective, self.weights = (
                self.weights,
                objective,
                self.weights - step,
            )
        converged = np.abs(self.weights - self._accepted).max() < STEP_TOLERANCE
        self.done = converged or self._passes == self.params.max_iter


def _solve_by_newton(
    train: Examples, candidates: Sequence[LogisticParams]
) -> list[np.ndarray]:
    initial_weights = np.append(
        np.zeros(len(train.encoding.terms)),
        math.log(train.positives / (train.size - train.positives)),
    )
    solvers = [_NewtonSearch(params, initial_weights) for params in candidates]
    while active := [solver for solver in solvers if not solver.done]:
        weights = np.stack([solver.weights for solver in active])
        shape = (len(active), len(initial_weights) + 1, len(initial_weights) + 1)
        for solver, sums in zip(
            active,
            train.total(
                lambda block, w=weights: compute_newton_statistics(block, w), shape
            ),
        ):
            solver.advance(sums)
    return [solver.weights for solver in solvers]


def _solve_by_lbfgs(
    train: Examples, candidates: Sequence[LogisticParams]
) -> list[np.ndarray]:
    """Fit with MLlib on sparse vectors when there are too many categories for a dense Hessian."""
    scaled_cols = {scale.column: scale.scaled() for scale in train.encoding.scales}
    one_hot_cols = {
        dictionary.column: f"_{dictionary.column}_hot"
        for dictionary in train.encoding.dictionaries
    }
    stages = [
        VectorAssembler(
            inputCols=[*scaled_cols, *one_hot_cols.values()], outputCol="_features"
        )
    ]
    if one_hot_cols:
        # With handleInvalid="keep", the dropped category is the extra one for unknown codes.
        encoder = OneHotEncoder(
            inputCols=[*one_hot_cols],
            outputCols=[*one_hot_cols.values()],
            handleInvalid="keep",
        )
        stages.insert(0, encoder)
    code_cols = {
        dictionary.column: dictionary.code()
        for dictionary in train.encoding.dictionaries
    }
    df = train.source.withColumns(
        scaled_cols
        | code_cols
        | {"_label": train.source[train.spec.label].cast("double")}
    )
    features_df = Pipeline(stages=stages).fit(df).transform(df)
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        standardization=False,
        tol=OBJECTIVE_TOLERANCE,
    )
    models = (
        estimator.fit(
            features_df,
            {
                estimator.regParam: 1 / (params.C * train.size),
                estimator.maxIter: params.max_iter,
            },
        )
        for params in candidates
    )
    return [
        np.append(model.coefficients.toArray(), model.intercept) for model in models
    ]
