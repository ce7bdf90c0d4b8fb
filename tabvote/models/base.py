"""Base class and shared validation and persistence helpers for the classifiers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Mapping

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabvote.functions.logits import logit_to_label, logit_to_probability
from tabvote.sources.small import collect_bounded
from tabvote.sources.tables import SAVED_WEIGHTS

MAX_TENSORS = 20_000


class ModelNotFoundError(LookupError):
    """Raised when a model folder's tables exist but all or part of the model is missing from them."""


class Classifier(Model):
    """A fitted binary classifier. ``transform`` expects complete features and adds logit, probability and predicted."""

    @abstractmethod
    def logit(self) -> Column:
        """Return the log-odds of label 1."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its feature encoding as tables that ``load`` can read."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a model, or raise an error that names what is missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("logit", self.logit())
        return scored_df.withColumns(
            {
                "probability": logit_to_probability("logit"),
                "predicted": logit_to_label("logit"),
            }
        )


def require_valid(params: object, **conditions: bool) -> None:
    """Raise ``ValueError`` for the first parameter whose condition is false."""
    for name, is_valid in conditions.items():
        if not is_valid:
            raise ValueError(f"invalid {name}: {getattr(params, name)!r}")


def require_counts(params: object, *names: str) -> None:
    values = {name: getattr(params, name) for name in names}
    require_valid(
        params,
        **{
            name: isinstance(value, int) and value > 0 for name, value in values.items()
        },
    )


def save_tensors(
    spark: SparkSession, folder: str, tensors: Mapping[str, np.ndarray]
) -> None:
    rows = [
        (name, tensor.shape, tensor.astype(float).ravel())
        for name, tensor in tensors.items()
    ]
    SAVED_WEIGHTS.save(spark, folder, rows)


def load_tensors(
    spark: SparkSession, folder: str, prefix: str = ""
) -> dict[str, np.ndarray]:
    weights_df = SAVED_WEIGHTS.load(spark, folder).where(
        col("tensor").startswith(prefix)
    )
    return {
        row.tensor: np.reshape(row.weights, row.shape)
        for row in collect_bounded(weights_df, MAX_TENSORS, "tensors")
    }


def require_tensors(
    tensors: Collection[str], required_names: Collection[str], folder: str
) -> None:
    if missing := [name for name in required_names if name not in tensors]:
        raise ModelNotFoundError(
            f"{SAVED_WEIGHTS.path(folder)} lacks {', '.join(missing)}"
        )


def flatten_tensors(
    tensors: Mapping[str, np.ndarray], shapes: Mapping[str, tuple], folder: str
) -> np.ndarray:
    """Check that all required tensors exist with the expected shapes, then concatenate them into a flat vector."""
    require_tensors(tensors, shapes, folder)
    for name, shape in shapes.items():
        if tensors[name].shape != shape:
            raise ValueError(
                f"tensor {name} in {folder} has shape {tensors[name].shape}, but {shape} is needed"
            )
    return np.concatenate([tensors[name].ravel() for name in shapes])
