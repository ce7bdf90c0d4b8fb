"""Adapter for using the library's fit functions in a ``pyspark.ml.Pipeline``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


class FunctionEstimator(Estimator):
    """An estimator that calls ``fit_fn(dataset, *args, **kwargs)``, e.g. ``FunctionEstimator(Imputer.fit, rules)``."""

    def __init__(self, fit_fn: Callable[..., Model], *args, **kwargs):
        super().__init__()
        self._fit_function = fit_fn
        self._args = args
        self._kwargs = kwargs

    def _fit(self, dataset: DataFrame) -> Model:
        return self._fit_function(dataset, *self._args, **self._kwargs)
