"""Preprocess tabular data, then tune and train a voting ensemble of three binary classifiers on Spark."""

from tabvote.spec import FeatureSpec

__all__ = ["FeatureSpec"]
