"""Numerically stable expressions for computing labels, probabilities and losses from logits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p

from tabvote.functions.columns import as_column, null_if_nan


def logit_to_label(logit: Column | str) -> Column:
    """Return 1 for a positive logit and 0 otherwise, or null for null or NaN input."""
    return (null_if_nan(logit) > 0).cast("int")


def logit_to_probability(logit: Column | str) -> Column:
    """Return the positive-class probability, or null for null or NaN input."""
    return 1 / (1 + exp(-null_if_nan(logit)))


def cross_entropy(label: Column | str, logit: Column | str) -> Column:
    """Compute the unclipped per-row log loss, ln(1 + e^z) - y*z, in a form that cannot overflow."""
    z = as_column(logit)
    return greatest(z, lit(0.0)) - z * as_column(label) + log1p(exp(-F.abs(z)))
