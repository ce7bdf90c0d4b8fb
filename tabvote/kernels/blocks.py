"""Blocks of encoded rows, and the metrics shared by all models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RETAINED_BYTES = 30 << 20


class FeatureLayout(NamedTuple):
    """Feature encoding metadata needed by tasks. Each array has one row per feature."""

    centers: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray
    default_codes: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each categorical feature in the concatenated vocabulary."""
        return self.sizes.cumsum(axis=0) - self.sizes

    def records(self, column: pa.Array) -> np.ndarray:
        """Build a structured array from lists of numeric values, category codes and label, or serialized records."""
        n_numeric = len(self.centers)
        n_categorical = len(self.sizes)
        record_dtype = np.dtype(
            [
                ("numbers", "<f8", (n_numeric,)),
                ("codes", "<i4", (n_categorical,)),
                ("label", "i1"),
            ]
        )
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            return np.frombuffer(b"".join(column.to_pylist()), record_dtype)
        values = (
            column.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_numeric + n_categorical + 1)
        )
        if not np.isfinite(values).all():
            raise ValueError(
                "a numeric feature is missing or infinite; fill it before training or scoring"
            )
        records = np.empty(len(values), record_dtype)
        records["numbers"], records["codes"] = (
            values[:, :n_numeric],
            values[:, n_numeric:-1],
        )
        records["label"] = values[:, -1]
        return records

    def block(self, column: pa.Array, key: tuple[int, ...] = ()) -> Block:
        records = self.records(column)
        numeric_values = records["numbers"].T.copy()
        codes = records["codes"].T.astype(np.intp, order="C")
        return Block(self, numeric_values, codes, records["label"].astype(float), key)


class Block(NamedTuple):
    """A batch of rows as [feature, row] arrays. Numeric values are unscaled, and unknown categories have code -1."""

    layout: FeatureLayout
    numbers: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    key: tuple[int, ...]

    @property
    def rows(self) -> int:
        return len(self.labels)

    def scaled_numbers(self) -> np.ndarray:
        return (self.numbers - self.layout.centers) / self.layout.spreads

    def cut(self, chunk_size: int) -> Iterator[Block]:
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, self.rows, chunk_size)
        ):
            yield self._replace(
                numbers=self.numbers[:, rows],
                codes=self.codes[:, rows],
                labels=self.labels[rows],
            )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Array]:
    """Rechunk single-column batches of any size into arrays of ``batch_size`` entries. The last may be shorter."""
    remainder = []
    for batch in batches:
        column = pa.concat_arrays([*remainder, batch.column(0)])
        while len(column) >= batch_size:
            yield column[:batch_size]
            column = column[batch_size:]
        remainder = [column] if len(column) else []
    yield from remainder


def retain_freed_memory() -> None:
    """Allocate and free one large untouched array to avoid repeated page faults on every block.

    The C allocator only returns free memory to the OS once it exceeds twice the largest allocation freed so far.
    """
    np.empty(RETAINED_BYTES, np.uint8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Apply softmax in place over the choice axis of [..., choice, row] scores.

    Scores with negligible probability are clipped from below, since arithmetic on subnormal numbers is slow.
    """
    scores -= scores.max(-2, keepdims=True)
    scores.clip(2 * math.log(np.finfo(scores.dtype).eps), 0, out=scores)
    probabilities = np.exp(scores, out=scores)
    probabilities /= probabilities.sum(-2, keepdims=True)
    return probabilities


def cross_entropy(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    return np.maximum(logits, 0) - logits * labels + np.log1p(np.exp(-np.abs(logits)))


def sum_loss_and_correct(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the total loss and the number of correct predictions. Rows are on the last axis of ``logits``."""
    return np.stack(
        [cross_entropy(labels, logits).sum(-1), ((logits > 0) == (labels > 0)).sum(-1)]
    )
