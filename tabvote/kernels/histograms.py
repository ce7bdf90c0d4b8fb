"""Gradient boosting histograms for a block of binned rows: gradient sum, Hessian sum and row count per node and bin."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tabvote.kernels.blocks import (
    Block,
    sum_loss_and_correct,
    retain_freed_memory,
    sigmoid,
)

# Index of a trailing dummy feature with every row in bin 0. It provides node totals and routes leaves to themselves.
WHOLE = -1
# Features are grouped into a joint histogram as long as it averages at least this many rows per cell.
ROWS_PER_CELL = 4


class Binning(NamedTuple):
    """Feature bins. Numeric edges are inclusive upper bounds, and unknown categories go in a feature's last bin."""

    edges: Sequence[np.ndarray]
    categories: Sequence[int]

    @property
    def sizes(self) -> list[int]:
        return (
            [len(edges) + 1 for edges in self.edges]
            + [cardinality + 1 for cardinality in self.categories]
            + [1]
        )

    @property
    def record(self) -> np.dtype:
        state_fields = [
            ("margin", "<f8"),
            ("draw", "<u8"),
            ("label", "i1"),
            ("held_out", "?"),
        ]
        return np.dtype([*state_fields, ("bins", "<u2", (len(self.sizes),))])

    def records(
        self, block: Block, sampling_keys: np.ndarray, holdout_mask: np.ndarray
    ) -> np.ndarray:
        records = np.zeros(block.rows, self.record)
        records["draw"], records["label"], records["held_out"] = (
            sampling_keys,
            block.labels,
            holdout_mask,
        )
        bins = [
            *map(np.searchsorted, self.edges, block.numbers),
            *block.codes % (block.layout.sizes + 1),
        ]
        records["bins"][:, :WHOLE] = np.transpose(bins)
        return records


class TreeRoutingTable(NamedTuple):
    """A tree as a lookup table: a row moves to ``children[starts[node] + bin]``, using its ``features[node]`` bin."""

    features: np.ndarray
    starts: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def constant(cls, value: float) -> TreeRoutingTable:
        return cls(
            np.array([WHOLE]), np.array([0]), np.array([0]), np.array([value]), 0
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf node index, given [feature, row] bins."""
        return self.children.take(self._last_routes(bins))

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf value."""
        return self.values.take(self.children).take(self._last_routes(bins))

    def _last_routes(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's final offset in ``children``, traversing from the root by offset instead of node id."""
        row_indices = np.arange(bins.shape[1])
        offsets = bins[self.features[0]].astype(np.intp)
        starts = self.starts.take(self.children)
        feature_starts = (self.features % len(bins) * len(row_indices)).take(
            self.children
        )
        for _ in range(self.depth - 1):
            flat_indices = feature_starts.take(offsets, mode="clip")
            flat_indices += row_indices
            offsets = starts.take(offsets, mode="clip")
            offsets += bins.take(flat_indices, mode="clip")
        return offsets


class HistogramRequest(NamedTuple):
    """A request for ``features`` histograms at given leaves, over a fraction ``share`` of rows seeded by ``salt``."""

    routes: TreeRoutingTable
    nodes: Sequence[int]
    features: Sequence[int]
    sizes: Sequence[int]
    share: float
    salt: int

    @property
    def shape(self) -> tuple[int, int, int]:
        return 3, len(self.nodes), sum(self.sizes)

    def answer(
        self,
        bins: np.ndarray,
        sampling_keys: np.ndarray,
        derivatives: Sequence[np.ndarray],
    ) -> np.ndarray:
        discard_slot = len(self.nodes)
        slots = np.full(
            len(self.routes.features), discard_slot, np.min_scalar_type(discard_slot)
        )
        slots[self.nodes] = np.arange(discard_slot)
        slots = slots.take(self.routes.leaves(bins))
        if self.share < 1:
            slots[
                sampling_keys * np.uint64(self.salt | 1) >= self.share * 2.0**64
            ] = discard_slot
        histograms = []
        for features, sizes in self._groups(
            len(slots) / (ROWS_PER_CELL * (discard_slot + 1))
        ):
            joint_bins = bins[features[0]].astype(
                np.min_scalar_type(math.prod(sizes) * (discard_slot + 1))
            )
            for values, size in zip(
                [*bins[features[1:]], slots], [*sizes[1:], discard_slot + 1]
            ):
                joint_bins *= size
                joint_bins += values
            flat_indices, shape = joint_bins.astype(np.intp), (*sizes, discard_slot + 1)
            sums = np.stack(
                [
                    np.bincount(flat_indices, weights, math.prod(shape))
                    for weights in (*derivatives, None)
                ]
            )
            for size in sizes[:-1]:
                sums = sums.reshape(3, size, -1, discard_slot + 1)
                histograms.append(np.ones(sums.shape[2]) @ sums)
                sums = sums.sum(1)
            histograms.append(sums.reshape(3, -1, discard_slot + 1))
        return np.concatenate(histograms, axis=1).mT[:, :discard_slot]

    def _groups(self, max_bins: float) -> Iterator[tuple[list[int], list[int]]]:
        """Yield consecutive features and their sizes, in groups of one feature or at most ``max_bins`` joint bins."""
        features, sizes = [], []
        for feature, size in zip(self.features, self.sizes):
            if features and math.prod(sizes) * size > max_bins:
                yield features, sizes
                features, sizes = [], []
            features.append(feature)
            sizes.append(size)
        yield features, sizes


def compute_margins(
    records: np.ndarray, trees: Sequence[TreeRoutingTable]
) -> np.ndarray:
    bins = records["bins"].T.copy()
    return sum((tree.outputs(bins) for tree in trees), records["margin"])


def compute_metrics_and_histograms(
    records: np.ndarray,
    trees: Sequence[TreeRoutingTable],
    requests: Sequence[HistogramRequest],
) -> np.ndarray:
    """Apply ``trees`` and return a flat array: loss and correct count for training and holdout, then histograms."""
    retain_freed_memory()
    margins = compute_margins(records, trees)
    labels = records["label"]
    holdout_mask = records["held_out"]
    metrics = [
        sum_loss_and_correct(labels[mask], margins[mask])
        for mask in (~holdout_mask, holdout_mask)
    ]
    train_records = records.compress(~holdout_mask)
    probabilities = sigmoid(margins[~holdout_mask])
    derivatives = probabilities - train_records["label"], probabilities * (
        1 - probabilities
    )
    bins = train_records["bins"].T.copy()
    histograms = [
        request.answer(bins, train_records["draw"], derivatives).ravel()
        for request in requests
        if request.nodes
    ]
    return np.concatenate(metrics + histograms)
