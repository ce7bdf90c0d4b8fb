"""Find each row's leaf in all trees at once using bitmasks, based on QuickScorer (Lucchese et al., 2015).

Each value range or category of a feature has a bitmask of reachable leaves. The bitwise AND of a row's masks selects
exactly one leaf per tree, so scoring takes one lookup per feature regardless of tree depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabvote.kernels.blocks import Block

WORD_BITS = 64


class Node(NamedTuple):
    """A tree node. Numeric splits set ``threshold``, categorical splits ``left_values``, leaves only ``leaf_value``."""

    feature: str | None = None
    threshold: float | None = None
    left_values: Sequence[str] | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


class LeafIndex:
    def __init__(
        self,
        trees: Sequence[Sequence[Node]],
        numeric: Sequence[str],
        categories: dict[str, Sequence[str]],
    ):
        nodes = [node for tree in trees for node in tree]
        self.thresholds = {
            name: np.unique([n.threshold for n in nodes if n.feature == name])
            for name in numeric
        }
        self.categories = categories
        n_words = (
            max(sum(node.feature is None for node in tree) - 1 for tree in trees)
            // WORD_BITS
            + 1
        )
        # A feature's last mask is for values above all its thresholds, or for an unknown category.
        self.masks = {
            name: ~np.zeros((len(values) + 1, len(trees), n_words), np.uint64)
            for name, values in (self.thresholds | categories).items()
        }
        self.leaves = np.zeros((len(trees), n_words), np.uint64)
        # Each word has a trailing zero sentinel, which is selected when the row's leaf is in another word.
        self.values = np.zeros((len(trees), n_words, WORD_BITS + 1))
        for tree_index, tree in enumerate(trees):
            self.leaves[tree_index] = self._bits(
                0, self._add(tree_index, tree, tree[0], 0)
            )

    def tree_outputs(self, block: Block) -> np.ndarray:
        """Return the leaf values as a [row, tree] array."""
        bins = [
            np.searchsorted(bounds, values)
            for bounds, values in zip(self.thresholds.values(), block.numbers)
        ]
        reachable = np.tile(self.leaves, (block.rows, 1, 1))
        for masks, indices in zip(self.masks.values(), (*bins, *block.codes)):
            reachable &= masks[indices]
        word_starts = np.arange(0, self.values.size, WORD_BITS + 1).reshape(
            self.leaves.shape
        )
        return self.values.take(
            word_starts + np.bitwise_count(reachable - np.uint64(1))
        ).sum(-1)

    def _add(
        self, tree_index: int, tree: Sequence[Node], node: Node, start: int
    ) -> int:
        """Index the leaves under ``node``, numbering from ``start``, and return the next unused leaf index."""
        if node.feature is None:
            self.values[tree_index, start // WORD_BITS, start % WORD_BITS] = (
                node.leaf_value
            )
            return start + 1
        mid = self._add(tree_index, tree, tree[node.left_node], start)
        end = self._add(tree_index, tree, tree[node.right_node], mid)
        if node.left_values is None:
            goes_left = self.thresholds[node.feature] <= node.threshold
        else:
            goes_left = [
                category in node.left_values
                for category in self.categories[node.feature]
            ]
        unreachable = np.where(
            np.append(goes_left, False)[:, None],
            self._bits(mid, end),
            self._bits(start, mid),
        )
        self.masks[node.feature][:, tree_index] &= ~unreachable
        return end

    def _bits(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            ((1 << end) - (1 << start)).to_bytes(self.leaves[0].nbytes, "little"), "<u8"
        )
