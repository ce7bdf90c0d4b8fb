"""Split finding and leaf value computation from histograms aggregated on the cluster.

Gains and leaf values are second-order, with L1 and L2 penalties (Chen and Guestrin, 2016). Sums always have the
gradient, the Hessian and the row count along their first axis.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from tabvote.kernels.histograms import (
    WHOLE,
    Binning,
    HistogramRequest,
    TreeRoutingTable,
)
from tabvote.models.base import require_counts, require_valid
from tabvote.models.trees import MAX_TREES

MIN_HESSIAN = 1e-3
MIN_GAIN = 1e-7
# Added to the Hessian when sorting categories by gradient / Hessian, to shrink rare categories towards 0.
CATEGORY_SMOOTHING = 10.0


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    ``max_depth`` of 0 or less means no limit. Rows are sampled only if ``subsample_freq`` is above 0.

    Numeric features are discretised into at most ``max_bin`` bins. Up to ``trees_per_pass`` trees share each pass
    over the data, so a tree's upper splits are chosen before the preceding few trees are finished; 1 grows them
    sequentially. Either way, all splits are validated and all leaf values computed with up-to-date gradients.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = -1
    min_child_samples: int = 20
    colsample_bytree: float = 1.0
    subsample: float = 1.0
    subsample_freq: int = 0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    max_bin: int = 255
    trees_per_pass: int = 6

    def __post_init__(self):
        require_counts(
            self,
            "n_estimators",
            "num_leaves",
            "min_child_samples",
            "max_bin",
            "trees_per_pass",
        )
        require_valid(
            self,
            n_estimators=self.n_estimators <= MAX_TREES,
            learning_rate=0 < self.learning_rate <= 1,
            num_leaves=self.num_leaves >= 2,
            colsample_bytree=0 < self.colsample_bytree <= 1,
            subsample=0 < self.subsample <= 1,
            reg_alpha=self.reg_alpha >= 0,
            reg_lambda=self.reg_lambda >= 0,
            max_bin=2 <= self.max_bin < 2**16,
        )


@dataclass(eq=False)
class GrowingNode:
    """A node under construction. Once split, it has ``children`` and a ``goes_left`` mask of the bins routed left."""

    depth: int
    sums: np.ndarray | None = None
    is_searched: bool = False
    gain: float = MIN_GAIN
    feature: int = WHOLE
    goes_left: np.ndarray | None = None
    children: tuple[GrowingNode, ...] = ()
    value: float = 0.0


class GrowingTree:
    """A tree that grows one level per pass and keeps the splits that leaf-wise growth would have chosen."""

    def __init__(
        self, params: BoostingParams, binning: Binning, seed: int, tree_no: int
    ):
        self.params = params
        self.tree_no = tree_no
        self.root = GrowingNode(0)
        self.sizes = binning.sizes
        self.n_numeric = len(binning.edges)
        n_features = self.n_numeric + len(binning.categories)
        n_sampled = max(round(params.colsample_bytree * n_features), 1)
        self.features = sorted(
            np.random.default_rng([seed, tree_no])
            .permutation(n_features)[:n_sampled]
            .tolist()
        )
        bag_no = (tree_no - 1) // max(params.subsample_freq, 1)
        bagging_fraction = params.subsample if params.subsample_freq > 0 else 1.0
        self._bag = bagging_fraction, int(
            np.random.default_rng([seed, bag_no, 1]).integers(2**63)
        )

    def nodes(self) -> list[GrowingNode]:
        """Return all nodes in breadth-first order."""
        nodes = [self.root]
        for node in nodes:
            nodes += node.children
        return nodes

    def open_nodes(self) -> list[GrowingNode]:
        return [node for node in self.nodes() if self._is_open(node)]

    def routes(self) -> TreeRoutingTable:
        indices = {node: idx for idx, node in enumerate(self.nodes())}
        targets = [
            (
                np.where(n.goes_left, *map(indices.get, n.children))
                if n.children
                else [indices[n]]
            )
            for n in indices
        ]
        return TreeRoutingTable(
            features=np.array(
                [node.feature if node.children else WHOLE for node in indices]
            ),
            starts=np.cumsum([0, *map(len, targets)])[:-1],
            children=np.concatenate(targets).astype(np.min_scalar_type(len(indices))),
            values=np.array([node.value for node in indices]),
            depth=max(node.depth for node in indices),
        )

    def split_request(self) -> HistogramRequest:
        return self._request(
            [idx for idx, node in enumerate(self.nodes()) if self._is_open(node)],
            self.features,
        )

    def leaf_request(self) -> HistogramRequest:
        return self._request(
            [idx for idx, node in enumerate(self.nodes()) if not node.children], [WHOLE]
        )

    def update_sums(self, leaf_totals: np.ndarray) -> None:
        """Update every node's sums from the totals computed for ``leaf_request``."""
        for leaf, sums in zip(
            (node for node in self.nodes() if not node.children), leaf_totals[..., 0].T
        ):
            leaf.sums = sums
        for node in reversed(self.nodes()):
            if node.children:
                node.sums = sum(child.sums for child in node.children)

    def grow(self, histograms: np.ndarray) -> None:
        """Grow one level using the histograms computed for ``split_request``."""
        nodes = self.open_nodes()
        offsets = np.cumsum([self.sizes[feature] for feature in self.features])
        for feature, sums in zip(self.features, np.split(histograms, offsets, axis=2)):
            self._search(nodes, feature, sums)
        for node in nodes:
            node.is_searched = True
        self._keep_best_splits()

    def finish(self) -> None:
        """Prune splits with insufficient gain and set the leaf values, using the latest sums."""
        for node in self.nodes():
            if (
                node.children
                and self._gain(*(child.sums for child in node.children)) <= MIN_GAIN
            ):
                node.children = ()
            node.value = float(
                -self.params.learning_rate
                * self._pull(node.sums)
                / self._curvature(node.sums)
            )

    def _is_open(self, node: GrowingNode) -> bool:
        has_enough_rows = (
            node.sums is None or node.sums[2] >= 2 * self.params.min_child_samples
        )
        return (
            has_enough_rows
            and not node.is_searched
            and not 0 < self.params.max_depth <= node.depth
        )

    def _request(self, nodes: list[int], features: list[int]) -> HistogramRequest:
        return HistogramRequest(
            self.routes(),
            nodes,
            features,
            [self.sizes[feature] for feature in features],
            *self._bag,
        )

    def _search(self, nodes: list[GrowingNode], feature: int, sums: np.ndarray) -> None:
        """Update each node with this feature's best split if it improves on the node's current gain."""
        is_categorical = feature >= self.n_numeric
        order = np.broadcast_to(np.arange(sums.shape[2]), sums.shape[1:])
        if is_categorical:
            gradient_ratios = np.where(
                sums[2] > 0, sums[0] / (sums[1] + CATEGORY_SMOOTHING), np.inf
            )
            order = np.argsort(gradient_ratios, kind="stable")
            sums = np.take_along_axis(sums, order[None], axis=2)
        left = sums.cumsum(axis=2)
        right = left[..., -1:] - left
        gains = self._gain(left, right)
        for idx, (node, best_bin) in enumerate(zip(nodes, gains.argmax(axis=1))):
            if gains[idx, best_bin] > node.gain + MIN_GAIN:
                goes_left, child_sums = order[idx].argsort() <= best_bin, [
                    left[:, idx, best_bin],
                    right[:, idx, best_bin],
                ]
                # Categories unseen at this node go right, so make the larger child the right one.
                if is_categorical and child_sums[0][2] > child_sums[1][2]:
                    goes_left, child_sums = (
                        ~goes_left & (sums[2, idx, order[idx].argsort()] > 0),
                        child_sums[::-1],
                    )
                node.gain, node.feature, node.goes_left = (
                    gains[idx, best_bin],
                    feature,
                    goes_left,
                )
                node.children = tuple(
                    GrowingNode(node.depth + 1, totals.copy()) for totals in child_sums
                )

    def _keep_best_splits(self) -> None:
        tiebreaker, n_leaves = count(1), 1
        heap = [(0.0, 0, self.root)]
        while heap:
            *_, node = heapq.heappop(heap)
            if n_leaves == self.params.num_leaves:
                node.children = ()
            n_leaves += bool(node.children)
            for child in node.children:
                heapq.heappush(heap, (-child.gain, next(tiebreaker), child))

    def _gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def leaf_gain(sums: np.ndarray) -> np.ndarray:
            return self._pull(sums) ** 2 / self._curvature(sums)

        _, hessian, n_rows = np.minimum(left, right)
        is_valid_split = (n_rows >= self.params.min_child_samples) & (
            hessian >= MIN_HESSIAN
        )
        return np.where(
            is_valid_split,
            leaf_gain(left) + leaf_gain(right) - leaf_gain(left + right),
            -np.inf,
        )

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        return np.sign(sums[0]) * np.maximum(np.abs(sums[0]) - self.params.reg_alpha, 0)

    def _curvature(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[1] + self.params.reg_lambda, MIN_HESSIAN)
