"""Distributed histogram-based gradient boosting.

Rows are binned once and store their running margin. In each pass, every task sums gradients per node and bin, and
splits are chosen from the aggregated histograms, whose size depends only on the parameters. One pass per tree level
would take thousands of jobs, so each pass adds a level to several consecutive trees and finishes the oldest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx, xxhash64

from tabvote.kernels.histograms import (
    Binning,
    HistogramRequest,
    TreeRoutingTable,
    compute_margins,
    compute_metrics_and_histograms,
)
from tabvote.kernels.leaves import Node
from tabvote.models.examples import (
    Examples,
    HoldoutSplit,
    encode_row,
    build_feature_layout,
    sum_over_partitions,
)
from tabvote.models.tree_growth import BoostingParams, GrowingTree
from tabvote.models.trees import RoundScore, TreeModel
from tabvote.operators.frames import repartition_small_input
from tabvote.operators.metrics import find_early_stop
from tabvote.sources import files
from tabvote.spec import DEFAULT_SEED

EARLY_STOPPING_ROUNDS = 100
# Allowed error in the bin edges from the quantile sketch, as a fraction of one bin.
BIN_EDGE_ERROR = 0.1
# Margins are checkpointed after this many trees. Between checkpoints, each pass reapplies the newer trees.
TREES_PER_CHECKPOINT = 32
# Below this row count, task startup takes longer than the aggregation itself.
MIN_ROWS_PER_TASK = 20_000
# Histograms are built separately for each pack of rows, so a pack combines several Arrow batches.
BATCHES_PER_PACK = 3


class BoostingRound(NamedTuple):
    """A tree and the model's metrics after adding it. ``validation`` is None without a holdout set."""

    tree_no: int
    nodes: list[Node]
    train_loss: float
    validation: RoundScore | None


class Booster:
    """Bins a training set and an optional holdout set once, for reuse across any number of fits."""

    def __init__(self, train: Examples, max_bin: int, holdout: Examples | None = None):
        train.require_both_labels()
        self.train = train
        self.max_bin = max_bin
        self.holdout = holdout
        numeric_cols = [scale.column for scale in train.encoding.scales]
        quantiles = expr(
            f"array({', '.join(f'{edge / max_bin}D' for edge in range(1, max_bin))})"
        )
        accuracy = round(max_bin / BIN_EDGE_ERROR)
        sketches = [
            percentile_approx(col(name).cast("double"), quantiles, accuracy)
            for name in numeric_cols
        ]
        edges = (
            list(map(np.unique, train.source.agg(*sketches).first()))
            if numeric_cols
            else []
        )
        self.binning = Binning(edges, list(map(len, train.encoding.dictionaries)))
        self._packs = files.checkpoint(self._bin_rows())
        self._partitions = self._packs.rdd.getNumPartitions()

    def fit(self, params: BoostingParams, seed: int = DEFAULT_SEED) -> TreeModel:
        return TreeModel(
            self.train.encoding,
            {tree.tree_no: tree.nodes for tree in self.rounds(params, seed)},
        )

    def fit_early_stop(
        self,
        params: BoostingParams,
        patience: int = EARLY_STOPPING_ROUNDS,
        seed: int = DEFAULT_SEED,
    ) -> tuple[TreeModel, list[RoundScore]]:
        """Return the model truncated to its best round and the holdout scores of all rounds up to early stopping."""
        trees, scores = {}, []
        for tree in self.rounds(params, seed):
            trees[tree.tree_no] = tree.nodes
            scores.append(tree.validation)
            if (
                early_stop := find_early_stop(
                    [score.log_loss for score in scores], patience
                )
            ).step:
                break
        return TreeModel(self.train.encoding, trees).first(early_stop.best), scores

    def rounds(
        self, params: BoostingParams, seed: int = DEFAULT_SEED
    ) -> Iterator[BoostingRound]:
        """Lazily yield boosting rounds. The base margin is the log-odds of the labels and is included in tree 1."""
        if params.max_bin != self.max_bin:
            raise ValueError(
                f"the rows are in {self.max_bin} bins, not in {params.max_bin}"
            )
        base_margin = math.log(
            self.train.positives / (self.train.size - self.train.positives)
        )
        pending_trees = (
            GrowingTree(params, self.binning, seed, index + 1)
            for index in range(params.n_estimators)
        )
        packed_df = self._packs
        unapplied_trees = [TreeRoutingTable.constant(base_margin)]
        active_trees = []
        finished_tree = None
        while True:
            if len(active_trees) < params.trees_per_pass and (
                tree := next(pending_trees, None)
            ):
                active_trees.append(tree)
            requests = [tree.leaf_request() for tree in active_trees[:1]] + [
                tree.split_request() for tree in active_trees
            ]
            metric_sums, results = self._run_pass(packed_df, unapplied_trees, requests)
            if finished_tree:
                yield self._describe(
                    finished_tree,
                    base_margin * (finished_tree.tree_no == 1),
                    metric_sums,
                )
            if not active_trees:
                return
            active_trees[0].update_sums(results[0])
            for tree, histograms in zip(active_trees, results[1:]):
                tree.grow(histograms)
            if finished_tree := (
                None if active_trees[0].open_nodes() else active_trees.pop(0)
            ):
                finished_tree.finish()
                unapplied_trees.append(finished_tree.routes())
            if len(unapplied_trees) > TREES_PER_CHECKPOINT:
                packed_df = files.checkpoint(self._advance(packed_df, unapplied_trees))
                unapplied_trees = []

    def _bin_rows(self) -> DataFrame:
        binning = self.binning
        layout = build_feature_layout(self.train.encoding)
        spec = self.train.spec

        def encode_examples(examples: Examples) -> DataFrame:
            id_hash = xxhash64(spec.id).alias("draw")
            is_holdout = lit(examples is self.holdout).alias("held_out")
            return examples.source.select(
                encode_row(self.train.encoding, spec.label), id_hash, is_holdout
            )

        def bin_batch(batch: pa.RecordBatch) -> bytes:
            rows, id_hashes, is_holdout = batch.columns
            return binning.records(
                layout.block(rows), np.array(id_hashes), np.array(is_holdout)
            ).tobytes()

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            binned_batches = map(bin_batch, batches)
            while pack := list(islice(binned_batches, BATCHES_PER_PACK)):
                yield pa.record_batch({"records": [b"".join(pack)]})

        df = (
            encode_examples(self.train).union(encode_examples(self.holdout))
            if self.holdout
            else encode_examples(self.train)
        )
        repartitioned_df = repartition_small_input(
            df, "draw", at_most=math.ceil(self.train.size / MIN_ROWS_PER_TASK)
        )
        return repartitioned_df.mapInArrow(bin_partition, "records binary")

    def _run_pass(
        self,
        packed_df: DataFrame,
        trees: Sequence[TreeRoutingTable],
        requests: Sequence[HistogramRequest],
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        record_dtype = self.binning.record
        shapes = [(2, 2), *(request.shape for request in requests)]
        end_offsets = np.cumsum(list(map(math.prod, shapes)))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for pack in (pack for batch in batches for pack in batch["records"]):
                yield compute_metrics_and_histograms(
                    np.frombuffer(pack.as_buffer(), record_dtype), trees, requests
                )

        sums = sum_over_partitions(
            packed_df, self._partitions, compute_partial_sums, int(end_offsets[-1])
        )
        metric_sums, *histograms = (
            part.reshape(shape)
            for part, shape in zip(np.split(sums, end_offsets), shapes)
        )
        return metric_sums, histograms

    def _advance(
        self, packed_df: DataFrame, trees: Sequence[TreeRoutingTable]
    ) -> DataFrame:
        record_dtype = self.binning.record

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack in (pack for batch in batches for pack in batch["records"]):
                records = np.frombuffer(pack.as_buffer(), record_dtype).copy()
                records["margin"] = compute_margins(records, trees)
                yield pa.record_batch({"records": [records.tobytes()]})

        return packed_df.mapInArrow(update_margins, packed_df.schema)

    def _describe(
        self, tree: GrowingTree, leaf_offset: float, metric_sums: np.ndarray
    ) -> BoostingRound:
        scales = self.train.encoding.scales
        dictionaries = self.train.encoding.dictionaries
        node_indices = {node: index for index, node in enumerate(tree.nodes())}
        nodes = []
        for node in node_indices:
            child_indices = map(node_indices.get, node.children)
            if not node.children:
                nodes.append(Node(leaf_value=node.value + leaf_offset))
            elif node.feature < len(scales):
                threshold = float(
                    self.binning.edges[node.feature][node.goes_left.sum() - 1]
                )
                nodes.append(
                    Node(scales[node.feature].column, threshold, None, *child_indices)
                )
            else:
                dictionary = dictionaries[node.feature - len(scales)]
                left_categories = [
                    dictionary.categories[code]
                    for code in np.flatnonzero(node.goes_left)
                ]
                nodes.append(
                    Node(dictionary.column, None, left_categories, *child_indices)
                )
        validation = self.holdout and RoundScore(
            tree.tree_no, *(metric_sums[1] / self.holdout.size).tolist()
        )
        return BoostingRound(
            tree.tree_no, nodes, float(metric_sums[0, 0] / self.train.size), validation
        )


def gbt_fit(
    train: Examples, params: BoostingParams, seed: int = DEFAULT_SEED
) -> TreeModel:
    return Booster(train, params.max_bin).fit(params, seed)


def gbt_fit_early_stop(
    split: HoldoutSplit,
    params: BoostingParams,
    patience: int = EARLY_STOPPING_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> tuple[TreeModel, list[RoundScore]]:
    return Booster(split.train, params.max_bin, split.holdout).fit_early_stop(
        params, patience, seed
    )
