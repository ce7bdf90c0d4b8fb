"""A gradient-boosted model stored as a table of trees: scoring, per-round evaluation, saving and loading."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, try_divide

from tabvote.kernels.blocks import sum_loss_and_correct
from tabvote.kernels.leaves import LeafIndex, Node
from tabvote.models.base import Classifier, ModelNotFoundError
from tabvote.models.examples import encode_row, build_feature_layout
from tabvote.operators.dictionaries import InlineVocabulary
from tabvote.operators.encoding import FeatureEncoding, ColumnScaler
from tabvote.sources.small import collect_bounded
from tabvote.sources.tables import SAVED_TREES

MAX_TREES = 10_000
# Limit a block's [row, tree] arrays to about this many entries so that they fit in the CPU cache.
BLOCK_ENTRIES = 32_768


class RoundScore(NamedTuple):
    """Evaluation metrics for the trees up to and including one boosting round."""

    tree_no: int
    log_loss: float
    accuracy: float


class TreeModel(Classifier):
    """A boosted tree classifier whose logit is the sum of the leaf values a row reaches.

    ``trees`` maps tree numbers, in boosting order, to nodes with the root first.
    A row goes left if its value is at most the threshold or is one of the left values, so unknown categories go right.
    """

    def __init__(self, encoding: FeatureEncoding, trees: Mapping[int, Sequence[Node]]):
        super().__init__()
        self.encoding = encoding
        self.trees = dict(trees)

    def first(self, n_rounds: int) -> TreeModel:
        return TreeModel(self.encoding, dict(islice(self.trees.items(), n_rounds)))

    def logit(self) -> Column:
        index = self._index()
        layout = build_feature_layout(self.encoding)
        size = self._block_rows

        def predict_logits(rows: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        index.tree_outputs(block).sum(1)
                        for block in layout.block(rows).cut(size)
                    ]
                )
            )

        return arrow_udf(predict_logits, "double")(encode_row(self.encoding))

    def round_scores(self, encoded_df: DataFrame) -> list[RoundScore]:
        """Compute log loss and accuracy after every boosting round in a single pass.

        ``encoded_df`` has one column of labelled rows in the model's encoding, either individual or packed into
        batches. Each task emits one row of partial sums per tree, so the rows-by-trees matrix is never materialised.
        """
        index = self._index()
        layout = build_feature_layout(self.encoding)
        size = self._block_rows
        tree_nos = list(self.trees)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, len(tree_nos)))
            for block in (
                block
                for batch in batches
                for block in layout.block(batch.column(0)).cut(size)
            ):
                sums[0] += block.rows
                sums[1:] += sum_loss_and_correct(
                    block.labels, index.tree_outputs(block).cumsum(1).T
                )
            yield pa.record_batch(
                [tree_nos, *sums], ["tree_no", "examples", "loss", "hits"]
            )

        loss, accuracy = (
            try_divide(F.sum(name), F.sum("examples")) for name in ("loss", "hits")
        )
        sums_df = encoded_df.mapInArrow(
            aggregate_partition,
            "tree_no bigint, examples double, loss double, hits double",
        )
        return sorted(
            RoundScore(*row)
            for row in sums_df.groupBy("tree_no").agg(loss, accuracy).dropna().collect()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, folder)
        SAVED_TREES.save(spark, folder, self.trees.items())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model from the trees table alone, inferring its features and categories from the splits."""
        rows = collect_bounded(SAVED_TREES.load(spark, folder), MAX_TREES, "trees")
        if not rows:
            raise ModelNotFoundError(f"{SAVED_TREES.path(folder)} holds no trees")
        trees = {
            row.tree_no: [Node(*node) for node in row.nodes]
            for row in sorted(rows, key=lambda row: row.tree_no)
        }
        return cls(_infer_encoding(trees), trees)

    @property
    def _block_rows(self) -> int:
        return max(BLOCK_ENTRIES // len(self.trees), 32)

    def _index(self) -> LeafIndex:
        categories = {
            vocab.column: vocab.categories for vocab in self.encoding.dictionaries
        }
        return LeafIndex(
            list(self.trees.values()),
            [scaler.column for scaler in self.encoding.scales],
            categories,
        )


def _infer_encoding(trees: Mapping[int, Sequence[Node]]) -> FeatureEncoding:
    numeric, categories = set(), defaultdict(set)
    for node in (
        node for tree in trees.values() for node in tree if node.feature is not None
    ):
        if node.left_values is None:
            numeric.add(node.feature)
        else:
            categories[node.feature].update(node.left_values)
    vocabularies = (
        InlineVocabulary(name, tuple(sorted(values)))
        for name, values in categories.items()
    )
    return FeatureEncoding(
        tuple(map(ColumnScaler, sorted(numeric))), tuple(vocabularies)
    )
