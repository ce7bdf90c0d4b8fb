"""A fitted feature-tokenizer transformer (FT-Transformer): feature and row embeddings, scoring, saving and loading."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, zip_with

from tabvote.functions.columns import constant
from tabvote.kernels.blocks import Block, sum_loss_and_correct
from tabvote.kernels.network import Architecture, Network
from tabvote.models.base import (
    Classifier,
    flatten_tensors,
    load_tensors,
    require_tensors,
    save_tensors,
)
from tabvote.models.examples import Examples, encode_row, build_feature_layout
from tabvote.operators.encoding import FeatureEncoding
from tabvote.sources import files
from tabvote.sources.params import read_params
from tabvote.spec import FT_TRANSFORMER

# The number of attention heads cannot be inferred from the weights. It is read from the saved tensors or the params
# file next to them, and this default applies if neither has it.
DEFAULT_HEADS = 4
PARAMS_FILE = "params.json"
EVALUATION_BLOCK_ROWS = 65_536


class TransformerModel(Classifier):
    """Scores in double precision and without dropout, so a row's result doesn't depend on the rest of its batch."""

    def __init__(
        self, encoding: FeatureEncoding, architecture: Architecture, weights: np.ndarray
    ):
        super().__init__()
        self.encoding = encoding
        self.architecture = architecture
        self.weights = weights.astype(float)

    def tokens(self) -> Column:
        """Return a row's token embeddings: the CLS token, then one per feature. Computed in the JVM."""
        tensors = {name: tensor.tolist() for name, tensor in self.tensors().items()}

        def embed_numeric(
            value: Column, weight: list[float], bias: list[float]
        ) -> Column:
            vectors = constant(weight, "array<double>"), constant(bias, "array<double>")
            return zip_with(*vectors, lambda w, b: value * w + b)

        scaled_cols = [scale.scaled() for scale in self.encoding.scales]
        categorical_tokens = [
            constant(tensors[f"cat.{dictionary.column}"], "array<array<double>>")[
                dictionary.code(dictionary.default_code)
            ]
            for dictionary in self.encoding.dictionaries
        ]
        numeric_tokens = map(
            embed_numeric, scaled_cols, tensors["num.weight"], tensors["num.bias"]
        )
        return array(
            constant(tensors["cls"], "array<double>"),
            *numeric_tokens,
            *categorical_tokens,
        )

    def embedding(self) -> Column:
        """Return the row embedding: the CLS token after the last transformer block."""
        architecture = self.architecture
        weights = self.weights
        layout = build_feature_layout(self.encoding)

        def embed_rows(rows: pa.Array) -> pa.Array:
            vectors = Network(architecture, weights).embed(layout.block(rows))
            return pa.FixedSizeListArray.from_arrays(
                vectors.ravel(), architecture.width
            ).cast(pa.list_(pa.float64()))

        return arrow_udf(embed_rows, "array<double>")(encode_row(self.encoding))

    def logit(self) -> Column:
        architecture = self.architecture
        weights = self.weights
        layout = build_feature_layout(self.encoding)

        def network_logit(rows: pa.Array) -> pa.Array:
            return pa.array(Network(architecture, weights).predict(layout.block(rows)))

        return arrow_udf(network_logit, "double")(encode_row(self.encoding))

    def evaluate(self, examples: Examples) -> tuple[float, float]:
        """Return the mean log loss and accuracy. The examples must use the model's encoding."""
        architecture = self.architecture
        weights = self.weights

        def compute_metric_sums(block: Block) -> np.ndarray:
            return sum_loss_and_correct(
                block.labels, Network(architecture, weights).predict(block)
            )

        loss, accuracy = (
            examples.total(compute_metric_sums, (2,), EVALUATION_BLOCK_ROWS)
            / examples.size
        ).tolist()
        return loss, accuracy

    def tensors(self) -> dict[str, np.ndarray]:
        return self.architecture.tensors(self.weights)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, folder)
        save_tensors(
            spark,
            folder,
            self.tensors() | {"num_heads": np.array([self.architecture.heads])},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TransformerModel:
        encoding = FeatureEncoding.load(spark, folder)
        tensors = load_tensors(spark, folder)
        require_tensors(tensors, ["cls", "block0.ff1.bias"], folder)
        architecture = build_architecture(
            encoding,
            width=len(tensors["cls"]),
            heads=(
                int(tensors["num_heads"][0])
                if "num_heads" in tensors
                else _load_num_heads(spark, folder)
            ),
            inner_width=len(tensors["block0.ff1.bias"]),
            blocks=len(
                {name.split(".")[0] for name in tensors if name.startswith("block")}
            ),
        )
        return cls(
            encoding,
            architecture,
            flatten_tensors(tensors, architecture.shapes(), folder),
        )


def _load_num_heads(spark: SparkSession, folder: str) -> int:
    path = files.join(folder, PARAMS_FILE)
    params = (
        read_params(spark, path, [FT_TRANSFORMER])[FT_TRANSFORMER]
        if files.exists(spark, path)
        else {}
    )
    return params.get("num_heads", DEFAULT_HEADS)


def build_architecture(
    encoding: FeatureEncoding, width: int, heads: int, inner_width: int, blocks: int
) -> Architecture:
    cardinalities = {
        dictionary.column: len(dictionary) for dictionary in encoding.dictionaries
    }
    return Architecture(
        len(encoding.scales), cardinalities, width, heads, inner_width, blocks
    )
