"""Inference-only forward pass for a ``Network`` with frozen weights, used in validation and scoring.

Without dropout, the operations between two non-linearities fuse into one matrix, precomputed once for all rows.
Activations are [channel, row] arrays with a trailing channel of ones, so biases can be folded into the matrices.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from tabvote.kernels.blocks import softmax
from tabvote.kernels.replicas import aligned_copy


class FrozenSingleBlockNetwork:
    """Inference for a network with one transformer block. Scores exactly ``batch_size`` rows at a time."""

    def __init__(self, network, batch_size: int, norm_epsilon: float):
        architecture = network.architecture
        dtype = network.weights.dtype
        w = architecture.tensors(network.weights)
        heads = architecture.heads
        width = architecture.width
        self._normal = network.normal
        self._token_of = architecture.token_of_embeddings()
        n_embeddings = len(self._token_of)
        self._summary = sum(architecture.categories.values())
        self._slopes = slice(
            self._summary + 1, self._summary + 1 + architecture.numeric
        )
        affine = partial(_compose_affine, w)

        # Add biases only once per numeric token, via the embedding that is not scaled by the feature value.
        embeddings = (
            network.weights[: n_embeddings * width].reshape(n_embeddings, width).T
        )
        bias_mask = np.ones(n_embeddings)
        bias_mask[self._slopes] = 0
        q, k, v = (
            affine(f"block0.{name}", embeddings, bias_mask).reshape(
                heads, -1, n_embeddings
            )
            for name in "qkv"
        )
        token_mask = np.eye(self._token_of.max() + 1).take(self._token_of, -1)
        identity = np.eye(width, width + 1)
        score_proj = (
            q[:, None, :, self._summary] @ k * token_mask * (width // heads) ** -0.5
        )
        out_proj = affine("block0.out", identity)
        norm1 = affine("block0.norm1", identity)
        out_proj[:, -1] += w["cls"]
        down_proj = np.column_stack(
            [w["block0.ff2.weight"], norm1[:, :-1], norm1[:, -1] + w["block0.ff2.bias"]]
        )
        centred = (
            matrix - matrix.mean(0)
            for matrix in (out_proj, down_proj, affine("block0.norm2", identity))
        )
        matrices = (
            score_proj.reshape(-1, n_embeddings),
            v,
            affine("block0.ff1", norm1),
            affine("head.norm", identity),
            *centred,
        )
        self._scoring, self._values, self._widen, self._head, *self._centred = (
            m.astype(dtype) for m in matrices
        )
        self._weight = w["head.out.weight"][0]
        self._bias = w["head.out.bias"]
        self._scale = partial(_scale, np.full(width, 1 / width, dtype), norm_epsilon)
        self._columns = np.arange(batch_size)
        shapes = (
            (n_embeddings,),
            (heads, len(token_mask)),
            (heads, n_embeddings),
            (architecture.inner_width + width + 1,),
            (width,),
        )
        self._arrays = [
            aligned_copy(np.ones((*shape, batch_size), dtype)) for shape in shapes
        ]

    def logits(self, numeric_values: np.ndarray, categories: np.ndarray) -> np.ndarray:
        coefficients, attn_scores, embedding_weights, state, scratch = self._arrays
        hidden = state[: len(self._widen)]
        x = state[len(self._widen) :]
        coefficients[: self._summary], coefficients[self._slopes] = 0, numeric_values
        coefficients.ravel()[
            (categories * len(self._columns) + self._columns).ravel()
        ] = 1
        np.matmul(
            self._scoring, coefficients, attn_scores.reshape(len(self._scoring), -1)
        )
        softmax(attn_scores).take(self._token_of, 1, embedding_weights, "clip")
        embedding_weights *= coefficients
        np.matmul(
            self._values, embedding_weights, x[:-1].reshape(*self._values.shape[:2], -1)
        )
        self._scale(np.matmul(self._centred[0], x, scratch), x[:-1])
        hidden *= self._normal(np.matmul(self._widen, x, hidden))[0]
        self._scale(np.matmul(self._centred[1], state, scratch), x[:-1])
        self._scale(np.matmul(self._centred[2], x, scratch), x[:-1])
        return (
            self._weight @ np.maximum(np.matmul(self._head, x, scratch), 0, out=scratch)
            + self._bias
        )


class _BlockWeights(NamedTuple):
    """Fused block weights. ``output`` and ``narrow`` also add the residual and centre the sum for layer norm."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    widen: np.ndarray
    narrow: np.ndarray


class FrozenMultiBlockNetwork:
    """Inference for a network with any number of transformer blocks. Scores exactly ``batch_size`` rows at a time.

    Each block processes one token at a time and reuses its scratch buffers, so they stay in the CPU cache.
    """

    def __init__(self, network, batch_size: int, norm_epsilon: float):
        architecture = network.architecture
        dtype = network.weights.dtype
        w = architecture.tensors(network.weights)
        heads = architecture.heads
        width = architecture.width
        self._activate = network.activate
        self._scale = partial(_scale, np.full(width, 1 / width, dtype), norm_epsilon)
        affine = partial(_compose_affine, w)
        identity = np.eye(width, width + 1)
        # Interleave the heads' channels so that attention runs as a single head over heads * batch_size rows.
        interleaved = np.arange(width).reshape(heads, -1).T.ravel()

        def fuse_residual(
            weight: np.ndarray, bias: np.ndarray, residual: np.ndarray
        ) -> np.ndarray:
            matrix = np.column_stack([weight, residual[:, :-1], residual[:, -1] + bias])
            return matrix - matrix.mean(0)

        self._blocks, input_affine = [], identity
        for name in (f"block{index}" for index in range(architecture.blocks)):
            q, k, v = (
                affine(f"{name}.{layer}", input_affine)[interleaved] for layer in "qkv"
            )
            out_proj = fuse_residual(
                w[f"{name}.out.weight"][:, interleaved],
                w[f"{name}.out.bias"],
                input_affine,
            )
            norm1 = affine(f"{name}.norm1", identity)
            down_proj = fuse_residual(
                w[f"{name}.ff2.weight"], w[f"{name}.ff2.bias"], norm1
            )
            matrices = (
                q * (width // heads) ** -0.5,
                k,
                v,
                out_proj,
                affine(f"{name}.ff1", norm1),
                down_proj,
            )
            self._blocks.append(
                _BlockWeights(*(matrix.astype(dtype) for matrix in matrices))
            )
            input_affine = affine(f"{name}.norm2", identity)
        self._centred, self._head = (
            m.astype(dtype)
            for m in (
                input_affine - input_affine.mean(0),
                affine("head.norm", identity),
            )
        )
        self._w = w
        n_tokens = 1 + architecture.numeric + len(architecture.categories)
        self._embeddings = (
            network.weights[: width * sum(architecture.categories.values())]
            .reshape(-1, width)
            .T.copy()
        )

        def ones(*shape: int) -> np.ndarray:
            return aligned_copy(np.ones((*shape, batch_size), dtype))

        self._tokens = ones(n_tokens, width + 1)
        self._mixed = ones(2 * width + 1)
        self._spare = ones(width)
        self._keys = ones(n_tokens, width)
        self._values = ones(n_tokens, width)
        self._scores = ones(n_tokens, heads)
        self._inner = ones(architecture.inner_width + width + 1)
        self._inner_spares = ones(3, architecture.inner_width)
        self._by_head = n_tokens, width // heads, heads * batch_size

    def logits(self, numeric_values: np.ndarray, categories: np.ndarray) -> np.ndarray:
        w = self._w
        tokens = self._tokens
        scratch = self._spare
        cls_token, numeric_tokens, categorical_tokens = np.split(
            tokens[:, :-1], [1, 1 + len(numeric_values)]
        )
        cls_token[:] = w["cls"][:, None]
        np.add(
            w["num.weight"][..., None] * numeric_values[:, None],
            w["num.bias"][..., None],
            numeric_tokens,
        )
        for token, codes in zip(categorical_tokens, categories):
            self._embeddings.take(codes, 1, token, "clip")
        for block in self._blocks:
            np.matmul(block.key, tokens, self._keys)
            np.matmul(block.value, tokens, self._values)
            # The output head only reads the CLS token, so the last block skips all other tokens.
            query_tokens = tokens[:1] if block is self._blocks[-1] else tokens
            for token in query_tokens:
                self._attend(block, token)
            for token in query_tokens:
                self._feed_forward(block, token)
        self._scale(np.matmul(self._centred, tokens[0], scratch), cls_token[0])
        normed = np.matmul(self._head, tokens[0], scratch)
        return (
            w["head.out.weight"][0] @ np.maximum(normed, 0, out=normed)
            + w["head.out.bias"]
        )

    def _attend(self, block: _BlockWeights, token: np.ndarray) -> None:
        keys = self._keys.reshape(self._by_head)
        values = self._values.reshape(self._by_head)
        query = np.matmul(block.query, token, self._spare).reshape(keys.shape[1:])
        attn_weights = softmax(
            np.einsum(
                "cr,kcr->kr", query, keys, out=self._scores.reshape(len(keys), -1)
            )
        )
        np.einsum(
            "kr,kcr->cr",
            attn_weights,
            values,
            out=self._mixed[: -len(token)].reshape(query.shape),
        )
        self._add_and_norm(block.output, self._mixed, token)

    def _feed_forward(self, block: _BlockWeights, token: np.ndarray) -> None:
        self._activate(
            np.matmul(block.widen, token, self._inner[: -len(token)]),
            self._inner_spares,
        )
        self._add_and_norm(block.narrow, self._inner, token)

    def _add_and_norm(
        self, matrix: np.ndarray, inputs: np.ndarray, token: np.ndarray
    ) -> None:
        """Project, add the residual and normalize. ``inputs`` reserves space for the token, so one matmul suffices."""
        inputs[-len(token) :] = token
        self._scale(np.matmul(matrix, inputs, self._spare), token[:-1])


def _compose_affine(
    w: dict[str, np.ndarray],
    name: str,
    inputs: np.ndarray,
    ones: np.ndarray | None = None,
) -> np.ndarray:
    """Compose the matrix ``inputs`` with layer ``name``. ``ones`` marks the bias columns, by default the last."""
    weight = w[f"{name}.weight"]
    ones = np.eye(inputs.shape[1])[-1] if ones is None else ones
    return (np.diag(weight) if weight.ndim == 1 else weight) @ inputs + np.outer(
        w[f"{name}.bias"], ones
    )


def _scale(
    mean_weights: np.ndarray, epsilon: float, centred: np.ndarray, out: np.ndarray
) -> None:
    np.multiply(
        centred, 1 / np.sqrt(mean_weights.dot(np.square(centred, out)) + epsilon), out
    )
