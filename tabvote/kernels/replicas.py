"""The forward and backward passes of ``Network``, vectorized across many replicas of a single-block network.

Activations are [channel, column] arrays with the batches of all replicas concatenated, so each NumPy loop covers all
their rows rather than one batch. Only the matrix products are computed per replica, and they also add the biases.

Each layer is a generator that allocates its buffers once, then alternates between passes. The forward pass fills ``y``
from ``x``. Once ``y`` has been overwritten with its gradient, the backward pass stores the layer's weight gradients
and overwrites ``x`` with the input gradient.
"""

from __future__ import annotations

import math

import numpy as np

from tabvote.kernels.blocks import softmax

CACHE_LINE_BYTES = 64


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that no SIMD instruction straddles two cache lines."""
    buffer = np.empty(values.nbytes + CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )
    copy[:] = values
    return copy


def _get_layer_indices(architecture, replicas: int) -> dict[str, np.ndarray]:
    """Return each layer's indices into a single network's flat weights, stacked across replicas."""
    indices = architecture.tensors(
        np.arange(sum(map(math.prod, architecture.shapes().values())))
    )
    names = dict.fromkeys(
        name.rpartition(".")[0]
        for name in indices
        if name.startswith(("block0.", "head."))
    )
    layers = {
        name: np.column_stack([indices[f"{name}.weight"], indices[f"{name}.bias"]])
        for name in names
    }
    n_embeddings = len(architecture.token_of_embeddings())
    layers["embeddings"] = (
        np.arange(n_embeddings * architecture.width).reshape(n_embeddings, -1).T
    )
    stacks = {name: np.stack([layer] * replicas) for name, layer in layers.items()}
    return {
        name: stack.T if "norm" in name else stack for name, stack in stacks.items()
    }


class SingleBlockReplicas:
    """Replicas of ``network`` with a fixed batch size. ``places`` maps their weights to indices in its weights."""

    def __init__(self, network, replicas: int, batch_size: int, norm_epsilon: float):
        self.network = network
        self.replicas = replicas
        self.rows = batch_size
        self._epsilon = norm_epsilon
        layers = _get_layer_indices(network.architecture, replicas)
        self.places = np.concatenate([indices.ravel() for indices in layers.values()])
        self.weights = aligned_copy(network.weights[self.places])
        self.gradient = aligned_copy(np.zeros_like(self.weights))

        def split_by_layer(flat: np.ndarray) -> dict[str, np.ndarray]:
            chunks = np.split(
                flat, np.cumsum([indices.size for indices in layers.values()])
            )
            return {
                name: chunk.reshape(layers[name].shape)
                for name, chunk in zip(layers, chunks)
            }

        self._w, self._g = split_by_layer(self.weights), split_by_layer(self.gradient)
        width = network.architecture.width
        size = len(network.architecture.token_of_embeddings())
        self._summary, self._ones = sum(
            network.architecture.categories.values()
        ), np.ones(batch_size, self.weights.dtype)
        self._slopes = slice(
            self._summary + 1, self._summary + 1 + network.architecture.numeric
        )
        n_categorical = len(network.architecture.categories)
        self._columns = (
            np.arange(replicas * batch_size)
            .reshape(replicas, batch_size, 1)
            .repeat(n_categorical, -1)
        )
        self._blend, self._logits, self._spare = map(
            self._activations, (size, 1, width)
        )
        self._numbers = self._by_replica(self._blend[self._slopes])
        # Layer norm uses the channels before its output as scratch. A final channel of ones feeds a dense layer's bias.
        norm1_buffer = self._activations(2 * width + 1)
        shared_buffer = self._activations(2 * width + 1)
        x = shared_buffer[width:-1]
        self._layers = [
            self._attend(self._blend, x),
            self._norm("block0.norm1", x, norm1_buffer[:-1]),
            self._feed_forward(norm1_buffer[width:], x),
            self._norm("block0.norm2", x, shared_buffer[:-1]),
            self._norm("head.norm", x, shared_buffer[:-1]),
            self._head(shared_buffer[width:], self._logits),
        ]

    def logits(self, x_num: np.ndarray, x_cat: np.ndarray):
        """Return [replica, row] logits and a function that fills ``gradient``, which must run before the next batch."""
        self._blend[: self._summary] = 0
        self._blend.ravel()[(x_cat.mT * self._logits.size + self._columns).ravel()] = 1
        self._numbers[:] = x_num
        for layer in self._layers:
            next(layer)
        return self._logits.reshape(self.replicas, self.rows).copy(), self._backward

    def _backward(self, d_logits):
        self._logits[0] = d_logits.ravel()
        for layer in reversed(self._layers):
            next(layer)

    def _project(self, y, residual):
        """Fill ``y`` with each embedding's value followed by its per-head scores, and ``residual`` with the CLS token.

        The CLS token is the only query, so it is folded into the key weights and the keys are never materialized.
        """
        heads = self.network.architecture.heads
        width = self.network.architecture.width
        dtype = y.dtype
        (w_q, w_k, w_v), (d_w_q, d_w_k, d_w_v) = (
            [tensors[f"block0.{name}"] for name in "qkv"]
            for tensors in (self._w, self._g)
        )
        # A numeric token gets the biases only once, through the embedding that isn't scaled by the feature value.
        table = np.ones((self.replicas, width + 1, y.shape[-1]), dtype)
        d_table = self._g["embeddings"]
        table[:, -1, self._slopes] = 0
        embeddings = table[:, :-1]
        cls_token = table[..., self._summary, None]
        d_cls_token = d_table[..., self._summary]
        head_mask = (
            np.eye(heads, dtype=dtype).repeat(width // heads, 0)
            * (width // heads) ** -0.5
        )
        q, queries, d_query_input = (
            np.empty((self.replicas, width, columns), dtype)
            for columns in (1, heads, 1)
        )
        weight, d_weight = np.empty((2, self.replicas, width + heads, width + 1), dtype)
        (w_value, w_score), (d_w_value, d_w_score) = (
            np.split(a, [width], 1) for a in (weight, d_weight)
        )
        weight_t = weight[..., :-1].mT
        w_q_t = w_q[..., :-1].mT
        ones = np.ones(heads, dtype)
        while True:
            embeddings[:], w_value[:] = self._w["embeddings"], w_v
            residual[:] = cls_token[:, :-1, 0]
            np.multiply(np.matmul(w_q, cls_token, q), head_mask, queries)
            np.matmul(queries.mT, w_k, w_score)
            np.matmul(weight, table, y)
            yield
            np.matmul(y, table.mT.copy(), d_weight)
            np.matmul(weight_t, y, d_table)
            d_w_v[:] = d_w_value
            np.matmul(queries, d_w_score, d_w_k)
            np.multiply(
                np.matmul(w_k, d_w_score.mT.copy(), queries), head_mask, queries
            )
            np.dot(queries.reshape(-1, heads), ones, q.ravel())
            np.multiply(q, cls_token.mT.copy(), d_w_q)
            residual += np.matmul(w_q_t, q, d_query_input)[..., 0]
            d_cls_token += residual
            yield

    def _attend(self, coeffs, y):
        """Apply CLS attention with a residual connection. ``coeffs`` holds each embedding's weight in its token."""
        architecture = self.network.architecture
        scratch = self._spare
        dtype = y.dtype
        heads = architecture.heads
        width = architecture.width
        token_indices = architecture.token_of_embeddings()
        token_mask = np.eye(token_indices.max() + 1, dtype=dtype).take(
            token_indices, -1
        )
        n_tokens, size = token_mask.shape
        projected = np.empty((self.replicas, width + heads, size), dtype)
        residual = np.empty(width * self.replicas, dtype)
        v = projected[:, :width].reshape(self.replicas, heads, -1, size)
        scores = projected[:, width:]
        # This matrix maps coefficients to attention scores. Each embedding's score goes in its token's row.
        score_matrix = np.zeros((self.replicas, heads * n_tokens, size), dtype)
        score_indices = token_indices * size + np.arange(size)
        score_indices = (
            score_indices + token_mask.size * np.arange(self.replicas * heads)[:, None]
        ).ravel()
        probs, attn, embedding_attn = (
            self._activations(heads, channels)
            for channels in (n_tokens, n_tokens, size)
        )
        context = self._activations(width + 1)
        mask = self._activations(width)
        ones = np.ones((1, n_tokens), dtype)
        replica_coeffs, replica_probs, replica_attn = map(
            self._by_replica, (coeffs, probs, attn)
        )
        replica_embedding_attn = self._by_replica(embedding_attn, heads)
        replica_context = self._by_replica(context[:-1], heads)
        scratch_batches = scratch.reshape(-1, self.rows)
        y_batches = y.reshape(-1, self.rows)
        in_proj = self._project(projected, residual.reshape(width, -1).T)
        out_proj = self._dense("block0.out", context, y)
        attn_masks = self._drop(attn)
        output_masks = self._drop(mask)
        while True:
            next(in_proj)
            score_matrix.ravel()[score_indices] = scores.ravel()
            np.matmul(score_matrix, replica_coeffs, replica_probs)
            softmax(probs)
            np.multiply(next(attn_masks), probs, attn)
            attn.take(token_indices, 1, embedding_attn, "clip")
            embedding_attn *= coeffs
            np.matmul(v, replica_embedding_attn, replica_context)
            next(out_proj)
            y *= next(output_masks)
            scratch_batches[:] = residual[:, None]
            y += scratch
            yield
            np.dot(y_batches, self._ones, residual)
            y *= mask
            next(out_proj)
            d_v = replica_context @ replica_embedding_attn.mT
            np.matmul(v.mT, replica_context, replica_embedding_attn)
            embedding_attn *= coeffs
            attn *= token_mask @ embedding_attn
            probs *= ones @ attn
            attn -= probs
            v[:], scores[:] = d_v, (replica_attn @ replica_coeffs.mT.copy()).take(
                score_indices
            ).reshape(scores.shape)
            del d_v
            next(in_proj)
            yield

    def _feed_forward(self, x, y):
        width = self.network.architecture.width
        inner_width = self.network.architecture.inner_width
        hidden, padded, mask = map(
            self._activations, (inner_width, inner_width + 1, width)
        )
        ff1 = self._dense("block0.ff1", x, hidden)
        ff2 = self._dense("block0.ff2", padded, self._spare)
        x = x[:-1]
        activated = padded[:-1]
        output = self._spare
        hidden_masks = self._drop(activated)
        output_masks = self._drop(mask)
        while True:
            next(ff1)
            cdf, pdf = self.network.normal(hidden)
            derivative = pdf()
            derivative *= hidden
            derivative += cdf
            cdf *= hidden
            # From here on, ``hidden`` holds the derivative of the activation.
            np.multiply(derivative, next(hidden_masks), hidden)
            activated *= cdf
            del cdf, pdf, derivative
            next(ff2)
            output *= next(output_masks)
            np.add(x, output, y)
            yield
            np.multiply(y, mask, output)
            next(ff2)
            hidden *= activated
            next(ff1)
            x += y
            yield

    def _head(self, x, y):
        weight, x, replica_x, replica_y = (
            self._w["head.out"],
            x[:-1],
            self._by_replica(x),
            self._by_replica(y),
        )
        relu_mask = self._spare
        x_batches = x.reshape(len(x), -1, self.rows)
        weight_t = weight[..., :-1].transpose(2, 0, 1)
        while True:
            relu_mask[:] = x > 0
            x *= relu_mask
            np.matmul(weight, replica_x, replica_y)
            yield
            np.matmul(replica_y, replica_x.mT, self._g["head.out"])
            x_batches[:] = weight_t
            x *= y
            x *= relu_mask
            yield

    def _dense(self, name, x, y):
        weight = self._w[name]
        gradient = self._g[name]
        x = self._by_replica(x)
        y = self._by_replica(y)
        weight_t = weight[..., :-1].mT
        x_t = x.mT
        d_x = x[:, :-1]
        while True:
            np.matmul(weight, x, y)
            yield
            np.matmul(y, x_t, gradient)
            np.matmul(weight_t, y, d_x)
            yield

    def _norm(self, name, x, buffer):
        """Apply layer norm. ``buffer`` holds scratch space and then ``y``, so one call handles weights and biases."""
        (product, y), x_hat, scale = (
            np.split(buffer, 2),
            self._activations(len(x)),
            self._spare,
        )
        params = self._w[name].reshape(-1, 1)
        weight = self._w[name][0].reshape(-1, 1)
        gradient = self._g[name].ravel()
        buffer_batches = buffer.reshape(-1, self.rows)
        scale_batches = scale.reshape(-1, self.rows)
        mean = np.full(len(x), 1 / len(x), x.dtype)
        epsilon = np.array(self._epsilon, x.dtype)
        centering_matrix = np.eye(len(x), dtype=x.dtype) - mean
        while True:
            centering_matrix.dot(x, x_hat)
            std = np.sqrt(mean.dot(np.square(x_hat, product)) + epsilon)
            x_hat /= std
            buffer_batches[:] = params
            product *= x_hat
            y += product
            yield
            np.multiply(y, x_hat, product)
            buffer_batches.dot(self._ones, gradient)
            scale_batches[:] = weight
            product *= scale
            x_hat *= mean.dot(product)
            centering_matrix.dot(np.multiply(y, scale, product), x)
            x -= x_hat
            x /= std
            yield

    def _drop(self, mask):
        """Refill ``mask`` with a scaled dropout mask, sampled replica by replica in the same order as ``Network``."""
        dropout = self.network.dropout
        draw = self.network.survivors.draw
        replica_mask = self._by_replica(mask)
        scale = np.array(1 / (1 - dropout), mask.dtype)
        while True:
            replica_mask[:] = draw(replica_mask.shape).view(np.uint8) if dropout else 1
            mask *= scale
            yield mask

    def _activations(self, *channels):
        return aligned_copy(
            np.ones((*channels, self.replicas * self.rows), self.weights.dtype)
        )

    def _by_replica(self, x, *heads):
        """Return a [replica, channel, row] view, or [replica, head, channel, row] given the number of heads."""
        return x.reshape(*heads, -1, self.replicas, self.rows).transpose(
            -2, *range(len(heads) + 1), -1
        )
