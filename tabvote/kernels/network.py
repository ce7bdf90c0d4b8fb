"""The feature-tokenizer transformer (Gorishniy et al., 2021) with post-norm blocks, for one block of rows.

Activations are [channel, token, row] arrays. Each layer returns its output and a backward function that takes the
output gradient, stores the layer's weight gradients and returns the input gradient.

Weights, inputs and activations may all have a leading replica axis. Replicas are independent copies of the network,
each with its own rows. On a narrow network NumPy call overhead outweighs the arithmetic, and replicas amortize it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabvote.kernels.blocks import (
    Block,
    cross_entropy,
    retain_freed_memory,
    sigmoid,
    softmax,
)
from tabvote.kernels.dropout import DropoutMaskGenerator
from tabvote.kernels.frozen import FrozenMultiBlockNetwork, FrozenSingleBlockNetwork
from tabvote.kernels.replicas import SingleBlockReplicas, aligned_copy

NORM_EPSILON = 1e-5
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# AdamW updates weights in chunks of this size, so they stay in the CPU cache with their gradients and moments.
ADAM_ENTRIES = 32_768
# Rows are scored in batches of about this many hidden activations per token, so they stay in the CPU cache.
SCORING_ENTRIES = 24_576
# A single-block network with at most this many embeddings attends to them directly, given at least as many rows.
FEW_EMBEDDINGS = 64
# Linear layers are fused before scoring when there are at least this many batches.
MANY_PARTS = 4
# Minimum batch size when scoring token by token, to amortize loading the weights of a wide network.
MIN_TOKEN_ROWS = 256
# NumPy has no erf. GELU uses Taylor expansions of the normal CDF around these grid points, accurate to 1e-9.
GRID_LIMIT, GRID_STEPS_PER_UNIT = 8, 256
_GRID = np.linspace(-GRID_LIMIT, GRID_LIMIT, 2 * GRID_LIMIT * GRID_STEPS_PER_UNIT + 1)
_NORMAL_CDF = np.array([math.erfc(point) / 2 for point in -_GRID / math.sqrt(2)])
_NORMAL_PDF = np.exp(-_GRID * _GRID / 2) / math.sqrt(2 * math.pi)
# The same expansions as coefficients of 1, x and x^2. They are constant at the grid's ends, so they also apply beyond.
_CDF_SLOPE = np.where(np.abs(_GRID) < GRID_LIMIT, _NORMAL_PDF, 0)
_CDF_COEFFICIENTS = np.stack(
    [
        _NORMAL_CDF - _CDF_SLOPE * _GRID * (1 + _GRID**2 / 2),
        _CDF_SLOPE * (1 + _GRID**2),
        -_CDF_SLOPE * _GRID / 2,
    ]
)


class Architecture(NamedTuple):
    numeric: int
    categories: dict[str, int]
    width: int
    heads: int
    inner_width: int
    blocks: int

    def token_of_embeddings(self) -> np.ndarray:
        """Return the token index of each embedding, in weight order: categories, CLS, then two per numeric feature."""
        numeric_tokens = list(range(1, 1 + self.numeric))
        sizes = enumerate(self.categories.values(), 1 + self.numeric)
        return np.array(
            [
                *(token for token, size in sizes for _ in range(size)),
                0,
                *numeric_tokens,
                *numeric_tokens,
            ]
        )

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return each tensor's shape, in the order the tensors are stored in the flat weight vector."""
        width, inner = self.width, self.inner_width
        shapes = {
            f"cat.{feature}": (size, width) for feature, size in self.categories.items()
        }
        shapes |= {
            "cls": (width,),
            "num.weight": (self.numeric, width),
            "num.bias": (self.numeric, width),
        }
        block = dict.fromkeys(("q", "k", "v", "out"), (width, width))
        block |= {
            "norm1": (width,),
            "ff1": (inner, width),
            "ff2": (width, inner),
            "norm2": (width,),
        }
        layers = {
            f"block{index}.{name}": shape
            for index in range(self.blocks)
            for name, shape in block.items()
        }
        for name, shape in (
            layers | {"head.norm": (width,), "head.out": (1, width)}
        ).items():
            shapes |= {f"{name}.weight": shape, f"{name}.bias": shape[:1]}
        return shapes

    def tensors(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector, or one vector per replica, into named tensor views."""
        shapes = self.shapes()
        chunks = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()]), axis=-1
        )
        return {
            name: chunk.reshape(flat.shape[:-1] + shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }


class Network:
    """Transformer that operates on flat ``weights`` in place and in their dtype. Holds only views until it trains."""

    def __init__(
        self,
        architecture: Architecture,
        weights: np.ndarray,
        dropout: float = 0.0,
        rng=None,
    ):
        self.architecture = architecture
        self.weights = weights
        self.dropout = dropout
        self.random = rng
        retain_freed_memory()
        self._w = architecture.tensors(weights)
        self._below, self._density = (
            table.astype(weights.dtype, copy=False)
            for table in (_NORMAL_CDF, _NORMAL_PDF)
        )
        self._factors = _CDF_COEFFICIENTS.astype(weights.dtype, copy=False)
        # At this magnitude one ULP is one grid step. Adding it rounds to the grid and puts the index in the low bits.
        self._rounder = np.array(
            1.5 * 2 ** np.finfo(weights.dtype).nmant / GRID_STEPS_PER_UNIT,
            weights.dtype,
        )
        self._first_point = np.array(self._rounder - GRID_LIMIT).view(
            f"i{weights.itemsize}"
        )
        self._token_of = architecture.token_of_embeddings()
        self._attends_directly = (
            architecture.blocks == 1 and len(self._token_of) <= FEW_EMBEDDINGS
        )
        self._part_rows = max(SCORING_ENTRIES // architecture.inner_width, 32)
        if rng:
            self.survivors = DropoutMaskGenerator(dropout, rng)
            self.gradient = np.zeros_like(weights)
            self._g = architecture.tensors(self.gradient)

    def predict(self, block: Block) -> np.ndarray:
        if self._attends_directly:
            frozen_class = FrozenSingleBlockNetwork
            batch_size = self._part_rows
        else:
            frozen_class = FrozenMultiBlockNetwork
            batch_size = max(self._part_rows, MIN_TOKEN_ROWS)
        if block.rows < MANY_PARTS * batch_size:
            return np.concatenate(
                [self.logits(*inputs)[0] for inputs in self._in_order(block)]
            )
        frozen = frozen_class(self, batch_size, NORM_EPSILON)
        inputs = self.inputs(block)
        logits = np.empty(block.rows, self.weights.dtype)
        # The last batch overlaps the previous one so that all batches have the same size.
        for end in (*range(batch_size, block.rows, batch_size), block.rows):
            batch = np.s_[..., end - batch_size : end]
            logits[batch] = frozen.logits(*(values[batch] for values in inputs))
        return logits

    def embed(self, block: Block) -> np.ndarray:
        """Return the final CLS tokens as a [row, channel] array."""
        return np.concatenate(
            [self._encode(*inputs)[0][:, 0].T for inputs in self._in_order(block)]
        )

    def inputs(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled numeric features and each category's index in the combined embedding table."""
        codes = (
            np.where(block.codes < 0, block.layout.default_codes, block.codes)
            + block.layout.offsets
        )
        return block.scaled_numbers().astype(self.weights.dtype), codes

    def logits(self, x_num: np.ndarray, x_cat: np.ndarray):
        """Return the logits and a backward function that fills ``gradient`` from the logits' gradient."""
        cls_token, tape = self._encode(x_num, x_cat)
        normed, norm_backward = self._norm("head.norm", cls_token)
        logits, out_backward = self._dense("head.out", np.maximum(normed, 0))

        def backward(d_logits):
            d = norm_backward(out_backward(d_logits) * (normed > 0))
            for layer_backward in reversed(tape):
                d = layer_backward(d)

        return logits[..., 0, 0, :], backward

    def replicated(self, replicas: int, batch_size: int):
        """Return replicas to train in parallel, and the index of each of their weights in this network's weights."""
        if self._attends_directly:
            replica_network = SingleBlockReplicas(
                self, replicas, batch_size, NORM_EPSILON
            )
            return replica_network, replica_network.places
        weight_indices = np.tile(np.arange(len(self.weights)), (replicas, 1))
        replica_network = Network(
            self.architecture, self.weights[weight_indices], self.dropout, self.random
        )
        replica_network.survivors = self.survivors
        return replica_network, weight_indices

    def _in_order(self, block):
        return map(self.inputs, block.cut(self._part_rows))

    def _encode(self, x_num, x_cat):
        """Return the final CLS token state and the layers' backward functions, in forward order."""
        n_rows = math.prod(self.weights.shape[:-1]) * x_num.shape[-1]
        if self._attends_directly and n_rows >= FEW_EMBEDDINGS:
            return self._finish_block(
                "block0", *self._attend_to_embeddings("block0", x_num, x_cat)
            )
        x, backward = self._tokenize(x_num, x_cat)
        tape = [backward]
        for index in range(self.architecture.blocks):
            name = f"block{index}"
            is_last = index == self.architecture.blocks - 1
            # Only the CLS token is used downstream, so the last block skips updating the other tokens.
            x, block_tape = self._finish_block(
                name, *self._attend(name, x, 1 if is_last else x.shape[-2])
            )
            tape += block_tape
        return x, tape

    def _finish_block(self, name, x, attn_backward):
        x, norm1_backward = self._norm(f"{name}.norm1", x)
        x, ff_backward = self._feed_forward(name, x)
        x, norm2_backward = self._norm(f"{name}.norm2", x)
        return x, [attn_backward, norm1_backward, ff_backward, norm2_backward]

    def _tokenize(self, x_num, x_cat):
        w = self._w
        width = self.architecture.width
        cat_start = 1 + x_num.shape[-2]
        replicas = self.weights.shape[:-1]
        size = width * sum(self.architecture.categories.values())
        # The embeddings are stored at the start of each replica's weights.
        offsets = (
            size * np.arange(math.prod(replicas)).reshape(*replicas, 1, 1, 1)
            + np.arange(width)[:, None, None]
        )
        flat_indices = offsets + x_cat[..., None, :, :] * width
        x = np.empty(
            (*replicas, width, cat_start + x_cat.shape[-2], x_num.shape[-1]),
            x_num.dtype,
        )
        x[..., 0, :] = w["cls"][..., None]
        scaled = w["num.weight"].mT[..., None] * x_num[..., None, :, :]
        np.add(scaled, w["num.bias"].mT[..., None], out=x[..., 1:cat_start, :])
        x[..., cat_start:, :] = self.weights[..., :size].take(flat_indices)

        def backward(d):
            np.einsum("...cr->...c", d[..., 0, :], out=self._g["cls"])
            np.einsum(
                "...ctr,...tr->...tc",
                d[..., 1:cat_start, :],
                x_num,
                out=self._g["num.weight"],
            )
            np.einsum("...ctr->...tc", d[..., 1:cat_start, :], out=self._g["num.bias"])
            sums = np.bincount(
                flat_indices.ravel(),
                d[..., cat_start:, :].ravel(),
                size * math.prod(replicas),
            )
            self.gradient[..., :size] = sums.reshape(*replicas, size)

        return x, backward

    def _attend(self, name, x, n_queries):
        """Apply self-attention with a residual connection, using only the first ``n_queries`` tokens as queries."""
        x_q = x[..., :n_queries, :]
        heads = self.architecture.heads
        width = self.architecture.width
        head_shape = (*x.shape[:-3], heads, width // heads, -1, x.shape[-1])
        scale = (width // heads) ** -0.5
        q, q_backward = self._dense(f"{name}.q", x_q)
        k, k_backward = self._dense(f"{name}.k", x)
        v, v_backward = self._dense(f"{name}.v", x)
        q *= scale
        q, k, v = q.reshape(head_shape), k.reshape(head_shape), v.reshape(head_shape)
        attn, softmax_backward = self._share_out(
            np.einsum("...cqr,...ckr->...qkr", q, k)
        )
        context = np.einsum("...qkr,...ckr->...cqr", attn, v).reshape(x_q.shape)
        output, out_backward = self._dense(f"{name}.out", context)
        output, mask = self._drop(output)

        def backward(d):
            d_context = out_backward(d * mask).reshape(head_shape)
            d_scores = softmax_backward(
                np.einsum("...cqr,...ckr->...qkr", d_context, v)
            )
            d_x = v_backward(np.einsum("...qkr,...cqr->...ckr", attn, d_context))
            d_x += k_backward(np.einsum("...qkr,...cqr->...ckr", d_scores, q))
            d_x[..., :n_queries, :] += d + q_backward(
                np.einsum("...qkr,...ckr->...cqr", d_scores, k) * scale
            )
            return d_x

        return x_q + output, backward

    def _attend_to_embeddings(self, name, x_num, x_cat):
        """Compute the CLS output of ``_tokenize`` followed by ``_attend`` without materializing per-row tokens.

        A token is a linear combination of embeddings with coefficients that sum to 1; a numeric feature combines its
        tokens for 1 and for 0. Keys and values combine the same way, so the embeddings are projected once for all rows.
        """
        (*replicas, n_numeric, n_rows), width, size = (
            x_num.shape,
            self.architecture.width,
            len(self._token_of),
        )
        heads = self.architecture.heads
        cls_index = size - 2 * n_numeric - 1
        at_one = np.s_[..., cls_index + 1 : size - n_numeric, :]
        at_zero = np.s_[..., size - n_numeric :, :]
        table = self.weights[..., : size * width].reshape(*replicas, size, width).copy()
        table[at_one] += table[at_zero]
        coeffs = np.zeros((*replicas, size, n_rows), x_num.dtype)
        np.put_along_axis(coeffs, x_cat, 1, axis=-2)
        coeffs[..., cls_index, :], coeffs[at_one], coeffs[at_zero] = 1, x_num, 1 - x_num
        token_mask = np.eye(1 + n_numeric + x_cat.shape[-2], dtype=x_num.dtype).take(
            self._token_of, -1
        )

        x = table.mT[..., None, :]
        head_shape = (*replicas, heads, width // heads, -1)
        cls_token = x[..., cls_index : cls_index + 1]
        scale = (width // heads) ** -0.5
        q, q_backward = self._dense(f"{name}.q", cls_token)
        k, k_backward = self._dense(f"{name}.k", x)
        v, v_backward = self._dense(f"{name}.v", x)
        q, k, v = (
            q.reshape(head_shape) * scale,
            k.reshape(head_shape),
            v.reshape(head_shape),
        )
        scores = (
            (q.mT @ k * token_mask).reshape(*replicas, -1, size) @ coeffs
        ).reshape(*replicas, heads, -1, n_rows)
        attn, softmax_backward = self._share_out(scores)
        embedding_attn = attn.take(self._token_of, -2)
        embedding_attn *= coeffs[..., None, :, :]
        output, out_backward = self._dense(
            f"{name}.out", (v @ embedding_attn).reshape(*replicas, width, 1, n_rows)
        )
        output, mask = self._drop(output)

        def backward(d):
            d_context = out_backward(d * mask).reshape(head_shape)
            d_scores = softmax_backward(
                token_mask @ (v.mT @ d_context * coeffs[..., None, :, :])
            )
            d_scores = (d_scores.reshape(*replicas, -1, n_rows) @ coeffs.mT).reshape(
                *replicas, heads, -1, size
            )
            d_scores = np.einsum("...te,te->...e", d_scores, token_mask)[..., None, :]
            d_x = v_backward(d_context @ embedding_attn.mT) + k_backward(q * d_scores)
            d_x[..., cls_index] += (
                np.einsum("...r->...", d) + q_backward(k @ d_scores.mT * scale)[..., 0]
            )
            d_table = d_x[..., 0, :].mT
            d_table[at_zero] += d_table[at_one]
            self.gradient[..., : size * width] = d_table.reshape(*replicas, -1)

        return cls_token + output, backward

    def _share_out(self, scores):
        """Apply softmax over the token axis, then dropout. Overwrites ``scores``."""
        probs = softmax(scores)
        attn, _ = self._drop(probs)

        def backward(d):
            d *= attn
            d -= probs * d.sum(-2, keepdims=True)
            return d

        return attn, backward

    def _feed_forward(self, name, x):
        hidden, ff1_backward = self._dense(f"{name}.ff1", x)
        cdf, pdf = self.normal(hidden)
        activated, hidden_mask = self._drop(hidden * cdf)
        output, ff2_backward = self._dense(f"{name}.ff2", activated)
        output, mask = self._drop(output)
        return x + output, lambda d: d + ff1_backward(
            ff2_backward(d * mask) * hidden_mask * (cdf + hidden * pdf())
        )

    def _dense(self, name, x):
        weight = self._w[f"{name}.weight"]
        inputs = x.reshape(*x.shape[:-2], -1)
        y = weight @ inputs
        y += self._w[f"{name}.bias"][..., None]

        def backward(d):
            d = d.reshape(y.shape)
            np.matmul(d, inputs.mT, out=self._g[f"{name}.weight"])
            np.einsum("...n->...", d, out=self._g[f"{name}.bias"])
            return (weight.mT @ d).reshape(x.shape)

        return y.reshape(y.shape[:-1] + x.shape[-2:]), backward

    def _norm(self, name, x):
        weight = self._w[f"{name}.weight"][..., None, None]
        width = self.architecture.width
        x_hat = x - x.sum(-3, keepdims=True) / width
        std = np.sqrt(_dot_channels(x_hat, x_hat) / width + NORM_EPSILON)
        x_hat /= std
        y = x_hat * weight
        y += self._w[f"{name}.bias"][..., None, None]

        def backward(d):
            np.einsum("...tr,...tr->...", d, x_hat, out=self._g[f"{name}.weight"])
            np.einsum("...tr->...", d, out=self._g[f"{name}.bias"])
            d = d * weight
            return (
                d - (d.sum(-3, keepdims=True) + x_hat * _dot_channels(d, x_hat)) / width
            ) / std

        return y, backward

    def normal(self, x):
        """Return the standard normal CDF at ``x`` and a function that computes the PDF at ``x``."""
        delta = x.clip(-GRID_LIMIT, GRID_LIMIT)
        point = delta + self._rounder
        index = (point.view(self._first_point.dtype) - self._first_point).astype(
            np.intp, copy=False
        )
        point -= self._rounder
        delta -= point
        pdf = self._density.take(index, mode="clip")
        pdf_correction = np.multiply(pdf, point, out=point)
        pdf_correction *= delta
        cdf = pdf_correction * -0.5
        cdf += pdf
        cdf *= delta
        cdf += self._below.take(index, mode="clip", out=delta)
        return cdf, lambda: pdf - pdf_correction

    def activate(self, x, buffers):
        """Apply GELU in place, for inference only. ``buffers`` are three scratch arrays like ``x``."""
        (point, cdf, coeff), (constant, linear, quadratic) = buffers, self._factors
        index = np.add(
            x.clip(-GRID_LIMIT, GRID_LIMIT, point), self._rounder, point
        ).view(self._first_point.dtype)
        index -= self._first_point
        quadratic.take(index, mode="clip", out=cdf)
        for coeffs in (linear, constant):
            cdf *= x
            cdf += coeffs.take(index, mode="clip", out=coeff)
        x *= cdf

    def _drop(self, x):
        """Apply inverted dropout. Return the result and the mask, whose entries are 0 or 1 / keep probability."""
        if not self.dropout:
            return x, 1
        mask = self.survivors.draw(x.shape) * x.dtype.type(1 / (1 - self.dropout))
        return x * mask, mask


def _dot_channels(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...ctr,...ctr->...tr", left, right)[..., None, :, :]


def train_block(
    network: Network,
    moments: np.ndarray,
    steps: float,
    block: Block,
    batch_size: int,
    lr: float,
    weight_decay: float,
    replicas: int = 1,
) -> tuple[float, float]:
    """Run one AdamW pass over the rows, in shuffled mini-batches.

    Multiple ``replicas`` train independently on an equal number of full batches and are then averaged. The averaged
    model trains on the remaining batches, so every row is visited once.

    The weights and their two ``moments`` are updated in place. Returns the mean loss during the pass and the number
    of sequential steps taken so far.
    """
    order = network.random.permutation(block.rows)
    hyperparams = (batch_size, lr, weight_decay)
    columns = *network.inputs(block), block.labels.astype(moments.dtype)
    n_sharded = block.rows - block.rows % (replicas * batch_size) if replicas > 1 else 0
    logits = np.empty(block.rows, moments.dtype)
    if n_sharded:
        replica_network, weight_indices = network.replicated(replicas, batch_size)
        replica_moments = [aligned_copy(moment[weight_indices]) for moment in moments]
        sharded = [
            _gather_replica_rows(values, order[:n_sharded].reshape(replicas, -1))
            for values in columns
        ]
        steps = _run_adamw_steps(
            replica_network,
            replica_moments,
            steps,
            *sharded,
            logits[:n_sharded].reshape(replicas, -1),
            *hyperparams,
        )
        for average, replica_values in zip(
            (network.weights, *moments), (replica_network.weights, *replica_moments)
        ):
            average[:] = (
                np.bincount(weight_indices.ravel(), replica_values.ravel()) / replicas
            )
    remainder = [values[..., order[n_sharded:]] for values in columns]
    steps = _run_adamw_steps(
        network, moments, steps, *remainder, logits[n_sharded:], *hyperparams
    )
    return float(cross_entropy(columns[-1][order], logits).mean()), steps


def _gather_replica_rows(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Gather [replica, ..., row] values at [replica, row] indices. Each row is made contiguous and read at once."""
    return np.moveaxis(np.ascontiguousarray(values.T).take(row_indices, 0), 1, -1)


def _run_adamw_steps(
    network, moments, steps, x_num, x_cat, labels, logits, batch_size, lr, weight_decay
):
    """Run one AdamW step per batch, in order. Fill ``logits`` with each row's logit from before its update."""
    (beta1, beta2), state, buffer = (
        ADAM_BETAS,
        (network.weights, network.gradient, *moments),
        aligned_copy(network.weights),
    )
    splits = range(ADAM_ENTRIES, network.weights.shape[-1], ADAM_ENTRIES)
    chunks = [
        (*chunk, buffer[..., : chunk[0].shape[-1]])
        for chunk in zip(*(np.split(array, splits, -1) for array in state))
    ]
    for batch in (
        np.s_[..., start : start + batch_size]
        for start in range(0, labels.shape[-1], batch_size)
    ):
        logits[batch], backward = network.logits(x_num[batch], x_cat[batch])
        backward((sigmoid(logits[batch]) - labels[batch]) / labels[batch].shape[-1])
        steps += 1
        bias_correction = math.sqrt(1 - beta2**steps)
        step_size = lr * bias_correction / (1 - beta1**steps)
        for weights, gradient, exp_avg, exp_avg_sq, scratch in chunks:
            exp_avg *= beta1
            exp_avg += np.multiply(gradient, 1 - beta1, out=scratch)
            exp_avg_sq *= beta2
            exp_avg_sq += np.multiply(
                np.square(gradient, out=scratch), 1 - beta2, out=scratch
            )
            np.add(
                np.sqrt(exp_avg_sq, out=scratch),
                ADAM_EPSILON * bias_correction,
                out=scratch,
            )
            weights *= 1 - lr * weight_decay
            weights -= np.multiply(
                np.divide(exp_avg, scratch, out=scratch), step_size, out=scratch
            )
    return steps
