"""Data-parallel transformer training with local updates and model averaging (McMahan et al., 2017).

Rows are hash-partitioned by id into ``shards``. In one Spark job, every shard runs up to about ``sync_steps`` AdamW
steps on its next block of rows; the weights and moments are then averaged and used as the next job's initial state.
On a large table, each shard trains several replicas of a narrow network at once, each on separate batches.
All randomness derives from the seed, the epoch and the block, so results are reproducible across core counts, task
retries and resumed fits.
"""

from __future__ import annotations

import hashlib
import io
import json
import logging
import math
import zipfile
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from tabvote.kernels.blocks import Block
from tabvote.kernels.network import Architecture, Network, train_block
from tabvote.models.base import require_counts, require_valid
from tabvote.models.examples import Examples, HoldoutSplit
from tabvote.models.transformer import TransformerModel, build_architecture
from tabvote.operators.metrics import find_early_stop
from tabvote.sources import files
from tabvote.sources.small import TooLargeError
from tabvote.spec import DEFAULT_SEED

logger = logging.getLogger(__name__)

EARLY_STOPPING_PATIENCE = 5
# Limit the model size, since the weights and both AdamW moments are sent to every task.
MAX_WEIGHTS = 50_000_000
MIN_SHARDS = 4
# A job waits for its last task, so use a task count that divides evenly across most core counts.
SHARD_MULTIPLE = 12
# Exponent for scaling replicas with the row count. It is below 1 so that sequential steps also grow with the data.
REPLICA_GROWTH = 0.85
# Approximate limits on rows per step and on weights across a task's replicas, chosen to fit in the CPU cache.
STEP_ROWS, STEP_WEIGHTS = 768, 100_000


class InvalidArchitectureError(ValueError):
    """Raised when the embedding dimension is not divisible by the number of attention heads."""


@dataclass(frozen=True)
class TransformerParams:
    """Hyperparameters. ``embed_dim`` is the token width; feed-forward layers are ``ff_dim_factor`` times as wide.

    ``shards`` is the number of parallel tasks, each training one replica; 1 is plain mini-batch training. If omitted,
    ``plan_parallelism`` derives the task and replica counts from the row count. The replicas are averaged after about
    ``sync_steps`` steps each, and at the end of every epoch.
    """

    embed_dim: int = 192
    num_heads: int = 4
    ff_dim_factor: int = 4
    num_layers: int = 3
    lr: float = 1e-4
    weight_decay: float = 1e-5
    dropout: float = 0.1
    batch_size: int = 32
    epochs: int = 30
    shards: int | None = None
    sync_steps: int = 1024

    def __post_init__(self):
        if self.shards is not None:
            require_counts(self, "shards")
        require_counts(self, "sync_steps")
        require_counts(
            self,
            "embed_dim",
            "num_heads",
            "ff_dim_factor",
            "num_layers",
            "batch_size",
            "epochs",
        )
        if self.embed_dim % self.num_heads:
            raise InvalidArchitectureError(
                f"a width of {self.embed_dim} cannot be split into {self.num_heads} heads"
            )
        require_valid(
            self,
            lr=self.lr >= 0,
            weight_decay=self.weight_decay >= 0,
            dropout=0 <= self.dropout < 1,
        )


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. ``attempt`` increments on each resume. Validation metrics are None without a holdout."""

    epoch_no: int
    attempt: int
    rows_seen: int
    train_loss: float
    val_loss: float | None = None
    val_accuracy: float | None = None


class ParallelismPlan(NamedTuple):
    """The number of parallel training tasks and of network replicas per task."""

    shards: int
    replicas: int


class _TrainingState(NamedTuple):
    """State carried between epochs. ``state`` holds the weights and their two AdamW moments."""

    state: np.ndarray
    steps: float
    history: list[EpochMetrics]


def ft_fit(
    train: Examples,
    params: TransformerParams,
    seed: int = DEFAULT_SEED,
    checkpoints: str | None = None,
    holdout: Examples | None = None,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> tuple[TransformerModel, list[EpochMetrics]]:
    """Train the transformer and return the last epoch's model and the metrics for all epochs.

    If a ``checkpoints`` folder is given, progress is saved after every epoch. A fit with the same data, parameters and
    seed resumes from the last complete checkpoint, even if ``epochs`` has since been increased.
    """
    train.require_both_labels()
    ff_dim = params.embed_dim * params.ff_dim_factor
    architecture = build_architecture(
        train.encoding, params.embed_dim, params.num_heads, ff_dim, params.num_layers
    )
    progress = None
    if checkpoints:
        run_key = (
            replace(params, epochs=1),
            seed,
            train.fingerprint,
            holdout and holdout.fingerprint,
        )
        checkpoints = files.join(
            checkpoints, hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
        )
        progress = _load_latest_checkpoint(train.spark, checkpoints, params.epochs)
    progress = progress or _TrainingState(_initial_state(architecture, seed), 0.0, [])
    attempt = progress.history[-1].attempt + 1 if progress.history else 1

    for epoch_no in range(len(progress.history) + 1, params.epochs + 1):
        if (
            holdout
            and find_early_stop(
                [epoch.val_loss for epoch in progress.history], patience
            ).step
        ):
            break
        state, steps, rows, loss = _run_epoch(
            train, architecture, params, progress, (seed, epoch_no)
        )
        val_metrics = (
            TransformerModel(train.encoding, architecture, state[0]).evaluate(holdout)
            if holdout
            else ()
        )
        progress = _TrainingState(
            state,
            steps,
            [
                *progress.history,
                EpochMetrics(epoch_no, attempt, rows, loss, *val_metrics),
            ],
        )
        logger.info("%s", progress.history[-1])
        if checkpoints:
            _save_checkpoint(train.spark, checkpoints, progress)
    return (
        TransformerModel(train.encoding, architecture, progress.state[0]),
        progress.history,
    )


def ft_fit_early_stop(
    split: HoldoutSplit,
    params: TransformerParams,
    patience: int = EARLY_STOPPING_PATIENCE,
    seed: int = DEFAULT_SEED,
    checkpoints: str | None = None,
) -> tuple[TransformerModel, list[EpochMetrics]]:
    """Train with per-epoch validation, stopping after ``patience`` epochs without an improvement in holdout loss."""
    return ft_fit(split.train, params, seed, checkpoints, split.holdout, patience)


def plan_parallelism(
    params: TransformerParams, n_rows: int, n_weights: int
) -> ParallelismPlan:
    """Choose shard and replica counts from the data and model size, independently of the cluster size.

    More than ``MIN_SHARDS`` replicas are used only if each still gets over ``sync_steps`` batches per epoch.
    """
    if params.shards:
        return ParallelismPlan(params.shards, 1)
    target_replicas = int(
        (n_rows / (params.sync_steps * params.batch_size)) ** REPLICA_GROWTH
    )
    if target_replicas < SHARD_MULTIPLE:
        return ParallelismPlan(max(target_replicas, MIN_SHARDS), 1)
    max_replicas_per_shard = max(
        min(STEP_ROWS // params.batch_size, STEP_WEIGHTS // n_weights), 1
    )
    n_shards = SHARD_MULTIPLE * math.ceil(
        target_replicas // SHARD_MULTIPLE / max_replicas_per_shard
    )
    return ParallelismPlan(
        n_shards, min(round(target_replicas / n_shards), max_replicas_per_shard)
    )


def _run_epoch(
    train: Examples,
    architecture: Architecture,
    params: TransformerParams,
    progress: _TrainingState,
    seed: tuple[int, ...],
) -> tuple[np.ndarray, float, int, float]:
    """Train for one epoch and return the averaged state and step count, the row count and the mean loss."""
    n_shards, n_replicas = plan_parallelism(params, train.size, progress.state.shape[1])
    shards = train.sharded(n_shards, n_replicas * params.sync_steps * params.batch_size)
    state, steps, rows, loss = progress.state, progress.steps, 0, 0.0
    dropout = params.dropout
    train_args = (params.batch_size, params.lr, params.weight_decay, n_replicas)

    def train_locally(block: Block) -> np.ndarray:
        local_state = state.copy()
        network = Network(
            architecture,
            local_state[0],
            dropout,
            np.random.default_rng([*seed, *block.key]),
        )
        block_stats = train_block(network, local_state[1:], steps, block, *train_args)
        return block.rows * np.concatenate([[1, *block_stats], local_state.ravel()])

    for block_no in np.random.default_rng(seed).permutation(shards.blocks).tolist():
        sums = shards.total(block_no, train_locally, 3 + state.size)
        if not np.isfinite(sums).all():
            raise FloatingPointError(
                f"training diverged in epoch {len(progress.history) + 1}"
            )
        if block_rows := int(sums[0]):
            rows, loss, steps = (
                rows + block_rows,
                loss + float(sums[1]),
                float(sums[2]) / block_rows,
            )
            state = (sums[3:] / block_rows).reshape(state.shape).astype(np.float32)
    return state, steps, rows, loss / rows


def _initial_state(architecture: Architecture, seed: int) -> np.ndarray:
    """Initialise the weights and optimiser state.

    Embeddings are normal, Q/K/V projections are Xavier-uniform, norm weights are 1, and other layers are uniform,
    scaled by fan-in. Attention biases, norm biases and AdamW moments start at zero.
    """
    n_weights = sum(map(math.prod, architecture.shapes().values()))
    if n_weights > MAX_WEIGHTS:
        raise TooLargeError(
            f"the network would have {n_weights} weights, more than {MAX_WEIGHTS}"
        )
    rng = np.random.default_rng(seed)
    state = np.zeros((3, n_weights), np.float32)
    tensors = architecture.tensors(state[0])
    for name, tensor in tensors.items():
        match name.split("."):
            case ["cls"] | ["cat", *_]:
                tensor[:] = rng.standard_normal(tensor.shape)
            case ["num", _]:
                tensor[:] = rng.uniform(-1, 1, tensor.shape)
            case [_, "norm" | "norm1" | "norm2", "weight"]:
                tensor[:] = 1
            case [_, "q" | "k" | "v", "weight"]:
                tensor[:] = rng.uniform(-1, 1, tensor.shape) * math.sqrt(
                    6 / (4 * architecture.width)
                )
            case [_, "ff1" | "ff2", _] | [_, "out", "weight"] | ["head", "out", "bias"]:
                fan_in = tensors[name.replace(".bias", ".weight")].shape[1]
                tensor[:] = rng.uniform(-1, 1, tensor.shape) / math.sqrt(fan_in)
    return state


def _checkpoint_path(folder: str, epoch_no: int) -> str:
    return files.join(folder, f"epoch-{epoch_no:05d}.npz")


def _save_checkpoint(
    spark: SparkSession, folder: str, progress: _TrainingState
) -> None:
    archive = io.BytesIO()
    np.savez(
        archive,
        state=progress.state,
        steps=progress.steps,
        history=json.dumps(progress.history),
    )
    files.write_bytes(
        spark, _checkpoint_path(folder, len(progress.history)), archive.getvalue()
    )


def _load_latest_checkpoint(
    spark: SparkSession, folder: str, epochs: int
) -> _TrainingState | None:
    """Load the latest valid checkpoint up to ``epochs``, or return None.

    Partial writes are detectable because a zip archive ends with its index and contains checksums.
    """
    for path in (
        _checkpoint_path(folder, epoch_no) for epoch_no in range(epochs, 0, -1)
    ):
        if files.exists(spark, path):
            try:
                with np.load(io.BytesIO(files.read_bytes(spark, path))) as archive:
                    history = [
                        EpochMetrics(*fields)
                        for fields in json.loads(archive["history"].item())
                    ]
                    return _TrainingState(
                        archive["state"], archive["steps"].item(), history
                    )
            except (zipfile.BadZipFile, EOFError, OSError, ValueError):
                logger.warning("ignoring the half-written checkpoint %s", path)
    return None
