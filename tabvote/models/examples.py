"""Labelled examples, encoded and cached once for repeated passes during fitting and tuning."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tabvote.kernels.blocks import Block, FeatureLayout, rebatch
from tabvote.operators.encoding import FeatureEncoding
from tabvote.operators.frames import repartition_small_input
from tabvote.operators.split import HOLDOUT, SPLIT_COLUMN, TRAIN, stratified_split
from tabvote.sources.files import checkpoint
from tabvote.spec import DEFAULT_SEED, FeatureSpec

BLOCK_ROWS = 4_096
PACK_ROWS = 128

# Executors tree-aggregate partial sums, a few dozen chunks per group, until the result is small enough to collect.
CHUNK_VALUES = 65_536
CHUNKS_PER_GROUP = 64
MAX_FETCHED_VALUES = 4_000_000
_PARTIAL_SUMS = "chunk bigint, slot bigint, sums binary"


def build_feature_layout(encoding: FeatureEncoding) -> FeatureLayout:
    def to_column_vector(values: list, dtype: type) -> np.ndarray:
        return np.array(values, dtype).reshape(-1, 1)

    return FeatureLayout(
        centers=to_column_vector([scale.center for scale in encoding.scales], float),
        spreads=to_column_vector([scale.spread for scale in encoding.scales], float),
        sizes=to_column_vector(
            [len(dictionary) for dictionary in encoding.dictionaries], int
        ),
        default_codes=to_column_vector(
            [dictionary.default_code for dictionary in encoding.dictionaries], int
        ),
    )


def encode_row(encoding: FeatureEncoding, label: str | None = None) -> Column:
    """Encode a row as one array of its numeric features, category codes and label (0 if no label is given)."""
    values = [col(scale.column) for scale in encoding.scales] + [
        dictionary.code() for dictionary in encoding.dictionaries
    ]
    return array(*values, col(label).cast("double") if label else lit(0.0)).alias("row")


def sum_over_partitions(
    packed_df: DataFrame,
    num_partitions: int,
    stats_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Apply ``stats_fn`` to each partition of ``packed_df`` and sum the ``size``-element arrays it yields."""
    chunk_offsets = range(0, size, CHUNK_VALUES)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        sums = np.zeros(size)
        for values in stats_fn(batches):
            sums += values.ravel()
        for start in chunk_offsets:
            chunk = sums[start : start + chunk_offsets.step].tobytes()
            yield pa.record_batch(
                {"chunk": [start], "slot": [partition_id], "sums": [chunk]}
            )

    def sum_group(key, group):
        sums = sum(
            np.frombuffer(chunk) for chunk in group.sort_by("slot")["sums"].to_pylist()
        )
        return pa.table(
            {
                "chunk": [key[0].as_py()],
                "slot": [key[1].as_py()],
                "sums": [sums.tobytes()],
            }
        )

    partial_sums_df = packed_df.mapInArrow(sum_partition, _PARTIAL_SUMS)
    num_slots = num_partitions
    while num_slots > 1 and num_slots * size > MAX_FETCHED_VALUES:
        num_slots = math.ceil(num_slots / CHUNKS_PER_GROUP)
        groups = partial_sums_df.withColumn("target", col("slot") % num_slots).groupBy(
            "chunk", "target"
        )
        partial_sums_df = groups.applyInArrow(sum_group, _PARTIAL_SUMS)
    total = np.zeros(size)
    for start, _, chunk in sorted(partial_sums_df.collect()):
        total[start : start + chunk_offsets.step] += np.frombuffer(chunk)
    return total


def _pack_records(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(layout.records, rebatch(batches, BLOCK_ROWS)):
            packs = np.split(records, range(PACK_ROWS, len(records), PACK_ROWS))
            yield pa.record_batch({"records": [pack.tobytes() for pack in packs]})

    return df.select("row").mapInArrow(pack_partition, "records binary")


class Shards:
    """Rows partitioned into a fixed number of shards, sorted within each by id hash, and split into blocks.

    Each block is an unbiased sample even if the input is sorted, and is deterministic across clusters and failures.
    """

    def __init__(
        self,
        df: DataFrame,
        layout: FeatureLayout,
        size: int,
        shards: int,
        block_rows: int,
    ):
        self.layout, self.shards = layout, shards
        self.blocks = math.ceil(size / (shards * max(block_rows, PACK_ROWS)))
        packed_df = _pack_records(
            df.repartition(shards, "draw").sortWithinPartitions("draw", "row"), layout
        )
        pack_no = monotonically_increasing_id() % 2**33
        block_no = least(
            floor(pack_no * (PACK_ROWS * shards * self.blocks / size)),
            lit(self.blocks - 1),
        )
        self.packs = checkpoint(packed_df.withColumn("block_no", block_no)).persist()

    def total(
        self, block_no: int, stats_fn: Callable[[Block], np.ndarray], size: int
    ) -> np.ndarray:
        """Apply ``stats_fn`` to block ``block_no`` of each shard and sum the results."""
        layout = self.layout

        def compute_block_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            if packs := [batch["records"] for batch in batches]:
                yield stats_fn(
                    layout.block(
                        pa.concat_arrays(packs),
                        (TaskContext.get().partitionId(), block_no),
                    )
                )

        return sum_over_partitions(
            self.packs.where(col("block_no") == block_no),
            self.shards,
            compute_block_stats,
            size,
        )


class Examples:
    """An encoded, cached dataset of labelled rows. Use it as a context manager to unpersist the caches on exit.

    Rows are cached as packed binary records, because sending individual rows to Python would cost more than most passes
    themselves. ``fingerprint`` is an order-independent checksum of the rows that prevents resuming on different data.
    """

    def __init__(
        self, df: DataFrame, spec: FeatureSpec, encoding: FeatureEncoding | None = None
    ):
        label = col(spec.label).cast("double")
        checksum = F.hex(bit_xor(xxhash64(spec.id, spec.label, *spec.features)))
        totals = df.agg(
            count("*"), count_if(label == 0), count_if(label == 1), checksum
        ).first()
        self.size, negatives, self.positives, digest = totals
        if self.size == 0 or negatives + self.positives < self.size:
            raise ValueError(
                f"there must be labelled rows, and {spec.label} must be 0 or 1 in all of them"
            )
        self.spark = df.sparkSession
        self.source = df
        self.spec = spec
        self.fingerprint = f"{self.size}x{digest}"
        self.encoding = encoding or FeatureEncoding.fit_for_model(
            df, spec.numeric, spec.categorical
        )
        self._rows = df.select(
            xxhash64(spec.id).alias("draw"), encode_row(self.encoding, spec.label)
        )
        self.packs = _pack_records(
            repartition_small_input(self._rows, "draw"),
            build_feature_layout(self.encoding),
        ).persist()
        self._shardings: dict[tuple[int, int], Shards] = {}
        self._sharding_lock = threading.Lock()

    def __enter__(self) -> Examples:
        return self

    def __exit__(self, *exc_info) -> None:
        for cached in (self, *self._shardings.values()):
            cached.packs.unpersist()

    @cached_property
    def partitions(self) -> int:
        return self.packs.rdd.getNumPartitions()

    def require_both_labels(self) -> None:
        if self.positives in (0, self.size):
            raise ValueError(
                f"cannot fit a classifier: {self.spec.label} has only one value"
            )

    def sharded(self, shards: int, block_rows: int) -> Shards:
        """Return shards with blocks of up to about ``block_rows`` rows, reused by calls with the same arguments."""
        with self._sharding_lock:
            if (key := (shards, block_rows)) not in self._shardings:
                self._shardings[key] = Shards(
                    self._rows, build_feature_layout(self.encoding), self.size, *key
                )
            return self._shardings[key]

    def total(
        self,
        stats_fn: Callable[[Block], np.ndarray],
        shape: tuple[int, ...],
        block_rows: int = BLOCK_ROWS,
    ) -> np.ndarray:
        """Sum ``stats_fn`` over all blocks in a single pass. Each task holds one block in memory at a time."""
        layout = build_feature_layout(self.encoding)

        def compute_block_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (
                stats_fn(layout.block(packs))
                for packs in rebatch(batches, block_rows // PACK_ROWS)
            )

        return sum_over_partitions(
            self.packs, self.partitions, compute_block_stats, math.prod(shape)
        ).reshape(shape)


class HoldoutSplit(NamedTuple):
    train: Examples
    holdout: Examples


@contextmanager
def split_examples(
    df: DataFrame,
    spec: FeatureSpec,
    holdout_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Iterator[HoldoutSplit]:
    """Yield a stratified train/holdout split, with the encoding for both fitted on the training set only."""
    split_df = stratified_split(df, spec.label, spec.id, holdout_fraction, seed)
    with (
        Examples(split_df.where(col(SPLIT_COLUMN) == TRAIN), spec) as train,
        Examples(
            split_df.where(col(SPLIT_COLUMN) == HOLDOUT), spec, train.encoding
        ) as holdout,
    ):
        yield HoldoutSplit(train, holdout)
