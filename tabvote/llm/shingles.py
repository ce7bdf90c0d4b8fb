"""Word shingles of a corpus, vertically partitioned: each task gets one shingle range and all nodes containing them.

A shingle is a 64-bit hash, and hash order defines the global shingle order. A shingle set is a *node*, identified by
the sum of its hashes, so documents with identical sets map to the same node up front.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, size

from tabvote.llm.documents import KEY, KEY_SCHEMA, row_key, staged, text_or_empty
from tabvote.llm.text_arrays import (
    TextBuffer,
    mark_run_starts,
    iter_text_chunks,
    groups,
    hash_spans,
    hash_windows,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    word_spans,
)

SHINGLES_PER_RANGE = 1_500_000
PARTITIONING_CHUNK_BYTES = 1 << 21
HOT_TABLE_ENTRIES = 200_000
MIN_HOT_COUNT_PER_CHUNK = 8
HOT_FREQUENCY = 2**31 - 1
# Shuffle data is packed into one row per target partition: a list of nodes, with ``sizes`` shingles for each.
PACKED_SHINGLES_SCHEMA = (
    "address long, nodes array<long>, sizes array<int>, shingles array<long>"
)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's key, ``node``, ``n_shingles`` and ``hot``, a skew hint for ``find_shared_shingles``."""
    schema = f"{KEY_SCHEMA}, node long, n_shingles long, hot array<long>"
    return staged(
        docs.select(*row_key(), text_or_empty()).mapInArrow(
            partial(_describe, width), schema
        ),
        "shingle-sets",
    )


def find_shared_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return the ``shingles`` that each node may share with other nodes, sorted by ascending frequency.

    The remaining shingles make up most of a corpus and cannot contribute to any overlap. Two lookup tables of at most
    ``HOT_TABLE_ENTRIES`` entries limit partition skew: the most duplicated texts are processed only once, and hot
    shingles are partitioned by node and assigned the maximum frequency without being counted. Anything missing from
    these tables is counted normally.
    """
    totals = sets.agg(count("*"), F.sum("n_shingles"), F.sum(size("hot"))).first()
    n_docs, n_shingles, n_hot_hints = (total or 0 for total in totals)
    n_ranges = n_shingles // SHINGLES_PER_RANGE + 1
    hint_counts = (
        sets.select(explode("hot").alias("shingle")).groupBy("shingle").count()
    )
    hot = (
        hint_counts.where(col("count") > n_hot_hints / HOT_TABLE_ENTRIES)
        .toArrow()["shingle"]
        .to_numpy()
    )

    text_counts = sets.groupBy("text_key").agg(
        count("*").alias("n"), F.min("doc_key").alias("first")
    )
    hot_texts = text_counts.where(
        col("n") > max(MIN_HOT_COUNT_PER_CHUNK, n_docs / HOT_TABLE_ENTRIES)
    )
    hot_texts = broadcast(hot_texts.select(col("text_key").alias("copied"), "first"))
    is_duplicate = (col("text_key") == col("copied")) & (col("doc_key") > col("first"))
    texts = (
        docs.select(*row_key(), text_or_empty())
        .join(hot_texts, is_duplicate, "left_anti")
        .select("text")
    )

    def filter_range(packed_rows: pa.Table) -> pa.Table:
        return _filter_shared_shingles(packed_rows, n_ranges)

    by_range = texts.mapInArrow(
        partial(_partition_shingles, width, n_ranges, hot), PACKED_SHINGLES_SCHEMA
    ).groupBy("address")
    by_node = by_range.applyInArrow(
        filter_range, f"{PACKED_SHINGLES_SCHEMA}, frequency array<int>"
    ).groupBy("address")
    return by_node.applyInArrow(
        _sort_shingles_by_frequency, "node long, shingles array<long>"
    )


def _build_shingle_sets(
    texts: TextBuffer, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's node id and set size, plus the concatenated shingle sets.

    A text with at least one but fewer than ``width`` words is padded to produce one shingle.
    """
    is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    lowercased = texts.data | (is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")))
    starts, ends = word_spans(lowercased)
    n_words = texts.count_per_text(starts)
    word_offsets = counts_to_offsets(np.maximum(n_words, width))
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], n_words)] = hash_spans(
        lowercased, starts, ends
    )

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_windows(word_hashes, width)[
        concat_ranges(word_offsets[:-1], n_windows)
    ].view(np.int64)
    for start, end in pairwise(counts_to_offsets(n_windows).tolist()):
        shingles[start:end].sort()
    text_indices = counts_to_parent_indices(n_windows)
    is_first = mark_run_starts(text_indices, shingles)
    shingles = shingles[is_first]
    sizes = np.bincount(text_indices[is_first], minlength=len(n_words))
    return (
        np.diff(counts_to_offsets(shingles)[counts_to_offsets(sizes)]),
        sizes,
        shingles,
    )


def _describe(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle set metadata for each document. A chunk's hot shingles are recorded on its first row."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], PARTITIONING_CHUNK_BYTES):
            nodes, sizes, shingles = _build_shingle_sets(texts, width)
            shingles.sort()
            run_starts, counts = groups(shingles)
            hot = shingles[run_starts[counts >= MIN_HOT_COUNT_PER_CHUNK]]
            hot_hints = build_list_array(hot, len(hot) * (np.arange(len(nodes)) == 0))
            keys = {name: batch[name][rows] for name in KEY}
            yield pa.record_batch(
                keys | {"node": nodes, "n_shingles": sizes, "hot": hot_hints}
            )


def _pack_by_partition(
    partition_ids: np.ndarray, node_ids: np.ndarray, **value_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per partition. Each node's entries must be contiguous in the input."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    node_ids = node_ids[order]
    segment_starts, sizes = groups(partition_ids, node_ids)
    first_segments, n_segments = groups(partition_ids[segment_starts])
    columns = {
        "address": partition_ids[segment_starts[first_segments]],
        "nodes": build_list_array(node_ids[segment_starts], n_segments),
        "sizes": build_list_array(sizes.astype(np.int32), n_segments),
    }
    n_entries = groups(partition_ids)[1]
    return pa.record_batch(
        columns
        | {
            name: build_list_array(values[order], n_entries)
            for name, values in value_columns.items()
        }
    )


def _unpack_columns(packed_rows: pa.Table) -> Iterator[np.ndarray]:
    return (
        column.combine_chunks().flatten().to_numpy()
        for column in packed_rows.drop_columns("address").columns
    )


def _partition_shingles(
    width: int, n_ranges: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash range, routing hot shingles by node to ``n_ranges`` additional partitions."""
    hot = pa.array(hot)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], PARTITIONING_CHUNK_BYTES):
            node_ids, shingles = _deduplicate_nodes(*_build_shingle_sets(texts, width))
            partition_ids = (((shingles >> 32) + 2**31) * n_ranges) >> 32
            is_hot = pc.is_in(shingles, hot).to_numpy(zero_copy_only=False)
            partition_ids[is_hot] = n_ranges + node_ids[is_hot] % n_ranges
            yield _pack_by_partition(partition_ids, node_ids, shingles=shingles)


def _deduplicate_nodes(
    nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first occurrence of each node and return parallel arrays of node ids and shingles."""
    nodes, first_indices = np.unique(nodes, return_index=True)
    return (
        np.repeat(nodes, sizes[first_indices]),
        shingles[
            concat_ranges(counts_to_offsets(sizes)[first_indices], sizes[first_indices])
        ],
    )


def _filter_shared_shingles(packed_rows: pa.Table, n_ranges: int) -> pa.Table:
    node_ids, shingles = _deduplicate_nodes(*_unpack_columns(packed_rows))
    frequency = np.full(len(shingles), HOT_FREQUENCY, np.int32)
    if packed_rows["address"][0].as_py() < n_ranges:
        order = np.argsort(shingles)
        _, counts = groups(shingles[order])
        frequency[order] = np.repeat(counts, counts)
    node_ids, shingles, frequency = (
        values[frequency > 1] for values in (node_ids, shingles, frequency)
    )
    return pa.table(
        _pack_by_partition(
            node_ids % n_ranges, node_ids, shingles=shingles, frequency=frequency
        )
    )


def _sort_shingles_by_frequency(packed_rows: pa.Table) -> pa.Table:
    nodes, sizes, shingles, frequency = _unpack_columns(packed_rows)
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    node_indices = np.repeat(node_indices, sizes)
    order = np.argsort(shingles)
    order = order[np.argsort((node_indices << 32 | frequency)[order], kind="stable")]
    return pa.table(
        {
            "node": nodes,
            "shingles": build_list_array(shingles[order], np.bincount(node_indices)),
        }
    )
