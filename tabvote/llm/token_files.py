"""Read and write token ids as ORC files sorted by document id.

ORC stores the ids with integer run-length encoding in stripes, which Spark reads in parallel. The files are sorted
and have row indexes and Bloom filters on ``doc_id``, so predicate pushdown can skip files, stripes and row groups.

A dataset directory contains ``tokens``, with one row per document, and ``index``, with each partition's start offset
in the global token stream. The index is written last, so its presence marks the dataset as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    octet_length,
    xxhash64,
)

from tabvote.llm.documents import text_or_empty
from tabvote.llm.text_arrays import build_list_array, counts_to_offsets
from tabvote.llm.tokenizing import Encoder, broadcast_vocabulary
from tabvote.sources import files
from tabvote.sources.small import create_local_df

TOKEN_SCHEMA = (
    "doc_id long, part long, offset long, n_tokens long, token_ids array<int>"
)
INDEX_SCHEMA = "part long, part_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    text_bytes_per_file: int = 160 << 20,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text with the given vocabulary, append ``end_id``, and write to ``path``, which must be new.

    Null or empty text is encoded as just ``end_id``. Every row is written: rows that share an id are ordered by text
    hash, and null ids sort last. Other columns are not read. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_files = max(
        -(-text_bytes // text_bytes_per_file), spark.sparkContext.defaultParallelism
    )
    # Sort before encoding: range partitioning samples its input, so everything upstream of the sort runs twice.
    ordered = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encoded = ordered.mapInArrow(
        partial(_encode_part, broadcast_vocabulary(spark, vocabulary_path), end_id),
        TOKEN_SCHEMA,
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**orc_options).orc(files.join(path, "tokens"))

    # Only one row per file is collected to the driver.
    part_sizes = sorted(
        _tokens(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_starts = counts_to_offsets(
        np.array([size for _, size in part_sizes], np.int64)
    ).tolist()
    index = create_local_df(
        spark, zip((part for part, _ in part_sizes), part_starts), INDEX_SCHEMA
    )
    index.coalesce(1).write.orc(files.join(path, "index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``."""
    index = spark.read.schema(INDEX_SCHEMA).orc(files.join(path, "index"))
    joined = _tokens(spark, path).join(broadcast(index), "part")
    return joined.select(
        "doc_id",
        (col("part_start") + col("offset")).alias("start"),
        "n_tokens",
        "token_ids",
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian uint32, so a data loader can verify them."""
    return arrow_udf(_compute_checksums, "long")(token_ids)


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).orc(files.join(path, "tokens"))


def _encode_part(
    vocabulary: Broadcast[str], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = None, 0
    for batch in batches:
        encoder = encoder or Encoder(vocabulary.value)
        for rows, encoded in encoder.encode(batch["text"]):
            counts = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(counts), end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "part": np.full(len(counts), TaskContext.get().partitionId()),
                    "offset": token_offset + counts_to_offsets(counts + 1)[:-1],
                    "n_tokens": counts + 1,
                    "token_ids": build_list_array(token_ids, counts + 1),
                }
            )
            token_offset += len(token_ids)


def _compute_checksums(token_lists: pa.Array) -> pa.Array:
    token_ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = counts_to_offsets(token_lists.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )
