"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is a stream of words: its documents are shuffled, repeated for each epoch and split into fixed-size blocks.
Slot ``k`` of the mix maps point ``k`` of the van der Corput sequence to a source through the cumulative weights, and
takes that source's next block. Any contiguous range of the mix therefore approximates the target proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    xxhash64,
)

from tabvote.llm.copies import explode_duplicates
from tabvote.llm.documents import (
    KEY,
    doc_id_from_key,
    pack_rows,
    row_key,
    staged,
    text_or_empty,
    join_aggregate,
)
from tabvote.llm.ranking import with_offset
from tabvote.llm.text_arrays import iter_text_chunks, counts_to_offsets, word_spans
from tabvote.sources.small import collect_bounded, create_local_df

MAX_SOURCES = 200_000
MEMBER_KEY = [*KEY, "source_key"]
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``pieces`` defines the mix when ordered by ``slot`` and ``slot_offset``. Each row is a span of ``n_words`` words
    starting at the zero-based ``first_word`` of document ``doc_id``, in the given ``epoch`` of its ``source``.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return word counts per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        words_per_copy = expr("(taken + copies - 1 - copy) div copies").alias("taken")
        return explode_duplicates(self._taken()).select(
            doc_id_from_key(), "size", "source_size", "target", words_per_copy, "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, whole and unchanged, each repeated as many times as it is sampled.

        The document truncated by a source's quota counts once more if at least half of it is sampled.
        """
        n_repeats = F.round(try_divide("taken", col("size") * col("copies"))).cast(
            "int"
        )
        repeat_counts = (
            self._taken()
            .select(*MEMBER_KEY, n_repeats.alias("times"))
            .where(col("times") > 0)
        )
        rows = join_aggregate(
            pack_rows(self.docs, _source_key()), repeat_counts, MEMBER_KEY
        )
        return rows.select("row", explode(sequence(lit(1), "times"))).select("row.*")

    def _taken(self) -> DataFrame:
        sampled_word_counts = self.pieces.groupBy(*MEMBER_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        return self.members.join(sampled_word_counts, MEMBER_KEY, "left").fillna(
            {"taken": 0}
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, meeting each ``source``'s target to the nearest word.

    ``weights`` maps sources to weights (0 if absent), or is a function that takes the sources, sorted by code point
    with null last, and returns their weights. No document is sampled more than ``max_epochs`` times; see
    ``compute_capped_targets``. The result is deterministic for the same rows and seed, regardless of row order or
    partitioning. Raises an error if there are more than ``MAX_SOURCES`` sources.

    Words are split on ASCII whitespace. Null or empty texts have no words and are never sampled, and a null source is
    treated as a separate source. Rows with the same id, text and source are adjacent and split the sampled words
    evenly. Ids may be null or non-unique, other columns are not read, and empty input gives an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    spark = docs.sparkSession
    size = arrow_udf(_count_words, "long")(text_or_empty()).alias("size")
    doc_sizes = docs.select(
        *row_key(), _source_key(), col("source").cast("string").alias("source"), size
    )
    members = staged(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies")),
        "mix-members",
    )
    n_words = col("size") * col("copies")

    totals = members.groupBy("source", "source_key").agg(F.sum(n_words).alias("words"))
    sources = sorted(
        collect_bounded(totals, MAX_SOURCES, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    names = [row.source for row in sources]
    sizes = [row.words for row in sources]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes, source_weights, share * sum(sizes), max_epochs
    )
    source_quotas = create_local_df(
        spark,
        [
            (row.source_key, i, row.words, targets[i], round(targets[i]))
            for i, row in enumerate(sources)
        ],
        "source_key long, stream long, source_size long, target double, quota long",
    )
    members = members.join(broadcast(source_quotas), "source_key")

    doc_offsets = with_offset(
        members.where(n_words > 0), "stream", xxhash64(lit(seed), *KEY), KEY, n_words
    )
    schedule = build_source_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    spans = _split_into_blocks(doc_offsets, block_words).join(
        schedule, ["stream", "block"]
    )
    columns = [
        "slot",
        "slot_offset",
        doc_id_from_key(),
        "source",
        "epoch",
        "first_word",
        "n_words",
        *MEMBER_KEY,
    ]
    return MixPlan(docs, members, spans.select(*columns))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    if len(weights) != len(sizes) or any(
        not 0 <= weight < np.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight of 0 or more")
    targets = [0.0] * len(sizes)
    remaining_weight = sum(weights)
    for index in sorted(
        np.flatnonzero(weights), key=lambda index: sizes[index] / weights[index]
    ):
        uncapped_target = total * weights[index] / max(remaining_weight, weights[index])
        targets[index] = float(min(uncapped_target, max_epochs * sizes[index]))
        total = total - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign each ``slot``, numbered consecutively from 0, a ``stream`` and its rank in that stream (``block``).

    The first ``2 ** bits`` points of the sequence are a permutation of a uniform grid, so stream ``i`` gets exactly
    ``block_counts[i]`` slots. Points beyond the last stream are skipped.
    """
    bounds = counts_to_offsets(np.array(block_counts, np.int64))
    bits = int(bounds[-1]).bit_length()
    return spark.range(1 << bits).mapInArrow(
        partial(_schedule_batches, bounds, bits), "slot long, stream long, block long"
    )


def _schedule_batches(
    bounds: np.ndarray, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index = batch["id"].to_numpy()
        point = sum(
            ((index >> bit & 1) << (bits - 1 - bit) for bit in range(bits)),
            np.zeros_like(index),
        )
        index, point = index[point < bounds[-1]], point[point < bounds[-1]]
        stream = np.searchsorted(bounds, point, "right") - 1
        count_below = partial(_count_earlier_points_below, index, point, bits)
        block = count_below(bounds[stream + 1]) - count_below(bounds[stream])
        yield pa.record_batch(
            {"slot": count_below(bounds[-1]), "stream": stream, "block": block}
        )


def _count_earlier_points_below(
    index: np.ndarray, point: np.ndarray, bits: int, bound: np.ndarray
) -> np.ndarray:
    """Count the points before ``index`` that are below ``bound``.

    No sort is needed, because the earlier points form one arithmetic progression per set bit of the index.
    """
    count = np.zeros_like(index)
    for bit in range(bits):
        stride = 1 << (bits - bit)
        count += (index >> bit & 1) * (
            (bound - point % (stride // 2) + stride - 1) // stride
        )
    return count


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Compute each document's span in each epoch of its stream, up to the quota, and split it at block boundaries."""
    size = col("size")
    start = col("start")
    end = col("end")
    first_offset = col("offset") + col("copy") * size
    sampled = (
        explode_duplicates(doc_offsets)
        .withColumn("first", first_offset)
        .where(col("first") < col("quota"))
    )
    starts = sequence("first", greatest("first", col("quota") - 1), "source_size")
    epoch_spans = sampled.select("*", posexplode(starts).alias("epoch", "start"))
    epoch_spans = epoch_spans.withColumn("end", least(start + size, "quota"))
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return epoch_spans.withColumn("block", explode(blocks)).withColumns(
        {
            "slot_offset": span_start - block_start,
            "first_word": span_start - start,
            "n_words": least(end, block_start + block_words) - span_start,
        }
    )


def _source_key() -> Column:
    return xxhash64(col("source").cast("string")).alias("source_key")


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                texts.count_per_text(word_spans(texts.data)[0])
                for _, texts in iter_text_chunks(column)
            ]
        )
    )
