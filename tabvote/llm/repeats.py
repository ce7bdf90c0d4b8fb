"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

A *window* is the first ``length`` bytes of a suffix. It is repeated if another suffix shares its bucket once buckets
are refined to that depth (Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction").
A single array for the whole corpus would shuffle one row per byte on each pass, so it is built in independent parts:

1. Windows are first bucketed by their *anchor* (minimizer), the q-gram with the smallest hash. Identical windows have
   the same anchor, and adjacent windows usually share one, so they are shuffled together as one *segment* of text.
2. Spark counts the anchor occurrences per bucket. Most buckets have only one and need no further work.
3. The segments of the remaining buckets are distributed across tasks for bucket-pointer refinement.
4. A bucket too large for one task is salted and refined in parts. One representative window per resulting bucket then
   enters another pass with longer anchors, where it is matched with identical windows from the other parts.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tabvote.llm.copies import hot_keys, deduplicate_hot_keys
from tabvote.llm.documents import (
    KEY,
    KEY_SCHEMA,
    pack_rows,
    row_key,
    staged,
    unpack_rows,
    text_or_empty,
    join_aggregate,
)
from tabvote.llm.text_arrays import (
    GOLDEN_RATIO,
    TextBuffer,
    iter_text_chunks,
    concatenate,
    sliding_uint64_view,
    groups,
    concat_ranges,
    find_true_runs,
)

SEGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, start long, end long, bucket long, anchors long, bytes binary"
)
INITIAL_GRAM_BYTES = 8
MAX_SEGMENT_LENGTH = 4096
HASHING_CHUNK_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame, length: int = 200, task_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Every row keeps its columns and gains the following, replacing any of the same name:

    - ``removed_spans``: the maximal removed spans in ascending order, as ``start`` and exclusive ``end`` UTF-8 offsets.
    - ``kept_bytes``: the remaining content. It is binary because a span can start or end inside a character.

    Null text is treated as empty. Duplicate rows count as repeats, and ids may be null or non-unique. Empty input
    gives empty output. ``task_bytes`` is the approximate amount of text refined at once and doesn't affect the result.
    """
    rows = join_aggregate(
        pack_rows(docs), find_repeated_spans(docs, length, task_bytes), KEY, "left"
    )
    rows = rows.withColumn("spans", coalesce("spans", array()))
    text = coalesce(col("row.text").cast("string"), lit(""))
    gap_starts = concat(array(lit(0)), "spans.end")
    gap_ends = concat("spans.start", array(octet_length(text)))
    gaps = _slice_bytes(text.cast("binary"), gap_starts, gap_ends).cast("array<string>")
    return unpack_rows(
        rows,
        {
            "removed_spans": col("spans"),
            "kept_bytes": array_join(gaps, "").cast("binary"),
        },
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 200, task_bytes: int = 1 << 20
) -> DataFrame:
    """Return the key and the maximal repeated ``spans`` of each document that contains repeats."""
    if length < INITIAL_GRAM_BYTES or task_bytes < 8 * length:
        raise ValueError(
            f"length must be at least {INITIAL_GRAM_BYTES}, and task_bytes at least eight times the length"
        )
    gram_bytes = max(INITIAL_GRAM_BYTES, length // 4)
    key_and_text = [*row_key(), text_or_empty().cast("binary").alias("text")]
    locations = docs.select(*key_and_text).mapInArrow(
        partial(_locate_segments, length, gram_bytes), SEGMENT_SCHEMA
    )
    locations = staged(locations.drop("bytes"), "stretches")
    candidates = staged(
        _filter_candidate_segments(locations, task_bytes), "unfinished-stretches"
    )
    # Heavily duplicated rows lose all their text, and one copy is enough to find matches with other rows.
    hot_keys_df = hot_keys(candidates.where(col("start") == 0))
    span_dfs = [
        (
            candidates.limit(0)
            if hot_keys_df is None
            else candidates.join(hot_keys_df, KEY)
        ).select(*KEY, "start", "end")
    ]
    segments = _with_segment_bytes(
        candidates,
        deduplicate_hot_keys(docs.select("doc_id", "text"), hot_keys_df).select(
            *key_and_text
        ),
    )
    while pending_bytes := candidates.agg(F.sum(col("end") - col("start"))).first()[0]:
        gram_bytes = length - (length - gram_bytes) // 6
        refined = staged(
            _refine_segments(
                segments, -(-pending_bytes // task_bytes), length, gram_bytes
            ),
            "refined-stretches",
        )
        span_dfs.append(refined.where(isnull("bucket")).select(*KEY, "start", "end"))
        segments = candidates = _filter_candidate_segments(
            refined.where(isnotnull("bucket")), task_bytes
        )
    return _merge_spans(reduce(DataFrame.union, span_dfs))


def _slice_bytes(data: Column, starts: Column | str, ends: Column | str) -> Column:
    """Slice ``data`` at each start/end pair, reading it only once since Spark copies a binary column on every read."""

    def extract_slices(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(value, start + 1, end - start)
        )

    return transform(array(data), extract_slices)[0]


def _filter_candidate_segments(segments: DataFrame, task_bytes: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once, adding the number of ``parts`` to split their bucket into."""
    n_parts = ceil(F.sum(col("end") - col("start")) / task_bytes)
    bucket_stats = segments.groupBy("bucket").agg(
        F.sum("anchors").alias("anchors"), n_parts.alias("parts")
    )
    # Materialize the aggregate before the join so that Spark can split a skewed bucket's rows.
    candidate_buckets = staged(
        bucket_stats.where(col("anchors") > 1).drop("anchors"), "buckets"
    )
    return segments.drop("anchors").join(candidate_buckets, "bucket")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    doc_segments = segments.groupBy(*KEY).agg(
        collect_set(struct("start", "end", "bucket", "parts")).alias("wanted")
    )
    slices = arrays_zip(
        "wanted", _slice_bytes(col("text"), "wanted.start", "wanted.end").alias("bytes")
    )
    return (
        texts.join(doc_segments, KEY)
        .select(*KEY, inline(slices))
        .select(*KEY, "wanted.*", "bytes")
    )


def _refine_segments(
    segments: DataFrame, n_blocks: int, length: int, next_gram_bytes: int
) -> DataFrame:
    """Run one refinement pass, returning repeated spans (null ``bucket``) and the segments for the next pass."""

    def refine(block: pa.Table) -> pa.Table:
        return _refine_block(block, length, next_gram_bytes)

    salt = pmod(xxhash64(*KEY, "start"), "parts")
    salted = segments.withColumn(
        "block", pmod(xxhash64("bucket", salt), lit(n_blocks))
    ).drop("bucket")
    return salted.groupBy("block").applyInArrow(refine, SEGMENT_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")
    doc_spans = spans.groupBy(*KEY).agg(
        collect_set(struct("start", "end")).alias("found")
    )
    sorted_bounds = doc_spans.withColumns(
        {"starts": sort_array("found.start"), "ends": sort_array("found.end")}
    )
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return sorted_bounds.select(
        *KEY,
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
    )


class _Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the increments that double ``width``, capping the last one to reach exactly ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _split_into_segments(texts: TextBuffer, length: int, gram_bytes: int) -> _Segments:
    """Group consecutive windows with the same anchor into segments. Offsets are relative to the start of each text."""
    hashes = sliding_uint64_view(texts.data) * GOLDEN_RATIO
    for step in _doubling_steps(INITIAL_GRAM_BYTES, gram_bytes):
        hashes = (
            (hashes ^ (hashes >> 29))[:-step] * GOLDEN_RATIO + hashes[step:]
        ) * GOLDEN_RATIO
    minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - gram_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_limits = texts.ends - length + 1
    first_windows = np.union1d(groups(minimizers)[0], texts.starts)
    text_idx = np.searchsorted(texts.starts, first_windows, "right") - 1
    last_windows = (
        np.minimum(
            np.append(first_windows[1:], len(texts.data)), window_limits[text_idx]
        )
        - 1
    )
    first_windows, last_windows, text_idx = (
        values[first_windows <= last_windows]
        for values in (first_windows, last_windows, text_idx)
    )
    bucket = hashes[minimizers[first_windows].astype(np.uint32)].view(np.int64)
    # In periodic text, the anchor's position advances with the window but its q-gram stays the same.
    starts = first_windows - texts.starts[text_idx]
    ends = last_windows + length - texts.starts[text_idx]
    first_idx, n_anchors = groups(text_idx, bucket, starts // MAX_SEGMENT_LENGTH)
    return _Segments(
        text_idx[first_idx],
        starts[first_idx],
        ends[first_idx + n_anchors - 1],
        bucket[first_idx],
        n_anchors,
    )


def _build_segment_table(
    keys: pa.Table,
    start: np.ndarray,
    end: np.ndarray,
    bucket=None,
    anchors=None,
    data=None,
) -> pa.Table:
    columns = {
        "start": start,
        "end": end,
        "bucket": bucket,
        "anchors": anchors,
        "bytes": data,
    }
    for name, values in columns.items():
        dtype = pa.binary() if name == "bytes" else pa.int64()
        keys = keys.append_column(
            name,
            pa.nulls(len(start), dtype) if values is None else pa.array(values, dtype),
        )
    return keys


def _locate_segments(
    length: int, gram_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(KEY))
        for rows, texts in iter_text_chunks(batch["text"], HASHING_CHUNK_BYTES):
            text_idx, *segment_fields = _split_into_segments(texts, length, gram_bytes)
            yield from _build_segment_table(
                keys[rows].take(text_idx), *segment_fields
            ).to_batches()


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in a suffix array sorted on the first ``depth`` bytes.

    Suffixes are initially bucketed by their first 8 bytes. Each pass sorts the non-singleton buckets by the pointer
    of the suffix at a later offset. That pointer comes from the previous pass, so the sorted depth doubles.
    """
    keys = sliding_uint64_view(data).byteswap()
    suffixes = slots = np.arange(len(keys))
    pointers = np.full(len(keys) + depth, -1)
    for offset in (0, *_doubling_steps(INITIAL_GRAM_BYTES, depth)):
        if offset:
            keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts, bucket_sizes = groups(keys[order])
        pointers[suffixes] = np.repeat(slots[bucket_starts], bucket_sizes)
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        slots = slots[needs_refinement]
    return pointers[:-depth]


def _refine_block(block: pa.Table, length: int, next_gram_bytes: int) -> pa.Table:
    """Refine one block, deduplicating segments before sorting and weighting each by its occurrence count."""
    encoded = pc.dictionary_encode(block["bytes"].combine_chunks())
    distinct = concatenate(encoded.dictionary.to_pylist())
    row_to_segment = encoded.indices.to_numpy()
    rows_by_segment = np.argsort(row_to_segment, kind="stable")
    first_rows, counts = groups(row_to_segment[rows_by_segment])
    keys = block.select(KEY)
    row_offsets = block["start"].to_numpy() - distinct.starts[row_to_segment]

    n_windows = distinct.ends - distinct.starts - length + 1
    windows = concat_ranges(distinct.starts, n_windows)
    pointers = compute_bucket_pointers(distinct.data, length)[windows]

    def merge_windows(
        window_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.zeros(len(distinct.data), bool)
        mask[window_starts] = True
        starts, ends = find_true_runs(mask)
        return (
            np.searchsorted(distinct.starts, starts, "right") - 1,
            starts,
            ends + length - 1,
        )

    segment_idx, starts, ends = merge_windows(
        windows[np.bincount(pointers, np.repeat(counts, n_windows))[pointers] > 1]
    )
    rows = rows_by_segment[concat_ranges(first_rows[segment_idx], counts[segment_idx])]
    repeats = _build_segment_table(
        keys.take(rows),
        *(
            np.repeat(bounds, counts[segment_idx]) + row_offsets[rows]
            for bounds in (starts, ends)
        ),
    )

    in_split_bucket = np.repeat(
        block["parts"].to_numpy()[rows_by_segment[first_rows]] > 1, n_windows
    )
    if not in_split_bucket.any():
        return repeats
    segment_idx, starts, ends = merge_windows(
        windows[in_split_bucket][
            np.unique(pointers[in_split_bucket], return_index=True)[1]
        ]
    )
    representatives = [
        distinct.data[start:end].tobytes() for start, end in zip(starts, ends)
    ]
    segments = _split_into_segments(
        concatenate(representatives), length, next_gram_bytes
    )
    rows = rows_by_segment[first_rows[segment_idx[segments.text]]]
    base = starts[segments.text] + row_offsets[rows]
    data = [
        representatives[text_idx][start:end]
        for text_idx, start, end in zip(segments.text, segments.start, segments.end)
    ]
    next_pass = _build_segment_table(
        keys.take(rows),
        base + segments.start,
        base + segments.end,
        segments.bucket,
        segments.anchors,
        data,
    )
    return pa.concat_tables([repeats, next_pass])
