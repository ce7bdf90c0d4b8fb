"""Vectorized text operations on NumPy byte arrays, to split and hash words without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """Concatenated, newline-terminated texts, padded so an 8-byte read from any text position stays in bounds."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall within each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))


def concatenate(texts: Sequence[bytes]) -> TextBuffer:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = counts_to_offsets(lengths + 1)[:-1]
    return TextBuffer(
        np.frombuffer(b"\n".join([*texts, b"\n" * 8]), np.uint8),
        starts,
        starts + lengths,
    )


def chunk_rows(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a non-null text column into row slices of about ``chunk_bytes`` bytes to bound memory usage."""
    chunk_ids = (
        counts_to_offsets(pc.binary_length(column).to_numpy())[:-1] // chunk_bytes
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(mark_run_starts(chunk_ids)).tolist(), len(column)]
        )
    )


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    raw = column.cast(pa.large_binary())
    return (
        (rows, concatenate(raw[rows].to_pylist()))
        for rows in chunk_rows(raw, chunk_bytes)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    run_starts = np.flatnonzero(mark_run_starts(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def build_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each word, splitting on ASCII whitespace."""
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""

    def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return splitmix64(
            (sliding_uint64_view(data)[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO
        )

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_block(offsets, np.repeat(ends[long_spans], n_extra_blocks) - offsets),
        counts_to_offsets(n_extra_blocks)[:-1],
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. Trailing windows are shorter."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return splitmix64(combined)
