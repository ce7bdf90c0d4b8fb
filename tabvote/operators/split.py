"""Seeded stratified splits.

Every row gets a pseudo-random draw from its id, and within each label the rows with the lowest draws are held out. The
exact splits find each label's cutoff by radix selection, a few bits per pass. Assigning rows is then a comparison, so
the table is never sorted or shuffled, and a dominant label causes no skew.

Rows with the same id and label go to the same split, so duplicates of a held-out row cannot leak into training. Split
sizes are therefore exact for unique ids, and otherwise as close as the duplicates allow.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from tabvote.functions.draws import RANDOM_BITS, uniform_fraction, uniform_integer
from tabvote.sources.small import collect_bounded
from tabvote.spec import DEFAULT_SEED

SPLIT_COLUMN = "split_name"
TRAIN = "train"
HOLDOUT = "holdout"
VALIDATION = "val"
TEST = "test"

# The first pass counts every row, so it uses coarse buckets. Later passes count only the rows near a cutoff.
FIRST_PASS_BITS = 8
BITS_PER_PASS = 14
MAX_BUCKETS = 1 << 20

Quotas = dict[Hashable, int]


def stratified_split(
    df: DataFrame,
    label: str,
    id: str,
    holdout_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``: 'holdout' for exactly ``holdout_share`` of the rows, rounded up, and 'train' for the rest."""
    return _assign_splits(
        df,
        label,
        id,
        seed,
        lambda sizes: {HOLDOUT: allocate_quotas(sizes, holdout_share)},
    )


def stratified_split_3way(
    df: DataFrame,
    label: str,
    id: str,
    holdout_share: float = 0.3,
    test_share: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``: 'train', 'val' or 'test'. ``test_share`` is a fraction of the held-out rows."""

    def compute_quotas(sizes: Quotas) -> dict[str, Quotas]:
        holdout_quotas = allocate_quotas(sizes, holdout_share)
        return {
            TEST: allocate_quotas(holdout_quotas, test_share),
            VALIDATION: holdout_quotas,
        }

    return _assign_splits(df, label, id, seed, compute_quotas)


def hash_split(
    df: DataFrame, id: str, holdout_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name`` by hashing the id. Sizes are approximate, but assignments are stable as the table grows."""
    return df.withColumn(
        SPLIT_COLUMN,
        when(uniform_fraction(seed, id) < holdout_share, HOLDOUT).otherwise(TRAIN),
    )


def allocate_quotas(sizes: Mapping[Hashable, int], share: float) -> Quotas:
    """Allocate ``share`` of all rows, rounded up, across labels by largest remainder. Ties go to the smaller label."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    total_rows = sum(sizes.values())
    target_rows = math.ceil(Fraction(str(share)) * total_rows)
    exact_quotas = {
        label: Fraction(target_rows * size, total_rows or 1)
        for label, size in sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: target_rows - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass
class _CutoffSearch:
    """Search state for one cutoff: rows of ``label`` below ``draw`` are selected; ``short`` is the remaining quota."""

    split: str
    label: Hashable
    short: int
    draw: int = 0

    def advance(self, buckets: Sequence[tuple[int, int]], divisible: bool) -> None:
        """Advance the cutoff to the start of the first (lower bound, row count) bucket that would exceed the quota.

        If that bucket cannot be subdivided, include or exclude it, whichever comes closer to the quota.
        """
        for lower_bound, row_count in buckets:
            if lower_bound < self.draw:
                continue
            if row_count > self.short:
                self.draw = (
                    lower_bound
                    if divisible or row_count > 2 * self.short
                    else lower_bound + 1
                )
                return
            self.short -= row_count
        self.draw = 1 << RANDOM_BITS


def _assign_splits(
    df: DataFrame,
    label: str,
    id: str,
    seed: int,
    compute_quotas: Callable[[Quotas], dict[str, Quotas]],
) -> DataFrame:
    """Add ``split_name``. ``compute_quotas`` maps label sizes to cumulative counts per split, lowest draws first."""
    draw = uniform_integer(seed, id)
    shift = RANDOM_BITS - FIRST_PASS_BITS
    buckets = _count_buckets(df, label, draw, shift)
    if None in buckets:
        raise ValueError(f"cannot stratify by {label}: it is null in some rows")
    sizes = {
        value: sum(count for _, count in histogram)
        for value, histogram in buckets.items()
    }
    cutoffs = [
        _CutoffSearch(split, value, quota)
        for split, quotas in compute_quotas(sizes).items()
        for value, quota in quotas.items()
    ]

    pending = cutoffs
    while True:
        for cutoff in pending:
            cutoff.advance(buckets[cutoff.label], divisible=shift > 0)
        pending = [cutoff for cutoff in pending if cutoff.short]
        if not pending or shift == 0:
            break
        in_cutoff_bucket = shiftright(draw, shift).isin(
            [cutoff.draw >> shift for cutoff in pending]
        )
        shift = max(shift - BITS_PER_PASS, 0)
        buckets = _count_buckets(df.where(in_cutoff_bucket), label, draw, shift)

    conditions_by_split = defaultdict(list)
    for cutoff in cutoffs:
        conditions_by_split[cutoff.split].append(
            (col(label) == cutoff.label) & (draw <= cutoff.draw - 1)
        )
    split_exprs = [
        when(reduce(or_, conditions), split)
        for split, conditions in conditions_by_split.items()
    ]
    return df.withColumn(SPLIT_COLUMN, coalesce(*split_exprs, lit(TRAIN)))


def _count_buckets(
    df: DataFrame, label: str, draw: Column, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Return each label's histogram of draws as sorted (lower bound, row count) pairs, with bucket width 2^shift."""
    counts_df = df.groupBy(label, shiftright(draw, shift)).count()
    buckets = defaultdict(list)
    for value, bucket, count in collect_bounded(
        counts_df, MAX_BUCKETS, f"buckets; does {label} have too many values?"
    ):
        buckets[value].append((bucket << shift, count))
    return {value: sorted(histogram) for value, histogram in buckets.items()}
