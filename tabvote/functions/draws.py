"""Deterministic pseudo-random values, computed by hashing a seed and key columns.

Unlike ``rand()``, the results are independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

RANDOM_BITS = 63
MANTISSA_BITS = 53


def uniform_integer(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed non-negative 64-bit integer."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - RANDOM_BITS)


def uniform_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftright(
        uniform_integer(seed, *keys), RANDOM_BITS - MANTISSA_BITS
    ) / float(1 << MANTISSA_BITS)
