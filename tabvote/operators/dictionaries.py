"""Sorted vocabularies for categorical columns, with a fallback code for missing or unseen values."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    nullif,
    try_element_at,
)

from tabvote.functions.columns import constant
from tabvote.operators.categories import category_vocabulary, compute_modes
from tabvote.operators.lookup import lookup_join
from tabvote.operators.tallies import ValueCountSpec, cells_of

UNKNOWN_CODE = -1
CATEGORIES_PER_MAP = 16


@dataclass(frozen=True)
class InlineVocabulary:
    """A vocabulary small enough to inline as a query literal and to size a model. Categories are strings."""

    column: str
    categories: tuple[str, ...]
    default_code: int = 0

    def __len__(self) -> int:
        return len(self.categories)

    @property
    def default(self) -> str | None:
        return self.categories[self.default_code] if self.categories else None

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since ``code`` needs no lookup column for an inline vocabulary."""
        return df

    def code(self, unknown: int = UNKNOWN_CODE) -> Column:
        """Return the value's index in the vocabulary, or ``unknown`` for a missing or unseen value."""
        # Spark map lookups are linear scans, so hash-bucket a large vocabulary into small maps by CRC32.
        value = col(self.column).cast("string")
        maps = [{} for _ in range(len(self) // CATEGORIES_PER_MAP + 1)]
        for code, category in enumerate(self.categories):
            maps[zlib.crc32(category.encode()) % len(maps)][category] = code
        bucket = (
            (crc32(value.cast("binary")) % len(maps)).cast("int")
            if len(maps) > 1
            else 0
        )
        return coalesce(
            try_element_at(constant(maps, "array<map<string, int>>")[bucket], value),
            lit(unknown),
        )


@dataclass(frozen=True)
class JoinedVocabulary:
    """A vocabulary too large to inline, kept as a DataFrame and applied with a lookup join."""

    column: str
    vocabulary: DataFrame
    size: int
    default: str
    default_code: int

    @classmethod
    def fit(cls, train: DataFrame, column: str) -> JoinedVocabulary:
        vocab_df = category_vocabulary(train, [column])
        mode = (
            compute_modes(cells_of(train, [ValueCountSpec(column, keep_empty=True)]))
            .first()
            .mode_value
        )
        mode_row = vocab_df.where(col("category") == mode).first()
        return cls(column, vocab_df, mode_row.cardinality, mode, mode_row.code)

    def __len__(self) -> int:
        return self.size

    def attach(self, df: DataFrame) -> DataFrame:
        return encode_with_vocabulary(
            df, self.column, self.vocabulary, f"_{self.column}_code"
        )

    def code(self, unknown: int = UNKNOWN_CODE) -> Column:
        code = coalesce(
            nullif(col(f"_{self.column}_code"), lit(UNKNOWN_CODE)), lit(unknown)
        )
        return code.cast("int") if self.size < 2**31 else code


def indicators(vocab: InlineVocabulary | JoinedVocabulary) -> Column:
    """Return a one-hot array with one entry per category: 1 for the row's value, otherwise 0."""
    # Every one-hot array is a slice of a longer array of zeros with a single 1 in the middle.
    zeros = array_repeat(lit(0), len(vocab))
    return F.slice(
        concat(zeros, lit([1]), zeros),
        len(vocab) + 1 - vocab.code(unknown=len(vocab)),
        len(vocab),
    )


def encode_with_vocabulary(
    df: DataFrame, column: str, vocab_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the column's code from a ``category_vocabulary`` table of any size; -1 for a missing or unseen value."""
    lookup_df = vocab_df.where(col("feature") == column).select(
        col("category").cast(df.schema[column].dataType).alias(column),
        col("code").alias(output_col),
    )
    return lookup_join(df, lookup_df, [column]).fillna({output_col: UNKNOWN_CODE})
