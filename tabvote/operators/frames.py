"""Stacking, projecting, previewing and de-duplicating tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tabvote.sources.files import is_too_small_to_split
from tabvote.spec import FeatureSpec

ORIGIN_COLUMN = "is_train"


def union_tagged(train: DataFrame, score: DataFrame) -> DataFrame:
    """Stacks labelled and scoring rows by column name, with ``is_train`` telling them apart. Repeats stay."""
    tagged_train = train.select(lit(True).alias(ORIGIN_COLUMN), "*")
    return tagged_train.unionByName(
        score.withColumn(ORIGIN_COLUMN, lit(False)), allowMissingColumns=True
    )


def split_by_origin(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Undoes ``union_tagged``. The tag is a literal, so each half scans its own source only."""
    return df.where(col(ORIGIN_COLUMN)).drop(ORIGIN_COLUMN), df.where(
        ~col(ORIGIN_COLUMN)
    ).drop(ORIGIN_COLUMN)


def select_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keeps the origin tag, id and label, where present, and then the features in model order."""
    roles = [
        name for name in (ORIGIN_COLUMN, spec.id, spec.label) if name in df.columns
    ]
    return df.select(*roles, *spec.features)


def preview(df: DataFrame, order_by: str, rows: int = 5) -> DataFrame:
    """The first rows by a column. Each task keeps its own first rows, so the table is never sorted."""
    return df.orderBy(order_by).limit(rows)


def distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Per key, the row that is greatest by the ``order`` columns, null being least.

    This is an aggregate and not a window, so a hot key is reduced to one row per task before the shuffle.
    """
    rest = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *rest)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds up every column that is not a key."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def repartition_small_input(
    df: DataFrame, key: str, at_most: float = math.inf
) -> DataFrame:
    """Spreads rows that come from fewer input splits than there are cores, ahead of heavy per-row work.

    That is a few megabytes per core at most. A larger input already keeps every core busy and is not shuffled.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, at_most)
    return df.repartition(cores, key) if is_too_small_to_split(df, cores) else df
