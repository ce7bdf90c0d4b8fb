"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

BUCKETS_PER_PARTITION = 4


def with_offset(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreakers: Sequence[str],
    amount: Column,
    priority: Column | None = None,
) -> DataFrame:
    """Add an ``offset`` column with the sum of ``amount`` over the preceding rows of the same group.

    Rows are ordered by ``priority``, then by the 64-bit ``sort_hash``, then by ``tiebreakers``. A window partitioned
    only by group would send a large group to a single task, so groups are bucketed by the hash's leading bits. Each
    bucket's running total is computed independently and added to the totals of the preceding buckets. The result
    doesn't depend on the number of buckets. ``group_col`` must not contain nulls, and ``df`` is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = shiftright(
        sort_hash, 64 - (n_partitions * BUCKETS_PER_PARTITION).bit_length()
    )
    bucketed = df.withColumn(
        "bucket", leading_bits if priority is None else struct(priority, leading_bits)
    )

    def sum_preceding(
        value: Column, keys: list[str], order_by: list[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    keys = [group_col, "bucket"]
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(amount).alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(col("total"), [group_col], ["bucket"]).alias("shift")
    )
    offset = col("shift") + sum_preceding(amount, keys, [sort_hash, *tiebreakers])
    return bucketed.join(bucket_offsets, keys).select(
        *df.columns, offset.alias("offset")
    )
