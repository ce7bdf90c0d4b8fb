"""Permutation feature importance: permute one feature at a time to measure model reliance (Fisher et al., 2019)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from tabvote.sources.files import materialize
from tabvote.sources.small import create_local_df

ROWS_PER_TASK = 100_000


def with_permuted_features(
    df: DataFrame, id: str, features: Sequence[str]
) -> DataFrame:
    """Return each original row, plus one variant for each feature whose value changes when permuted.

    ``swaps`` lists the permutations that produce the row. For an original row it holds null (the baseline) and every
    feature that permutation leaves unchanged, so the row is scored only once. Replacement values come from a donor
    row, found by a circular shift of half the table in ``id`` order. This is deterministic and uses every value
    exactly once.
    """
    indexed_df, row_count = _with_row_index(df, id)
    target_index = pmod(col("_number") - row_count // 2, lit(max(row_count, 1)))
    donor_cols = {name: f"_donor_{i}" for i, name in enumerate(features)}
    donor_df = indexed_df.select(
        target_index.alias("_number"),
        *(col(name).alias(donor_cols[name]) for name in donor_cols),
    )
    # Rows are exploded and scored next, so set an explicit partition count to stop AQE coalescing the join's output.
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        row_count // ROWS_PER_TASK,
    )
    paired_df = indexed_df.repartition(num_partitions, "_number").join(
        donor_df, "_number"
    )
    is_changed = {
        name: ~col(donor_cols[name]).eqNullSafe(col(name)) for name in features
    }
    # Use integer swap ids (0 is the baseline) to avoid a string comparison per feature and variant.
    swap_id = col("_swap")
    feature_ids = {name: i for i, name in enumerate(is_changed, 1)}
    required_swaps = array(
        lit(0), *(when(is_changed[name], i) for name, i in feature_ids.items())
    )
    variants_df = paired_df.withColumn("_swap", explode(required_swaps)).where(
        swap_id.isNotNull()
    )
    unchanged_features = (
        when(changed, "").otherwise(name) for name, changed in is_changed.items()
    )
    baseline_swaps = array_remove(
        array(lit(None).cast("string"), *unchanged_features), ""
    )
    swaps = when(swap_id == 0, baseline_swaps).otherwise(
        array(get(lit(list(feature_ids)), swap_id - 1))
    )
    permuted_cols = {
        name: when(swap_id == feature_ids[name], col(donor_cols[name])).otherwise(
            col(name)
        )
        for name in features
    }
    return variants_df.withColumns(permuted_cols | {"swaps": swaps}).select(
        *df.columns, "swaps"
    )


def aggregate_metrics_by_feature(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-aggregate accuracy and log loss from ``swaps`` to ``feature``, which is null for the baseline."""
    total_rows = F.sum("scored_rows")
    return (
        metrics_df.withColumn("feature", explode("swaps"))
        .groupBy(*by, "feature")
        .agg(
            total_rows.alias("scored_rows"),
            (F.sum("correct") / total_rows).alias("accuracy"),
            (F.sum(col("log_loss") * col("scored_rows")) / total_rows).alias(
                "log_loss"
            ),
        )
    )


def _with_row_index(df: DataFrame, id: str) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``_number`` using per-partition offsets, and also return the row count."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(id).withColumns(position_cols), "numbered")
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    start_indices = [0, *accumulate(row_count for *_, row_count in partition_stats)]
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    ]
    # Safe to broadcast: there is one offset per shuffle partition, regardless of data size.
    joined_df = sorted_df.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return (
        joined_df.select(*df.columns, (col("_place") + col("_shift")).alias("_number")),
        start_indices[-1],
    )
