"""Exact medians by histogram selection. Only bucket counts are shuffled, so no task holds a large group's values.

Each pass builds a histogram per group and finds the bucket containing the middle ranks. If that bucket's min and max
don't determine the median, the next pass subdivides only that bucket. Whole-year values take one pass and prices two
or three. Later passes read only the columns whose medians are still unresolved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, inline, when

from tabvote.operators.lookup import (
    InlineLookup,
    JoinedLookup,
    Lookup,
    build_lookup,
    estimate_salt_counts,
    stack_lookups,
)
from tabvote.operators.tallies import (
    ValueCountSpec,
    cells_of,
    count_values,
    group_columns,
    with_placeholder_counts,
)
from tabvote.sources.files import checkpoint

# Initial buckets are log-scaled and 0.8% wide. A double's log lies within 750 of 0, so a group has under 400,000.
_INITIAL_BUCKET_EXPR = (
    "signum(number_value) * coalesce(rint((ln(abs(number_value)) + 750) * 128), 0)"
)
_REFINED_BUCKET_EXPR = """
CASE WHEN number_value < least THEN -1
     WHEN number_value > greatest THEN 16385
     ELSE rint((number_value - least) / (greatest - least) * 16384) END
"""


def group_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return (keys, group_rows, observed, median_value) per group. The median is null if all values are missing."""
    spec = ValueCountSpec(column, tuple(keys))
    medians = compute_medians(partial(cells_of, df, [spec]), [spec.name])
    return medians.table.select(*keys, "group_rows", "observed", "median_value")


def global_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's global median as (column_name, observed, median_value)."""
    medians = compute_medians(
        lambda names: with_placeholder_counts(
            cells_of(df, list(map(ValueCountSpec, names))), names
        ),
        columns,
    )
    return medians.table.select(
        col("tally").alias("column_name"), "observed", "median_value"
    )


def compute_medians(
    get_cells: Callable[[Sequence[str]], DataFrame],
    spec_names: Sequence[str],
    many_groups: bool = False,
) -> Lookup:
    """Compute group_rows, observed and median_value (the mean of the two middle values) per spec and group.

    ``get_cells`` returns raw or aggregated cells for the given spec names. ``many_groups`` affects only performance:
    a sketch first detects the large groups, and all others get one bucket per value, which resolves them in one pass.
    """
    cells = get_cells(spec_names)
    bucket = expr(_INITIAL_BUCKET_EXPR)
    resolved = []
    if many_groups:
        salt_count = estimate_salt_counts(cells, group_columns(cells))
        value = col("number_value")
        bucket = (
            value
            if salt_count is None
            else when(salt_count > 1, bucket).otherwise(value)
        )
    medians = build_lookup(
        checkpoint(_find_middles(cells, group_columns(cells), bucket))
    )
    while unresolved := medians.where("is_settled", False):
        resolved.append(medians.where("is_settled", True))
        unresolved_by_spec = {
            name: groups
            for name in spec_names
            if (groups := unresolved.where("tally", name))
        }
        if isinstance(unresolved, InlineLookup):
            medians = _refine_median_buckets(
                get_cells(list(unresolved_by_spec)), unresolved
            )
        else:
            # Refine each spec separately so that only those with many unresolved groups need a join.
            medians = reduce(
                stack_lookups,
                (
                    _refine_median_buckets(get_cells([name]), groups)
                    for name, groups in unresolved_by_spec.items()
                ),
            )
    return reduce(stack_lookups, [*resolved, medians])


def count_buckets(cells: DataFrame) -> DataFrame:
    """Build a bounded-size histogram per group, with the row count, min and max of each initial bucket."""
    value = col("number_value")
    buckets = cells.withColumns(
        {"bucket": expr(_INITIAL_BUCKET_EXPR), "low": value, "high": value}
    )
    return merge_buckets(
        buckets.drop("number_value").withColumnRenamed("value_rows", "bucket_rows")
    )


def merge_buckets(buckets: DataFrame) -> DataFrame:
    aggregations = {"bucket_rows": F.sum, "low": F.min, "high": F.max}
    keys = [name for name in buckets.columns if name not in aggregations]
    return buckets.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def expand_median_buckets(buckets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return compact value counts with the same medians as ``cells``, given their ``count_buckets`` histogram.

    ``cells`` is read only in the ranges of buckets containing a middle rank. Every other bucket collapses to one cell.
    """
    needs_expansion = expr(
        "low < high AND first_rank <= upper_middle AND lower_middle <= last_rank"
    )
    bounds_df = _with_ranks(buckets, group_columns(cells)).groupBy("bucket")
    bounds_df = bounds_df.agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        bool_or(needs_expansion).alias("is_open"),
    )
    predicates = (
        f"number_value BETWEEN {row.low!r}D AND {row.high!r}D"
        for row in bounds_df.where("is_open").collect()
    )
    in_median_range = expr(" OR ".join(["false", *predicates]))
    collapsed_df = buckets.withColumnsRenamed(
        {"low": "number_value", "bucket_rows": "value_rows"}
    ).select(*cells.columns)
    return count_values(
        cells.where(in_median_range).union(
            collapsed_df.where(~in_median_range.eqNullSafe(True))
        )
    )


def _refine_median_buckets(cells: DataFrame, unresolved: Lookup) -> Lookup:
    """Run another pass over the unresolved groups, subdividing the bucket that contains each group's median."""
    groups = group_columns(cells)
    is_joined = isinstance(unresolved, JoinedLookup)
    # Aggregate duplicate cells before a join, since they would all get the same salt.
    cells, bounds = unresolved.find(
        checkpoint(count_values(cells)) if is_joined else cells, groups, "bounds"
    )
    medians_df = _find_middles(
        cells.select("*", inline(bounds)), groups, expr(_REFINED_BUCKET_EXPR)
    )
    return build_lookup(checkpoint(medians_df) if is_joined else medians_df)


def _find_middles(cells: DataFrame, groups: Sequence[str], bucket: Column) -> DataFrame:
    """Return each group's median, if resolved, and the bounds of its median bucket as a single-element array."""
    buckets = cells.groupBy(*groups, bucket.alias("bucket")).agg(
        expr("sum(value_rows) AS bucket_rows"),
        expr("min(number_value) AS low"),
        expr("max(number_value) AS high"),
    )

    def build_bucket_value_sql(rank: str, value_sql: str) -> str:
        return (
            f"max({value_sql}) FILTER (WHERE {rank} BETWEEN first_rank AND last_rank)"
        )

    def build_rank_value_sql(rank: str) -> str:
        value_sql = f"CASE WHEN low = high OR {rank} = first_rank THEN low WHEN {rank} = last_rank THEN high END"
        return build_bucket_value_sql(rank, value_sql)

    median_sql = f"{build_rank_value_sql('lower_middle')} / 2 + {build_rank_value_sql('upper_middle')} / 2"
    min_sql = build_bucket_value_sql("lower_middle", "low")
    max_sql = build_bucket_value_sql("lower_middle", "high")
    return (
        _with_ranks(buckets, groups)
        .groupBy(*groups)
        .agg(
            expr("sum(bucket_rows) AS group_rows"),
            expr("max(ranks) AS observed"),
            expr(f"{median_sql} AS median_value"),
            expr(f"{median_sql} IS NOT NULL OR max(ranks) = 0 AS is_settled"),
            expr(f"array(struct({min_sql} AS least, {max_sql} AS greatest)) AS bounds"),
        )
    )


def _with_ranks(buckets: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the ranks of each bucket's first and last value, and the two middle ranks of its group."""
    window = Window.partitionBy(*groups).orderBy("bucket")
    observed_count = expr("sum(if(bucket IS NULL, 0, bucket_rows))")
    return buckets.select(
        "*",
        observed_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("last_rank"),
        observed_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("ranks"),
    ).selectExpr(
        "*",
        "last_rank - bucket_rows + 1 AS first_rank",
        "(ranks + 1) DIV 2 AS lower_middle",
        "ranks DIV 2 + 1 AS upper_middle",
    )
