"""Key lookups against tables of any size, with salting to prevent skew from hot keys."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tabvote.functions.columns import constant

MAX_INLINE_ENTRIES = 256

# Keys with at most this many rows are not salted. The Spark config overrides the default.
MAX_ROWS_PER_KEY_CONF = "spark.tabvote.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 100_000

MIN_HOT_KEYS = 256
MAX_HOT_KEYS = 100_000
COUNTERS_PER_HOT_KEY = 10


@dataclass(frozen=True)
class InlineLookup:
    """A small lookup of JSON objects, inlined into the query as literals so that it needs only a projection."""

    spark: SparkSession
    types: dict[str, DataType]
    entries: list[dict]

    @property
    def table(self) -> DataFrame:
        entries_array = constant(self.entries, ArrayType(self._struct(self.types)))
        return self.spark.range(1, numPartitions=1).select(inline(entries_array))

    def __bool__(self) -> bool:
        return bool(self.entries)

    def where(self, column: str, value: object) -> Lookup:
        return replace(
            self,
            entries=[entry for entry in self.entries if entry.get(column) == value],
        )

    def find(
        self, df: DataFrame, keys: Sequence[str], field: str
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` and an expression for each row's ``field``, or null if unmatched. Matching is null-safe."""
        if not keys:
            return df, lit(self.entries[0].get(field) if self.entries else None).cast(
                self.types[field]
            )
        pairs = [
            {"key": {key: entry.get(key) for key in keys}, "value": entry.get(field)}
            for entry in self.entries
        ]
        pair_type = (
            StructType().add("key", self._struct(keys)).add("value", self.types[field])
        )
        return df, try_element_at(
            map_from_entries(constant(pairs, ArrayType(pair_type))), struct(*keys)
        )

    def _struct(self, names: Iterable[str]) -> StructType:
        return StructType([StructField(name, self.types[name]) for name in names])


@dataclass(frozen=True)
class JoinedLookup:
    """A join-based lookup for a materialized table that is too large to inline."""

    table: DataFrame

    def where(self, column: str, value: object) -> Lookup:
        return build_lookup(self.table.where(col(column) == value))

    def find(
        self, df: DataFrame, keys: Sequence[str], field: str
    ) -> tuple[DataFrame, Column]:
        output_col = f"_found_{len(df.columns)}"
        return lookup_join(
            df, self.table.select(*keys, col(field).alias(output_col)), keys
        ), col(output_col)


Lookup = InlineLookup | JoinedLookup


def build_lookup(lookup_df: DataFrame) -> Lookup:
    """Build an inline or joined lookup, fetching just enough rows to choose. Materialize large inputs first."""
    json_rows = lookup_df.select(to_json(struct("*"))).take(MAX_INLINE_ENTRIES + 1)
    if len(json_rows) > MAX_INLINE_ENTRIES:
        return JoinedLookup(lookup_df)
    types = {field.name: field.dataType for field in lookup_df.schema}
    return InlineLookup(
        lookup_df.sparkSession, types, [json.loads(text) for (text,) in json_rows]
    )


def stack_lookups(first: Lookup, second: Lookup) -> Lookup:
    """Union two lookups by column name, filling missing columns with null."""
    if isinstance(first, InlineLookup) and isinstance(second, InlineLookup):
        return InlineLookup(
            first.spark, first.types | second.types, first.entries + second.entries
        )
    return JoinedLookup(first.table.unionByName(second.table, allowMissingColumns=True))


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with one row per join key, using null-safe equality.

    Rows with a hot key are salted by a row hash, and only the hot entries of ``lookup_df`` are replicated. There is no
    broadcast hint, but Spark still broadcasts ``lookup_df`` if it is small. Streaming input is joined unsalted, one
    bounded micro-batch at a time, because its keys cannot be counted in advance.
    """
    output_cols = [
        *df.columns,
        *(name for name in lookup_df.columns if name not in keys),
    ]
    if (
        not df.isStreaming
        and (salt_count := estimate_salt_counts(df, keys)) is not None
    ):
        df = df.withColumn("_salt", pmod(F.hash(*df.columns), salt_count))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        keys = [*keys, "_salt"]
    right_df = lookup_df.withColumnsRenamed({key: f"_{key}_key" for key in keys})
    return df.join(
        right_df, [col(key).eqNullSafe(col(f"_{key}_key")) for key in keys], "left"
    ).select(*output_cols)


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count, proportional to its rows, or None if there are no hot keys.

    Each input partition is summarized in a fixed-size sketch and reports only its own heavy hitters, whose counts are
    then summed by key. A sketch has capacity for one key per shuffle partition, so any key it misses is no larger than
    the average partition.
    """
    conf = df.sparkSession.conf
    max_rows_per_key = int(
        conf.get(MAX_ROWS_PER_KEY_CONF, str(DEFAULT_MAX_ROWS_PER_KEY))
    )
    top_k = min(
        max(int(conf.get("spark.sql.shuffle.partitions")), MIN_HOT_KEYS), MAX_HOT_KEYS
    )
    key_hash = xxhash64(*keys)
    sketch = call_function(
        "approx_top_k", key_hash, lit(top_k), lit(top_k * COUNTERS_PER_HOT_KEY)
    )
    sketches_df = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), sketch.alias("commonest")
    )
    heavy_hitters = F.filter(
        "commonest", lambda entry: entry["count"] * top_k >= col("rows")
    )
    # The null-key entry carries the total row count.
    total_entry = struct(
        lit(None).cast("bigint").alias("item"), col("rows").alias("count")
    )
    key_counts = (
        sketches_df.select(inline(array_append(heavy_hitters, total_entry)))
        .groupBy("item")
        .sum("count")
    )
    key_counts = dict(key_counts.orderBy(desc("sum(count)")).take(top_k + 1))
    total_rows = key_counts.pop(None, 0)
    salt_counts = [
        {"key": item, "value": 1 + 4 * top_k * count // total_rows}
        for item, count in key_counts.items()
        if count > max_rows_per_key
    ]
    if not salt_counts:
        return None
    salt_count_map = map_from_entries(
        constant(salt_counts, "array<struct<key: bigint, value: int>>")
    )
    return when(
        key_hash.isin([entry["key"] for entry in salt_counts]), salt_count_map[key_hash]
    ).otherwise(1)
