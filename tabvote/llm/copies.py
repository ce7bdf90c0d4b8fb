"""Skew handling for rows with the same id and text, such as a record that a stuck exporter wrote repeatedly.

These rows hash identically, so hash-based salting cannot spread them across partitions. Instead, they are counted
map-side and regenerated in chunks across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tabvote.llm.documents import KEY, pack_rows, staged, unpack_rows
from tabvote.llm.ranking import with_offset

COPIES_PER_RUN = 4096
MAX_HOT_KEYS = 1_000_000


def hot_keys(keys: DataFrame) -> DataFrame | None:
    """Return the keys of a materialized table that have too many rows for one task, or None if there are none.

    The threshold guarantees fewer than ``MAX_HOT_KEYS`` keys, so the result is marked for broadcast.
    """
    threshold = max(COPIES_PER_RUN, keys.count() / MAX_HOT_KEYS)
    hot = staged(
        keys.groupBy(*KEY).count().where(col("count") > threshold).select(*KEY),
        "hot-keys",
    )
    return None if hot.isEmpty() else broadcast(hot)


def deduplicate_hot_keys(docs: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Drop all but the first row of each hot key. Each task selects its local first row before the shuffle."""
    if hot is None:
        return docs
    cold_rows, hot_rows = _split_by_hot_keys(pack_rows(docs), hot)
    deduplicated = hot_rows.withColumn("rank", _row_number_in_key()).where(
        col("rank") == 1
    )
    return cold_rows.select("row.*").union(deduplicated.select("row.*"))


def duplicate_index() -> Column:
    """Return each packed row's zero-based index within its key, ordered by row hash. Not suitable for hot keys."""
    return _row_number_in_key() - 1


def explode_duplicates(counts: DataFrame, first: Column | int = 0) -> DataFrame:
    """Repeat each keyed row ``copies`` times, adding a ``copy`` index that starts at ``first``."""
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = col("copies") + first - 1
    runs = counts.withColumn(
        "run", explode(sequence(lit(first), last, lit(COPIES_PER_RUN)))
    )
    copy_indices = sequence("run", least(col("run") + COPIES_PER_RUN - 1, last))
    return (
        runs.repartition(n_partitions, *KEY, "run")
        .withColumn("copy", explode(copy_indices))
        .drop("run")
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the ``finding`` fields to every row. ``findings`` is materialized, with one row per key and ``copy``."""
    if (hot := hot_keys(findings)) is None:
        joined = _join_cold_keys(pack_rows(docs), findings)
    else:
        cold_inputs, hot_inputs = zip(
            _split_by_hot_keys(pack_rows(docs), hot), _split_by_hot_keys(findings, hot)
        )
        joined = _join_cold_keys(*cold_inputs).union(_join_hot_keys(*hot_inputs))
    return unpack_rows(
        joined,
        {
            name: col("finding")[name]
            for name in findings.schema["finding"].dataType.names
        },
    )


def _row_hash() -> Column:
    return xxhash64(col("row").cast("string"))


def _row_number_in_key() -> Column:
    return row_number().over(Window.partitionBy(*KEY).orderBy(_row_hash()))


def _split_by_hot_keys(df: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.join(hot, KEY, "left_anti"), df.join(hot, KEY, "left_semi")


def _join_cold_keys(packed_rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings for non-skewed keys. The window and the join share a key, so the text is shuffled only once."""
    findings_by_key = findings.groupBy(*KEY).agg(
        sort_array(collect_list(struct("copy", "finding"))).alias("listed")
    )
    joined = packed_rows.withColumn("copy", duplicate_index()).join(
        findings_by_key, KEY
    )
    return joined.select("row", get("listed", col("copy"))["finding"].alias("finding"))


def _join_hot_keys(packed_rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings for hot keys. Each distinct row is staged once and assigned a range of its key's copy indices."""
    variant_key = [*KEY, "variant", "quoted"]
    # Casting to string makes a null indistinguishable from the literal "null", so also hash the row's JSON.
    hashed = packed_rows.withColumns(
        {"variant": _row_hash(), "quoted": xxhash64(to_json("row"))}
    )
    aggregated = hashed.groupBy(*variant_key).agg(
        F.first("row").alias("row"), count("*").alias("copies")
    )
    variants = staged(aggregated, "row-variants")
    counts = variants.drop("row").withColumn("key", struct(*KEY))
    ranked = with_offset(counts, "key", col("variant"), ["quoted"], col("copies"))
    variant_findings = explode_duplicates(ranked, col("offset")).join(
        findings, [*KEY, "copy"]
    )
    return variant_findings.join(variants, variant_key).select("row", "finding")
