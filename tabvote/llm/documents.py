"""Shared helpers for corpus operators: building row keys and joining results back to the input rows.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators work on narrow intermediate tables
keyed by both id and text, so null or duplicate ids are safe and other columns never interfere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from tabvote.sources.files import materialize

KEY = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key long"
NULL_ID_SENTINEL = 2**63 - 1
NARROW_ROWS_PER_TASK = 200_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> list[Column]:
    """Return the ``KEY`` columns of a row. They are never null, and rows with a null id sort last."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_key")]


def doc_id_from_key(doc_key: Column | str = "doc_key") -> Column:
    return nullif(doc_key, lit(NULL_ID_SENTINEL)).alias("doc_id")


def pack_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its key, to avoid name collisions with intermediate columns."""
    return docs.select(*row_key(), *extra_cols, struct("*").alias("row"))


def unpack_rows(rows: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing existing columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    computed = rows.select(
        "row",
        struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    return computed.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "results.*"
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing existing columns of the same name."""
    rows = docs.select(struct("*").alias("row"), struct_col.alias("findings"))
    return unpack_rows(
        rows,
        {
            name: col("findings")[name]
            for name in rows.schema["findings"].dataType.names
        },
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate to rows that may be heavily skewed on ``keys``.

    Spark's skew join optimisation splits a hot key across tasks only if both sides come directly from a shuffle, so
    the aggregate is rebalanced first.
    """
    return rows.join(aggregated.hint("rebalance"), keys, how)


def coalesce_for_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to a partition count suited to about ``n_rows`` narrow rows.

    The session's partition count is sized for the corpus text. Graph tables are far smaller, so an iterative job that
    wrote them with as many partitions would be dominated by task startup and small-file overhead.
    """
    return df.coalesce(n_rows // NARROW_ROWS_PER_TASK + 1)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to truncate its lineage and survive executor loss.

    The upstream shuffle files are not needed once the table is written, so immediate shuffle cleanup is enabled.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_setting)
