"""Transfer small tables, such as model data, between Spark and the driver, with a size limit on collection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


class TooLargeError(ValueError):
    """Raised when data that must fit in memory exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``. Raises ``TooLargeError`` if it has more than ``limit`` rows, without fetching the rest."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
