"""A write-once, hash-bucketed table for looking up a few keys without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tabvote.sources import files

ROWS_PER_BUCKET = 1_000_000


class BucketedTable:
    """A copy of ``df`` in the checkpoint directory, partitioned by the hash bucket of ``key``."""

    def __init__(self, df: DataFrame, key: str):
        self.key, self.schema = key, df.schema
        self.buckets = df.count() // ROWS_PER_BUCKET + 1
        path = files.scratch_path(df.sparkSession, "keyed")
        bucketed = df.withColumn("key_bucket", self._bucket())
        bucketed.repartition("key_bucket").write.partitionBy("key_bucket").parquet(path)
        self._stored = df.sparkSession.read.schema(bucketed.schema).parquet(path)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` hash to, a superset of the rows matching those keys."""
        bucket_ids = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        return self._stored.where(col("key_bucket").isin(bucket_ids)).drop("key_bucket")

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(col(self.key).cast(self.schema[self.key].dataType)),
            lit(self.buckets),
        )
