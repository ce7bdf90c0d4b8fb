"""Structured Streaming jobs with exactly-once table writes.

After a restart, Spark replays a micro-batch with the same batch ID and each table skips IDs it has already committed,
so rows are neither lost nor duplicated. No job sets a watermark, so late rows are never dropped. State therefore
grows with the number of keys, and is stored in RocksDB unless the session configures its own state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tabvote.operators.frames import latest_per_key
from tabvote.sources import files
from tabvote.sources.incremental import IncrementalTable
from tabvote.sources.small import create_local_df

Transform = Callable[[DataFrame], DataFrame]
BatchTransform = Callable[[DataFrame, int], DataFrame]

BATCH_NO_COLUMN = "batch_no"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Emit one row per ``id_column`` value, in the batch where it first appears. Pass only the required columns.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even on replay, so a row is new as long as it
    has been seen with only one timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    row = array_min(collect_set(struct(*stream.columns)))
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(id_column)
        .agg(is_new.alias("_is_new"), row.alias("_row"))
        .where("_is_new")
        .select("_row.*")
    )


class _Sink(NamedTuple):
    table: IncrementalTable
    derive: BatchTransform
    replace: bool = False


class StreamJob:
    """A streaming query that writes each micro-batch to its sink tables in registration order.

    ``prepare`` runs once per batch for all sinks, then each sink's ``derive`` transforms the result into output rows.
    Set ``reread`` to cache the batch when a ``derive`` reads it more than once.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        prepare: Transform | None = None,
        reread: bool = False,
    ):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = output
        self._prepare = prepare or (lambda batch_df: batch_df)
        self._reread = reread
        self._empty_batch = self._prepare(
            create_local_df(self.spark, [], stream.schema)
        )
        self._sinks: dict[str, _Sink] = {}

    def append_to(
        self, name: str, derive: Transform, sort_by: str | None = None
    ) -> StreamJob:
        return self._add(name, lambda batch_df, _: derive(batch_df), sort_by=sort_by)

    def merge_into(self, name: str, merge: Transform, derive: Transform) -> StreamJob:
        """Add a merge sink. ``merge`` reduces existing and new rows to one per key, regardless of arrival order."""
        return self._add(name, lambda batch_df, _: derive(batch_df), merge)

    def upsert_into(self, name: str, keys: Sequence[str]) -> StreamJob:
        """Add a sink that upserts by ``keys``, keeping the latest batch's row. Suits streaming aggregate updates."""

        def add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
            return batch_df.withColumn(BATCH_NO_COLUMN, lit(batch_id).cast("bigint"))

        return self._add(
            name,
            add_batch_id,
            partial(latest_per_key, keys=keys, order=[BATCH_NO_COLUMN]),
        )

    def refresh(
        self,
        name: str,
        schema: str,
        sources: Sequence[str],
        derive: Callable[..., DataFrame],
    ) -> StreamJob:
        """Add a small table that is fully refreshed from the ``sources`` tables after every batch."""
        table = IncrementalTable(self.spark, files.join(self.output, name), schema)
        self._sinks[name] = _Sink(
            table, lambda *_: derive(*map(self.read, sources)), replace=True
        )
        return self

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute").

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the caller's config can be restored afterwards.
        unset_keys = [
            key
            for key in STATE_STORE_SETTINGS
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.option(
                "checkpointLocation", files.join(self.output, "stream_checkpoint")
            ).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> StreamJob:
        """Process all input available since the last run, blocking until done."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def read(self, name: str) -> DataFrame:
        return self._sinks[name].table.read().drop(BATCH_NO_COLUMN)

    def _add(
        self,
        name: str,
        derive: BatchTransform,
        merge: Transform | None = None,
        sort_by: str | None = None,
    ) -> StreamJob:
        path = files.join(self.output, name)
        schema = derive(self._empty_batch, 0).schema
        self._sinks[name] = _Sink(
            IncrementalTable(self.spark, path, schema, merge, sort_by=sort_by), derive
        )
        return self

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, sinks = self._prepare(batch_df), self._sinks.values()
        should_cache = self._reread or sum(not sink.replace for sink in sinks) > 1
        if should_cache:
            batch_df.persist()
        try:
            committed = [
                sink.table.commit(
                    sink.derive(batch_df, batch_id), batch_id, sink.replace
                )
                for sink in sinks
            ]
            if not all(committed):
                # Spark commits a batch's state only after its rows are consumed, so force evaluation on replay.
                batch_df.write.format("noop").mode("append").save()
        finally:
            if should_cache:
                batch_df.unpersist()
