"""Token totals by source, language and tokenizer version, maintained incrementally from a change data feed.

The feed has the columns ``source``, ``lang``, ``text`` and ``change``. A change is an ``insert``, a ``delete`` with the
row's previous values, or an update as two rows, ``update_preimage`` and ``update_postimage``. Each row is a delta to
its group's totals, so the cost scales with the batch size and the corpus is never rescanned.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tabvote.llm.documents import text_or_empty
from tabvote.llm.tokenizing import Encoder, broadcast_vocabulary
from tabvote.sources import files
from tabvote.sources.small import create_local_df

ADDING = ("insert", "update_postimage")
REMOVING = ("delete", "update_preimage")
GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(changes: DataFrame, vocabularies: Mapping[str, str]) -> DataFrame:
    """Replace each change's text with its token count, ``n_tokens``, emitting one row per ``tokenizer``.

    ``vocabularies`` maps tokenizer version names to vocabulary file paths. Null or empty text has zero tokens.
    """
    broadcasts = {
        name: broadcast_vocabulary(changes.sparkSession, path)
        for name, path in vocabularies.items()
    }
    metadata_cols = [
        col(name).cast("string").alias(name) for name in ("change", "source", "lang")
    ]
    schema = "change string, source string, lang string, tokenizer string, n_tokens int"
    return changes.select(*metadata_cols, text_or_empty()).mapInArrow(
        partial(_count_batch_tokens, broadcasts), schema
    )


class _Commit(NamedTuple):
    version: str
    folder: str
    batch_id: str


@dataclass(frozen=True)
class TokenRollup:
    """Token totals persisted under ``path``. Concurrent writers are not supported.

    Each commit writes a snapshot of the totals to a new directory, then creates an empty marker file whose name
    encodes the version, directory and batch id. A crash before the marker is written leaves the previous snapshot
    current. Commits are idempotent: a batch that already has a marker is skipped.
    """

    spark: SparkSession
    path: str

    def commit(self, token_counts: DataFrame, batch_id: int) -> bool:
        """Apply a batch of ``count_tokens`` rows unless it is already committed. Compatible with ``foreachBatch``.

        Batches may arrive out of order, so totals can be temporarily negative if a delete precedes its insert. A null
        source or language forms its own group, a null count is treated as 0, and duplicate rows are each counted. Rows
        with a null ``change`` are ignored, but an unknown change type fails the batch. Other columns are ignored, and
        an empty batch commits unchanged totals. Returns whether the batch was new.
        """
        commits = self._commits()
        if any(commit.batch_id == f"{batch_id:d}" for commit in commits):
            return False
        change = col("change")
        unknown_change_error = raise_error(concat(lit("unknown change: "), change))
        sign = (
            when(change.isin(*ADDING), 1)
            .when(change.isin(*REMOVING), -1)
            .otherwise(unknown_change_error)
            .cast("long")
        )
        deltas = token_counts.where(change.isNotNull()).select(
            *GROUP_COLUMNS, sign, sign * coalesce("n_tokens", lit(0))
        )
        sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
        totals = (
            self._totals_after(commits).union(deltas).groupBy(*GROUP_COLUMNS).agg(*sums)
        )

        commit = _Commit(f"{len(commits):012d}", uuid.uuid4().hex, f"{batch_id:d}")
        is_nonzero = (col("n_docs") != 0) | (col("n_tokens") != 0)
        totals.where(is_nonzero).write.parquet(
            files.join(self.path, "totals", commit.folder)
        )
        files.write_bytes(
            self.spark, files.join(self.path, "commits", "_".join(commit)), b""
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``, omitting all-zero groups."""
        return self._totals_after(self._commits())

    def _commits(self) -> list[_Commit]:
        markers = files.glob(self.spark, files.join(self.path, "commits", "[0-9]*"))
        return [_Commit(*posixpath.basename(marker).split("_")) for marker in markers]

    def _totals_after(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            files.join(self.path, "totals", commits[-1].folder)
        )


def _count_batch_tokens(
    vocabularies: dict[str, Broadcast[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoders = {}
    for batch in batches:
        encoders = encoders or {
            name: Encoder(vocabulary.value) for name, vocabulary in vocabularies.items()
        }
        for name, encoder in encoders.items():
            for rows, token_ids in encoder.encode(batch["text"]):
                metadata = batch.drop_columns("text")[rows].append_column(
                    "tokenizer", pa.repeat(name, len(token_ids))
                )
                yield metadata.append_column("n_tokens", token_ids.value_lengths())
