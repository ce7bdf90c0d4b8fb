"""Atomic, idempotent appends and upserts on plain Parquet.

Each commit writes its rows to a new directory and then adds a completion marker. Readers see only marked directories,
so a partial commit has no effect, and a commit number that is already marked is skipped. Upserts are merge-on-read, so
their cost scales with the changes rather than the table size. The merged rows are periodically committed as a snapshot
that supersedes all earlier commits. Append-only tables use size-tiered compaction instead: the newest directories are
merged once enough of the same size accumulate, so each row is rewritten only a few times over the table's lifetime.
Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabvote.sources import files

COMMITS_PER_SNAPSHOT = 32
_COMMITS_BY_KIND = {"changes": 1, "snapshot": math.inf}


class _CommitRange(NamedTuple):
    """A directory covering ``commits`` consecutive commit numbers, up to and including ``number``."""

    number: int
    commits: float
    path: str


class IncrementalTable:
    """A Parquet table updated through numbered commits.

    The table is append-only unless ``merge`` is given. ``merge`` reduces rows from multiple commits to one row per key,
    such as the latest or the sum; each commit must already have one row per key. Files are sorted by ``sort_by`` to
    enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        commits_per_snapshot: int = COMMITS_PER_SNAPSHOT,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.commits_per_snapshot = commits_per_snapshot
        self.sort_by = sort_by

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later commits don't affect the returned DataFrame."""
        return self._read(self._live_parts())

    def commit(
        self, df: DataFrame, number: int | None = None, replace: bool = False
    ) -> bool:
        """Write ``df`` as commit ``number`` (the next one by default). Returns False if it was already applied.

        If ``replace`` is set, ``df`` replaces the table's entire contents.
        """
        last_number = self._written[-1].number if self._written else -1
        if number is not None and number <= last_number:
            return False
        self._write(
            df,
            last_number + 1 if number is None else number,
            math.inf if replace else 1,
        )
        if not self.merge:
            self._merge_newest()
        elif len(self._written) > self.commits_per_snapshot:
            self.compact()
        return True

    def compact(self) -> None:
        """Commit the merged rows as a snapshot, so that reads become a plain scan."""
        if len(self._written) > 1:
            self._write(self._read(self._written), self._written[-1].number, math.inf)

    def superseded(self) -> list[str]:
        """Return the committed directories that new reads no longer use, for a retention job to remove."""
        live_parts = set(self._live_parts())
        return [part.path for part in self._parts() if part not in live_parts]

    def _merge_newest(self) -> None:
        merge_factor = self.commits_per_snapshot
        while (
            len(newest := self._written[-merge_factor:]) == merge_factor > 1
            and newest[0].commits <= newest[-1].commits
        ):
            self._write(
                self._read(newest),
                newest[-1].number,
                newest[-1].number - newest[0].number + newest[0].commits,
            )

    def _read(self, parts: list[_CommitRange]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*(part.path for part in parts))
        return (
            self.merge(df).select(*df.columns) if self.merge and len(parts) > 1 else df
        )

    def _write(self, df: DataFrame, number: int, n_commits: float) -> None:
        kind = next(
            (name for name, count in _COMMITS_BY_KIND.items() if count == n_commits),
            n_commits,
        )
        commit_dir = files.join(self.path, f"{number:010d}-{kind}-{uuid.uuid4().hex}")
        retained_parts = [
            part for part in self._written if part.number <= number - n_commits
        ]
        # Invalidate the cache: after a failed write, only a new listing shows whether the marker was written.
        del self._written
        (df.sortWithinPartitions(self.sort_by) if self.sort_by else df).write.parquet(
            commit_dir
        )
        files.mark_complete(self.spark, commit_dir)
        self._written = [*retained_parts, _CommitRange(number, n_commits, commit_dir)]

    @cached_property
    def _written(self) -> list[_CommitRange]:
        """The live parts, cached so that a long-running writer lists the table directory only once."""
        return self._live_parts()

    def _parts(self) -> list[_CommitRange]:
        parts = []
        for commit_dir in map(
            posixpath.dirname,
            files.glob(self.spark, files.join(self.path, "*", files.COMPLETE_MARKER)),
        ):
            number, kind, _ = posixpath.basename(commit_dir).split("-")
            parts.append(
                _CommitRange(
                    int(number), _COMMITS_BY_KIND.get(kind) or int(kind), commit_dir
                )
            )
        return sorted(parts)

    def _live_parts(self) -> list[_CommitRange]:
        live_parts = []
        for part in reversed(self._parts()):
            if (
                not live_parts
                or part.number <= live_parts[-1].number - live_parts[-1].commits
            ):
                live_parts.append(part)
        return live_parts[::-1]
