"""Merge-on-read upserts on plain Parquet, for clusters without a table format that supports MERGE.

Each commit is a new numbered directory that becomes visible only once Spark writes its success marker, so
commits are atomic even if a job is interrupted. A commit contains only the changed rows, and readers
take each key from the latest commit that contains it. Compaction merges the existing commits into a
snapshot. It is a separate job and can run concurrently with the writer.

This module never deletes files. Data files older than the latest snapshot are never read again and may be expired.
Retain their directories and success markers for as long as duplicate commit labels need to be detected.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from claimforge.functions.columns import alias_expressions, null_safe_join_condition
from claimforge.sources import files

COMMITS_PER_SNAPSHOT = 50
# A lookup pushes at most 2 ** RANGE_BITS hash ranges down to the scan.
RANGE_BITS = 8
# Use small pages without dictionary encoding to minimize read amplification on lookups.
LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
}

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_METADATA_FIELDS = [
    StructField("_commit", IntegerType()),
    StructField("_deleted", BooleanType()),
    StructField("_hash", LongType()),
]


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, using null-safe key comparison. Supports one writer at a time.

    A commit can have a label, such as a delivery name or a streaming batch ID. Committing with an existing
    label is a no-op, which makes repeated or resumed runs idempotent.

    Attributes:
        cluster_by: Key columns whose hash is the sort key of every commit. Selective lookups on these columns
            can then skip most files and pages using Parquet statistics.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._live())

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return bool(label and self._labelled(label))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, a materialized DataFrame of key columns."""
        return self._resolve(self._live(), matching)

    def committed(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        return (
            self._scan(self._labelled(label))
            .filter("NOT _deleted")
            .select(self.schema.names)
        )

    def upsert(
        self, rows: DataFrame, label: str = "", delete_where: str = "false"
    ) -> None:
        """Upsert ``rows`` by key, treating those that match ``delete_where`` as deletes."""
        if not self.has(label):
            self._write(
                rows,
                self._next_number(),
                _CHANGES if self.exists() else _SNAPSHOT,
                label,
                delete_where,
            )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table's contents with ``rows``."""
        if not self.has(label):
            self._write(rows, self._next_number(), _SNAPSHOT, label)

    def needs_compaction(self) -> bool:
        """Return whether the number of live commits exceeds ``COMMITS_PER_SNAPSHOT``."""
        return len(self._live()) > COMMITS_PER_SNAPSHOT

    def compact(self) -> None:
        """Merge the live commits into a snapshot. It reuses the last commit number, so later commits still apply."""
        if len(live_commits := self._live()) > 1:
            self._write(
                self._resolve(live_commits),
                live_commits[-1].number,
                _SNAPSHOT,
                f"compacted.{uuid.uuid4().hex}",
            )

    def _resolve(
        self, live_commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        if not live_commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        pruning_predicate = self._near(matching)

        def scan_commits(commits: Sequence[_Commit]) -> DataFrame:
            stored_df = self._scan(commits).filter(pruning_predicate).alias("stored")
            if matching is None:
                return stored_df
            return stored_df.join(
                matching.alias("wanted"),
                null_safe_join_condition("stored", "wanted", matching.columns),
                "semi",
            )

        current_df = scan_commits(live_commits[:1])
        if live_commits[1:]:
            # Deduplicate only the changes. An anti join drops their keys from the snapshot, which needs no window sort.
            changes_df = scan_commits(live_commits[1:])
            unchanged_df = current_df.alias("old").join(
                changes_df.alias("new"),
                null_safe_join_condition("old", "new", self.key),
                "anti",
            )
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
            )
            current_df = unchanged_df.unionByName(
                changes_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        return current_df.filter("NOT _deleted").select(self.schema.names)

    def _near(self, matching: DataFrame | None) -> str:
        """Build a data-skipping predicate that retains at least every row whose key is in ``matching``."""
        if (
            matching is None
            or not self.cluster_by
            or not set(self.cluster_by) <= set(matching.columns)
        ):
            return "true"
        by_prefix = matching.select(F.xxhash64(*self.cluster_by).alias("hash")).groupBy(
            F.shiftright("hash", 64 - RANGE_BITS)
        )
        return _hash_range_predicate(
            sorted(
                row[1:]
                for row in by_prefix.agg(
                    *alias_expressions(low="min(hash)", high="max(hash)")
                ).collect()
            )
        )

    def _next_number(self) -> int:
        return next(
            (latest_attempt.number + 1 for latest_attempt in self._attempts()), 0
        )

    def _write(
        self,
        rows: DataFrame,
        number: int,
        kind: str,
        label: str,
        delete_where: str = "false",
    ) -> None:
        commit_df = rows.selectExpr(
            *self.schema.names, f"{number} AS _commit", f"{delete_where} AS _deleted"
        )
        if self.cluster_by:
            hashed_df = commit_df.withColumn("_hash", F.xxhash64(*self.cluster_by))
            commit_df = hashed_df.repartitionByRange(
                "_hash", *self.key
            ).sortWithinPartitions("_hash")
        options = files.SUCCESS_MARKER_OPTIONS | (
            LOOKUP_WRITE_OPTIONS if self.cluster_by else {}
        )
        commit_df.write.options(**options).parquet(
            f"{self.path}/{number:010d}-{kind}-{quote(label, safe='')}"
        )

    def _attempts(self, label_pattern: str = "*") -> Iterator[_Commit]:
        """Yield commits, including incomplete ones, newest first. A snapshot precedes changes with the same number."""
        for name in files.list_names_descending(
            self.spark, self.path, f"[0-9]*-{label_pattern}"
        ):
            number, kind, label = name.split("-", 2)
            yield _Commit(int(number), kind, unquote(label), f"{self.path}/{name}")

    def _labelled(self, label: str) -> list[_Commit]:
        attempts = (
            attempt
            for attempt in self._attempts(quote(label, safe=""))
            if attempt.label == label
        )
        return [
            attempt
            for attempt in attempts
            if files.has_success_marker(self.spark, attempt.folder)
        ]

    def _live(self) -> list[_Commit]:
        """Return the latest completed snapshot and the completed commits after it."""
        live_commits: list[_Commit] = []
        for attempt in self._attempts():
            if files.has_success_marker(self.spark, attempt.folder):
                live_commits.insert(0, attempt)
                if attempt.kind == _SNAPSHOT:
                    break
        return live_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        stored_schema = StructType([*self.schema, *_METADATA_FIELDS])
        return self.spark.read.schema(stored_schema).parquet(
            *(commit.folder for commit in commits)
        )


def _hash_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a predicate that matches ``_hash`` against the sorted ranges, nested to evaluate as a binary search."""
    if len(ranges) < 2:
        return (
            "(_hash >= {}L AND _hash <= {}L)".format(*ranges[0]) if ranges else "false"
        )
    mid = len(ranges) // 2
    lower = _hash_range_predicate(ranges[:mid])
    upper = _hash_range_predicate(ranges[mid:])
    pivot = ranges[mid][0]
    return f"(_hash < {pivot}L AND {lower} OR _hash >= {pivot}L AND {upper})"
