"""A Parquet table with atomic, idempotent writes.

Plain Parquet does not support row updates and exposes partial writes to readers. Each write
therefore goes to its own directory and becomes visible only once its commit marker exists::

    commit=0000000002-<id>/change=added/part-*.parquet
    commit=0000000002-<id>/change=removed/part-*.parquet
    _commits/0/0000000002-<id>.batch-7.merge.2

A write is skipped if its tag is already committed, so replaying a batch is a no-op. Files are never
modified or deleted. A table supports one writer at a time; a write fails if another commits first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from copy import copy
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.columns import all_of
from votetrail.operators.joins import RowFilter
from votetrail.sources.filesystem import Folder

SMALL_COMMIT_BYTES = 128 << 20
_MARKERS_PER_FOLDER = 50


class Commit(NamedTuple):
    """A committed ``append``, ``merge`` or ``replace``, covering commits from number ``since``."""

    id: str
    tag: str
    kind: str
    since: int


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (the identity row filter)."""
    return rows


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def compute_net_change(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the net row changes, with ``change`` set to ``added`` or ``removed``."""
    signed_df = added.withColumn("sign", F.lit(1)).unionByName(
        removed.withColumn("sign", F.lit(-1))
    )
    change = F.when(F.sum("sign") > 0, "added").when(F.sum("sign") < 0, "removed")
    return (
        signed_df.groupBy(*added.columns)
        .agg(change.alias("change"))
        .filter("change IS NOT NULL")
    )


class StoredTable:
    """A Parquet table stored at ``path``. Merging requires a unique ``key``.

    ``origin`` provides the table's initial rows, which are read in place and never copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        origin: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.origin = origin
        self._commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Only the newest marker directories are listed again."""
        commits = self._commits
        while names := self._markers(len(commits)).names()[
            len(commits) % _MARKERS_PER_FOLDER :
        ]:
            marker_fields = (name.split(".") for name in names)
            commits = commits + [
                Commit(*fields, int(since)) for *fields, since in marker_fields
            ]
        self._commits = commits
        return commits

    def snapshot(self) -> StoredTable:
        """Return a snapshot pinned to the current commits, for repeatable reads."""
        snapshot, commits = copy(self), self.commits()
        snapshot.commits = lambda: commits
        return snapshot

    def tags(self) -> list[str]:
        """Return the committed tags, oldest first."""
        return [commit.tag for commit in self.commits() if commit.tag]

    def tags_new_to(self, downstream: StoredTable) -> list[str]:
        """Return the tags after the downstream table's latest tag, which acts as its offset."""
        tags, synced = self.tags(), downstream.tags()
        return (
            tags[tags.index(synced[-1]) + 1 :]
            if synced and synced[-1] in tags
            else tags
        )

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(f"a tag may hold only letters, digits, _ and -: {tag!r}")
        return tag in self.tags()

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        """Return the current rows, applying ``row_filter`` before any shuffle."""
        live_commits = self._live_commits()
        origin = (
            None if live_commits and live_commits[0].kind == "replace" else self.origin
        )
        return self._surviving_rows(live_commits, origin, row_filter)

    def added(self, *tags: str) -> DataFrame:
        """Return the rows added by the commits with these tags."""
        return self._scan(self._tagged(tags), "added").drop("commit")

    def removed(self, *tags: str) -> DataFrame:
        """Return the rows deleted or replaced by the merge commits with these tags."""
        return self._scan(_filter_merge_commits(self._tagged(tags)), "removed").drop(
            "commit"
        )

    def changed(self, *tags: str) -> DataFrame:
        """Return the rows added or removed by the commits with these tags."""
        return self.added(*tags).unionByName(self.removed(*tags))

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows`` to the table."""
        if not self.has(tag):
            self._write(self._next_commit(tag, "append"), added=rows)

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``."""
        if not self.has(tag):
            self._write(self._next_commit(tag, "replace")._replace(since=0), added=rows)

    def merge(self, new_df: DataFrame, old_df: DataFrame, tag: str = "") -> None:
        """Replace the existing rows in ``old_df`` with ``new_df``, writing only the net change."""
        if self.has(tag):
            return
        commit = self._next_commit(tag, "merge")
        path = f"{self.path}/commit={commit.id}"
        compute_net_change(new_df, old_df).write.partitionBy(
            "change", *self.partition_by
        ).parquet(path)
        folder = Folder(self.spark, path)
        folder.create("change=added")
        self._mark(
            commit if folder.has("change=removed") else commit._replace(kind="append"),
            new_df,
        )

    def compact(self, small_bytes: int = SMALL_COMMIT_BYTES) -> None:
        """Compact the trailing small commits into one. Large commits are never rewritten."""

        def is_small(commit: Commit) -> bool:
            folder = Folder(self.spark, f"{self.path}/commit={commit.id}")
            return commit.kind != "replace" and folder.size() < small_bytes

        small_commits = list(takewhile(is_small, reversed(self._live_commits())))[::-1]
        if len(small_commits) > 1:
            changes = {"added": self._surviving_rows(small_commits, None, everything)}
            if _filter_merge_commits(small_commits):
                changes["removed"] = self._scan(
                    _filter_merge_commits(small_commits), "removed"
                ).drop("commit")
            commit = self._next_commit(
                "", "merge" if _filter_merge_commits(small_commits) else "append"
            )
            changes = {
                name: df.hint("rebalance", *self.partition_by)
                for name, df in changes.items()
            }
            self._write(commit._replace(since=small_commits[0].since), **changes)

    def obsolete_folders(self) -> list[str]:
        """List superseded commit directories. Deleting them is left to the storage owner."""
        superseded = {*self.commits()} - {*self._live_commits()}
        obsolete_names = {f"commit={commit.id}" for commit in superseded}
        existing_names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}" for name in existing_names if name in obsolete_names
        ]

    def _live_commits(self) -> list[Commit]:
        live_commits: list[Commit] = []
        for commit in self.commits():
            while live_commits and _commit_number(live_commits[-1]) >= commit.since:
                live_commits.pop()
            live_commits.append(commit)
        return live_commits

    def _tagged(self, tags: Sequence[str]) -> list[Commit]:
        tag_set = set(tags)
        return [commit for commit in self.commits() if commit.tag in tag_set]

    def _surviving_rows(
        self, commits: list[Commit], origin: DataFrame | None, row_filter: RowFilter
    ) -> DataFrame:
        """Return the added rows, excluding those whose key was removed by a later commit."""
        rows = self._scan(commits, "added")
        if origin is not None:
            rows = rows.unionByName(origin.withColumn("commit", F.lit("")))
        rows = row_filter(rows)
        if _filter_merge_commits(commits):
            removed_df = row_filter(
                self._scan(_filter_merge_commits(commits), "removed")
            )
            keys_match = all_of(
                rows[name].eqNullSafe(removed_df[name]) for name in self.key
            )
            rows = rows.join(
                removed_df,
                keys_match & (rows["commit"] < removed_df["commit"]),
                "left_anti",
            )
        return rows.drop("commit")

    def _scan(self, commits: list[Commit], change_type: str) -> DataFrame:
        schema = f"{self._schema()}, commit string"
        if not commits:
            return create_empty_df(self.spark, schema)
        paths = (
            f"{self.path}/commit={commit.id}/change={change_type}" for commit in commits
        )
        reader = self.spark.read.schema(f"{schema}, change string").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).drop("change")

    def _schema(self) -> str:
        """Return the schema DDL. Markers store it because an empty write may leave no data file."""
        if commits := self.commits():
            return self._markers(_commit_number(commits[-1])).read_text(
                _marker_name(commits[-1])
            )
        if self.origin is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return _schema_ddl(self.origin)

    def _next_commit(self, tag: str, kind: str) -> Commit:
        commit_number = len(self.commits())
        return Commit(
            f"{commit_number:010d}-{uuid4().hex[:12]}", tag, kind, commit_number
        )

    def _write(self, commit: Commit, **changes: DataFrame) -> None:
        for change_type, rows in changes.items():
            path = f"{self.path}/commit={commit.id}/change={change_type}"
            rows.write.partitionBy(*self.partition_by).parquet(path)
        self._mark(commit, changes["added"])

    def _mark(self, commit: Commit, rows: DataFrame) -> None:
        if len(self.commits()) != _commit_number(commit):
            raise FileExistsError(
                f"another writer has changed {self.path} during this write"
            )
        self._markers(_commit_number(commit)).write_text(
            _marker_name(commit), _schema_ddl(rows)
        )

    def _markers(self, commit_number: int) -> Folder:
        return Folder(
            self.spark, f"{self.path}/_commits/{commit_number // _MARKERS_PER_FOLDER}"
        )


def _schema_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def _commit_number(commit: Commit) -> int:
    return int(commit.id.partition("-")[0])


def _marker_name(commit: Commit) -> str:
    return ".".join(map(str, commit))


def _filter_merge_commits(commits: list[Commit]) -> list[Commit]:
    return [commit for commit in commits if commit.kind == "merge"]
