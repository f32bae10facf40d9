"""Parquet tables with atomic commits.

Spark writes each change to a staging folder, which is then renamed to a numbered commit folder:

    <table>/commit=000007-append-<label>/[<partition column>=<value>/]part-*.parquet

An interrupted write leaves the table unchanged, and a retry with an already committed label is skipped.
A table supports one writer at a time and, like streaming checkpoints, requires atomic renames.
Partitions are identified by date strings, since Python dates cannot represent years after 9999.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.folders import Folder, ManagedFolder

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_MERGE = "merge"
_COMMITS_PER_MERGE = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PreCommitHook = Callable[[Folder], None]


@dataclass(frozen=True, order=True)
class _Commit:
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"commit={self.number:06d}-{self.kind}-{self.label}"

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, kind, label = name.removeprefix("commit=").split("-", 2)
        return cls(int(number), kind, label)


class _CommitHistory:
    """Track commits and each active commit's compaction level (how many times its rows have been merged).

    A merge commit supersedes all lower-level commits except a replace commit, which has level -1.
    """

    def __init__(self, commits: Iterable[_Commit] = ()):
        self.by_label: dict[str, _Commit] = {}
        self.current: dict[_Commit, int] = {}
        self.next_number = 1
        for commit in commits:
            self.add(commit)

    def add(self, commit: _Commit) -> None:
        level = 0
        if commit.kind == _REPLACE:
            self.current, level = {}, -1
        elif commit.kind.startswith(_MERGE):
            level = int(commit.kind.removeprefix(_MERGE))
            self.current = {
                active: lvl
                for active, lvl in self.current.items()
                if not 0 <= lvl < level
            }
        self.current[commit] = level
        self.by_label[commit.label] = commit
        self.next_number = commit.number + 1


class Table:
    """A table stored in `folder`, optionally partitioned by the date column `partition_by`.

    `base` provides the table's initial rows. They are read in place and never modified, so the table acts
    as a shallow clone.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        partition_by: str | None = None,
        base: DataFrame | None = None,
        max_records_per_file: int = 0,
    ):
        if partition_by and base is not None:
            raise ValueError("a partitioned table cannot start from base rows")
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._base = base
        self._rows_per_file = max_records_per_file
        self._written: list[ManagedFolder] = []
        self._known: _CommitHistory | None = None

    def read(self, file_column: str | None = None) -> DataFrame:
        """Read the current snapshot, optionally with source file names. Later commits do not affect it."""
        paths = self.data_paths()
        df = self._scan(paths)
        if file_column:
            df = df.withColumn(
                file_column, F.col("_metadata.file_name") if paths else F.lit("")
            )
        return (
            df.unionByName(self._base, allowMissingColumns=True)
            if self._rests_on_base()
            else df
        )

    def read_partitions(self, dates: Sequence[str | None]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        names = self._partition_names(dates)
        return self._scan(
            [path for path in self.data_paths() if path.rpartition("/")[2] in names]
        )

    def read_commit(self, label: str) -> DataFrame:
        return self._scan([(self.folder / self._history().by_label[label].name).path])

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per active commit of an unpartitioned table, newest first, then any base rows."""
        for folder in reversed(self.commit_folders()):
            yield self._scan([folder.path])
        if self._rests_on_base():
            yield self._base

    def commit_folders(self) -> list[Folder]:
        """Return the folders of the active commits, oldest first."""
        return [self.folder / commit.name for commit in self._history().current]

    def data_paths(self) -> list[str]:
        """Return the current snapshot's commit paths, or its partition paths if the table is partitioned."""
        return self._data_paths(self._history().current)

    def current_partitions(self) -> list[tuple[str, str | None]]:
        """Return the commit name and date of each partition folder in the current snapshot."""
        parts = (path.rsplit("/", 2)[1:] for path in self.data_paths())
        return [
            (commit, None if name.endswith(_NULL_PARTITION) else name.partition("=")[2])
            for commit, name in parts
        ]

    def last_label(self) -> str | None:
        return next(reversed(self._history().by_label), None)

    def has_commit(self, label: str | None) -> bool:
        return label is not None and label in self._history().by_label

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        before_commit: PreCommitHook | None = None,
    ) -> None:
        """Append rows. `before_commit` receives the staging folder and may raise to abort the commit."""
        self._commit(_APPEND, rows, label, before_commit)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        before_commit: PreCommitHook | None = None,
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._commit(_REPLACE, rows, label, before_commit)

    def replace_partitions(
        self,
        rows: DataFrame,
        dates: Sequence[str | None],
        label: str | None = None,
        before_commit: PreCommitHook | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the others unchanged."""

        def mark_empty_partitions(staging: Folder) -> None:
            if before_commit:
                before_commit(staging)
            for name in self._partition_names(dates).difference(staging.names()):
                (staging / name).create()

        self._commit(_PATCH, rows, label, mark_empty_partitions)

    def append_batch(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a micro-batch to an unpartitioned table, first compacting earlier commits as needed.

        Rewrites per row and folders listed per read both grow only logarithmically with the number of batches.
        """
        while not self.has_commit(label):
            recent_commits = list(self._history().current.items())[-_COMMITS_PER_MERGE:]
            levels = {level for _, level in recent_commits}
            if len(recent_commits) < _COMMITS_PER_MERGE or len(levels) > 1:
                return self.append(rows, label)
            (level,) = levels
            paths = self._data_paths(
                commit
                for commit, lvl in self._history().current.items()
                if lvl == level
            )
            self._commit(
                f"{_MERGE}{level + 1}", self._scan(paths).hint("rebalance"), None, None
            )

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Collect the distinct partition dates in `rows`: one value per folder, as in Spark's own file listing."""
        return [
            day
            for (day,) in rows.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def in_partitions(self, dates: Sequence[str | None]) -> Column:
        """Build a predicate that prunes a scan to the given partitions."""
        # Use SQL literals because `isin` passes dates through a Java class that corrupts early-century dates.
        literals = ", ".join(f"DATE '{day}'" for day in dates if day)
        date_filter = (
            F.expr(f"{self.partition_by} IN ({literals})") if literals else F.lit(False)
        )
        return (
            date_filter | F.isnull(self.partition_by) if None in dates else date_filter
        )

    def superseded_paths(self) -> list[str]:
        """Return the paths superseded by later commits, for cleanup by the storage layer."""
        current_paths = set(self.data_paths())
        all_paths = [
            path
            for commit in self._stored_commits()
            for path in self._data_paths([commit])
        ]
        return [path for path in all_paths if path not in current_paths]

    def discard_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. DataFrames read earlier may still depend on them."""
        commit_paths = {folder.path for folder in self.commit_folders()}
        data_paths = set(self.data_paths())
        for written in self._written:
            if written.folder.path not in commit_paths:
                written.remove()
                self._known = None
            elif self.partition_by:
                for name in written.folder.names(f"{self.partition_by}=*"):
                    if (written.folder / name).path not in data_paths:
                        written.remove(name)
        self._written = [
            written for written in self._written if written.folder.path in commit_paths
        ]

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str | None,
        before_commit: PreCommitHook | None,
    ) -> None:
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-': {label!r}"
            )
        history = self._history()
        if label in history.by_label:
            return
        commit = _Commit(history.next_number, kind, label or uuid.uuid4().hex[:12])
        staging = ManagedFolder(self.folder / "_staging")
        typed_df = rows.selectExpr(
            *[
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            ]
        )
        writer = typed_df.write.option("maxRecordsPerFile", self._rows_per_file)
        try:
            writer.parquet(staging.folder.path, partitionBy=self.partition_by)
            if before_commit:
                before_commit(staging.folder)
        except Exception:
            staging.remove()
            raise
        marker, next_marker = (
            self.folder / f"_next-{number}"
            for number in (commit.number, commit.number + 1)
        )
        if self.folder.names(f"_next-{commit.number}"):
            marker.rename_to(next_marker)
        else:
            next_marker.create()
        staging.publish_as(self.folder / commit.name)
        self._written.append(staging)
        history.add(commit)
        self._known = history

    def _history(self) -> _CommitHistory:
        """Return the cached history, reloading it if another instance has advanced the next-commit marker."""
        if self._known is None or not self.folder.names(
            f"_next-{self._known.next_number}"
        ):
            self._known = _CommitHistory(self._stored_commits())
        return self._known

    def _stored_commits(self) -> list[_Commit]:
        return sorted(map(_Commit.parse, self.folder.names("commit=*")))

    def _rests_on_base(self) -> bool:
        return self._base is not None and all(
            commit.kind != _REPLACE for commit in self._history().current
        )

    def _partition_names(self, dates: Sequence[str | None]) -> set[str]:
        return {f"{self.partition_by}={day or _NULL_PARTITION}" for day in dates}

    def _data_paths(self, commits: Iterable[_Commit]) -> list[str]:
        if not self.partition_by:
            return [(self.folder / commit.name).path for commit in commits]
        partitions: dict[str, list[str]] = {}
        for commit in commits:
            folder = self.folder / commit.name
            for name in folder.names(f"{self.partition_by}=*"):
                previous_paths = (
                    [] if commit.kind == _PATCH else partitions.get(name, [])
                )
                partitions[name] = [*previous_paths, (folder / name).path]
        return [path for paths in partitions.values() for path in paths]

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            # The always-false filter tells the optimizer the relation is empty, so it can eliminate joins with it.
            return spark.createDataFrame([], self.schema).filter(F.lit(False))
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*self.schema.names)
