"""Versioned tables under one root directory, each with numbered versions and one current version.

A write goes to a new directory that is not visible to readers. A single commit log entry then
publishes it atomically with the other writes in its transaction. Readers therefore get snapshot
isolation: they see one complete version for the duration of the read. A partially failed write
has no effect. Earlier versions remain readable and can be restored.

A draft extends this to whole jobs (write-audit-publish): they run in it as in any warehouse, and
their output can be validated, then published in one commit that can later be reverted as a unit.

Transactions and drafts track their read sets, and fail to commit if another writer has changed a
table they read. This keeps indexes and exports from being committed against stale source tables.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from navflow.arguments import ArgumentError, check_table_name
from navflow.functions import tsv
from navflow.sources import catalog, files
from navflow.sources.buckets import BucketSpec
from navflow.sources.commit_log import (
    CommitLog,
    ConflictError,
    DraftLog,
    State,
    Version,
    retried,
)
from navflow.sources.scratch import output_folder
from navflow.sources.small_tables import create_small_dataframe

TABLE_NAME = "table_name"

# The format of release files, in addition to "parquet" and "text".
EXPORT = "export"

# Text tables use a separate directory, so a result cannot overwrite a snapshot of the same name.
_FOLDERS = {"parquet": "tables", "text": "results", EXPORT: "exports"}
_WRITE_ID = "write_id"


def save_relation(
    df: DataFrame, name: str, view: bool = False, folder: str | None = None
) -> None:
    """Create or replace the table or temporary view ``name``, so that reruns are idempotent.

    A table is written as a new version in the warehouse at ``folder``, which defaults to a
    subdirectory of ``spark.sql.warehouse.dir``. ``df`` may read from the previous version.
    """
    check_table_name(name)
    spark = df.sparkSession
    if view:
        df.createOrReplaceTempView(f"`{name}`")
    else:
        root = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/navflow-versions"
        Warehouse(spark, root).replace_table(name, df)


def table_name(*parts: str) -> str:
    """Build a valid table name from free text: ``("2017-01", "zh-yue")`` -> ``2017_01_zh_yue``."""
    escaped = re.sub(
        r"[^a-z0-9-]", lambda match: f"_x{ord(match[0]):x}_", "-".join(parts)
    )
    return escaped.replace("-", "_")


class WarehouseSnapshot:
    """A point-in-time view of a warehouse's tables, unaffected by later commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        versions: State,
        log: CommitLog | None = None,
    ) -> None:
        """If ``log`` is given, each table read is reported to it."""
        self.spark = spark
        self.root = root
        self._versions = versions
        self._log = log

    def has_table(self, name: str, file_format: str = "parquet") -> bool:
        """Return whether the table exists and has not been withdrawn."""
        version = self._versions.get(_table_key(name, file_format))
        return version is not None and not version.is_withdrawn

    def version(self, name: str, file_format: str = "parquet") -> Version:
        """Return a table's version metadata."""
        self._note_read(key := _table_key(name, file_format))
        if not self.has_table(name, file_format):
            raise ArgumentError(f"{self.root} has no table {name}")
        return self._versions[key]

    def layouts(self) -> dict[str, BucketSpec]:
        """Return the bucket spec of each bucketed table, without recording any reads."""
        active = ((key, v) for key, v in self._versions.items() if not v.is_withdrawn)
        return {
            key.split("/")[1]: version.buckets
            for key, version in active
            if version.buckets
        }

    def location(self, name: str, file_format: str = "parquet") -> str:
        """Return a table's data directory."""
        return f"{self.root}/{self.version(name, file_format).folder}"

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table, exposing any bucketing to the query planner."""
        version = self.version(name)
        location = self.location(name)
        if version.buckets:
            return version.buckets.read(self.spark, location, version.schema)
        return self.spark.read.schema(version.schema).parquet(location)

    def read_alike(self, names: Iterable[str]) -> DataFrame:
        """Union one or more Parquet tables, preserving bucketing if their bucket specs match."""
        return reduce(DataFrame.union, map(self.read_table, names))

    def read_tables(
        self, names: Sequence[str], schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read tables that share a schema in a single scan, adding a ``table_name`` column."""
        output_schema = StructType([*schema]).add(TABLE_NAME, "string")
        if not names:
            return create_small_dataframe(self.spark, [], output_schema.toDDL())
        locations = [self.location(name, file_format) for name in names]
        return (
            self.spark.read.schema(output_schema.add(_WRITE_ID, "string"))
            .option("basePath", f"{self.root}/{_FOLDERS[file_format]}")
            .load(locations, "text" if file_format == EXPORT else file_format)
            .drop(_WRITE_ID)
        )

    def _note_read(self, key: str) -> None:
        if self._log:
            self._log.note_read(key)


class Transaction(WarehouseSnapshot):
    """A set of writes that are committed atomically. Multiple threads may write to it.

    It reads its own writes, and sees all other tables as of its start. Looking up one of those
    tables adds it to the read set, even if the table does not exist.
    """

    def __init__(self, spark: SparkSession, root: str, log: CommitLog) -> None:
        self.written: dict[str, Version] = {}
        self.relied_on: set[str] = set()
        self.folders: list[files.ScratchFolder] = []
        self.seen, committed = log.head()
        super().__init__(spark, root, ChainMap(self.written, committed), log)

    def has_table(self, name: str, file_format: str = "parquet") -> bool:
        """Return whether the table existed when the transaction began or was written by it."""
        self._note_read(_table_key(name, file_format))
        return super().has_table(name, file_format)

    def write_table(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads it."""
        schema = df.schema.toNullable().toDDL()
        self.begin_write([name], "parquet", schema=schema, buckets=buckets)
        if buckets:
            buckets.write(df, self.location(name))
        else:
            df.write.parquet(self.location(name))
        return self.read_table(name)

    def write_tables(
        self,
        names: Sequence[str],
        df: DataFrame,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
        note: str = "",
    ) -> None:
        """Write new versions of multiple tables in a single job.

        Rows are partitioned into tables by ``table_name``. A table with no rows is written empty.
        """
        schema = df.drop(TABLE_NAME).schema.toNullable().toDDL()
        folder = self.begin_write(
            names, file_format, schema=schema, buckets=buckets, note=note
        )
        if buckets:
            buckets.write(df, folder, TABLE_NAME)
        else:
            df.write.save(folder, file_format, "append", TABLE_NAME)
        for name in names:
            if not files.exists(
                self.spark, location := self.location(name, file_format)
            ):
                files.make_folder(self.spark, location)
                # Readers expect at least one file, but an empty file would have no bucket ID.
                if not buckets:
                    df.drop(TABLE_NAME).limit(0).write.save(
                        location, file_format, "append"
                    )

    def begin_write(
        self,
        names: Sequence[str],
        file_format: str,
        sources: Mapping[str, str] | None = None,
        **metadata: object,
    ) -> str:
        """Return a new directory where the caller must write ``table_name=<name>`` per table."""
        keys = {name: _table_key(name, file_format) for name in names}
        parent = f"{self.root}/{_FOLDERS[file_format]}"
        self.folders.append(
            folder := files.ScratchFolder(self.spark, parent, f"{_WRITE_ID}=")
        )
        rel_path = folder.path.removeprefix(f"{self.root}/")
        for name, key in keys.items():
            table_path = f"{rel_path}/{TABLE_NAME}={name}"
            source = sources[name] if sources else ""
            self.written[key] = Version(table_path, source=source, **metadata)
        return folder.path

    def discard(self) -> None:
        """Delete the files written by this transaction."""
        for folder in self.folders:
            folder.remove()

    def _note_read(self, key: str) -> None:
        if key not in self.written:
            self.relied_on.add(key)
            super()._note_read(key)


@dataclass(frozen=True)
class Warehouse:
    """A versioned table store for job output.

    Jobs resolve tables through the commit log, so no persistent metastore is required. Catalog
    entries are provided for SQL users and are updated after each commit.

    Attributes:
        spark: The session used to read, write and register tables.
        root: A directory shared by all executors.
        database: The catalog database to register tables in. Defaults to the current database.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def __post_init__(self) -> None:
        if self.database is not None:
            check_table_name(self.database)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, output_folder(spark))

    def folder(self, name: str) -> str:
        """Return the path of a directory under the root."""
        return f"{self.root}/{name}"

    def current(self) -> WarehouseSnapshot:
        """Return a snapshot of all tables at their current versions."""
        return WarehouseSnapshot(self.spark, self.root, self._log.current(), self._log)

    def as_of(
        self, versions: Mapping[str, int], file_format: str = "parquet"
    ) -> WarehouseSnapshot:
        """Return a snapshot of the given tables at the given version numbers."""
        return WarehouseSnapshot(
            self.spark, self.root, self._find(versions, file_format)
        )

    def at_commit(self, commit: int) -> WarehouseSnapshot:
        """Return a snapshot of all tables as of the given commit."""
        return WarehouseSnapshot(self.spark, self.root, self._log.at(commit))

    def commits(self, limit: int = 20) -> dict[int, State]:
        """Return the changes in the latest commits, keyed by commit number, oldest first."""
        commit_ids = range(self._log.newest(), 0, -1)[:limit]
        return {commit: self._log.changed_by(commit) for commit in reversed(commit_ids)}

    def versions(self, name: str, file_format: str = "parquet") -> list[Version]:
        """Return a table's version history, oldest first."""
        return self._log.history(_table_key(name, file_format))

    def has_table(self, name: str, file_format: str = "parquet") -> bool:
        """Return whether the table exists."""
        return self.current().has_table(name, file_format)

    def location(self, name: str, file_format: str = "parquet") -> str:
        """Return the data directory of a table's current version."""
        return self.current().location(name, file_format)

    def read_tables(
        self, names: Sequence[str], schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the current versions of tables that share a schema, adding ``table_name``."""
        return self.current().read_tables(names, schema, file_format)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or deletes its files if the block raises.

        Concurrent blind writes (replacing a table without reading it) are last-writer-wins.

        Raises:
            ConflictError: If a concurrent writer changed a table in the transaction's read set.
                The entire transaction is discarded.
        """
        txn = Transaction(self.spark, self.root, self._log)
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        self._keep(txn.folders)
        try:
            self._log.add(txn.written, txn.seen, txn.relied_on)
        except ConflictError:
            txn.discard()
            raise
        self.register(txn.written)

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Open an isolated staging warehouse whose commits are published atomically on exit.

        It starts from the current table versions. If the block raises, its files are deleted.

        Raises:
            ConflictError: If a concurrent writer changed a table that the draft read or wrote.
                The entire draft is discarded.
        """
        draft = _DraftWarehouse(self)
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        changes = draft._log.changes()
        in_use = {
            self.folder(version.folder).rpartition("/")[0]
            for version in changes.values()
        }
        self._keep([folder for folder in draft.folders if folder.path in in_use])
        try:
            draft._log.merge()
        except ConflictError:
            draft.discard()
            raise
        self.register(changes)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a Parquet table and return a DataFrame that reads the new version."""
        with self.transaction() as txn:
            return txn.write_table(name, df)

    @retried
    def update_table(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite a Parquet table with ``transform``, preserving its bucketing, and return it.

        On a write conflict, ``transform`` is retried against the other writer's version to avoid
        a lost update.
        """
        with self.transaction() as txn:
            buckets = txn.version(name).buckets
            return txn.write_table(name, transform(txn.read_table(name)), buckets)

    def roll_back(
        self, versions: Mapping[str, int], file_format: str = "parquet"
    ) -> None:
        """Atomically restore tables to the given version numbers. No data is written."""
        target_versions = self._find(versions, file_format)
        self._log.add(target_versions)
        self.register(target_versions)

    def undo(self, commit: int) -> None:
        """Revert a commit by adding a new commit. No data is written or deleted.

        Tables it replaced are restored to their previous versions, and tables it created are
        marked as withdrawn. Reverting the new commit reapplies the original changes.

        Raises:
            ArgumentError: If the commit does not exist, or the files to restore are missing.
            ConflictError: If a later commit has changed one of the same tables.
        """
        changed = self._log.changed_by(commit)
        before = self._log.at(commit - 1)
        for version in (before[key] for key in changed.keys() & before.keys()):
            if not (
                version.is_withdrawn
                or files.exists(self.spark, self.folder(version.folder))
            ):
                raise ArgumentError(f"{self.folder(version.folder)} is gone")
        self.register(self._log.undo(commit))

    def register(self, keys: Iterable[str] | None = None) -> None:
        """Register current table versions in the catalog, by default for all tables.

        Each commit registers its own tables. Call this in a new session if there is no persistent
        metastore.
        """
        prefix = f"`{self.database}`." if self.database else ""
        with catalog.LOCK:
            if self.database:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            state = self._log.current()
            for key in state if keys is None else keys:
                (kind, unqualified_name), version = key.split("/"), state[key]
                name, folder = f"{prefix}`{unqualified_name}`", self.folder(
                    version.folder
                )
                if kind == _FOLDERS[EXPORT]:
                    continue
                if version.is_withdrawn:
                    catalog.drop_if_exists(
                        self.spark, name, is_view=kind == _FOLDERS["text"]
                    )
                elif kind == _FOLDERS["text"]:
                    query = tsv.build_table_query(
                        files.qualify_path(self.spark, folder)
                    )
                    catalog.register_view(self.spark, name, query)
                else:
                    bucket_clause = version.buckets.clause if version.buckets else ""
                    catalog.register_table(
                        self.spark, name, folder, version.schema, bucket_clause
                    )

    def superseded(self, n_retained: int = 2) -> list[str]:
        """List directories of non-current versions older than each table's latest ``n_retained``.

        The library never deletes them. A retention job may do so once they have no active readers.
        """
        folders = [
            self.folder(v.folder)
            for key, current in self._log.current().items()
            for v in self._log.history(key)
            if v.number != current.number
            and v.number <= current.n_versions - n_retained
        ]
        return [folder for folder in folders if files.exists(self.spark, folder)]

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder("_commits"))

    def _keep(self, folders: Iterable[files.ScratchFolder]) -> None:
        for folder in folders:
            folder.keep()

    def _find(self, versions: Mapping[str, int], file_format: str) -> State:
        resolved = {}
        for name, number in versions.items():
            version = {v.number: v for v in self.versions(name, file_format)}.get(
                number
            )
            if version is None or not files.exists(
                self.spark, self.folder(version.folder)
            ):
                raise ArgumentError(f"{self.root} has no version {number} of {name}")
            resolved[_table_key(name, file_format)] = version
        return resolved


class _DraftWarehouse(Warehouse):
    """A warehouse that stages commits in memory without updating the catalog."""

    def __init__(self, parent: Warehouse) -> None:
        super().__init__(parent.spark, parent.root, parent.database)
        self._log = DraftLog(parent._log)
        self.folders: list[files.ScratchFolder] = []

    def register(self, keys: Iterable[str] | None = None) -> None:
        """Do nothing; the catalog is updated when the draft is committed."""

    def discard(self) -> None:
        """Delete the files written by this draft."""
        for folder in self.folders:
            folder.remove()

    def _keep(self, folders: Iterable[files.ScratchFolder]) -> None:
        self.folders.extend(folders)


def _table_key(name: str, file_format: str) -> str:
    return f"{_FOLDERS[file_format]}/{check_table_name(name)}"
