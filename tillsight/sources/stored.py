"""Parquet result tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before it writes the new ones. Here each write goes to
a new versioned folder under the table's path instead, and is committed by creating an empty marker
file in that folder::

    customer_kpis/00000007-whole-5f0c1a2b/_COMMITTED

Readers see a consistent snapshot from before or after a write, and a job may read the table that it
is overwriting. Streaming writes append the batch id to the folder name so that replayed batches can
be detected. This module never deletes files: :meth:`StoredTable.superseded` lists the folders that
a retention policy can drop. Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from posixpath import basename, dirname
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillsight.sources import folders, views
from tillsight.sources.schemas import Schema, conform_to_schema, to_ddl

DELETED_COLUMN = "is_deleted"
BATCHES_PER_PACK = 100

_COMMIT_MARKER = "_COMMITTED"

# A commit is a full snapshot, a delta on top of earlier commits, or a compaction of several deltas.
# ``packed3`` replaces the last three commits, and ``packed`` replaces all partial ones.
_FULL = "whole"
_PARTIAL = "partial"
_COMPACTED = "packed"


class _Commit(NamedTuple):
    folder: str
    number: int
    extent: str
    batch_id: int | None

    @classmethod
    def at(cls, folder: str) -> Self:
        number, extent, _, *batch_suffix = basename(folder).split("-")
        return cls(
            folder, int(number), extent, int(batch_suffix[0]) if batch_suffix else None
        )


def _active_commits_after(writes: list[_Commit], write: _Commit) -> list[_Commit]:
    """Return the commits that are active after ``write`` is applied on top of ``writes``."""
    if write.extent == _FULL:
        return [write]
    if write.extent == _PARTIAL:
        return [*writes, write]
    if num_compacted := write.extent.removeprefix(_COMPACTED):
        return [*writes[: -int(num_compacted)], write]
    return [*(commit for commit in writes if commit.extent != _PARTIAL), write]


class StoredTable:
    """A table that is fully overwritten on each write.

    If ``schema`` is given, rows are conformed to it on write, and the table reads as empty until
    its first commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._read_schema = to_ddl(schema) if schema else None
        self._known_writes: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def required(self) -> Self:
        """Return this table, or raise if it does not exist. For jobs that need upstream output."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._writes()), default=0)

    def folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot."""
        return [commit.folder for commit in self._writes()]

    def superseded(self) -> list[str]:
        """Return the folders of earlier writes, committed or aborted, that are no longer used."""
        active_paths = self.folders()
        latest_version = self.version()
        return [
            folder
            for folder in folders.glob_paths(
                self.spark, f"{self.path}/{'[0-9]' * 8}-*-*"
            )
            if _Commit.at(folder).number <= latest_version
            and not any(p.startswith(folder) for p in active_paths)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self.folders())

    def replace(
        self,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the rows as stored.

        ``verify`` is called on the written rows before the commit. If it raises, the table is
        unchanged. ``view`` names a catalog view to point at the new data.
        """
        folder = self._new_folder(_FULL)
        self._shaped(df).write.parquet(folder)
        written_df = self._read([folder])
        if verify:
            verify(written_df)
        self._commit(folder)
        self.publish(view)
        return written_df

    def publish(self, view: str | None) -> None:
        """Point a catalog view, if given, at the table. The latest commit must be a full write."""
        if view:
            (commit,) = self._writes()
            folder = commit.folder if self.folders() else None
            views.create_or_alter_view(
                self.spark, view, views.build_parquet_query(self.read().schema, folder)
            )

    def _writes(self) -> list[_Commit]:
        """Return the commits that have not been superseded, oldest first.

        The result is cached. All markers are listed again only if another writer has committed.
        """
        if self._known_writes:
            latest = self._known_writes[-1]
            if self._completed(
                f"{{{latest.number:08d},{latest.number + 1:08d}}}-*"
            ) == [latest]:
                return self._known_writes
        self._known_writes = reduce(_active_commits_after, self._completed("*"), [])
        return self._known_writes

    def _completed(self, pattern: str) -> list[_Commit]:
        markers = folders.glob_paths(
            self.spark, f"{self.path}/{pattern}/{_COMMIT_MARKER}"
        )
        return [_Commit.at(dirname(marker)) for marker in markers]

    def _folder_of(self, batch_id: int) -> str | None:
        return next(
            (commit.folder for commit in self._writes() if commit.batch_id == batch_id),
            None,
        )

    def _new_folder(self, extent: str, batch_id: int | None = None) -> str:
        folder = f"{self.path}/{self.version() + 1:08d}-{extent}-{uuid4().hex[:8]}"
        return folder if batch_id is None else f"{folder}-{batch_id}"

    def _commit(self, folder: str) -> None:
        folders.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        self._known_writes = _active_commits_after(
            self._known_writes, *self._completed(basename(folder))
        )

    def _write(self, df: DataFrame, extent: str, batch_id: int | None) -> str:
        folder = self._new_folder(extent, batch_id)
        df.write.parquet(folder)
        self._commit(folder)
        return folder

    def _shaped(self, df: DataFrame) -> DataFrame:
        if self.schema:
            return conform_to_schema(df, self.schema)
        self._read_schema = df.schema
        return df

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if self._read_schema:
            df = self.spark.read.schema(self._read_schema).parquet(*paths)
            # limit(0) lets the optimizer eliminate joins against a table with no files.
            return df if paths else df.limit(0)
        if not paths:
            raise FileNotFoundError(f"No rows have been written to {self.path}")
        return self.spark.read.parquet(*paths)


class BatchLog(StoredTable):
    """An append-only table that stores each micro-batch exactly once.

    Every ``BATCHES_PER_PACK`` batches are compacted into one folder to limit the number of small
    files. Each row is rewritten at most once.
    """

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its rows as stored."""
        if folder := self._folder_of(batch_id):
            return self._read([folder])
        # Only the latest batch can be replayed, so compaction can discard the ids of earlier ones.
        uncompacted_paths = [
            commit.folder for commit in self._writes() if commit.extent == _PARTIAL
        ]
        if len(uncompacted_paths) >= BATCHES_PER_PACK:
            self._write(self._read(uncompacted_paths), _COMPACTED, None)
        return self._read([self._write(self._shaped(df), _PARTIAL, batch_id)])


class PartitionedTable(StoredTable):
    """A table with named partitions, such as months, that can be overwritten independently.

    Partition names consist of letters, digits, ``-`` and ``_``.
    """

    def parts(self) -> dict[str, str]:
        """Return a mapping from each partition name to its current folder."""
        return {
            basename(folder).removeprefix("part="): folder
            for commit in self._writes()
            for folder in folders.glob_paths(self.spark, f"{commit.folder}/part=*")
        }

    def folders(self) -> list[str]:
        return list(self.parts().values())

    def parts_written_after(self, version: int) -> list[str] | None:
        """Return partitions overwritten or emptied since a version, or None after a full write."""
        if self.required()._writes()[0].number > version:
            return None
        partitions = self.parts()
        return [
            name
            for name in partitions
            if _Commit.at(dirname(partitions[name])).number > version
        ]

    def read_parts(self, names: Iterable[str]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        partitions = self.parts()
        return self._read([partitions[name] for name in names if name in partitions])

    def write_parts(
        self,
        df: DataFrame,
        partition_col: Column,
        names: Iterable[str] | None = None,
        regroup: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table if ``names`` is None.

        ``partition_col`` gives each row's partition name. A listed partition that receives no rows
        is emptied. Each task writes one file per partition. If that would create too many files,
        set ``regroup`` to rebalance by partition first.
        """
        folder = self._new_folder(_FULL if names is None else _PARTIAL)
        output_df = self._shaped(df).withColumn("part", partition_col.cast("string"))
        if regroup:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(folder)
        written_partitions = {
            basename(path)
            for path in folders.glob_paths(self.spark, f"{folder}/part=*")
        }
        for empty_partition in {
            f"part={name}" for name in names or ()
        } - written_partitions:
            folders.touch(self.spark, f"{folder}/{empty_partition}/_EMPTY")
        self._commit(folder)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only the changed rows as a delta, and reads apply the deltas to the last full
    snapshot. Once there are more than ``max_merges`` deltas, the newest are compacted along with
    any older ones of similar size. The snapshot is therefore rewritten only when the deltas reach
    half its size. Files are sorted by key so that selective key lookups skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        max_merges: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_merges = max_merges
        self._change_schema = {**schema, DELETED_COLUMN: "boolean"}

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the key columns."""
        paths = self.folders()
        base_df = self._read(paths[:1]).filter(key_filter)
        if len(paths) < 2:
            return base_df
        upserts_df = self._latest_changes(paths[1:]).filter(~col(DELETED_COLUMN))
        changes_df = (
            self.spark.read.schema(to_ddl(self._change_schema))
            .parquet(*paths[1:])
            .filter(key_filter)
        )
        join_condition = [
            base_df[column].eqNullSafe(changes_df[column]) for column in self.key
        ]
        unchanged_df = base_df.join(changes_df, join_condition, "left_anti")
        return unchanged_df.unionByName(
            upserts_df.filter(key_filter).select(*self.schema)
        )

    def read_unmerged(self) -> DataFrame:
        """Read all active commits in a single scan, including superseded and deleted rows."""
        return super().read()

    def changes_after(self, version: int) -> DataFrame | None:
        """Return the upserts and deletes since a version, or None after a full rewrite.

        A key may appear more than once, and older changes are included if they were compacted
        with newer ones.
        """
        commits = self.required()._writes()
        if commits[0].number > version:
            return None
        return self._read(
            [commit.folder for commit in commits if commit.number > version]
        )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, at most one per key. Rows where ``is_deleted`` is true delete their key.

        Streams that accumulate onto stored values should pass ``batch_id`` to skip replayed batches.
        """
        if batch_id is not None and self._folder_of(batch_id):
            return
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        if not self.exists():
            self._write(
                self._shaped(changes_df.filter(~col(DELETED_COLUMN))), _FULL, batch_id
            )
            return
        self._write(
            conform_to_schema(changes_df, self._change_schema), _PARTIAL, batch_id
        )
        if len(paths := self.folders()) > self.max_merges + 1:
            self._pack(paths, batch_id)

    def _pack(self, paths: list[str], batch_id: int | None) -> None:
        sizes = [folders.get_folder_size(self.spark, path) for path in paths]
        num_to_compact = 2
        while num_to_compact < len(paths) and sizes[-num_to_compact - 1] <= 2 * sum(
            sizes[-num_to_compact:]
        ):
            num_to_compact += 1
        if num_to_compact == len(paths):
            self._write(self.read().repartitionByRange(*self.key), _FULL, batch_id)
        else:
            self._write(
                self._latest_changes(paths[-num_to_compact:]),
                f"{_COMPACTED}{num_to_compact}",
                batch_id,
            )

    def _latest_changes(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self._change_schema))
        changes_df = reduce(
            DataFrame.unionByName,
            (
                reader.parquet(path).withColumn("_order", lit(i))
                for i, path in enumerate(paths)
            ),
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_order"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(*self._change_schema)
        )

    def _write(self, df: DataFrame, extent: str, batch_id: int | None) -> str:
        return super()._write(df.sortWithinPartitions(*self.key), extent, batch_id)
