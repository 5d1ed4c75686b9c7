"""Merge-on-read upserts by primary key on plain Parquet files.

Parquet cannot be updated in place, and late corrections affect almost every partition, so
overwriting partitions would rewrite the table. Instead each write adds a numbered directory with
only its own rows, and a read takes the latest version of each key. A write is committed only once
Spark adds its success marker, so a failed write has no effect and is safe to retry.

A table with ``ts`` in its key is partitioned by month. Reads merge versions only in partitions that
have changes, and compaction rewrites only those: a snapshot references the others in a manifest.

A table supports a single writer at a time and any number of concurrent readers.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airweft import folders
from airweft.operators.frames import (
    MIN_ID_LITERAL,
    with_expressions,
    keep_last,
    project,
    aggregate_by,
    union_all,
)
from airweft.operators.series import as_series
from airweft.session import checkpoint
from airweft.sinks.months import (
    MONTH_PARTITION_COLUMN,
    month_partition_expr,
    filter_time_range,
)

# A filter on key columns, applied before the versions of each key are merged.
ScopeFilter = Callable[[DataFrame], DataFrame]

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_INHERITED = "_inherited"

# Directories written by this process and not yet expired. It never deletes any others.
_own_write_ids: set[str] = set()


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in ``folder`` with the DDL ``schema`` and one row per ``key``.

    The last write wins, unless ``precedence`` names an integer column, in which case the highest
    value wins regardless of write order. After ``compact_after`` upserts the table is compacted into
    a new snapshot to keep reads fast. Just before compaction, this process deletes those of its own
    writes that the previous snapshot superseded, which by then no reader needs.

    Writes are shuffled by month to avoid small files. With ``rebalance`` disabled, each task writes
    one file per month instead, which suits input that is already in large partitions by site.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    precedence: str | None = None
    compact_after: int = 48
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return self.last_write() > 0

    def last_write(self) -> int:
        """Return the 1-based sequence number of the last committed write, or 0 if there is none."""
        latest_path = next(
            folders.iter_completed_folders_reversed(
                self.spark, f"{self.folder}/[0-9]*"
            ),
            "0",
        )
        return int(_basename(latest_path).partition("-")[0])

    def read(self, scope: ScopeFilter | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``scope``. A missing table reads as empty."""
        snapshot_parts, change_parts = self._current_parts()
        affected_parts = _get_affected_partitions(snapshot_parts, change_parts)
        unaffected_parts = [
            part for part in snapshot_parts if part not in affected_parts
        ]
        dfs = (
            [self._newest(affected_parts, change_parts, scope)] if change_parts else []
        )
        if unaffected_parts or not dfs:
            dfs.append(self._present(self._load(unaffected_parts, [], scope)))
        return union_all(dfs)

    def read_series(self, scope: ScopeFilter | None = None) -> DataFrame:
        """Like ``read`` for a table keyed by site and time, but partitioned for series operators."""
        return self._present(as_series(self.versions(scope), self._order()))

    def versions(self, scope: ScopeFilter | None = None) -> DataFrame:
        """Read unmerged versions with ``_write`` and ``_removed``, for callers that shuffle anyway."""
        return self._load(*self._current_parts(), scope)

    def read_changes(self, since: int) -> DataFrame:
        """Read the current rows with a ``row_state`` column relative to write number ``since``.

        The state is ``inserted``, ``updated`` or ``unchanged``. The table must not use
        ``precedence``, and must not have been compacted since that write.
        """
        columns = self._columns()
        latest_exprs = {
            name: f"max_by({name}, _write)"
            for name in (*columns, "_removed")
            if name not in self.key
        }
        existed_expr = f"NOT max_by(_removed, if(_write <= {since}, _write, NULL))"
        state_expr = f"""CASE WHEN max(_write) <= {since} THEN 'unchanged'
                         WHEN {existed_expr} THEN 'updated' ELSE 'inserted' END"""
        latest_df = aggregate_by(
            self._load(*self._current_parts()),
            self.key,
            **latest_exprs,
            row_state=state_expr,
        )
        return latest_df.filter("NOT _removed").selectExpr(*columns, "row_state")

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have unique keys, and write tombstones for ``removed`` keys."""
        dfs = [project(df, *self._columns(), _removed="false")]
        if removed is not None:
            dfs.append(project(removed, *self.key, _removed="true"))
        self._append(union_all(dfs))

    def upsert_changed(self, df: DataFrame) -> None:
        """Like ``upsert``, but write only rows that are new or differ from the stored version."""
        if not self.exists():
            self.upsert(df)
        elif self._is_monthly():
            df = checkpoint(df)
            time_range = df.selectExpr("min(ts)", "max(ts)").first()
            existing_df = self.read(
                lambda versions_df: filter_time_range(versions_df, *time_range)
            )
            self._append(self._differences(df, existing_df, "left"))
        else:
            self._append(self._differences(df, self.read(), "left"))

    def replace(self, df: DataFrame, scope: ScopeFilter) -> None:
        """Replace all rows in ``scope`` with ``df``, writing only the differences."""
        self._append(self._differences(df, self.read(scope), "full"))

    def compact(self) -> None:
        """Merge the changes into a new snapshot without rewriting unaffected partitions."""
        snapshot_parts, change_parts = self._current_parts()
        affected_parts = _get_affected_partitions(snapshot_parts, change_parts)
        inherited_parts = [
            part for part in snapshot_parts if part not in affected_parts
        ]
        if len(self._current_writes()) > 1:
            merged_df = with_expressions(
                self._newest(affected_parts, change_parts), _removed="false"
            )
            self._write(merged_df, _SNAPSHOT, inherited_parts)

    def superseded_folders(self) -> list[str]:
        """List the directories that new reads no longer need, for a retention policy to expire."""
        write_paths = folders.list_completed_folders(
            self.spark, f"{self.folder}/[0-9]*"
        )
        active_parts = {part for parts in self._current_parts() for part in parts}
        active_write_ids = {part.partition("/")[0] for part in active_parts} | set(
            self._current_writes()
        )
        superseded = []
        for write_id in map(_basename, write_paths):
            superseded += (
                sorted(set(self._parts(write_id)) - active_parts)
                if write_id in active_write_ids
                else [write_id]
            )
        return [f"{self.folder}/{part}" for part in superseded]

    def _expire_own_writes(self) -> None:
        for path in self.superseded_folders():
            part = path.removeprefix(f"{self.folder}/")
            if part.partition("/")[0] in _own_write_ids:
                file_system, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
                _own_write_ids.discard(part)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _is_monthly(self) -> bool:
        return "ts" in self.key

    def _current_writes(self) -> list[str]:
        """Return the directory names of the latest snapshot and all subsequent writes."""
        write_ids = []
        for path in folders.iter_completed_folders_reversed(
            self.spark, f"{self.folder}/[0-9]*"
        ):
            write_ids.insert(0, _basename(path))
            if path.endswith(_SNAPSHOT):
                break
        return write_ids

    def _parts(self, write_id: str) -> list[str]:
        """Return a write's table-relative paths: its month partitions, or its root if unpartitioned."""
        if not self._is_monthly():
            return [write_id]
        partition_paths = folders.glob_paths(
            self.spark, f"{self.folder}/{write_id}/{MONTH_PARTITION_COLUMN}=*"
        )
        return [f"{write_id}/{_basename(path)}" for path in partition_paths]

    def _current_parts(self) -> tuple[list[str], list[str]]:
        """Return the relative data paths of the latest snapshot and of the subsequent changes."""
        write_ids = self._current_writes()
        if not write_ids:
            return [], []
        manifest = (
            folders.read_text_file(
                self.spark, f"{self.folder}/{write_ids[0]}/{_INHERITED}"
            )
            or ""
        )
        change_parts = [
            part for write_id in write_ids[1:] for part in self._parts(write_id)
        ]
        return manifest.split() + self._parts(write_ids[0]), change_parts

    def _order(self) -> str:
        return (
            f"coalesce({self.precedence}, {MIN_ID_LITERAL})"
            if self.precedence
            else "_write"
        )

    def _load(
        self,
        snapshot_parts: list[str],
        change_parts: list[str],
        scope: ScopeFilter | None = None,
    ) -> DataFrame:
        """Load all row versions from the given paths. ``scope`` can prune snapshot partitions."""
        schema = f"{self.schema}, _removed BOOLEAN, _write BIGINT"

        def read_parts(parts: Sequence[str], **options: str) -> DataFrame:
            paths = [f"{self.folder}/{part}" for part in parts]
            return self.spark.read.load(paths, "parquet", schema, **options)

        if self._is_monthly():
            parts_by_write = groupby(
                snapshot_parts, lambda part: part.partition("/")[0]
            )
            dfs = [
                read_parts(list(group), basePath=f"{self.folder}/{write_id}")
                for write_id, group in parts_by_write
            ]
            if change_parts or not dfs:
                changes_df = read_parts(change_parts, recursiveFileLookup="true")
                dfs.append(
                    with_expressions(
                        changes_df, **{MONTH_PARTITION_COLUMN: month_partition_expr()}
                    )
                )
        else:
            dfs = [read_parts(snapshot_parts + change_parts)]
        versions_df = union_all(dfs)
        return (scope(versions_df) if scope else versions_df).drop(
            MONTH_PARTITION_COLUMN
        )

    def _newest(
        self,
        snapshot_parts: list[str],
        change_parts: list[str],
        scope: ScopeFilter | None = None,
    ) -> DataFrame:
        if self.precedence:
            versions_df = self._load(snapshot_parts, change_parts, scope)
            return self._present(keep_last(versions_df, self.key, self._order()))
        # The anti join shuffles the snapshot only if the changed keys are too large to broadcast.
        snapshot_df = self._load(snapshot_parts, [], scope)
        changes_df = self._load([], change_parts, scope)
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti")
        # Each key has at most one version per write, so window partitions stay small.
        next_write_expr = (
            f"lead(_write) OVER (PARTITION BY {', '.join(self.key)} ORDER BY _write)"
        )
        latest_df = (
            with_expressions(changes_df, _later=next_write_expr)
            .filter("_later IS NULL")
            .drop("_later")
        )
        return self._present(unchanged_df.unionByName(latest_df))

    def _present(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter("NOT _removed").selectExpr(*self._columns())

    def _differences(
        self, df: DataFrame, existing_df: DataFrame, how: str
    ) -> DataFrame:
        values_expr = f"struct({', '.join(name for name in self._columns() if name not in self.key)})"
        new_df = project(df, *self.key, _new=values_expr)
        old_df = project(existing_df, *self.key, _old=values_expr)
        changed_df = new_df.join(old_df, list(self.key), how).filter(
            "NOT _new <=> _old"
        )
        return project(changed_df, *self.key, "_new.*", _removed="_new IS NULL")

    def _append(self, versions_df: DataFrame) -> None:
        n_writes = len(self._current_writes())
        self._write(versions_df, _CHANGES if n_writes else _SNAPSHOT)
        if n_writes >= self.compact_after:
            self._expire_own_writes()
            self.compact()

    def _write(
        self,
        versions_df: DataFrame,
        write_type: str,
        inherited_parts: Sequence[str] = (),
    ) -> None:
        write_number = self.last_write() + 1
        # The random ID keeps a retry from colliding with partial output of a failed attempt.
        write_id = f"{write_number:09d}-{uuid.uuid4().hex[:16]}-{write_type}"
        df = with_expressions(versions_df, _write=f"{write_number}L")
        partition_columns = []
        if self._is_monthly():
            df = with_expressions(
                df, **{MONTH_PARTITION_COLUMN: month_partition_expr()}
            )
            partition_columns = [MONTH_PARTITION_COLUMN]
            if self.rebalance:
                df = df.hint("rebalance", MONTH_PARTITION_COLUMN)
        output_path = f"{self.folder}/{write_id}"
        if inherited_parts:
            folders.write_text_file(
                self.spark, f"{output_path}/{_INHERITED}", "\n".join(inherited_parts)
            )
        # Sorting narrows each row group's key range, so predicate pushdown can skip most of them.
        writer = df.sortWithinPartitions(*partition_columns, *self.key).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(output_path, "append", partition_columns or None)
        _own_write_ids.add(write_id)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_affected_partitions(
    snapshot_parts: list[str], change_parts: list[str]
) -> list[str]:
    """Return the snapshot partitions with changes. An unpartitioned table counts as one partition."""
    changed_months = {part.partition("/")[2] for part in change_parts}
    return [part for part in snapshot_parts if part.partition("/")[2] in changed_months]
