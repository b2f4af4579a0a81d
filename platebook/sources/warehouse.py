"""A directory of versioned Parquet tables with staged writes and atomic commits.

Parquet cannot be updated in place, and overwriting it exposes partial results to readers. Each write
therefore goes to a new directory, ``<table>/write=<id>/[<partition>/]``, and a numbered manifest in
``_versions`` lists the directories that make up each table. A commit creates the next manifest, so
readers see either all of a job's writes across all tables or none of them. A DataFrame stays pinned to
the version it was read from.

Each table supports one writer at a time; a conflicting writer fails on commit. Committed files are never
modified or deleted; :meth:`Warehouse.unused_folders` lists those that no table references any more.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import lru_cache, partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from platebook.operators.joins import lookup
from platebook.schemas import CORE_TABLES, STRING, Table
from platebook.session import preferring
from platebook.sources.folders import Folder
from platebook.sources.tables import empty_table, table_path
from platebook.sources.versions import Version, VersionLog

Transform = Callable[[DataFrame], DataFrame]

FOLDERS_PER_MERGE = 8
"""Number of small directories in a partition that triggers compaction."""

SMALL_BYTES = 2**30
"""Directories of this size or larger are never compacted."""

_WRITE_ID_COLUMN = "write"
_SOURCE_FILE_COLUMN = "source_file"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class Part(NamedTuple):
    """A table data directory: one partition of one write, or an adopted source excluding its ``replaced_files``."""

    path: str
    write: str | None = None
    partition: int | str | None = None
    highest_identity: int | None = None
    replaced_files: tuple[str, ...] = ()

    @property
    def is_adopted(self) -> bool:
        """Whether this is an external source or files rewritten from one. Such parts may span partitions."""
        return self.write is None

    @property
    def is_outside(self) -> bool:
        """Whether the path is a full URI rather than relative to the warehouse root."""
        return bool(urlsplit(self.path).scheme)


class Warehouse:
    """The tables under a root directory. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.versions = VersionLog(self.root)
        # Data directories are immutable, so cache scans to avoid repeated file listing.
        self.scan = lru_cache(maxsize=32)(self._scan)

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        root: str,
        source: str,
        tables: Iterable[Table] = CORE_TABLES,
    ) -> "Warehouse":
        """Create a warehouse as a shallow clone of the plain Parquet tables in ``source``.

        The source is never modified. A file is copied only when a job first changes one of its rows
        (copy-on-write), so the source must stay in place until the tables have been compacted.
        """
        warehouse = cls(spark, root)
        source_uri = Folder(spark, source).uri
        if warehouse.exists():
            raise FileExistsError(f"{root} already holds a warehouse")
        with warehouse.change() as change:
            change.parts.update(
                {table.name: [Part(table_path(source_uri, table))] for table in tables}
            )
        return warehouse

    def exists(self) -> bool:
        """Return whether the warehouse has a committed version."""
        return self.versions.exist()

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the latest committed version of a table. See :meth:`Change.read`."""
        return Change(self).read(table, partitions)

    def create_views(self, tables: Iterable[Table] = CORE_TABLES) -> None:
        """Register the tables as temporary views, all from one snapshot of the latest version."""
        snapshot = Change(self)
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(table.name)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits on exit, or rolls back if the block raises."""
        change = Change(self)
        try:
            yield change
        except Exception:
            change.discard()
            raise
        change.publish()

    def unused_folders(self) -> list[str]:
        """List unreferenced directories and files: superseded data and orphaned writes from killed jobs.

        They are safe to delete once no job is running and no reader is using an older version.
        """
        parts = [
            part
            for parts in Change(self).parts.values()
            for part in parts
            if not part.is_outside
        ]
        referenced = {part.path for part in parts}
        referenced |= {_parent_path(path) for path in referenced}
        partition_dirs = [
            path
            for path in self.root.find(f"*/{_WRITE_ID_COLUMN}=*/*=*")
            if _parent_path(path) in referenced
        ]
        replaced_files = (
            f"{part.path}/{file.rpartition('/')[2]}"
            for part in parts
            for file in part.replaced_files
        )
        candidates = (
            self.root.find(f"*/{_WRITE_ID_COLUMN}=*")
            + partition_dirs
            + list(filter(self.root.has, replaced_files))
        )
        return [
            f"{self.root.uri}/{path}" for path in candidates if path not in referenced
        ]

    def _scan(self, table: Table, *parts: Part) -> DataFrame:
        """Scan parts with lineage columns: the write ID or, for adopted parts, the part path and source file."""
        scans = [] if parts else [empty_table(self.spark, table)]
        for part in (part for part in parts if part.is_adopted):
            uri = part.path if part.is_outside else f"{self.root.uri}/{part.path}"
            part_df = self.spark.read.schema(table.schema).parquet(uri)
            part_df = part_df.withColumns(
                {
                    _WRITE_ID_COLUMN: lit(part.path),
                    _SOURCE_FILE_COLUMN: col("_metadata.file_path"),
                }
            )
            scans.append(
                part_df.filter(~col(_SOURCE_FILE_COLUMN).isin(*part.replaced_files))
                if part.replaced_files
                else part_df
            )
        if paths := [
            f"{self.root.uri}/{part.path}" for part in parts if not part.is_adopted
        ]:
            reader = self.spark.read.schema(table.schema).option(
                "basePath", f"{self.root.uri}/{table.name}"
            )
            # Cap listing parallelism; by default Spark launches one task per directory.
            with preferring(
                self.spark,
                _LISTING_PARALLELISM_CONF,
                self.spark.sparkContext.defaultParallelism,
            ):
                scans.append(reader.parquet(*paths))
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
        lineage_cols = (
            name if name in df.columns else lit(None).cast(STRING).alias(name)
            for name in (_WRITE_ID_COLUMN, _SOURCE_FILE_COLUMN)
        )
        return df.select(*table.columns, *lineage_cols)


class Change:
    """A transaction whose writes are invisible to other readers until committed.

    ``notes`` holds small metadata values, such as a stream's last batch ID, that are committed with the data.
    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._start_from_latest()

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes.

        ``partitions`` limits the read to the given partition values. Other directories are pruned before listing.
        """
        df = self._rows(table, self._parts_of(table, partitions))
        return df if partitions is None else df.filter(table.in_partitions(partitions))

    def read_above(self, table: Table, high_water_mark: int | None) -> DataFrame:
        """Read rows with an identity above ``high_water_mark`` (all if ``None``), without listing older parts."""
        if high_water_mark is None:
            return self.read(table)
        newer_parts = [
            part
            for part in self._parts_of(table)
            if part.is_adopted or part.highest_identity > high_water_mark
        ]
        return self._rows(table, newer_parts).filter(
            col(table.identity) > high_water_mark
        )

    def unpublished(self, table: Table) -> DataFrame:
        """Return the rows this transaction has written to a table but not yet committed."""
        staged_parts = [
            part
            for part in self._parts_of(table)
            if _get_write_path(table, part.write) in self._unpublished
        ]
        return self._rows(table, staged_parts)

    def was_written(self, table: Table) -> bool:
        """Return whether a table has any parts. If not, it is known to be empty without running a Spark job."""
        return bool(self._parts_of(table))

    def highest(self, table: Table) -> int | None:
        """Return the high-water mark of a table's identity column. It is cached after the first scan."""
        key = _high_water_mark_key(table)
        if key not in self.notes:
            self.notes[key] = self._highest_in(table, self._parts_of(table))
        return self.notes[key]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._swap(table, [], df)

    def accumulate(self, table: Table, df: DataFrame) -> None:
        """Append rows, one per key, to be merged on read with existing rows of the same key.

        The rows are written as is. Periodic compaction of small parts reduces the merge-on-read cost.
        """
        self.notes[_accumulating_key(table)] = True
        self.append(table, df)
        self.merge_crowded(table)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the same table."""
        self._swap(table, self._parts_of(table), df)

    def replace_partitions(
        self, table: Table, partitions: Collection, df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``. Only adopted parts need to be read."""
        old_parts = self._parts_of(table, partitions)
        is_replaced = table.in_partitions(partitions)
        if adopted_parts := [part for part in old_parts if part.is_adopted]:
            files_df = (
                self._warehouse.scan(table, *adopted_parts)
                .filter(is_replaced)
                .select(_SOURCE_FILE_COLUMN, _WRITE_ID_COLUMN)
                .distinct()
            )
            self._rewrite_files(
                table,
                dict(files_df.collect()),
                lambda old_df: old_df.filter(_is_false_or_null(is_replaced)),
            )
        self._swap(table, [part for part in old_parts if not part.is_adopted], df)

    def delete(self, table: Table, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return the number deleted."""
        return self.rewrite(
            table,
            lambda df: df.filter(condition),
            lambda df: df.filter(_is_false_or_null(condition)),
        )

    def rewrite(
        self,
        table: Table,
        find: Transform,
        edit: Transform,
        partitions: Collection | None = None,
    ) -> int:
        """Apply ``edit`` to the parts containing rows matched by the filter ``find``, and return the match count.

        For an adopted source, only the files containing matches are rewritten, without a shuffle.
        """
        parts = self._parts_of(table, partitions)
        if not parts:
            return 0
        partition_col = when(
            isnotnull(_WRITE_ID_COLUMN),
            col(table.partition_by) if table.partition_by else None,
        )
        match_counts = (
            find(self._warehouse.scan(table, *parts))
            .groupBy(_WRITE_ID_COLUMN, partition_col, _SOURCE_FILE_COLUMN)
            .count()
            .collect()
        )
        self._rewrite_files(
            table,
            {
                row[_SOURCE_FILE_COLUMN]: row[_WRITE_ID_COLUMN]
                for row in match_counts
                if row[_SOURCE_FILE_COLUMN]
            },
            edit,
        )
        matched_part_keys = {row[:2] for row in match_counts}
        if affected_parts := [
            part for part in parts if (part.write, part.partition) in matched_part_keys
        ]:
            self._swap(table, affected_parts, edit(self._rows(table, affected_parts)))
        return sum(row["count"] for row in match_counts)

    def delete_matching(self, table: Table, keys: DataFrame) -> int:
        """Delete rows that match the materialized table ``keys`` on all its columns, and return the number deleted."""
        join_to_keys = partial(lookup, members=keys, on=keys.columns, how="left_semi")
        return self.rewrite(
            table, find=join_to_keys, edit=partial(join_to_keys, how="left_anti")
        )

    def merge_crowded(self, table: Table) -> None:
        """Compact only partitions with at least ``FOLDERS_PER_MERGE`` small parts. Adopted parts are skipped."""
        self._merge(table, self._small_parts(table, SMALL_BYTES, FOLDERS_PER_MERGE))

    def merge_parts(self, table: Table, small_bytes: int = SMALL_BYTES) -> None:
        """Compact parts under ``small_bytes`` that share a partition, and copy adopted data into the warehouse."""
        adopted_parts = [part for part in self._parts_of(table) if part.is_adopted]
        self._merge(table, adopted_parts + self._small_parts(table, small_bytes, 2))

    def publish(self) -> None:
        """Atomically commit the staged writes. The transaction can then be used for further writes."""
        # From here on a version may reference these directories, so a rollback must not delete them.
        self._unpublished = []
        version = self._as_version()
        self._warehouse.versions.publish(self._published, version)
        self._published = version

    def discard(self) -> None:
        """Roll back by deleting the uncommitted directories and resetting to the latest version."""
        for path in self._unpublished:
            self._warehouse.root.remove(path)
        self._start_from_latest()

    def _start_from_latest(self) -> None:
        self._published = self._warehouse.versions.latest()
        self._unpublished: list[str] = []
        self.parts = {
            name: [_deserialize_part(part) for part in parts]
            for name, parts in self._published["parts"].items()
        }
        self.notes: dict[str, int | str | list[int] | None] = dict(
            self._published["notes"]
        )

    def _as_version(self) -> Version:
        return json.loads(json.dumps({"parts": self.parts, "notes": self.notes}))

    def _parts_of(
        self, table: Table, partitions: Collection | None = None
    ) -> list[Part]:
        parts = self.parts.get(table.name, [])
        return [
            part
            for part in parts
            if partitions is None or part.is_adopted or part.partition in partitions
        ]

    def _rows(self, table: Table, parts: list[Part]) -> DataFrame:
        def read_parts(selected_parts: list[Part]) -> DataFrame:
            return self._warehouse.scan(table, *selected_parts).drop(
                _WRITE_ID_COLUMN, _SOURCE_FILE_COLUMN
            )

        overlapping = (
            parts
            if any(part.is_adopted for part in parts)
            else _find_parts_sharing_partition(parts)
        )
        if len(overlapping) < 2 or _accumulating_key(table) not in self.notes:
            return read_parts(parts)
        merged_df = table.conform(table.combine(read_parts(overlapping)))
        disjoint = sorted(set(parts) - set(overlapping))
        return merged_df.union(read_parts(disjoint)) if disjoint else merged_df

    def _rewrite_files(
        self, table: Table, part_path_by_file: dict[str, str], edit: Transform
    ) -> None:
        """Replace the given adopted files with a copy transformed by ``edit``."""
        if not part_path_by_file:
            return
        if table.identity:
            self.highest(table)
        old_parts = [
            part
            for part in self._parts_of(table)
            if part.path in part_path_by_file.values()
        ]
        df = (
            self._warehouse.scan(table, *old_parts)
            .filter(col(_SOURCE_FILE_COLUMN).isin(*part_path_by_file))
            .drop(_WRITE_ID_COLUMN, _SOURCE_FILE_COLUMN)
        )
        (new_part,) = self._write(
            replace(table, partition_by=None, sort_by=()), edit(df)
        )
        remaining_parts = [
            part for part in self._parts_of(table) if part not in old_parts
        ]
        for part in old_parts:
            if not (part.is_outside and Folder(self.spark, part.path).is_file()):
                files = (
                    file
                    for file, path in part_path_by_file.items()
                    if path == part.path
                )
                remaining_parts.append(
                    part._replace(replaced_files=(*part.replaced_files, *files))
                )
        self.parts[table.name] = [*remaining_parts, Part(new_part.path)]

    def _small_parts(
        self, table: Table, small_bytes: int, min_parts: int
    ) -> list[Part]:
        """Return the parts under ``small_bytes`` in partitions that have at least ``min_parts`` of them."""
        candidates = _find_parts_sharing_partition(self._parts_of(table), min_parts)
        small_parts = [
            part
            for part in candidates
            if self._warehouse.root.size_of(part.path) < small_bytes
        ]
        return _find_parts_sharing_partition(small_parts, min_parts)

    def _merge(self, table: Table, parts: list[Part]) -> None:
        if parts:
            df = self._rows(table, parts)
            self._swap(table, parts, df if table.partition_by else df.hint("rebalance"))

    def _highest_in(self, table: Table, parts: list[Part]) -> int | None:
        return (
            self._rows(table, parts).agg(F.max(table.identity)).first()[0]
            if parts
            else None
        )

    def _swap(self, table: Table, old_parts: list[Part], df: DataFrame) -> None:
        new_parts, removed_parts = self._write(table, df), set(old_parts)
        if table.identity:
            previous_max = self.highest(table)
            written_max = self._highest_in(table, new_parts)
            new_parts = [
                part._replace(highest_identity=written_max)
                for part in new_parts
                if written_max is not None
            ]
            if new_parts and (previous_max is None or written_max > previous_max):
                self.notes[_high_water_mark_key(table)] = written_max
        if old_parts or new_parts:
            self.parts[table.name] = [
                part for part in self._parts_of(table) if part not in removed_parts
            ] + new_parts

    def _write(self, table: Table, df: DataFrame) -> list[Part]:
        """Write ``df`` to a new directory using the table's partitioning and sort order."""
        write_id = f"w{uuid4().hex}"
        write_path = _get_write_path(table, write_id)
        self._unpublished.append(write_path)
        root, df = self._warehouse.root, table.conform(df)
        if not table.partition_by:
            sorted_df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
            sorted_df.write.parquet(f"{root.uri}/{write_path}")
            return [Part(write_path, write_id)]
        # Rebalancing splits a large partition across tasks and writes a small one as a single file.
        sorted_df = df.hint("rebalance", table.partition_by).sortWithinPartitions(
            table.partition_by, *table.sort_by
        )
        # A few late-arriving rows can open files in many partitions, so even tiny writes benefit from several tasks.
        with preferring(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "4k"):
            sorted_df.write.partitionBy(table.partition_by).parquet(
                f"{root.uri}/{write_path}"
            )
        return [
            Part(path, write_id, _parse_partition_value(table, path))
            for path in root.find(f"{write_path}/*=*")
        ]


def _get_write_path(table: Table, write_id: str | None) -> str:
    return f"{table.name}/{_WRITE_ID_COLUMN}={write_id}"


def _high_water_mark_key(table: Table) -> str:
    return f"highest {table.name}"


def _accumulating_key(table: Table) -> str:
    return f"accumulating {table.name}"


def _deserialize_part(fields: list) -> Part:
    # Older version files have an extra numeric field before the replaced files.
    return Part(*fields[:4], tuple(fields[-1]))


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _find_parts_sharing_partition(parts: list[Part], min_parts: int = 2) -> list[Part]:
    """Return the non-adopted parts in partitions that have at least ``min_parts`` of them."""
    managed_parts = [part for part in parts if not part.is_adopted]
    part_counts = Counter(part.partition for part in managed_parts)
    return [part for part in managed_parts if part_counts[part.partition] >= min_parts]


def _parse_partition_value(table: Table, path: str) -> int | str | None:
    """Parse the partition value from a Hive-style partition path."""
    value = unquote(path.rpartition("=")[2])
    if value == _NULL_PARTITION:
        return None
    return value if table.schema[table.partition_by].dataType == STRING else int(value)


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
