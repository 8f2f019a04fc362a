"""Transactional storage for a job's output: Parquet tables that are committed atomically.

Every write goes to a new directory, and a small commit file lists the active directories. Readers
therefore get snapshot isolation, a failed run has no visible effect, and no file is ever
overwritten or deleted.

Upserts are merge-on-read: only the changed rows are written, and they supersede older rows with the
same key when the table is read. Write volume thus scales with the micro-batch, not with the table.
A partition is compacted once it has accumulated many small segments.
"""

import copy
import itertools
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockclock.functions.filters import TimeRange
from dockclock.functions.text import quoted_name
from dockclock.operators.keyed import (
    BROADCAST_BYTES,
    estimate_key_bytes,
    semi_join,
    anti_join,
    union_all,
)
from dockclock.session import cached, new_work_dir
from dockclock.sources.folders import Folder
from dockclock.sources.partitions import UNPARTITIONED, TimePartitioning, Partitioning

COMMITS_DIR = "_commits"
MAX_PIECES_PER_PARTITION = 32


@dataclass(frozen=True)
class Table:
    """An output table definition. If it has ``keys``, they must determine a row's partition."""

    name: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning = UNPARTITIONED


class PartitionSegment(NamedTuple):
    """The directory that a single write produced for a single partition."""

    path: str
    partition: str
    is_change: bool

    @property
    def commit_number(self) -> int:
        """The number of the commit that wrote this segment."""
        write_dir = self.path.split("/")[-2]
        return int(write_dir.removeprefix("write_id=").partition("-")[0])


def _build_tombstones(table: Table, keys: DataFrame) -> DataFrame:
    return keys.selectExpr(*table.keys, "true AS _removed")


class Snapshot:
    """A read-only view of an output directory's tables as of one commit."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self.number, state = folder.latest_document(COMMITS_DIR)
        self.marks: dict[str, int] = state.get("marks", {})
        self._schemas: dict[str, dict] = state.get("schemas", {})
        self._keys: dict[str, Sequence[str]] = state.get("keys", {})
        self._layouts: dict[str, dict] = state.get("layouts", {})
        self._pieces = {
            name: [PartitionSegment(*segment) for segment in segments]
            for name, segments in state.get("pieces", {}).items()
        }

    def __contains__(self, table: Table) -> bool:
        return table.name in self._schemas

    def table_names(self) -> list[str]:
        """Return the names of the tables in this snapshot."""
        return list(self._schemas)

    def schema(self, table: Table) -> StructType:
        """Return the table's schema."""
        if table not in self:
            raise LookupError(f"{self.folder.path} has no table {table.name}")
        return StructType.fromJson(self._schemas[table.name])

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""
        return self._current(table, self._pieces.get(table.name, []))

    def read_period(self, table: Table, time: str, period: TimeRange) -> DataFrame:
        """Read the rows whose ``time`` column is within ``period``, with partition pruning."""
        segments, layout = self._pieces[table.name], self._layouts.get(table.name, {})
        if layout.get("time") == time:
            segments = [
                s
                for s in segments
                if TimePartitioning(**layout).overlaps(s.partition, period)
            ]
        return self._current(table, segments).filter(period.contains(time))

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all key columns, scanning only matching partitions.

        The size of the keys is estimated first. If they are small enough they are broadcast, so
        that the table is filtered without a shuffle; otherwise both sides are shuffled.
        """
        segments = self._pieces[table.name]
        if not segments:
            return self.read(table)
        by_partition = keys.groupBy(F.expr(table.partitioning.expression))
        key_bytes = dict(
            by_partition.agg(F.sum(estimate_key_bytes(keys.columns))).collect()
        )
        keys = keys.distinct()
        if sum(key_bytes.values()) <= BROADCAST_BYTES:
            keys = F.broadcast(keys)
        matching_segments = [
            segment for segment in segments if segment.partition in key_bytes
        ]
        return self._current(
            table, matching_segments, lambda rows: semi_join(rows, keys)
        )

    def written_after(self, table: Table, number: int) -> Self:
        """Return a view of one table that has only the files written after commit ``number``.

        Older rows also appear in it once they have been compacted into a later write.
        """
        segments = self._pieces.get(table.name, [])
        view = copy.copy(self)
        view._pieces = {table.name: [s for s in segments if s.commit_number > number]}
        return view

    def unused_paths(self) -> list[str]:
        """List superseded commits and superseded or failed writes, for a retention policy.

        Writes of the next commit are excluded, because it may still be in progress.
        """
        used = {
            s.path.rpartition("/")[0] for s in itertools.chain(*self._pieces.values())
        }
        unused = self.folder.documents_before(COMMITS_DIR, self.number)
        for name in self._pieces:
            for write_dir in self.folder.names(f"{name}/write_id=*"):
                if (
                    f"{name}/{write_dir}" not in used
                    and write_dir < self._next_write_prefix
                ):
                    unused.append(f"{name}/{write_dir}")
        return [f"{self.folder.path}/{path}" for path in unused]

    @property
    def _next_write_prefix(self) -> str:
        return f"write_id={self.number + 1:012d}"

    def _scan(self, table: Table, pieces: list[PartitionSegment]) -> DataFrame:
        schema = self.schema(table).add("_removed", "boolean").add("write_id", "string")
        if not pieces:
            return self.spark.createDataFrame([], schema).limit(0)
        root = self.folder.path
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{root}/{table.name}"
        )
        return reader.parquet(*(f"{root}/{segment.path}" for segment in pieces))

    def _current(
        self,
        table: Table,
        pieces: list[PartitionSegment],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        def scan_without_tombstones(pieces: list[PartitionSegment]) -> DataFrame:
            return row_filter(self._scan(table, pieces)).filter("_removed IS NULL")

        segment_counts = Counter(segment.partition for segment in pieces)
        change_segments = [
            s for s in pieces if s.is_change and segment_counts[s.partition] > 1
        ]
        if change_segments:
            keys = self._keys[table.name]
            changed_partitions = {s.partition for s in change_segments}
            changes_by_key = row_filter(self._scan(table, change_segments)).groupBy(
                *keys
            )
            last_change_df = changes_by_key.agg(F.expr("max(write_id) AS _last_change"))
            rows = scan_without_tombstones(
                [s for s in pieces if s.partition in changed_partitions]
            )
            rows = anti_join(rows, last_change_df, keys, "write_id < _last_change")
            if unchanged_segments := [
                s for s in pieces if s.partition not in changed_partitions
            ]:
                rows = rows.union(scan_without_tombstones(unchanged_segments))
        else:
            rows = scan_without_tombstones(pieces)
        return rows.selectExpr(*map(quoted_name, self.schema(table).names))


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which other readers see only once published.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self._write_numbers = itertools.count()
        self._last_written: dict[str, list[PartitionSegment]] = {}
        self.caches = ExitStack()

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the commit ends, so that several writes can reuse it."""
        return self.caches.enter_context(cached(df))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, including its schema and partitioning."""
        self._schemas.pop(table.name, None)
        self._layouts.pop(table.name, None)
        self._pieces[table.name] = self._write(table, rows, is_change=False)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, creating the table or adding new columns to its schema as needed."""
        self._add(table, rows, is_change=False)

    def upsert(
        self, table: Table, rows: DataFrame, removing: DataFrame | None = None
    ) -> None:
        """Delete all rows whose key is in ``rows`` or ``removing``, then insert ``rows``."""
        has_rows = bool(self._pieces.get(table.name))
        if has_rows and removing is not None:
            rows = union_all(rows, _build_tombstones(table, removing))
        self._add(table, rows, is_change=has_rows)

    def last_written(self, table: Table) -> DataFrame:
        """Read back the rows of this commit's last append or upsert, to avoid recomputing them."""
        return self._current(table, self._last_written[table.name])

    def publish(self) -> None:
        """Make all writes visible atomically."""
        metadata = {
            "schemas": self._schemas,
            "keys": self._keys,
            "layouts": self._layouts,
        }
        state = {"marks": self.marks, **metadata, "pieces": self._pieces}
        self.folder.publish_document(COMMITS_DIR, self.number + 1, state)

    def _add(self, table: Table, rows: DataFrame, is_change: bool) -> None:
        self._merge_small_pieces(table)
        self._last_written[table.name] = self._write(table, rows, is_change)
        self._pieces[table.name] += self._last_written[table.name]

    def _write(
        self, table: Table, rows: DataFrame, is_change: bool
    ) -> list[PartitionSegment]:
        layout = asdict(table.partitioning)
        if (stored_layout := self._layouts.setdefault(table.name, layout)) != layout:
            raise ValueError(
                f"{table.name} is partitioned by {stored_layout}, not by {layout}"
            )
        self._widen(table, rows.schema)
        self._keys[table.name] = table.keys
        write_dir = f"{self._next_write_prefix}-{next(self._write_numbers):04d}-{uuid.uuid4().hex[:8]}"
        path = f"{table.name}/{write_dir}"
        writer = table.partitioning.arrange(rows).write.partitionBy(
            table.partitioning.name
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(f"{self.folder.path}/{path}")
        return [
            PartitionSegment(
                f"{path}/{name}", unquote(name.partition("=")[2]), is_change
            )
            for name in self.folder.names(f"{path}/*=*")
        ]

    def _widen(self, table: Table, incoming_schema: StructType) -> None:
        schema = self.schema(table) if table in self else StructType()
        for field in incoming_schema:
            if field.name in schema.names:
                stored_type, new_type = (
                    f.dataType.simpleString() for f in (schema[field.name], field)
                )
                if stored_type != new_type:
                    raise TypeError(
                        f"{table.name}.{field.name} is {stored_type}, not {new_type}"
                    )
            elif field.name != "_removed":
                schema.add(field.name, field.dataType)
        self._schemas[table.name] = schema.jsonValue()

    def _merge_small_pieces(self, table: Table) -> None:
        """Compact partitions that have too many segments.

        The oldest segments are skipped as long as each is larger than all newer ones combined.
        """
        segments = self._pieces.setdefault(table.name, [])
        by_partition = defaultdict(list)
        to_compact = []
        to_tombstone = []
        for segment in segments:
            by_partition[segment.partition].append(segment)
        for partition_segments in by_partition.values():
            if len(partition_segments) >= MAX_PIECES_PER_PARTITION:
                sizes = [
                    self.folder.size(segment.path) for segment in partition_segments
                ]
                num_skipped = next(
                    (i for i, size in enumerate(sizes) if 2 * size <= sum(sizes[i:])), 0
                )
                to_compact += partition_segments[num_skipped:]
                to_tombstone += [
                    s
                    for s in partition_segments[num_skipped:]
                    if num_skipped and s.is_change
                ]
        if to_tombstone:
            tombstones_df = _build_tombstones(
                table, self._scan(table, to_tombstone)
            ).distinct()
            segments += self._write(table, tombstones_df, is_change=True)
        if to_compact:
            compacted_df = self._current(table, to_compact).hint("rebalance")
            segments += self._write(table, compacted_df, is_change=False)
            self._pieces[table.name] = sorted(set(segments) - set(to_compact))


class Store:
    """A single-writer output directory. If no path is given, a new work directory is used."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_work_dir(spark))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self.folder)

    def read(self, table: Table) -> DataFrame:
        """Read one table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction that is published if the ``with`` block exits without an error."""
        commit = Commit(self.spark, self.folder)
        with commit.caches:
            yield commit
        commit.publish()

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the written rows."""
        with self.commit() as commit:
            commit.replace(table, rows)
        return commit.read(table)
