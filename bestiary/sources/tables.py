"""Crash-safe output tables with atomic, idempotent batch commits.

A table is a folder of plain Parquet partitions, ``batch=<id>``. Each batch is written under a hidden
name and then renamed, so readers never see a partial batch, and rewriting a batch ID is a no-op.
This turns the at-least-once calls of ``foreachBatch`` into exactly-once output. Like a streaming
checkpoint, a table requires a single writer at a time and a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.operators.frames import create_empty_df, union_all
from bestiary.operators.joins import filter_to_scope
from bestiary.operators.ranking import latest_per_key
from bestiary.session import (
    LARGE_FILE_SETTINGS,
    lent_settings,
    limit_listing_parallelism,
)
from bestiary.sources.folders import Folder, OwnedFolder
from bestiary.sources.inputs import FILE_STREAM_OPTIONS
from bestiary.sources.scratch import materialize, short_lived_results, write_parquet

_COMPACTED_DIR = "_compacted"
_PENDING_DIR = "_pending"
_WRITER_PREFIX = "_writer-"


class BatchFolder:
    """A folder of numbered batches of files in any format."""

    PREFIX = "batch="

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def writers(self) -> set[str]:
        """Return the names of any jobs that have claimed the folder."""
        return {
            name.removeprefix(_WRITER_PREFIX)
            for name in self.folder.names()
            if name.startswith(_WRITER_PREFIX)
        }

    def claim(self, writer: str) -> None:
        """Create the folder with ``writer`` as its exclusive owner, since a second writer's batch IDs would collide."""
        if other_writers := self.writers() - {writer}:
            owner = other_writers.pop()
            raise RuntimeError(
                f"{self.folder.path} is written by {owner}; give {writer} another output folder"
            )
        (self.folder / f"{_WRITER_PREFIX}{writer}").create()

    def location(self, batch_id: int) -> Folder:
        return self.folder / f"{self.PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.location(batch_id).exists()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = (
            int(name.removeprefix(self.PREFIX))
            for name in self.folder.names()
            if name.startswith(self.PREFIX)
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=0) + 1

    def newest(self) -> Folder:
        """Return the folder of the latest committed batch."""
        batch_ids = self.batches()
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.location(batch_ids[-1])

    @contextmanager
    def writing(self, batch_id: int | None = None) -> Iterator[OwnedFolder]:
        """Yield a hidden staging folder and, on success, commit it as ``batch_id`` (by default, the next ID)."""
        pending = OwnedFolder(self.folder, _PENDING_DIR)
        try:
            yield pending
            pending.move_to(
                self.location(self.next_batch() if batch_id is None else batch_id)
            )
        except Exception:
            pending.remove()
            raise


class AppendTable(BatchFolder):
    """An append-only table made up of the union of its batches."""

    # Schema columns used to partition each batch.
    PARTITION_BY: Sequence[str] = ()

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder)
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, matching columns to the table schema by name. Empty batches are not committed.

        ``df`` is evaluated even if the batch is already committed, because a stateful stream only saves
        its state when its output is consumed.
        """
        pending = OwnedFolder(self.folder, _PENDING_DIR)
        try:
            conformed_df = df.to(StructType.fromDDL(self.schema))
            metrics = write_parquet(
                conformed_df, pending / "rows", self.PARTITION_BY, written="count(*)"
            )
            if metrics["written"] and not self.has(batch_id):
                pending.move_entry("rows", self.location(batch_id))
        finally:
            pending.remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those below ``before``. A full-table view picks up new batches on ``REFRESH TABLE``."""
        segments = self._segments()
        last_compacted_id = max(segments, default=-1)
        if before is None and self.folder.exists():
            df = self._scan([self.folder])
        else:
            df = self.read_batches(
                [
                    batch_id
                    for batch_id in self.batches(before)
                    if batch_id > last_compacted_id
                ]
            )
        if segments:
            compacted_df = self._scan(
                list(segments.values()), self.folder / _COMPACTED_DIR
            ).drop("up_to")
            df = df.filter(F.col("batch") > last_compacted_id).unionByName(compacted_df)
            df = df if before is None else df.filter(F.col("batch") < before)
        return df.drop("batch")

    def compact(self) -> None:
        """Merge the batches since the last compaction into a segment of large files for :meth:`read` to use.

        The original batches are retained, so streaming readers keep their offsets and see no duplicates.
        """
        last_compacted_id = max(self._segments(), default=-1)
        if batch_ids := [
            batch_id for batch_id in self.batches() if batch_id > last_compacted_id
        ]:
            df = self.read_batches(batch_ids).hint("rebalance", *self.PARTITION_BY)
            with lent_settings(self.spark, LARGE_FILE_SETTINGS), _CompactedSegments(
                self.folder
            ).writing(batch_ids[-1]) as segment:
                df.write.parquet(segment.path, partitionBy=list(self.PARTITION_BY))

    def files(self) -> list[str]:
        """Return the files read by a full table scan."""
        return self.read(before=self.next_batch()).inputFiles()

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        return self._scan([self.location(batch_id) for batch_id in batch_ids])

    def stream(self) -> DataFrame:
        """Stream the table's existing rows, then each new batch as it is committed."""
        self.folder.create()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **FILE_STREAM_OPTIONS
        )
        return reader.schema(self.schema).parquet(self.folder.path)

    def _segments(self) -> dict[int, Folder]:
        """Return the compacted segments, keyed by the last batch ID in each."""
        segments = _CompactedSegments(self.folder)
        return {
            last_batch_id: segments.location(last_batch_id)
            for last_batch_id in segments.batches()
        }

    def _scan(self, folders: Sequence[Folder], base: Folder | None = None) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", (base or self.folder).path
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(folder.path for folder in folders))


class _CompactedSegments(BatchFolder):
    PREFIX = "up_to="

    def __init__(self, table: Folder):
        super().__init__(table / _COMPACTED_DIR)


class BucketedTable(AppendTable):
    """A state table hash-bucketed on one ``key`` column, so key lookups scan only the matching buckets."""

    PARTITION_BY = ("bucket",)
    BUCKETS = 32
    COMPACT_EVERY = 64

    def __init__(self, folder: Folder, schema: str, key: str):
        super().__init__(folder, f"{schema}, bucket int")
        self.key = key
        self._bucket = F.expr(f"int(pmod(xxhash64({key}), {self.BUCKETS}))")

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(
            df.withColumn("bucket", self._bucket).hint("rebalance", "bucket"), batch_id
        )
        if batch_id % self.COMPACT_EVERY == 0:
            self.compact()

    def read(
        self, before: int | None = None, scope: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batches below ``before`` and to keys in a materialized ``scope``."""
        df = super().read(before)
        if scope is not None:
            matching_buckets = [
                bucket for (bucket,) in scope.select(self._bucket).distinct().collect()
            ]
            df = filter_to_scope(
                df.filter(F.col("bucket").isin(matching_buckets)),
                scope.select(self.key),
            )
        return df.drop("bucket")


class Journal(AppendTable):
    """A write-ahead log of changes that are committed atomically and then applied to other tables."""

    def carry_out(self, apply_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``apply_batch`` with the rows and ID of each unfinished batch. The callback must be idempotent."""
        markers_folder = self.folder / "_finished"
        for batch_id in sorted(
            set(self.batches()) - set(map(int, markers_folder.names()))
        ):
            with short_lived_results():
                apply_batch(self.read_batches([batch_id]).drop("batch"), batch_id)
            (markers_folder / str(batch_id)).create()


class ValidatedTable(AppendTable):
    """An append table with a ``quarantine`` table for rejected rows, partitioned by ``reason``."""

    def __init__(self, folder: Folder, quarantine: Folder, schema: str):
        super().__init__(folder, schema)
        self.quarantine = AppendTable(quarantine, f"{schema}, reason string")


def append_or_quarantine(
    df: DataFrame, route_col: str, tables: Mapping[str, ValidatedTable], batch_id: int
) -> None:
    """Append each row to the table named in ``route_col``, or to that table's quarantine if ``reason`` is set.

    The tables share a schema and are all written in a single pass. If the job stops between commits,
    retrying the call commits the remaining tables.
    """
    first_table = next(iter(tables.values()))
    conformed_df = df.to(
        StructType.fromDDL(f"{first_table.schema}, {route_col} string, reason string")
    )
    routed_df = conformed_df.selectExpr(
        f"* EXCEPT ({route_col}, reason)",
        f"{route_col} || nvl2(reason, '-refused', '') AS destination",
        "coalesce(reason, 'none') AS reason",
    )
    pending = OwnedFolder(first_table.folder, _PENDING_DIR)
    try:
        routed_df.write.partitionBy("destination", "reason").parquet(pending.path)
        for name, table in tables.items():
            partition_targets = {
                f"destination={name}-refused": table.quarantine,
                f"destination={name}/reason=none": table,
            }
            for partition, target in partition_targets.items():
                if (pending / partition).exists() and not target.has(batch_id):
                    pending.move_entry(partition, target.location(batch_id))
    finally:
        pending.remove()


class SnapshotTable(BatchFolder):
    """A table whose latest batch replaces all earlier ones.

    A long-running writer retains its last few snapshots for in-flight reads and deletes its older
    ones. Snapshots from previous runs are not deleted.
    """

    KEPT_SNAPSHOTS = 3

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._published: list[OwnedFolder] = []

    def publish(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Publish ``df`` as the current snapshot and return the stored rows."""
        if batch_id is not None and self.has(batch_id):
            return self.read_or(df)
        with self.writing(batch_id) as snapshot:
            df.write.parquet(snapshot.path, partitionBy=partition_by)
        self._published.append(snapshot)
        if len(self._published) > self.KEPT_SNAPSHOTS:
            self._published.pop(0).remove()
        return self.spark.read.schema(df.schema).parquet(snapshot.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.newest().path)

    def read_or(self, initial_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or ``initial_df`` until the first one is written (copy-on-write)."""
        batch_ids = self.batches(before)
        if not batch_ids:
            return initial_df
        return self.spark.read.schema(initial_df.schema).parquet(
            self.location(batch_ids[-1]).path
        )


class UpsertTable(BatchFolder):
    """A merge-on-read table with one row per non-null ``key``, whose batches contain only changed rows.

    Every ``REWRITE_EVERY``-th batch is a full snapshot, which bounds the number of batches a reader must merge.
    """

    REWRITE_EVERY = 64

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]):
        super().__init__(folder)
        self.key = list(key)
        self._changes = AppendTable(folder, f"{schema}, deleted boolean")

    def read(
        self, before: int | None = None, scope: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batches below ``before`` and to keys matching ``scope``."""
        batch_ids = self.batches(before)
        snapshot_index = (
            max(len(batch_ids) - 1, 0) // self.REWRITE_EVERY * self.REWRITE_EVERY
        )
        snapshot_ids = batch_ids[snapshot_index : snapshot_index + 1]
        delta_ids = batch_ids[snapshot_index + 1 :]
        if snapshot_ids and scope is not None:
            df = latest_per_key(
                filter_to_scope(
                    self._changes.read_batches(snapshot_ids + delta_ids), scope
                ),
                self.key,
                ["batch"],
            )
        else:
            df = self._changes.read_batches(snapshot_ids)
            if delta_ids:
                # For small deltas, Spark broadcasts the changed keys and avoids shuffling the snapshot.
                changes_df = self._changes.read_batches(delta_ids)
                unchanged_df = df.join(changes_df, self.key, "left_anti").select(
                    *df.columns
                )
                df = unchanged_df.unionByName(
                    latest_per_key(changes_df, self.key, ["batch"])
                )
        return df.filter("deleted IS NOT TRUE").drop("batch", "deleted")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Rows where ``deleted`` is true act as tombstones."""
        prior_batch_count = len(self.batches(before=batch_id))
        if prior_batch_count and prior_batch_count % self.REWRITE_EVERY == 0:
            df = materialize(df)
            df = union_all(
                [df, self.read(before=batch_id).join(df, self.key, "left_anti")]
            )
        self._changes.append(df, batch_id)

    def replace(self, scope: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` and delete any other rows that match ``scope``."""
        if self.batches(before=batch_id):
            deleted_df = self.read(batch_id, scope).join(df, self.key, "left_anti")
            df = union_all([df, deleted_df.withColumn("deleted", F.lit(True))])
        self.upsert(df, batch_id)

    def accumulate(
        self,
        df: DataFrame,
        batch_id: int,
        merge: Mapping[str, str],
        derived: Mapping[str, str] | None = None,
    ) -> None:
        """Merge ``df`` into the stored rows by key, using the SQL aggregate in ``merge`` for each value column.

        ``derived`` maps additional columns, such as ``deleted``, to SQL expressions over the merged values.
        """
        aggregates = [
            F.expr(f"{function}({column}) AS {column}")
            for column, function in merge.items()
        ]
        merged_df = df.groupBy(*self.key).agg(*aggregates)
        if self.batches(before=batch_id):
            incoming_df = materialize(merged_df)
            existing_df = self.read(
                before=batch_id, scope=incoming_df.select(*self.key)
            )
            merged_df = (
                union_all([existing_df, incoming_df])
                .groupBy(*self.key)
                .agg(*aggregates)
            )
        self.upsert(
            merged_df.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in (derived or {}).items())
            ),
            batch_id,
        )
