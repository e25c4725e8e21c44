"""Parquet tables with idempotent, atomic writes that support concurrent readers and writers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from cardsieve.operators.frames import conform_to_schema, create_empty_df
from cardsieve.operators.skew import can_broadcast, bloom_filter_join
from cardsieve.schemas import build_schema
from cardsieve.sources.commits import CommitLog
from cardsieve.sources.files import StoragePath, VersionedDirectory

_SCHEMA_FILE = "_schema.ddl"
_WRITTEN_AFTER_FILE = "_after_commit"
_BUCKETS_FILE = "_buckets"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REJECTED_PARTITION = "refused"
_COMPACTED_PREFIX = "compacted-"

# Rewrite a keyed table only once pending changes reach this fraction of its size, to bound write amplification.
_COMPACTION_RATIO = 0.1
_COMPACTION_ROUNDS = 8
_ROWS_PER_BUCKET = 10_000_000


@dataclass(frozen=True)
class TableState:
    """A point-in-time snapshot of some or all of a table's data directories, unaffected by later writes."""

    table: AppendTable
    folders: frozenset[str]

    def where(self, predicate: Callable[[str | None], bool]) -> TableState:
        """Prune to the partitions whose value, as a string, satisfies `predicate`."""
        return TableState(
            self.table,
            frozenset(
                folder
                for folder in self.folders
                if predicate(_parse_partition_value(folder))
            ),
        )

    def since(self, start_date: date) -> TableState:
        """Prune to the date partitions on or after `start_date`, plus the null partition."""
        return self.where(
            lambda value: value is None
            or _parse_date_parts(value) >= start_date.timetuple()[:3]
        )

    def until(self, end_date: date) -> TableState:
        """Prune to the date partitions on or before `end_date`."""
        return self.where(
            lambda value: value is not None
            and _parse_date_parts(value) <= end_date.timetuple()[:3]
        )

    def size(self) -> int:
        """Return the stored size in bytes."""
        return sum((self.table.data / folder).size() for folder in self.folders)

    def read(self) -> DataFrame:
        """Read the snapshot, listing only its own directories. The partition column and `batch_id` come last."""
        table = self.table
        schema = build_schema(
            table.schema, table.partition_schema, batch_id=StringType()
        )
        if not self.folders:
            return create_empty_df(table.spark, schema)
        reader = table.spark.read.schema(schema).option("basePath", table.data.path)
        return reader.parquet(
            *((table.data / folder).path for folder in sorted(self.folders))
        ).select(*schema.names)


class AppendTable:
    """A table with atomic, exactly-once appends, identified by batch id.

    Each batch is written to its own directories, one per partition value if the table is partitioned, so
    late-arriving rows are added to their date without overwriting existing data. Replaying a written batch only
    completes its commit, if missing. `partition` maps the partition column's name to the expression that derives it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._partition = dict(partition or {})
        self._root = StoragePath(spark, path)
        self.data = self._root / "data"
        self.log = CommitLog(self._root / "commits")

    @cached_property
    def partition_schema(self) -> StructType:
        return (
            create_empty_df(self.spark, self.schema)
            .withColumns(self._partition)
            .select(*self._partition)
            .schema
        )

    def create(self) -> Self:
        """Create the table if it does not exist. An existing table must have the same schema."""
        schema_file = self._root / _SCHEMA_FILE
        ddl = self.schema.toDDL()
        if (
            not schema_file.claim(ddl)
            and (existing_ddl := schema_file.read_text()) != ddl
        ):
            raise ValueError(
                f"{self._root.path} holds a table with other columns: {existing_ddl}"
            )
        return self

    def append(
        self,
        df: DataFrame,
        batch_id: str,
        *,
        in_time_order: bool = False,
        refuse: Column | None = None,
    ) -> bool:
        """Append a batch, or return False if it was already written. Columns missing from `df` are stored as null.

        Set `in_time_order` to skip the shuffle for roughly time-ordered input, where each task already has few dates.
        A partitioned table can reject rows matching `refuse` in the same pass; read them with `read_refused`.
        """
        return self._commit(
            df,
            batch_id,
            regroup=bool(self._partition) and not in_time_order,
            refuse=refuse,
        )

    def rewrite(
        self, target: TableState, df: DataFrame, batch_id: str | None = None
    ) -> None:
        """Atomically replace the directories in `target` with `df`, preserving concurrent appends."""
        self._commit(
            df,
            batch_id or f"rewritten-{uuid.uuid4().hex}",
            regroup=True,
            replaced=target.folders,
        )

    def compact(
        self,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        until: date | None = None,
    ) -> None:
        """Compact the partitions written to since the last compaction, or the new batches if unpartitioned."""
        state = self.state().until(until) if until else self.state()
        uncompacted = frozenset(
            folder
            for folder in state.folders
            if not folder.startswith(f"batch_id={_COMPACTED_PREFIX}")
        )
        partitions = set(map(_parse_partition_value, uncompacted))
        target = (
            state.where(lambda value: value in partitions)
            if self._partition
            else TableState(self, uncompacted)
        )
        if target.folders:
            df = target.read().select(*self.schema.names)
            self.rewrite(
                target,
                merge(df) if merge else df,
                f"{_COMPACTED_PREFIX}{uuid.uuid4().hex}",
            )

    def state(self) -> TableState:
        """Return a snapshot of the table as of the latest commit."""
        return TableState(self, self.log.live(self.log.latest()))

    def read(self) -> DataFrame:
        """Read all rows, with the partition column and `batch_id` last."""
        return self.state().read()

    def has(self, batch_id: str) -> bool:
        """Return whether a batch or rewrite with this id has been committed."""
        attempts = self._attempts(batch_id)
        if attempts.latest() is None:
            return False
        return self.log.has(
            batch_id, after=int((attempts.current() / _WRITTEN_AFTER_FILE).read_text())
        )

    def batch(self, batch_id: str) -> TableState:
        """Return a snapshot of a batch's original directories, even if they have since been rewritten."""
        batch_dir = self._attempts(batch_id).current()
        rel_path = batch_dir.path.removeprefix(f"{self.data.path}/")
        folders = (
            [f"{rel_path}/{child}" for child in batch_dir.children()]
            if self._partition
            else [rel_path]
        )
        return TableState(self, frozenset(folders)).where(
            lambda value: value != _REJECTED_PARTITION
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read one batch as it was originally appended."""
        return self.batch(batch_id).read().select(*self.schema.names)

    def read_refused(self, batch_id: str) -> DataFrame:
        """Read the rows that were rejected when the batch was appended."""
        (partition_col,) = self._partition
        folder = (
            self._attempts(batch_id).current()
            / f"{partition_col}={_REJECTED_PARTITION}"
        )
        if not folder.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(folder.path)

    def stream(self, start_path: str, *, with_history: bool = True) -> DataFrame:
        """Stream the table's snapshot at first start, followed by newly appended rows.

        The starting position is recorded at `start_path`, which should be kept with the job's checkpoint. Rewrites
        do not re-emit rows, and each trigger polls only the commit log, not the data directories.
        """
        return self.log.follow(
            self.data,
            self.schema,
            StoragePath(self.spark, start_path),
            with_history=with_history,
        )

    def _attempts(self, batch_id: str) -> VersionedDirectory:
        return VersionedDirectory(
            self.spark,
            (self.data / f"batch_id={_validate_batch_id(batch_id)}").path,
            "write_attempt",
        )

    def _commit(
        self,
        df: DataFrame,
        batch_id: str,
        *,
        regroup: bool,
        refuse: Column | None = None,
        replaced: frozenset[str] = frozenset(),
    ) -> bool:
        attempts = self._attempts(batch_id)
        is_new = attempts.latest() is None
        if is_new:
            df = conform_to_schema(df, self.schema).withColumns(self._partition)
            if refuse is not None:
                (partition_col,) = self._partition
                partition_value = F.when(refuse, _REJECTED_PARTITION).otherwise(
                    F.col(partition_col).cast("string")
                )
                df = df.withColumn(partition_col, partition_value)
            if regroup:
                # Rebalance so small partitions get one file while large ones are still split across tasks.
                df = df.hint("rebalance", *self._partition)
            with attempts.publish() as folder:
                df.write.parquet(folder.path, partitionBy=list(self._partition))
                (folder / _WRITTEN_AFTER_FILE).write_text(str(self.log.latest()))
        if is_new or not self.has(batch_id):
            self.log.commit(batch_id, self.batch(batch_id).folders, replaced)
        return is_new


class KeyedTable:
    """A merge-on-read table that keeps the change with the highest `order` per key, regardless of arrival order.

    A change replaces all rows with its key, or deletes them if its `deleted` column is true. Deletes are kept as
    tombstones, so a stale change cannot restore a deleted row. Merges are idempotent.

    Rows are hash-bucketed by key, and a batch typically touches most buckets. A merge therefore stores only the
    batch's latest change per key, to be applied at read time. Pending batches are compacted into one every
    `tidy_after` batches. If they have reached `_COMPACTION_RATIO` of the base data's size, they are also applied to
    the one-eighth of the buckets with the most pending changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        keys: Sequence[str],
        order: Sequence[str],
        tidy_after: int = 100,
    ):
        self.schema = schema
        self._keys = list(keys)
        self._order = list(order)
        self._tidy_after = tidy_after
        self._buckets_file = StoragePath(spark, path) / _BUCKETS_FILE
        # Pending changes have a null bucket.
        storage_schema = build_schema(
            schema, deleted=BooleanType(), in_bucket=IntegerType()
        )
        self._table = AppendTable(
            spark, path, storage_schema, {"bucket": F.col("in_bucket")}
        )

    def create(self, initial: DataFrame | None = None) -> Self:
        """Create the table if it does not exist. `initial` may lack order columns and have duplicate or null keys."""
        if self._table.create().log.latest() == 0:
            row_count = 0 if initial is None else initial.count()
            self._buckets_file.claim(
                str(max(_COMPACTION_ROUNDS, row_count // _ROWS_PER_BUCKET))
            )
            if row_count:
                df = conform_to_schema(initial, self._table.schema)
                self._table.append(
                    df.withColumn("in_bucket", self._bucket()), "initial"
                )
        return self

    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Merge a batch of upserts and deletes. The first order column must not be null."""
        self._table.append(
            self._winners(conform_to_schema(changes, self._table.schema)),
            batch_id,
            in_time_order=True,
        )
        base, pending = self._parts()
        if len(pending.folders) >= self._tidy_after:
            self.fold(
                self._buckets // _COMPACTION_ROUNDS
                if pending.size() >= _COMPACTION_RATIO * base.size()
                else 0
            )

    def fold(self, num_buckets: int | None = None) -> None:
        """Apply pending changes to `num_buckets` buckets (all by default) and compact the rest into one batch."""
        base, pending = self._parts()
        if not pending.folders:
            return
        changes = pending.read()
        bucket_counts = (
            changes.groupBy(self._bucket().alias("bucket"))
            .count()
            .orderBy(F.desc("count"), "bucket")
        )
        target_buckets = [
            row.bucket
            for row in bucket_counts.take(
                self._buckets if num_buckets is None else num_buckets
            )
        ]
        base = base.where(lambda value: int(value) in target_buckets)
        bucket = F.when(self._bucket().isin(target_buckets), self._bucket())
        merged = self._resolved(base, pending).withColumn("in_bucket", bucket)
        self._table.rewrite(
            TableState(self._table, base.folders | pending.folders), merged
        )

    def read(self) -> DataFrame:
        """Read the current rows, applying pending changes and excluding tombstones."""
        return (
            self._resolved(*self._parts())
            .filter(~F.col("deleted").eqNullSafe(True))
            .select(*self.schema.names)
        )

    @cached_property
    def _buckets(self) -> int:
        return int(self._buckets_file.read_text())

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._keys), F.lit(self._buckets))

    def _parts(self) -> tuple[TableState, TableState]:
        """Split the current snapshot into bucketed base data and pending changes."""
        state = self._table.state()
        return state.where(lambda bucket: bucket is not None), state.where(
            lambda bucket: bucket is None
        )

    def _resolved(self, base: TableState, pending: TableState) -> DataFrame:
        """Apply pending changes using one full scan of `base` and one key-and-order scan to detect stale changes.

        If the changes are too large to broadcast, an extra scan selects the rows that need to be shuffled.
        """
        if not pending.folders:
            return base.read()
        changes = pending.read()
        if not base.folders:
            return self._winners(changes)

        # Struct equality is null-safe, so key columns may contain nulls.
        key = F.struct(*self._keys).alias("_key")
        order = F.struct(*self._order)
        latest_versions = changes.groupBy(key).agg(F.max(order).alias("_newest"))
        base_df = base.read().select("*", key)
        if can_broadcast(changes.select(key, order)):
            base_df = base_df.join(F.broadcast(latest_versions), "_key", "left")
        else:
            base_df = bloom_filter_join(base_df, latest_versions, ["_key"])
        is_current = F.col(self._order[0]).isNotNull() & (order >= F.col("_newest"))
        updates = (
            self._winners(changes)
            .select("*", key)
            .join(base_df.filter(is_current).select("_key"), "_key", "anti")
        )
        unchanged = base_df.filter(F.col("_newest").isNull() | is_current)
        return unchanged.select(*updates.columns).union(updates).drop("_key")

    def _winners(self, changes: DataFrame) -> DataFrame:
        latest_change = F.max_by(
            F.struct(*self._table.schema.names), F.struct(*self._order)
        )
        return (
            changes.groupBy(*self._keys)
            .agg(latest_change.alias("winner"))
            .select("winner.*")
        )


class SnapshotTable:
    """A table that is overwritten atomically. Readers see either the old version or the new one."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._versions = VersionedDirectory(spark, path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def replace(self, df: DataFrame) -> None:
        with self._versions.publish() as folder:
            conform_to_schema(df, self.schema).write.parquet(folder.path)

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing has been written."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._versions.current().path
        )


def _validate_batch_id(batch_id: str) -> str:
    """Return the batch id, or raise ValueError if it is not safe to use unescaped in a path."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id, re.ASCII):
        raise ValueError(
            f"a batch id starts with a letter or digit and may also have '.', '_' and '-': {batch_id!r}"
        )
    return batch_id


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _parse_date_parts(date_str: str) -> tuple[int, ...]:
    """Parse (year, month, day), including dates outside Python's range that a faulty clock can produce."""
    return tuple(map(int, date_str.rsplit("-", 2)))
