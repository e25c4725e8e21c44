"""Commit log that tracks a table's data directories as a sequence of numbered commit files.

Data directories are immutable. A write is committed by creating the next commit file, which makes it atomic for
readers and lets them resolve the table's directories without a directory listing.
"""

import json
import sys
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.sources.files import StoragePath

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every Nth commit is a checkpoint listing all live directories, which bounds how much of the log readers replay.
_CHECKPOINT_INTERVAL = 20


class CommitConflictError(RuntimeError):
    """Raised when a concurrent job has already replaced the same directories."""


class CommitLog:
    """Log of commits in `folder`, numbered from 1. Each records its batch ID and the directories added and removed."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._seen = 0

    def latest(self) -> int:
        """Return the latest commit number, found by exponential search, or 0 if the log is empty."""
        step = 1
        while step:
            if self._file(self._seen + step).exists():
                self._seen, step = self._seen + step, 2 * step
            else:
                step //= 2
        return self._seen

    def live(self, commit_number: int) -> frozenset[str]:
        """Return the table's live directories as of the given commit."""
        if commit_number == 0:
            return frozenset()
        commit = self._read(commit_number)
        if "live" in commit:
            return frozenset(commit["live"])
        return (
            self.live(commit_number - 1)
            .difference(commit["removed"])
            .union(commit["added"])
        )

    def has(self, batch_id: str, after: int) -> bool:
        """Return whether the batch was committed later than commit number `after`."""
        return any(
            self._read(commit_number)["batch_id"] == batch_id
            for commit_number in range(after + 1, self.latest() + 1)
        )

    def commit(
        self, batch_id: str, added: Collection[str], removed: Collection[str] = ()
    ) -> None:
        """Atomically add and remove directories, retrying if a concurrent writer takes the commit number."""
        while True:
            commit_number = self.latest() + 1
            commit = {
                "number": commit_number,
                "batch_id": batch_id,
                "added": sorted(added),
                "removed": sorted(removed),
            }
            if removed or commit_number % _CHECKPOINT_INTERVAL == 0:
                previous_dirs = self.live(commit_number - 1)
                if not previous_dirs.issuperset(removed):
                    raise CommitConflictError(
                        f"{batch_id} was made from folders that {self._folder.path} no longer lists"
                    )
                commit["live"] = sorted(previous_dirs.difference(removed).union(added))
            if self._file(commit_number).claim(json.dumps(commit)):
                return

    def follow(
        self,
        data_dir: StoragePath,
        schema: StructType,
        start_dir: StoragePath,
        *,
        with_history: bool,
    ) -> DataFrame:
        """Stream rows from the directories under `data_dir` that are added by append-only commits.

        The first call persists the starting commit number in `start_dir`. With `with_history`, it also records the
        directories that are live at that commit, and their rows are emitted first.
        """
        start_commit = self.latest()
        initial_dirs = sorted(self.live(start_commit)) if with_history else []
        (start_dir / "start.json").claim(
            json.dumps({"number": start_commit, "added": initial_dirs})
        )
        start_commit = json.loads((start_dir / "start.json").read_text())["number"]
        self._folder.mkdir()

        def read_commit_stream(log_dir: StoragePath) -> DataFrame:
            reader = log_dir.spark.readStream.schema(
                "number long, added array<string>, removed array<string>"
            )
            return reader.json(log_dir.path)

        appends_df = read_commit_stream(self._folder).filter(
            (F.col("number") > start_commit) & (F.size("removed") == 0)
        )
        dirs_df = (
            read_commit_stream(start_dir)
            .union(appends_df)
            .select(F.explode("added").alias("folder"))
        )
        num_partitions = data_dir.spark.sparkContext.defaultParallelism
        root = data_dir.arrow_uri()
        files_df = dirs_df.repartition(num_partitions).mapInArrow(
            partial(_list_files, root), "file string"
        )
        return files_df.repartition(num_partitions).mapInArrow(
            partial(_read_files, root, to_arrow_schema(schema)), schema
        )

    def _file(self, commit_number: int) -> StoragePath:
        return self._folder / f"{commit_number:012d}.json"

    def _read(self, commit_number: int) -> dict:
        return json.loads(self._file(commit_number).read_text())


def _list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(root)
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        file_infos = fs.get_file_info(FileSelector(f"{path}/{folder}"))
        yield pa.record_batch(
            {
                "file": pa.array(
                    [f.path for f in file_infos if f.extension == "parquet"],
                    pa.string(),
                )
            }
        )


def _read_files(
    root: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = FileSystem.from_uri(root)
    for path in (name for batch in batches for name in batch["file"].to_pylist()):
        with pq.ParquetFile(
            path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            yield from (
                record_batch.cast(schema)
                for record_batch in file.iter_batches(10_000, columns=schema.names)
            )
