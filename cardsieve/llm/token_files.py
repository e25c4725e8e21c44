"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A folder contains shards, range-partitioned by `doc_id`, and a Parquet `manifest` with one row per shard. Each shard
consists of:

    NAME.tokens   token ids of all its documents, as uint16, or uint32 if the vocabulary requires it
    NAME.offsets  uint64 start offset of each document in the tokens file, plus the end offset of the last one
    NAME.docs     int64 id of each document

All files are little-endian. The manifest's `token_base` and `doc_base` are prefix sums over the shards that convert
shard-local offsets to global offsets. The manifest is written last and lists only files from successful task
attempts, so readers never see partial output from a lost executor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import tokenizer
from cardsieve.llm.batches import slices, text
from cardsieve.llm.pieces import pack_token_ids
from cardsieve.sources.files import StoragePath

_SHARD = "name string, dtype string, n_docs long, n_docs_without_id long, n_tokens long"
_TOKENS_PER_READ = 1 << 20
_DOCS_PER_READ = 1 << 14


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize `docs`, write them to a new `folder` in `doc_id` order, and return the manifest.

    The folder must be accessible to all executors. Every row becomes a document terminated by `end_id`; a null or
    empty text produces only that token. Null ids sort first, and duplicate ids are ordered by a hash of the text.
    Empty input produces an empty manifest. At most `shards` shards are written, defaulting to the session's number
    of shuffle partitions.
    """
    spark = docs.sparkSession
    root = StoragePath(docs.sparkSession, folder)
    if (root / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    root.mkdir()

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text().alias("text"))
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    write = partial(
        _write_shard,
        root.arrow_uri(),
        tokenizer.broadcast_tokenizer(spark, tokenizer_file),
        end_id,
    )
    manifest = (
        partitioned.sortWithinPartitions(*sort_keys)
        .mapInArrow(write, _SHARD)
        .toArrow()
        .sort_by("name")
    )

    for base_col, count_col in (("doc_base", "n_docs"), ("token_base", "n_tokens")):
        prefix_sums = list(accumulate(manifest[count_col].to_pylist(), initial=0))
        manifest = manifest.append_column(
            base_col, pa.array(prefix_sums[:-1], pa.int64())
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet((root / "manifest").path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in `folder`, which has one row per shard."""
    return spark.read.parquet((StoragePath(spark, folder) / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`), `n_tokens` and `token_ids`.

    Token ids are returned as packed little-endian uint32 bytes, regardless of their width in the files.
    """
    manifest = read_manifest(spark, folder)
    read = partial(_read_shards, StoragePath(spark, folder).arrow_uri())
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class FetchedNumbers:
    """A memory-map substitute for files on remote storage. Each slice reads only the requested byte range."""

    def __init__(self, file: pa.NativeFile, dtype: str):
        self._file, self._dtype = file, np.dtype(dtype)

    def __len__(self) -> int:
        return self._file.size() // self._dtype.itemsize

    def __getitem__(self, key: slice) -> np.ndarray:
        start, stop, step = key.indices(len(self))
        if step != 1:
            raise ValueError("only consecutive numbers can be fetched")
        itemsize = self._dtype.itemsize
        return np.frombuffer(
            self._file.read_at(max(0, stop - start) * itemsize, start * itemsize),
            self._dtype,
        )


def map_file(uri: str, dtype: str) -> np.ndarray | FetchedNumbers:
    """Open a shard file as an array: memory-mapped on a local filesystem, otherwise backed by range reads."""
    fs, path = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    return FetchedNumbers(fs.open_input_file(path), dtype)


def _write_shard(
    folder: str, shipped: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    hf_tokenizer = tokenizer.load(shipped)
    task = TaskContext.get()
    encode = tokenizer.encoder(hf_tokenizer)
    dtype = (
        "<u2" if max(end_id, *hf_tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    name = f"shard-{task.partitionId():07d}-{task.taskAttemptId()}"
    shard = {
        "name": name,
        "dtype": dtype,
        "n_docs": 0,
        "n_docs_without_id": 0,
        "n_tokens": 0,
    }

    fs, path = FileSystem.from_uri(f"{folder}/{name}")
    with (
        fs.open_output_stream(f"{path}.tokens") as tokens_file,
        fs.open_output_stream(f"{path}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        while batch is not None:
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            shard["n_docs"] += len(batch)
            shard["n_docs_without_id"] += batch["doc_id"].null_count
            for texts in slices(batch["text"]):
                token_ids = encode(texts)
                end_offsets = token_ids.offsets.to_numpy()[1:]
                tokens_file.write(
                    np.insert(token_ids.values.to_numpy(), end_offsets, end_id).astype(
                        dtype
                    )
                )
                end_offsets = (
                    shard["n_tokens"] + np.arange(1, len(end_offsets) + 1) + end_offsets
                )
                offsets_file.write(end_offsets.astype("<u8"))
                shard["n_tokens"] = int(end_offsets[-1])
            batch = next(batches, None)
    yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        tokens = map_file(f"{folder}/{shard['name']}.tokens", shard["dtype"])
        offsets = map_file(f"{folder}/{shard['name']}.offsets", "<u8")
        doc_ids = map_file(f"{folder}/{shard['name']}.docs", "<i8")
        if (len(tokens), len(doc_ids), len(offsets) - 1) != (
            shard["n_tokens"],
            shard["n_docs"],
            shard["n_docs"],
        ):
            raise OSError(
                f"the files of {shard['name']} do not have the sizes that the manifest records"
            )
        start = 0
        while start < len(doc_ids):
            bounds = offsets[start : start + _DOCS_PER_READ + 1].astype(np.int64)
            bounds = bounds[: np.searchsorted(bounds, bounds[0] + _TOKENS_PER_READ) + 1]
            stop = start + len(bounds) - 1
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:stop],
                        mask=np.arange(start, stop) < shard["n_docs_without_id"],
                    ),
                    "start": shard["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": pack_token_ids(
                        tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
                    ),
                }
            )
            start = stop
