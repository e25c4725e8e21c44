"""Helpers for applying vectorised functions to a text column in size-bounded slices."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 1 << 20

# Spark's default 64 MB batch is buffered several times per task, both off-heap and in Python.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Annotator = Callable[[pa.Array], Mapping[str, Any]]


def text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive string or binary slices of at most `max_bytes`. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield values[start:stop]
        start = stop


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def annotate(
    df: DataFrame,
    values: Column,
    schema: str,
    make_annotator: Callable[[], Annotator],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `df`, computing them from `values` without a shuffle.

    Each task calls `make_annotator` once. The annotator maps a slice of values to the new columns, keyed by name.
    Also sets a small Arrow batch size on the session, unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF_KEY, conf.get(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES)))
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for batch in batches:
            for chunk in slices(batch, slice_bytes):
                columns = annotator(chunk)
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        del annotator
        _release_memory()

    # Mark the UDF nondeterministic, or a filter on one of the new columns would evaluate it a second time.
    result = F.arrow_udf(annotate_batches, fields).asNondeterministic()(values)
    temp_column = fields.names[0]
    return df.withColumn(temp_column, result).withColumns(
        {name: F.col(temp_column)[name] for name in fields.names}
    )


def cache_per_worker(
    spark: SparkSession, make_annotator: Callable[[], Annotator]
) -> Callable[[], Annotator]:
    """Wrap a factory for `annotate` so that later tasks on the same Python worker reuse its annotator.

    The annotator is cached in the worker's copy of a broadcast, which Spark evicts when the worker runs other work.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Annotator:
        if not cache.value:
            cache.value.append(make_annotator())
        return cache.value[0]

    return get_or_create


def _release_memory() -> None:
    """Return memory freed by Arrow and libc to the OS. Workers are reused across tasks and would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class BoundedCache:
    """Caches recent results of a vectorised function in bounded memory. The keys in each call must be distinct."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._values = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if (
            self._keys is None
            or self._keys.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._keys, self._values = keys, self._compute(keys)
            return self._values
        # Build the hash table on the requested keys, since there are far fewer of them than cached keys.
        request_idx = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        cache_idx = np.full(len(keys), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        missing_keys = keys.filter(cache_idx < 0)
        if len(missing_keys):
            cache_idx[cache_idx < 0] = len(self._keys) + np.arange(len(missing_keys))
            self._keys = pa.concat_arrays([self._keys, missing_keys])
            self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        return self._values.take(cache_idx)
