"""Helpers that bound data movement out of partitions: fixed-size sampling and size-checked broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many narrow rows produce a broadcast hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_DRAWS = 1 << 40


def sample(df: DataFrame, max_rows: int, *tie_breakers: str) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by a hash of `doc_id`, regardless of partitioning.

    Rows are filtered on the hash first, so only about `max_rows` of them are sorted.
    """
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS))
    fraction = min(1.0, 1.25 * max_rows / max(df.count(), 1))
    return (
        df.filter(hash_bucket < fraction * _DRAWS)
        .orderBy(hash_bucket, "doc_id", *tie_breakers)
        .limit(max_rows)
    )


def broadcast_if_small(df: DataFrame, size_in_rows: int) -> DataFrame:
    """Add a broadcast hint if `df` is small. `size_in_rows` is its equivalent size in rows of a few numeric columns.

    A broadcast join avoids shuffling document text. Larger tables use a shuffle join, with the same result.
    """
    return F.broadcast(df) if size_in_rows <= MAX_BROADCAST_ROWS else df
