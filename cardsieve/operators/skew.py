"""Skew-resistant joins for data where one card, merchant or id accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.scratch import materialize

# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 500

# Keys below this fraction of the rows are never salted, which bounds the number of hot keys.
_MIN_HOT_SHARE = 1e-4

# Expected sample count for a key at the hot threshold. Keys that reach half this count are treated as hot.
_EXPECTED_HITS = 50

MAX_BROADCAST_BYTES = 128 << 20

_COPIES_PER_STRETCH = 10_000

_SAMPLE_ROWS_PER_TASK = 200

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 21


class Sample(NamedTuple):
    """A random sample used to plan partitioning, with its sampling fraction (`share`) and source row count (`total`)."""

    rows: DataFrame
    total: int
    share: float = 1.0

    @classmethod
    def stored(cls, df: DataFrame) -> Self:
        """Materialize a reusable sample, saving each step that uses it two table scans."""
        total = df.count()
        fraction = min(
            1.0, _SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(df) / max(total, 1)
        )
        return cls(
            materialize(df.sample(fraction=fraction, seed=1), "sample"), total, fraction
        )

    def draw(self, column: Column, fraction: float) -> DataFrame:
        """Subsample `column`, with `fraction` expressed relative to the source table."""
        return self.rows.select(column).sample(
            fraction=min(1.0, fraction / self.share), seed=0
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns into one value. Collisions are harmless: colliding keys just get the same handling."""
    return F.expr(_key_hash_sql(keys))


def key_hash_in(keys: Sequence[str], key_hashes: Sequence[int]) -> Column:
    """Return a condition that is true when the hash of the key columns is in `key_hashes`."""
    if not key_hashes:
        return F.lit(False)
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in key_hashes)})"
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample: Sample | None = None
) -> list[int]:
    """Return the hashes of keys that would each fill more than half a shuffle partition.

    Hot keys are estimated from a sample whose size is independent of the table size. The estimate only
    affects partitioning, never query results.
    """
    sample = sample or Sample(df, df.count())
    hot_threshold = max(
        MIN_HOT_ROWS,
        sample.total * max(_MIN_HOT_SHARE, 0.5 / get_shuffle_partitions(df)),
    )
    if sample.total < hot_threshold:
        return []
    fraction = min(1.0, _EXPECTED_HITS / hot_threshold)
    key_counts_df = (
        sample.draw(hash_keys(keys).alias("key"), fraction).groupBy("key").count()
    )
    return [
        row.key
        for row in key_counts_df.filter(
            F.col("count") >= fraction * hot_threshold / 2
        ).collect()
    ]


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, when either side may be too large to broadcast.

    Hot keys are salted to spread their rows across tasks, and only their rows in `lookup_df` are replicated
    per salt. The salt is derived from the input partition id, which is stable across task retries. The join
    keys must have the same types on both sides. Pass `hot` to reuse an earlier result of `find_hot_keys`.
    """
    lookup_columns = (
        [name for name in lookup_df.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(keys), how).select(*df.columns, *lookup_columns)

    is_hot = key_hash_in(keys, hot)
    num_salts = get_shuffle_partitions(df)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).select(
        *df.columns, *lookup_columns
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `skew_join` for a low match rate, shuffling only rows that pass a Bloom filter of the lookup keys.

    The filter has a fixed size. False positives increase beyond tens of millions of keys, but the result is the same.
    """
    word_index = F.pmod(hash_keys(keys), F.lit(_FILTER_WORDS)).alias("_word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_key_hash_sql(keys)}, {shift}) & 63))"
            for shift in (40, 50)
        )
    )
    bloom_filter = F.broadcast(
        lookup_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = df.select("*", word_index).join(bloom_filter, "_word", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
    return skew_join(candidates_df, lookup_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, based on its size when serialized as JSON."""
    size_bytes = df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index that distinguishes duplicate rows and is independent of partitioning.

    Duplicates are counted and then expanded again in chunks, so a large group never lands in a single task.
    """
    max_index = F.col("copy") - 1
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copy"))
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), max_index, F.lit(_COPIES_PER_STRETCH)))
    )
    repartitioned_df = chunks_df.filter(chunk_start == 0).union(
        chunks_df.filter(chunk_start > 0).repartition(
            get_shuffle_partitions(df), chunk_start
        )
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_STRETCH - 1, max_index)
    )
    return repartitioned_df.select(*df.columns, F.explode(indices).alias("copy"))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
