"""Skew-tolerant running aggregates and consecutive pairs, without sorting all rows of a key in one task.

A plain window sends all rows of a key to one task. Here a sample of (key, order) provides range boundaries, as
in range partitioning. A key that contains a boundary is split into ranges, and the window runs within each one.
Results are then merged with partial aggregates of the other ranges. Rows equal to a boundary form their own
range. None of them precedes another, so that range can be salted to spread many ties across tasks.

The rows are shuffled once, but their key and order columns are scanned up to four times. Pass a stored or
materialized table rather than the result of an expensive plan. Keys and order values must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardsieve.operators.skew import (
    Sample,
    hash_keys,
    key_hash_in,
    get_shuffle_partitions,
)

MIN_RANGE_ROWS = 500
MAX_RANGES = 50_000
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class MergeableAggregate:
    """A column aggregate and a function that merges two partial results, either of which may be null."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def sum_aggregate(column: str) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        column, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_aggregate(column: str) -> MergeableAggregate:
    """Return a mergeable maximum that is null for empty input."""
    return MergeableAggregate(column, F.max, F.greatest)


def min_aggregate(column: str) -> MergeableAggregate:
    """Return a mergeable minimum that is null for empty input."""
    return MergeableAggregate(column, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Add aggregates over rows with the same key and a strictly lower, or strictly higher, `order` value.

    `before` and `after` map output column names to their aggregates. Without keys the aggregates run
    over the whole table. A bigint `order` may have ties; any other type must be unique within a key.
    Pass a `sample` of `df` to share it with other steps.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]

    ranged_df = _split_into_ranges(df, keys, [order], sample)
    window = Window.partitionBy(*keys, "_range", "_salt")
    frame_between = (
        window.rangeBetween
        if df.schema[order].dataType == LongType()
        else window.rowsBetween
    )
    preceding_window = frame_between(Window.unboundedPreceding, -1)
    local_aggs = {
        f"_{name}": agg.aggregate(agg.column).over(
            preceding_window.orderBy(direction(order))
        )
        for name, agg, direction in agg_specs
    }
    return (
        _salt_ties(ranged_df)
        .withColumns(local_aggs)
        .join(
            _aggregate_preceding_ranges(ranged_df, keys, agg_specs),
            [*keys, "_range"],
            "left",
        )
        .select(
            *df.columns,
            *(
                agg.merge(F.col(f"_{name}"), F.col(name)).alias(name)
                for name, agg, _ in agg_specs
            ),
        )
    )


def get_consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row for each pair of consecutive distinct `order` values within a key.

    The result has the keys and the structs `previous` and `current`, which hold the order columns. A filter on
    it is pushed below the final deduplication, so only matching pairs are shuffled again.
    """
    ranged_df = _split_into_ranges(df, keys, order)
    current = F.struct(*order)
    window = Window.partitionBy(*keys, "_range", "_salt").orderBy(*order)
    lagged = F.struct(*(F.lag(name).over(window).alias(name) for name in order))
    preceding_df = _aggregate_preceding_ranges(
        ranged_df.withColumn("current", current),
        keys,
        [("_last", max_aggregate("current"), F.asc)],
    )
    previous = F.when(
        F.col("_lagged")[order[0]].isNotNull(), F.col("_lagged")
    ).otherwise(F.col("_last"))
    return (
        _salt_ties(ranged_df)
        .withColumn("_lagged", lagged)
        .join(preceding_df, [*keys, "_range"], "left")
        .select(*keys, previous.alias("previous"), current.alias("current"))
        .filter(F.col("previous") != F.col("current"))
        .distinct()
    )


def _aggregate_preceding_ranges(
    ranged_df: DataFrame,
    keys: Sequence[str],
    agg_specs: Sequence[tuple[str, MergeableAggregate, Callable[[str], Column]]],
) -> DataFrame:
    """For each range of a split key, compute each aggregate over the preceding ranges in its sort direction."""
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggs_df = (
        ranged_df.filter("_is_split")
        .groupBy(*keys, "_range")
        .agg(*(agg.aggregate(agg.column).alias(name) for name, agg, _ in agg_specs))
    )
    preceding_df = partial_aggs_df.withColumns(
        {
            name: agg.aggregate(name).over(
                preceding_window.orderBy(direction("_range"))
            )
            for name, agg, direction in agg_specs
        }
    )
    # Safe to broadcast: only split keys have partial aggregates, at most three for each of the MAX_RANGES boundaries.
    return F.broadcast(preceding_df)


def _split_into_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: Sample | None = None,
) -> DataFrame:
    """Add an `_is_split` flag for the key and a `_range` index that increases with `order` and is odd at boundaries."""
    sort_key = F.struct(hash_keys(keys).alias("_key"), *order)
    sort_key_type = df.select(sort_key).schema[0].dataType.simpleString()
    keyed_df = df.withColumn("_place", sort_key.cast(sort_key_type))
    bounds_json, bound_hashes = _compute_range_boundaries(
        sample or Sample(df, df.count()), sort_key.cast(sort_key_type)
    )
    if not bound_hashes:
        return df.withColumns({"_is_split": F.lit(False), "_range": F.lit(0)})

    sort_key, bounds = F.col("_place"), F.sort_array(
        F.from_json(F.lit(bounds_json), f"array<{sort_key_type}>")
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(bound_hashes).bit_length()))]
    )
    binary_search = F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(bounds, index + stride - 1) < sort_key, index + stride
        ).otherwise(index),
        lambda index: 2 * index + F.get(bounds, index).eqNullSafe(sort_key).cast("int"),
    )
    is_split = key_hash_in(keys, sorted(set(bound_hashes)))
    return keyed_df.withColumns(
        {"_is_split": is_split, "_range": F.when(is_split, binary_search).otherwise(0)}
    )


def _salt_ties(ranged_df: DataFrame) -> DataFrame:
    """Salt ranges of tied rows with the input partition ID, which is stable across task retries."""
    return ranged_df.withColumn(
        "_salt", F.when(F.col("_range") % 2 == 1, F.spark_partition_id()).otherwise(0)
    )


def _compute_range_boundaries(
    sample: Sample, sort_key: Column
) -> tuple[str, list[int]]:
    """Return evenly spaced range boundaries as a JSON array, along with the key hash of each.

    Any boundaries give the same results; sampling only affects how balanced the ranges are.
    """
    num_ranges = min(
        sample.total // MIN_RANGE_ROWS,
        _RANGES_PER_TASK * get_shuffle_partitions(sample.rows),
        MAX_RANGES,
    )
    if num_ranges < 2:
        return "[]", []

    spacing = min(_SAMPLES_PER_RANGE, sample.total // num_ranges)
    sampled_df = sample.draw(
        sort_key.alias("_place"), spacing * num_ranges / sample.total
    )
    candidates = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, index: (index + 1) % spacing == 0,
    )
    bounds = F.slice(candidates, 1, MAX_RANGES)
    return tuple(sampled_df.agg(F.to_json(bounds), bounds["_key"]).first())
