"""Column profiles, quantiles and drift."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    TimestampType,
)

from cardsieve.functions.numbers import is_finite
from cardsieve.operators.features import feature_array
from cardsieve.operators.frames import (
    create_placeholder_row,
    union_all,
    union_with_label,
)
from cardsieve.operators.ordered import with_running_aggregates, sum_aggregate
from cardsieve.schemas import FEATURES, get_columns_of_type
from cardsieve.scratch import materialize

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
DRIFT_BINS = 10

# With high probability, a KLL sketch of this size has a normalized rank error below `_SKETCH_ERROR`.
_SKETCH_SIZE = 16_384
_SKETCH_ERROR = 0.0005

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_SKETCH_GROUPS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, non-finite, exact distinct and blank counts, and its maximum string length.

    All statistics are derived from one table of value counts, so the input is scanned once.
    """
    stack_args = [
        expr
        for field in df.schema
        for expr in (F.lit(field.name), *_typed_value_columns(field))
    ]
    values = df.select(F.stack(F.lit(len(df.columns)), *stack_args)).toDF(
        "column_name", "text", "real", "whole"
    )
    zero_counts = _values_to_df(df, "column_name", df.columns).withColumn(
        "count", F.lit(0)
    )
    value_counts = union_all([values.groupBy(*values.columns).count(), zero_counts])

    is_null = F.col("text").isNull() & F.col("real").isNull() & F.col("whole").isNull()
    is_string = F.col("column_name").isin(get_columns_of_type(df.schema, StringType))
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        _sum_counts_where(is_null).alias("null_rows"),
        _sum_counts_where(F.col("real").isNotNull() & ~is_finite("real")).alias(
            "non_finite_rows"
        ),
        F.count_if(~is_null).alias("distinct_values"),
        F.when(is_string, _sum_counts_where(F.trim("text") == "")).alias("blank_rows"),
        F.max(F.length("text")).alias("max_length"),
    )


def quantiles_by_label(
    history: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles per feature and label, using sketches merged across tasks."""
    values = history.select(
        "is_fraud", F.posexplode(feature_array()).alias("index", "value")
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    ).alias("pct", "estimate")
    feature = F.get(F.lit(list(FEATURES)), "index").alias("feature")
    quantiles = _compute_quantile_sketches(
        values, ["is_fraud", "index"], [pct / 100 for pct in percentiles]
    ).select("*", estimates)
    return quantiles.select(
        feature, "is_fraud", "pct", F.col("n").alias("row_count"), "estimate"
    )


def equal_frequency_cuts(
    df: DataFrame, features: Sequence[str] = FEATURES, num_bins: int = DRIFT_BINS
) -> DataFrame:
    """Return the `least` and `greatest` finite value and the equal-frequency bin `cuts` for each feature `index`.

    Cut k is the exact value at rank ceil(k * n / num_bins), computed without a full sort. A sketch first gives
    lower and upper bounds for each cut. Values in the gaps between those intervals are collapsed into buckets,
    which preserves ranks and leaves only a small fraction of the values to sort. If a cut falls in a collapsed
    bucket, the computation is retried with wider bounds.
    """
    values = _explode_finite_values(df, features)
    margin = _SKETCH_ERROR
    while True:
        cuts = materialize(_compute_exact_cuts(values, num_bins, margin), "cuts")
        if cuts.filter("in_lump").isEmpty():
            return cuts.drop("in_lump")
        margin = 4 * abs(margin)


def feature_drift(
    base: DataFrame, live: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's population stability index over `base` deciles, and the out-of-range share of `live`."""
    value = F.col("value")
    bin_index = sum(
        (value > F.col("cuts")[i]).cast("int") for i in range(DRIFT_BINS - 1)
    )
    is_out_of_range = ~value.between(F.col("least"), F.col("greatest"))
    counts = (
        union_with_label(
            "side",
            base=_explode_finite_values(base, features),
            live=_explode_finite_values(live, features),
        )
        # Small enough to broadcast: one row per feature.
        .join(F.broadcast(equal_frequency_cuts(base, features)), "index", "left")
        .groupBy(
            "index",
            "side",
            F.zeroifnull(bin_index).alias("bin"),
            is_out_of_range.alias("outside"),
        )
        .count()
    )
    all_bins = _values_to_df(base, "index", range(len(features))).withColumn(
        "bin", F.explode(F.lit([*range(DRIFT_BINS)]))
    )
    histogram = union_all([counts, all_bins]).groupBy("index", "bin")
    histogram = histogram.agg(
        *(
            _sum_counts_where(F.col("side") == side).alias(side)
            for side in ("base", "live")
        ),
        _sum_counts_where(F.col("outside")).alias("outside"),
    )
    base_share, live_share = (
        (F.col(side) + 0.5)
        / (F.sum(side).over(Window.partitionBy("index")) + 0.5 * DRIFT_BINS)
        for side in ("base", "live")
    )
    is_comparable = (F.sum("base") > 0) & (F.sum("live") > 0)
    return (
        histogram.withColumn(
            "term", (live_share - base_share) * F.ln(live_share / base_share)
        )
        .groupBy(F.get(F.lit(list(features)), "index").alias("feature"))
        .agg(
            F.sum("base").alias("base_rows"),
            F.sum("live").alias("live_rows"),
            F.when(is_comparable, F.sum("term")).alias("stability_index"),
            F.when(is_comparable, F.sum("outside") / F.sum("live")).alias(
                "outside_share"
            ),
        )
    )


def _compute_quantile_sketches(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute the count `n`, the `least` and `greatest` value and the approximate `quantiles` for each key."""
    value = F.col("value")
    summary_aggs = (F.sum("n"), F.min("least"), F.max("greatest"))
    grouped = values.withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    ).groupBy(*keys, "group")
    partial_sketches = grouped.agg(
        F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("n"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE), F.lit(list(probabilities))
    )
    return (
        partial_sketches.groupBy(*keys)
        .agg(quantiles, *summary_aggs)
        .toDF(*keys, "quantiles", "n", "least", "greatest")
    )


def _compute_exact_cuts(values: DataFrame, num_bins: int, margin: float) -> DataFrame:
    value = F.col("value")
    probabilities = [
        min(1.0, max(0.0, k / num_bins + offset))
        for k in range(1, num_bins)
        for offset in (-margin, margin)
    ]
    # Small enough to broadcast: one row per feature.
    sketches = F.broadcast(
        materialize(
            _compute_quantile_sketches(values, ["index"], probabilities), "brackets"
        )
    )

    cut_bounds = [
        (F.col("quantiles")[i], F.col("quantiles")[i + 1])
        for i in range(0, len(probabilities), 2)
    ]
    # A collapsed bucket is keyed by the nearest bound below it; `beyond` separates it from values equal to that bound.
    bucket_key = F.coalesce(
        *(
            F.when(value >= low, F.least(value, high))
            for low, high in reversed(cut_bounds)
        ),
        "least",
    )
    buckets = values.join(sketches, "index").groupBy(
        "index", bucket_key.alias("nearest"), (value > bucket_key).alias("beyond")
    )
    counts = buckets.agg(
        F.min(value).alias("value"),
        F.count("*").alias("count"),
        F.max(value).alias("last"),
    )
    ranked = with_running_aggregates(
        materialize(counts, "value-counts"),
        ["index"],
        "value",
        before={"below": sum_aggregate("count")},
    )

    def count_cuts_up_to(rank: str) -> Column:
        return F.expr(f"least(({rank}) * {num_bins} DIV n, {num_bins - 1})")

    bucket_cuts = F.array_repeat(
        value,
        (count_cuts_up_to("below + count") - count_cuts_up_to("below")).cast("int"),
    )
    return (
        ranked.join(sketches, "index")
        .withColumn("cut", F.explode(bucket_cuts))
        .groupBy("index", "least", "greatest")
        .agg(
            F.sort_array(F.collect_list("cut")).alias("cuts"),
            F.bool_or(F.col("last") > value).alias("in_lump"),
        )
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _typed_value_columns(field: StructField) -> list[Column]:
    """Return string, double and bigint columns, populating only the one that holds the field's value losslessly."""
    value = F.col(field.name)
    string_col = F.lit(None)
    double_col = F.lit(None)
    bigint_col = F.lit(None)
    match field.dataType:
        case StringType():
            string_col = value
        case DoubleType():
            double_col = value
        case TimestampType():
            bigint_col = F.unix_micros(value)
        case DateType():
            bigint_col = F.unix_date(value)
        case _:
            bigint_col = value
    return [
        string_col.cast("string"),
        double_col.cast("double"),
        bigint_col.cast("bigint"),
    ]


def _values_to_df(reference_df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return create_placeholder_row(reference_df).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def _explode_finite_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(
        F.posexplode(feature_array(features)).alias("index", "value")
    ).filter(is_finite("value"))
