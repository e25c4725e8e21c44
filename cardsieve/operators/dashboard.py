"""Queries for the four dashboard panels and their historical metrics.

The lookback window has no upper bound, so rows with future timestamps caused by clock skew remain visible.
`as_of` defaults to the current time.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampType

from cardsieve.functions.clock import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    floor_to,
    hour_bucket,
    timestamp_literal,
    utc_date,
    window_start,
)
from cardsieve.functions.verdicts import case_counts, case_rate, is_fraud
from cardsieve.operators.frames import conform_to_schema, union_all, union_with_label
from cardsieve.schemas import SCORED_SCHEMA, TIME_COLUMN, build_schema

LOOKBACK = timedelta(hours=24)
LATEST_ROWS = 10
LATEST_COLUMNS = ("trans_num", "cc_num", "amt", "category", "city", "state")
PANELS_SCHEMA = build_schema(
    panel=StringType(),
    txn_time=TimestampType(),
    trans_num=StringType(),
    value=DoubleType(),
)
DETAILED_PANELS_SCHEMA = build_schema(
    panel=StringType(),
    txn_time=TimestampType(),
    value=DoubleType(),
    **{name: SCORED_SCHEMA[name].dataType for name in LATEST_COLUMNS},
)


def filter_lookback_window(
    scored: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    *,
    inclusive: bool = False
) -> DataFrame:
    """Return the rows after the window start, pruning earlier partitions if the table is partitioned by date."""
    start = window_start(as_of, lookback)
    if "txn_date" in scored.columns:
        scored = scored.filter(F.col("txn_date") >= utc_date(start))
    return scored.filter(
        F.col(TIME_COLUMN) >= start if inclusive else F.col(TIME_COLUMN) > start
    )


def fraud_cases(scored: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single row with the number of flagged transactions in the last 24 hours."""
    return (
        filter_lookback_window(scored, as_of)
        .filter(is_fraud())
        .agg(F.count("*").alias("fraud_cases"))
    )


def fraud_rate(scored: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single row with the percentage of transactions flagged in the last 24 hours; null for an empty window."""
    return filter_lookback_window(scored, as_of).agg(*case_counts()).select(case_rate())


def fraud_per_hour(scored: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count flagged transactions per clock hour, in chronological order.

    Unlike in `fraud_cases` and `fraud_rate`, the window start is inclusive.
    """
    return (
        filter_lookback_window(scored, as_of, inclusive=True)
        .filter(is_fraud())
        .groupBy(hour_bucket(TIME_COLUMN).alias("txn_hour"))
        .agg(F.count("*").alias("fraud_count"))
        .orderBy("txn_hour")
    )


def latest_fraud(
    scored: DataFrame, limit: int = LATEST_ROWS, columns: Sequence[str] = LATEST_COLUMNS
) -> DataFrame:
    """Return the latest flagged transactions across all dates. Null timestamps sort first so they get noticed."""
    sort_order = [F.desc_nulls_first(TIME_COLUMN), *map(F.asc_nulls_last, columns)]
    return (
        scored.filter(is_fraud())
        .select(*columns, TIME_COLUMN)
        .orderBy(*sort_order)
        .limit(limit)
    )


def build_panels(
    scored: DataFrame,
    as_of: datetime | None = None,
    load_full_history: Callable[[], DataFrame] | None = None,
    schema: StructType = PANELS_SCHEMA,
) -> DataFrame:
    """Compute the four panels as of the same time and union them into one DataFrame conforming to `schema`.

    The latest-cases panel covers all dates, but older ones are scanned only if the window has too few cases. If
    `load_full_history` is given, `scored` only needs the window and the flagged rows with a null timestamp.
    """
    as_of = as_of or datetime.now(UTC)
    is_undated = F.col(
        "txn_date" if "txn_date" in scored.columns else TIME_COLUMN
    ).isNull()
    candidates = scored.filter(is_undated).unionByName(
        filter_lookback_window(scored, as_of)
    )
    if candidates.filter(is_fraud()).limit(LATEST_ROWS).count() < LATEST_ROWS:
        candidates = load_full_history() if load_full_history else scored
    detail_cols = [name for name in LATEST_COLUMNS if name in schema.names]
    panels = union_with_label(
        "panel",
        cases=fraud_cases(scored, as_of).toDF("value"),
        rate=fraud_rate(scored, as_of).toDF("value"),
        hourly=fraud_per_hour(scored, as_of).toDF("txn_time", "value"),
        latest=latest_fraud(candidates, columns=detail_cols).withColumnRenamed(
            TIME_COLUMN, "txn_time"
        ),
    )
    return conform_to_schema(panels, schema)


def rolling_metrics_by_hour(
    scored: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Compute the rolling 24-hour fraud count and rate at each full hour from `start_time` to `end_time`.

    Rows are pre-aggregated by hour, so only the hourly counts are exploded into their 24 overlapping windows.
    """
    hours_per_window = LOOKBACK // timedelta(hours=1)
    hourly_counts = (
        filter_lookback_window(scored, start_time)
        .filter(F.col(TIME_COLUMN) <= timestamp_literal(end_time))
        .groupBy(
            floor_to(
                F.unix_micros(TIME_COLUMN) + (MICROS_PER_HOUR - 1), MICROS_PER_HOUR
            ).alias("hour_end")
        )
        .agg(*case_counts())
    )
    window_ends = F.sequence(
        "hour_end",
        F.col("hour_end") + (hours_per_window - 1) * MICROS_PER_HOUR,
        F.lit(MICROS_PER_HOUR),
    )
    start_micros = to_epoch_micros(start_time)
    end_micros = to_epoch_micros(end_time)
    hour_spine = scored.sparkSession.range(
        start_micros + -start_micros % MICROS_PER_HOUR,
        end_micros + 1,
        MICROS_PER_HOUR,
        1,
    ).toDF("as_of")
    return (
        union_all(
            [hourly_counts.withColumn("as_of", F.explode(window_ends)), hour_spine]
        )
        .filter(F.col("as_of").between(start_micros, end_micros))
        .groupBy(F.timestamp_micros("as_of").alias("as_of"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "fraud_cases")
            )
        )
        .select("*", case_rate())
    )
