"""Drill-down reports on the scored table that complement the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import utc_date
from cardsieve.functions.numbers import purchase_amount, total
from cardsieve.functions.text import normalize_category, normalize_state
from cardsieve.functions.verdicts import case_counts, case_rate, is_fraud
from cardsieve.schemas import TIME_COLUMN

# A sketch has 2^15 registers, which gives a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def compute_fraud_breakdown(scored_df: DataFrame) -> DataFrame:
    """Compute the flagged count, rate and amount by category and state, with subtotals and a grand total.

    The input is pre-aggregated so the cube does not replicate every row for each grouping set.
    """
    aggregated_df = scored_df.groupBy(
        normalize_category().alias("category"), normalize_state().alias("state")
    ).agg(
        *case_counts(),
        total(F.when(is_fraud(), purchase_amount())).alias("flagged_amt"),
    )
    scope = F.get(
        F.lit(["category_state", "category", "state", "all"]),
        F.grouping_id().cast("int"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("row_count", "fraud_cases", "flagged_amt")
    )
    return (
        aggregated_df.cube("category", "state")
        .agg(scope.alias("scope"), *sums)
        .select(
            "scope",
            "category",
            "state",
            "row_count",
            "fraud_cases",
            case_rate(),
            "flagged_amt",
        )
    )


def get_top_merchants(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` merchants by flagged transaction count, breaking ties by name.

    Spark also applies the rank limit before the shuffle, so no single task ranks all of a day's merchants.
    """
    rank_window = Window.partitionBy("txn_date").orderBy(
        F.desc("fraud_cases"), "merchant"
    )
    return (
        scored_df.dropna(subset=["merchant", TIME_COLUMN])
        .groupBy(utc_date(TIME_COLUMN).alias("txn_date"), "merchant")
        .agg(
            *case_counts(),
            F.count_distinct(F.when(is_fraud(), F.col("cc_num"))).alias(
                "flagged_cards"
            ),
        )
        .filter(F.col("fraud_cases") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "txn_date", "place", "merchant", "row_count", "fraud_cases", "flagged_cards"
        )
    )


def estimate_active_cards(scored_df: DataFrame) -> DataFrame:
    """Estimate distinct cards and distinct flagged cards for each day and its trailing 7-day window.

    Only one HyperLogLog sketch per day and task is shuffled. The 7-day estimates union the daily sketches.
    """
    card_columns = {
        "cards": F.col("cc_num"),
        "flagged_cards": F.when(is_fraud(), F.col("cc_num")),
    }
    sketches = (
        F.hll_sketch_agg(column, _SKETCH_PRECISION).alias(name)
        for name, column in card_columns.items()
    )
    daily_df = (
        scored_df.dropna(subset=["cc_num", TIME_COLUMN])
        .groupBy(utc_date(TIME_COLUMN).alias("day"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    is_same_day = F.col("day") == F.col("txn_date")
    return (
        daily_df.withColumn(
            "txn_date",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("txn_date")
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
                for name in card_columns
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
                for name in card_columns
            ),
        )
        .dropna(subset="row_count")
    )
