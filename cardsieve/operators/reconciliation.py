"""Reconciliation of the scored table against the source table and labels. IDs are compared exactly."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import hour_bucket, utc_date
from cardsieve.functions.verdicts import is_fraud
from cardsieve.operators.evaluation import accuracy
from cardsieve.operators.frames import union_with_label
from cardsieve.operators.ordered import with_running_aggregates, sum_aggregate
from cardsieve.operators.skew import skew_join
from cardsieve.operators.training_data import filter_by_labels
from cardsieve.schemas import TIME_COLUMN
from cardsieve.scratch import materialize


def missed_rows(raw_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return source rows whose ID is missing from the scored table, including rows with a null ID."""
    return skew_join(raw_df, _get_scored_ids(scored_df), ["trans_num"], "left_anti")


def find_mismatches(raw_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return IDs that appear in only one table, or whose amounts or row counts differ.

    The tables are unioned and aggregated rather than joined, so duplicate IDs cannot cause join fan-out.
    """
    combined_df = union_with_label(
        "side",
        raw=raw_df.select("trans_num", "amt"),
        scored=scored_df.select("trans_num", "amt"),
    )
    amount_counts_df = (
        combined_df.dropna(subset="trans_num")
        .groupBy("trans_num", "amt")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in ("raw", "scored")
            )
        )
    )
    raw_count = F.col("raw_rows")
    scored_count = F.col("scored_rows")
    id_counts_df = amount_counts_df.groupBy("trans_num").agg(
        F.sum(raw_count).alias("raw_rows"),
        F.sum(scored_count).alias("scored_rows"),
        F.bool_or((raw_count == 0) | (scored_count == 0)).alias("one_sided_amount"),
    )
    status = (
        F.when(scored_count == 0, "not_scored")
        .when(raw_count == 0, "not_in_source")
        .when(F.col("one_sided_amount"), "amount_differs")
        .when(raw_count != scored_count, "count_differs")
    )
    return id_counts_df.select(
        "trans_num", status.alias("status"), raw_count, scored_count
    ).dropna(subset="status")


def find_scoring_outages(raw_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return runs of hours in which most transactions went unscored. Hours with no transactions do not end a run."""
    transactions_df = raw_df.select(
        "trans_num", hour_bucket(TIME_COLUMN).alias("hour")
    ).dropna()
    hourly_df = (
        skew_join(
            transactions_df,
            _get_scored_ids(scored_df).withColumn("stored", F.lit(True)),
            ["trans_num"],
        )
        .groupBy("hour")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("stored").isNull()).alias("missed_rows"),
        )
        .withColumn("lit", (2 * F.col("missed_rows") <= F.col("raw_rows")).cast("int"))
    )
    return (
        with_running_aggregates(
            materialize(hourly_df, "hours"),
            [],
            "hour",
            before={"lit_hours_before": sum_aggregate("lit")},
        )
        .filter(F.col("lit") == 0)
        .groupBy("lit_hours_before")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("dark_hours"),
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("missed_rows").alias("missed_rows"),
        )
        .drop("lit_hours_before")
    )


def join_stored_predictions(
    df: DataFrame, scored_df: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Add the stored `prediction` for each row's ID. If stored predictions conflict, fraud takes precedence."""
    predictions_df = (
        filter_by_labels(scored_df, 0, 1)
        .groupBy("trans_num")
        .agg(F.max("is_fraud").alias("prediction"))
    )
    return skew_join(df, predictions_df, ["trans_num"], how)


def compute_daily_metrics(history_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute daily metrics comparing stored predictions with the ground-truth labels that arrived later."""
    labelled_df = filter_by_labels(history_df, 0, 1).select(
        "trans_num", "is_fraud", utc_date(TIME_COLUMN).alias("txn_date")
    )
    is_flagged = F.col("prediction") == 1
    return (
        join_stored_predictions(labelled_df, scored_df, "left")
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("labelled_rows"),
            F.count_if(is_flagged.isNull()).alias("unscored_rows"),
            F.count_if(is_fraud() & is_flagged).alias("caught"),
            F.count_if(is_fraud() & ~is_flagged).alias("missed"),
            F.count_if(~is_fraud() & is_flagged).alias("false_alarms"),
            accuracy(),
        )
    )


def deduplicate_with_counts(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate on `key_columns`, recording the number of original rows in `copies`.

    Existing `copies` counts are summed, with null counting as 1. Other columns come from an arbitrary duplicate.
    """
    other_columns = [
        name for name in df.columns if name not in (*key_columns, "copies")
    ]
    return df.groupBy(*key_columns).agg(
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
        *(F.first(name).alias(name) for name in other_columns),
    )


def _get_scored_ids(scored_df: DataFrame) -> DataFrame:
    return scored_df.select("trans_num").dropna().distinct()
