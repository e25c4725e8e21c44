"""Score thresholding and the fraud aggregates shared by prediction reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.numbers import percent

FLAG_THRESHOLD = 0.5


def verdict(score_column: str = "fraud_probability") -> Column:
    """Return the predicted class: 1 if the score exceeds `FLAG_THRESHOLD`, otherwise 0."""
    return (F.col(score_column) > FLAG_THRESHOLD).cast("int")


def is_fraud() -> Column:
    """Check whether the row is predicted or labelled as fraud. Returns null if `is_fraud` is null."""
    return F.col("is_fraud") == 1


def case_counts() -> list[Column]:
    """Return aggregate expressions for `row_count` (all rows) and `fraud_cases` (fraud rows)."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(is_fraud()).alias("fraud_cases"),
    ]


def case_rate() -> Column:
    """Compute `fraud_rate`: `fraud_cases` as a percentage of `row_count`."""
    return percent(F.col("fraud_cases"), F.col("row_count")).alias("fraud_rate")
