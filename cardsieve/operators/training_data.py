"""Cleaning, counting, sampling and balancing labelled history."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import all_finite, all_present, is_finite, uniform_draw
from cardsieve.functions.text import concat_matching_names
from cardsieve.functions.verdicts import is_fraud
from cardsieve.operators.skew import with_duplicate_index
from cardsieve.schemas import FEATURES

SEED = 42
ROW_KEY = ("row_id",)


class EmptyClassError(ValueError):
    """The history lacks frauds or legitimate rows, so nothing can be learned from it."""


@dataclass(frozen=True)
class ClassCounts:
    frauds: int
    legitimate: int

    def __add__(self, other: Self) -> Self:
        return ClassCounts(
            self.frauds + other.frauds, self.legitimate + other.legitimate
        )

    def __sub__(self, other: Self) -> Self:
        return ClassCounts(
            self.frauds - other.frauds, self.legitimate - other.legitimate
        )

    @property
    def total(self) -> int:
        return self.frauds + self.legitimate

    @property
    def has_both(self) -> bool:
        return self.frauds > 0 and self.legitimate > 0

    @property
    def balanced_total(self) -> int:
        """The number of rows to expect after balancing."""
        return self.frauds + min(self.frauds, self.legitimate)

    def require_both(self) -> None:
        if not self.has_both:
            raise EmptyClassError(
                f"training needs both classes, but found {self.frauds} fraud and {self.legitimate} legitimate rows"
            )


def select_training_columns(
    history: DataFrame, keep: Sequence[str] = ROW_KEY
) -> DataFrame:
    """The `keep` columns, the features and the label; nothing that identifies a person."""
    return history.select(*keep, *FEATURES, "is_fraud")


def drop_incomplete(history: DataFrame) -> DataFrame:
    """The rows with a label and no null or NaN feature. Gaps in other columns don't matter."""
    return history.filter(all_present([*FEATURES, "is_fraud"]))


def filter_by_labels(history: DataFrame, *labels: int) -> DataFrame:
    """The rows that have one of the labels."""
    return history.filter(F.col("is_fraud").isin(*labels))


def filter_usable_rows(history: DataFrame) -> DataFrame:
    """The rows that a model can learn from or be tested on: label 0 or 1, and finite features."""
    return filter_by_labels(history, 0, 1).filter(all_finite(FEATURES))


def unusable_columns() -> Column:
    """The columns that keep a row from being usable, joined by commas; null for a usable row."""
    faults = {name: ~is_finite(name) for name in FEATURES}
    faults["is_fraud"] = F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1)
    return concat_matching_names(faults)


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Give each row a `row_id` of its own, by which it is drawn and laid out: a hash of its values and copy number."""
    return (
        with_duplicate_index(rows)
        .withColumn("row_id", F.xxhash64(*rows.columns, "copy"))
        .drop("copy")
    )


def compute_class_distribution(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per label, and their `share` within each group of `by`."""
    counts = history.groupBy(*by, "is_fraud").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy(*by))
    )


def class_count_aggregates() -> list[Column]:
    """Aggregates: the numbers of `frauds` and of `legitimate` rows."""
    return [
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(F.col("is_fraud") == 0).alias("legitimate"),
    ]


def compute_class_ratio(history: DataFrame) -> DataFrame:
    """One row: both class counts, from one pass, and the share of legitimate rows that would balance them."""
    counts = history.agg(*class_count_aggregates()).toDF(
        "fraud_count", "non_fraud_count"
    )
    return counts.withColumn("fraction", F.try_divide("fraud_count", "non_fraud_count"))


def count_classes(history: DataFrame) -> ClassCounts:
    """Count both classes now."""
    return ClassCounts(*history.agg(*class_count_aggregates()).first())


def sample_rows(
    rows: DataFrame, fraction: float, seed: int = SEED, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Keep each row with probability `fraction`. The same seed picks the same keys in any layout."""
    return rows.filter(uniform_draw(seed, key) < fraction)


def balance_classes(
    history: DataFrame,
    seed: int = SEED,
    key: Sequence[str] = ROW_KEY,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Every fraud, and legitimate rows drawn at random until there are about as many.

    Both classes come out of one filter, so the table is scanned once and not shuffled. Pass `counts` if they
    are known already.
    """
    counts = counts or count_classes(history)
    counts.require_both()
    drawn = uniform_draw(seed, key) < counts.frauds / counts.legitimate
    return filter_by_labels(history, 0, 1).filter(is_fraud() | drawn)


def with_class_weight(history: DataFrame, counts: ClassCounts) -> DataFrame:
    """Add the `class_weight` with which the two classes of `counts` weigh the same."""
    counts.require_both()
    class_rows = F.when(is_fraud(), counts.frauds).otherwise(counts.legitimate)
    return history.withColumn("class_weight", F.lit(counts.total / 2) / class_rows)


def preview(rows: DataFrame, count: int, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """The first rows by key, for a check by eye."""
    # The coalesce keeps later steps above the limit. Pushed below it, they would turn a top-k into a full sort.
    return rows.orderBy(*key).limit(count).coalesce(1)
