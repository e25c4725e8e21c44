"""Model scoring and prediction for transactions and change messages.

Predictions are added directly to each row, so no join or shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import all_finite
from cardsieve.functions.verdicts import is_fraud, verdict
from cardsieve.operators.changes import accepted_messages, normalize
from cardsieve.operators.features import (
    ENGINEERED_FEATURES,
    ENGINEERED_SOURCE_COLUMNS,
    with_engineered_inputs,
)
from cardsieve.operators.forest import Forest
from cardsieve.operators.validation import split_scorable
from cardsieve.schemas import FEATURES, TIME_COLUMN


class Scorer(Protocol):
    """The model interface used by jobs, implemented by `Forest` and `PipelineScorer`."""

    @property
    def inputs(self) -> Sequence[str]:
        """The transaction columns that the model reads."""

    def score(self, df: DataFrame, name: str = "fraud_probability") -> DataFrame:
        """Add the probability of fraud as column `name`; null for a row whose features are not all finite."""


@dataclass(frozen=True)
class PipelineScorer:
    """Scores with a fitted MLlib pipeline that ends in a binary classifier."""

    model: PipelineModel

    @property
    def features(self) -> list[str]:
        """The columns of the model's feature vector, in order."""
        return next(
            stage for stage in self.model.stages if isinstance(stage, VectorAssembler)
        ).getInputCols()

    @property
    def inputs(self) -> Sequence[str]:
        """The transaction columns that the model reads."""
        return ENGINEERED_SOURCE_COLUMNS if self._is_engineered else self.features

    @property
    def _is_engineered(self) -> bool:
        return self.features == list(ENGINEERED_FEATURES)

    def score(self, df: DataFrame, name: str = "fraud_probability") -> DataFrame:
        """Add the probability of fraud as column `name`; null for a row whose features are not all finite."""
        # Back up the original columns, as their names may collide with the pipeline's inputs and outputs.
        backup_columns = {
            column: f"_own_{column}" for column in df.columns if column != name
        }
        input_df = df.withColumns(
            {backup: F.col(column) for column, backup in backup_columns.items()}
        )
        if self._is_engineered:
            input_df = with_engineered_inputs(input_df)

        # MLlib fails on missing features, so fill them with zeros and set those rows' scores to null afterwards.
        numeric_features = [
            feature for feature in self.features if feature in input_df.columns
        ]
        input_df = input_df.withColumn("_finite", all_finite(numeric_features)).fillna(
            0, numeric_features
        )
        predictions_df = self.model.transform(input_df.drop("features", "prediction"))
        probability = F.when(F.col("_finite"), vector_to_array("probability")[1])
        return predictions_df.select(*backup_columns.values(), probability).toDF(
            *backup_columns, name
        )


def predict(df: DataFrame, scorer: Scorer, name: str = "prediction") -> DataFrame:
    """Add `fraud_probability`, and the predicted label (0 or 1) as column `name`."""
    return scorer.score(df).withColumn(name, verdict())


def score_transactions(transactions_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Normalize and score source rows for the scored table, keeping `fraud_probability` alongside `is_fraud`."""
    return predict(normalize(transactions_df), scorer, "is_fraud")


def score_messages(
    messages: DataFrame, scorer: Scorer, fields: Sequence[str] = ()
) -> DataFrame:
    """Score the accepted messages, adding `is_fraud`. Only `fields` and those needed for scoring are decoded."""
    return predict(
        accepted_messages(messages, [*scorer.inputs, *fields]), scorer, "is_fraud"
    )


def find_changed_predictions(scored_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore rows with `scorer` and return those whose stored prediction differs or is missing."""
    stored_df = scored_df.filter(all_finite(FEATURES)).withColumnRenamed(
        "is_fraud", "old_verdict"
    )
    return (
        predict(stored_df, scorer, "new_verdict")
        .filter(~F.col("old_verdict").eqNullSafe(F.col("new_verdict")))
        .select(
            "trans_num",
            TIME_COLUMN,
            "amt",
            "old_verdict",
            "new_verdict",
            "fraud_probability",
        )
    )


def explain_flagged(transactions_df: DataFrame, forest: Forest) -> DataFrame:
    """Return flagged transactions with each score decomposed into the baseline and per-feature contributions."""
    scorable_df, _ = split_scorable(transactions_df.select("trans_num", *forest.inputs))
    flagged_df = predict(scorable_df, forest, "is_fraud").filter(is_fraud())
    return forest.explain(flagged_df).drop("is_fraud", *forest.inputs)
