"""Model evaluation metrics. Inputs have the label `is_fraud` (0 or 1) and a prediction or a score."""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import purchase_amount, total, uniform_draw
from cardsieve.functions.text import normalize_category
from cardsieve.functions.verdicts import is_fraud
from cardsieve.operators.frames import create_placeholder_row, union_all
from cardsieve.operators.ordered import with_running_aggregates, sum_aggregate
from cardsieve.operators.scoring import Scorer, predict
from cardsieve.operators.training_data import ROW_KEY, SEED, class_count_aggregates
from cardsieve.schemas import FEATURES
from cardsieve.scratch import materialize

# Scores are compared to nine decimals, so that floating-point error from tree summation order cannot break ties.
_SCORE_SCALE = 10**9

# Feature values are permuted within random groups of about this many rows.
_SHUFFLE_GROUP_ROWS = 1_000


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per label and prediction, sorted by both. Empty cells are omitted."""
    group_cols = ["is_fraud", "prediction"]
    return (
        predictions.groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*group_cols)
    )


def classification_metrics(prediction_col: str = "prediction") -> list[Column]:
    """Return aggregates for `accuracy`, `fraud_precision`, `fraud_recall` and `f1`; each is null when undefined."""
    predicted_positives = F.count_if(F.col(prediction_col) == 1)
    actual_positives = F.count_if(is_fraud())
    true_positives = F.count_if(is_fraud() & (F.col(prediction_col) == 1))
    return [
        accuracy(prediction_col),
        F.try_divide(true_positives, predicted_positives).alias("fraud_precision"),
        F.try_divide(true_positives, actual_positives).alias("fraud_recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    ]


def accuracy(prediction_col: str = "prediction") -> Column:
    """Return an aggregate for the fraction of non-null predictions that match the label."""
    return F.avg((F.col(prediction_col) == F.col("is_fraud")).cast("int")).alias(
        "accuracy"
    )


def metrics_by_category(predictions: DataFrame) -> DataFrame:
    """Compute classification metrics per category, plus an overall row with scope 'all'."""
    normalized = predictions.select(
        normalize_category().alias("category"), "is_fraud", "prediction"
    )
    # The unlabelled placeholder affects no metric, but makes the rollup emit the overall row for empty input.
    return (
        union_all([normalized, create_placeholder_row(normalized)])
        .rollup("category")
        .agg(
            F.when(F.grouping("category") == 1, "all")
            .otherwise("category")
            .alias("scope"),
            F.count("is_fraud").alias("row_count"),
            *classification_metrics(),
        )
        .filter((F.col("scope") == "all") | (F.col("row_count") > 0))
        .select(
            "scope",
            "category",
            "row_count",
            "accuracy",
            "fraud_precision",
            "fraud_recall",
            "f1",
        )
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute confusion counts and the missed and wrongly blocked amounts for each threshold from 1% to 99%.

    Rows are pre-aggregated into 1% score bands, so only the bands are exploded across the thresholds.
    """
    bands = scores.groupBy(
        F.ceil(_scaled_score() / (_SCORE_SCALE // 100)).alias("band"), "is_fraud"
    ).agg(F.count("*").alias("rows"), F.sum(purchase_amount()).alias("amount"))
    is_flagged = F.col("band") > F.col("threshold_pct")
    outcomes = {
        "true_positives": is_flagged & is_fraud(),
        "false_positives": is_flagged & ~is_fraud(),
        "false_negatives": ~is_flagged & is_fraud(),
        "true_negatives": ~is_flagged & ~is_fraud(),
    }
    return (
        union_all([bands, create_placeholder_row(bands)])
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
            total(F.when(outcomes["false_negatives"], F.col("amount"))).alias(
                "missed_amt"
            ),
            total(F.when(outcomes["false_positives"], F.col("amount"))).alias(
                "blocked_amt"
            ),
        )
    )


def ranking_metrics(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and average precision, without binning or pairwise comparisons."""
    score_counts = scores.groupBy(*group_cols, _scaled_score().alias("level")).agg(
        *class_count_aggregates()
    )
    higher_score_aggs = {
        "frauds_above": sum_aggregate("frauds"),
        "legitimate_above": sum_aggregate("legitimate"),
    }
    ranked = with_running_aggregates(
        materialize(score_counts, "score-levels"),
        group_cols,
        "level",
        after=higher_score_aggs,
    )

    frauds = F.col("frauds")
    legitimate = F.col("legitimate")
    concordant_pairs = legitimate * (F.col("frauds_above") + frauds / 2)
    true_positives = frauds + F.col("frauds_above")
    precision = true_positives / (
        true_positives + legitimate + F.col("legitimate_above")
    )
    return ranked.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum(frauds)).alias("frauds"),
        F.zeroifnull(F.sum(legitimate)).alias("legitimate"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(frauds).cast("double") * F.sum(legitimate)
        ).alias("roc_area"),
        F.try_divide(F.sum(frauds * precision), F.sum(frauds)).alias(
            "average_precision"
        ),
    )


def calibration(scores: DataFrame) -> DataFrame:
    """Calibrate score bands 0 to 99 by fitting an isotonic (non-decreasing) regression to observed fraud rates."""
    band = F.least(F.floor(_scaled_score() / (_SCORE_SCALE // 100)), F.lit(99)).cast(
        "int"
    )
    counts = scores.groupBy(band.alias("score_band")).agg(
        F.count("*").alias("row_count"), F.count_if(is_fraud()).alias("frauds")
    )
    bands = materialize(counts, "score-bands")
    if bands.isEmpty():
        return bands.withColumn("calibrated_probability", F.lit(None).cast("double"))

    points = bands.withColumns(
        {
            "x": F.col("score_band").cast("double"),
            "y": F.col("frauds") / F.col("row_count"),
        }
    )
    isotonic = IsotonicRegression(
        featuresCol="x",
        labelCol="y",
        weightCol="row_count",
        predictionCol="calibrated_probability",
    )
    return isotonic.fit(points).transform(points).drop("x", "y")


def permutation_importance(
    df: DataFrame, scorer: Scorer, seed: int = SEED
) -> DataFrame:
    """Compute the drop in balanced accuracy when each feature's values are permuted across rows.

    Rows are assigned to random groups and randomly ordered within each. Every row then takes the next row's
    value, wrapping around at the end. This cyclic shift is a true permutation of the whole column, and needs
    neither a global sort nor a join.
    """
    num_groups = max(1, df.count() // _SHUFFLE_GROUP_ROWS)
    randomized = df.select(
        "is_fraud",
        F.struct(*FEATURES).alias("own"),
        uniform_draw(seed, ROW_KEY).alias("draw"),
    )
    group_window = Window.partitionBy(F.floor(F.col("draw") * num_groups)).orderBy(
        "draw"
    )
    paired = randomized.withColumn(
        "lent",
        F.coalesce(F.lead("own").over(group_window), F.first("own").over(group_window)),
    )

    # Score each row once unchanged, as the baseline, and once per permuted feature.
    trials = paired.withColumn("shuffled", F.explode(F.lit(["nothing", *FEATURES])))
    feature_cols = (
        F.when(F.col("shuffled") == name, F.col("lent")[name])
        .otherwise(F.col("own")[name])
        .alias(name)
        for name in FEATURES
    )
    predictions = predict(trials.select("shuffled", "is_fraud", *feature_cols), scorer)
    recalls = predictions.groupBy("shuffled", "is_fraud").agg(accuracy())

    def balanced_accuracy(permuted_feature: str) -> Column:
        recall = F.when(F.col("shuffled") == permuted_feature, F.col("accuracy"))
        return F.when(F.count(recall) == 2, F.avg(recall))

    return (
        recalls.agg(
            balanced_accuracy("nothing").alias("base_quality"),
            *(balanced_accuracy(name).alias(name) for name in FEATURES),
        )
        .unpivot("base_quality", list(FEATURES), "feature", "shuffled_quality")
        .withColumn("importance", F.col("base_quality") - F.col("shuffled_quality"))
        .select("feature", "base_quality", "shuffled_quality", "importance")
    )


def _scaled_score() -> Column:
    return F.floor(F.col("fraud_probability") * _SCORE_SCALE + 0.5)
