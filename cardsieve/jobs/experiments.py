"""Experiments that train multiple random forests: max depth tuning and backtesting a retraining schedule."""

from collections.abc import Sequence
from datetime import date, datetime, time
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_literal
from cardsieve.jobs.threads import run_concurrently
from cardsieve.operators.evaluation import ranking_metrics
from cardsieve.operators.frames import union_all
from cardsieve.operators.scoring import predict
from cardsieve.operators.training import (
    fit_classifier,
    fit_balanced,
    build_random_forest,
)
from cardsieve.operators.training_data import (
    ROW_KEY,
    SEED,
    ClassCounts,
    balance_classes,
    count_classes,
    class_count_aggregates,
    filter_usable_rows,
)
from cardsieve.schemas import FEATURES, TIME_COLUMN
from cardsieve.scratch import materialize, scratch_folder
from cardsieve.sources.models import save_and_compile, save_model

DEPTHS = (3, 5, 8)
FOLDS = 3

_VALIDATION_REPORT_SCHEMA = "max_depth int, fold int, validation_rows bigint, validation_frauds bigint, roc_area double, is_best boolean"


def tune_max_depth(
    history_df: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate max depth, publish a model with the best depth and return the ROC AUC per depth and fold.

    Fraud occurs in bursts on a card, so folds are grouped by card to prevent leakage between the training and
    validation sets. Ties go to the smallest depth.
    """
    spark = history_df.sparkSession
    fold_column = (
        F.coalesce(F.pmod("cc_num", F.lit(num_folds)), F.lit(0))
        .cast("int")
        .alias("fold")
    )
    labelled_df = filter_usable_rows(history_df).select(
        fold_column, *ROW_KEY, *FEATURES, "is_fraud"
    )
    fold_counts = dict.fromkeys(range(num_folds), ClassCounts(0, 0))
    fold_counts |= {
        fold: ClassCounts(*counts)
        for fold, *counts in labelled_df.groupBy("fold")
        .agg(*class_count_aggregates())
        .collect()
    }
    total_counts = sum(fold_counts.values(), ClassCounts(0, 0))
    total_counts.require_both()

    def score_fold(fold: int) -> DataFrame:
        """Score the validation fold at every depth, scanning the history once for training and once for scoring."""
        train_counts = total_counts - fold_counts[fold]
        balanced_df = materialize(
            balance_classes(
                labelled_df.filter(F.col("fold") != fold), seed, counts=train_counts
            ),
            "balanced",
        )
        scores_df = labelled_df.filter(F.col("fold") == fold)
        for depth in depths:
            model = fit_classifier(
                balanced_df,
                train_counts.balanced_total,
                build_random_forest(seed, depth),
            )
            scores_df = save_and_compile(
                spark, model, scratch_folder(spark, "trial")
            ).score(scores_df, str(depth))
        scores_df = scores_df.unpivot(
            ["fold", "is_fraud"],
            list(map(str, depths)),
            "max_depth",
            "fraud_probability",
        )
        return scores_df.withColumn("max_depth", F.col("max_depth").cast("int"))

    usable_folds = [
        fold
        for fold, counts in fold_counts.items()
        if counts.has_both and (total_counts - counts).has_both
    ]
    auc_by_trial, best_depth = {}, min(depths)
    if usable_folds:
        score_dfs = run_concurrently(
            spark, score_fold, [(fold,) for fold in usable_folds]
        )
        metrics = ranking_metrics(union_all(score_dfs), ["max_depth", "fold"]).collect()
        auc_by_trial = {(row.max_depth, row.fold): row.roc_area for row in metrics}
        best_depth = max(
            sorted(depths),
            key=lambda depth: fmean(auc_by_trial[depth, fold] for fold in usable_folds),
        )

    save_model(
        spark,
        fit_balanced(
            labelled_df,
            build_random_forest(seed, best_depth),
            seed=seed,
            counts=total_counts,
        ),
        model_path,
    )
    report_rows = [
        (
            depth,
            fold,
            counts.total,
            counts.frauds,
            auc_by_trial.get((depth, fold)),
            depth == best_depth,
        )
        for depth in depths
        for fold, counts in fold_counts.items()
    ]
    return spark.createDataFrame(report_rows, _VALIDATION_REPORT_SCHEMA)


def backtest(
    history_df: DataFrame,
    retrain_dates: Sequence[date],
    models_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Run a walk-forward backtest, scoring each retraining period with a model trained only on earlier data.

    Each model is saved in a subdirectory of `models_path` named after its retraining date.
    """
    labelled_df = filter_usable_rows(history_df).select(
        *ROW_KEY, TIME_COLUMN, *FEATURES, "is_fraud"
    )

    def is_before(cutoff: date) -> Column:
        return F.col(TIME_COLUMN) < timestamp_literal(
            datetime.combine(cutoff, time.min)
        )

    def train_and_score(cutoff: date, next_cutoff: date | None) -> DataFrame:
        train_df = labelled_df.filter(is_before(cutoff))
        train_counts = count_classes(train_df)
        model = fit_balanced(train_df, seed=seed, counts=train_counts)
        scorer = save_and_compile(
            history_df.sparkSession, model, f"{models_path}/{cutoff.isoformat()}"
        )
        test_df = labelled_df.filter(
            ~is_before(cutoff) & is_before(next_cutoff)
            if next_cutoff
            else ~is_before(cutoff)
        )
        return predict(test_df, scorer).select(
            *ROW_KEY,
            "is_fraud",
            F.lit(cutoff).alias("model_date"),
            F.lit(train_counts.total).cast("bigint").alias("history_rows"),
            "fraud_probability",
            "prediction",
        )

    cutoffs = sorted(set(retrain_dates))
    return union_all(
        run_concurrently(
            history_df.sparkSession,
            train_and_score,
            zip(cutoffs, [*cutoffs[1:], None], strict=True),
        )
    )
