"""Training queries for the random forest and alternative models. Each returns its model's results on held-out rows."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import experiments
from cardsieve.jobs.threads import run_concurrently
from cardsieve.jobs.training import (
    TRAINING_COLUMNS,
    publish_node_table,
    retrain_and_promote,
    train_from_csv,
)
from cardsieve.operators import training
from cardsieve.operators.evaluation import classification_metrics
from cardsieve.operators.scoring import PipelineScorer, predict
from cardsieve.operators.training_data import (
    SEED,
    count_classes,
    filter_usable_rows,
    with_class_weight,
)
from cardsieve.plans.workspace import new_store
from cardsieve.scratch import materialize, scratch_folder
from cardsieve.sources.csv_history import restore_set
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.models import (
    load_scorer,
    save_and_compile,
    save_model,
    save_nodes,
)
from cardsieve.sources.store import TableStore

log = logging.getLogger(__name__)

RETRAINING_DATES = (date(2023, 10, 1), date(2023, 11, 1), date(2023, 12, 1))
HOLDOUT_START = datetime(2024, 1, 21)

_PREDICTION_COLUMNS = ("row_id", "is_fraud", "fraud_probability", "prediction")


def forest_from_csv(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Restore the archived CSV files, run the training job on them and return its test predictions."""
    store = new_store(spark)
    report = train_from_csv(
        *_restore_csv_files(Dataset(spark, sf_dir).csv_archive, store),
        store.path("model"),
        store,
        seed
    )
    return report.predictions.select("file_name", *_PREDICTION_COLUMNS)


def forest_by_header(archive: DataFrame, seed: int = SEED) -> DataFrame:
    """Train on archived CSV files with columns in any order, and score the usable train and test rows.

    Only the features and the label need to be parseable.
    """
    store = new_store(archive.sparkSession)
    report = train_from_csv(
        *_restore_csv_files(archive, store),
        store.path("model"),
        store,
        seed,
        checked=TRAINING_COLUMNS[1:]
    )
    return predict(
        report.training_rows, load_scorer(store.spark, store.path("model"))
    ).union(report.predictions)


def promotion_trial(
    spark: SparkSession, sf_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Retrain with the reviewed labels, and replace a copy of the deployed forest if the new one does better."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    save_nodes(data.read("forest_nodes"), store.path("model"))
    holdout = retrain_and_promote(
        data.train, data.test, holdout_start, store.path("model"), store
    )
    score_columns = "current_probability", "candidate_probability"
    return holdout.select(
        "row_id",
        "is_fraud",
        "training_rows",
        *score_columns,
        "promoted",
        "deployed_probability"
    )


def reloaded_forest(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Fit a forest, overwrite a copy of the deployed one, and score with both the fitted and the reloaded model."""
    data = Dataset(spark, sf_dir)
    model_path = scratch_folder(spark, "model")
    save_nodes(data.read("forest_nodes"), model_path)
    model = training.fit_balanced(data.train, seed=seed)
    save_model(spark, model, model_path)
    predictions = predict(filter_usable_rows(data.test), PipelineScorer(model))
    comparison = load_scorer(spark, model_path).score(
        predictions, "reloaded_probability"
    )
    return comparison.select(*_PREDICTION_COLUMNS, "reloaded_probability")


def forest_nodes(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Retrain the forest, overwrite a copy of the deployed node table and return the new table."""
    data = Dataset(spark, sf_dir)
    model_path = scratch_folder(spark, "model")
    save_nodes(data.read("forest_nodes"), model_path)
    return publish_node_table(data.train, model_path, seed)


def weighted_forest(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the forest on the full training set, using class weights instead of undersampling."""
    data = Dataset(spark, sf_dir)
    class_counts = count_classes(filter_usable_rows(data.train))
    predictions = _save_and_predict_test_set(
        data, training.fit_weighted_forest(data.train, class_counts, seed)
    )
    return with_class_weight(predictions.select(*_PREDICTION_COLUMNS), class_counts)


def engineered_forest(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the forest on hour, category, age and distance instead of raw time and coordinates."""
    data = Dataset(spark, sf_dir)
    return _save_and_predict_test_set(
        data, training.fit_engineered_forest(data.train, seed)
    ).select(*_PREDICTION_COLUMNS)


def logistic_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression baseline to compare the forest against."""
    data = Dataset(spark, sf_dir)
    return _save_and_predict_test_set(data, training.fit_logistic(data.train)).select(
        "row_id", "is_fraud", "fraud_probability"
    )


def boosted_challenger(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Fit boosted trees and set their predictions beside the deployed forest's. Both qualities are logged."""
    data = Dataset(spark, sf_dir)
    challenger = training.fit_balanced(
        data.train, training.build_gbt_classifier(seed), seed=seed
    )
    save_model(spark, challenger, scratch_folder(spark, "model"))

    forest_predictions = predict(
        filter_usable_rows(data.test), data.load_forest(), "forest_prediction"
    )
    predictions = predict(forest_predictions, PipelineScorer(challenger)).select(
        *_PREDICTION_COLUMNS, "forest_prediction"
    )
    predictions = materialize(predictions, "predictions")
    for model_name, column in (
        ("boosted trees", "prediction"),
        ("deployed forest", "forest_prediction"),
    ):
        log.info(
            "%s: %s",
            model_name,
            predictions.agg(*classification_metrics(column)).first().asDict(),
        )
    return predictions


def depth_trials(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Cross-validate the maximum tree depth with folds grouped by card, and save a forest with the best depth."""
    return experiments.tune_max_depth(
        Dataset(spark, sf_dir).train, scratch_folder(spark, "model"), seed=seed
    )


def retraining_backtest(
    spark: SparkSession, sf_dir: str, dates: Sequence[date] = RETRAINING_DATES
) -> DataFrame:
    """Run a walk-forward backtest, scoring each month with a forest trained only on earlier data."""
    return experiments.backtest(
        Dataset(spark, sf_dir).train, dates, scratch_folder(spark, "models")
    )


def _restore_csv_files(archive: DataFrame, store: TableStore) -> list[str]:
    return run_concurrently(
        store.spark,
        restore_set,
        [(archive, store.path("csv"), name) for name in ("train", "test")],
    )


def _save_and_predict_test_set(data: Dataset, model: PipelineModel) -> DataFrame:
    return predict(
        filter_usable_rows(data.test),
        save_and_compile(data.spark, model, scratch_folder(data.spark, "model")),
    )
