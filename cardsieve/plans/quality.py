"""Queries that evaluate the saved forest and the stored production predictions against the labels."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import evaluation, reconciliation
from cardsieve.operators.features import feature_array
from cardsieve.operators.scoring import predict
from cardsieve.operators.training_data import SEED, preview, filter_usable_rows
from cardsieve.plans import shared_sql as sql
from cardsieve.scratch import scratch_folder
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.tables import SnapshotTable

_TEST_SCORES_SQL = sql.with_scores(f"(FROM history_test WHERE {sql.USABLE})")
_STORED_VERDICTS_SQL = """(
    SELECT trans_num, max(is_fraud) AS prediction FROM processed_transactions WHERE is_fraud IN (0, 1) GROUP BY ALL
)"""


def first_predictions(spark: SparkSession, sf_dir: str, count: int = 10) -> DataFrame:
    """Return the first `count` usable test rows with label, prediction and features. Only these rows are scored."""
    data = Dataset(spark, sf_dir)
    predictions = predict(
        preview(filter_usable_rows(data.test), count), data.load_forest()
    )
    return predictions.select(
        "row_id", "is_fraud", "prediction", feature_array()
    ).sortWithinPartitions("row_id")


FIRST_PREDICTIONS_SQL = f"""
SELECT row_id, is_fraud, flagged AS prediction, {sql.FEATURE_ARRAY} AS features
FROM {_TEST_SCORES_SQL} ORDER BY row_id LIMIT 10
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the test rows by label and prediction."""
    return evaluation.confusion_matrix(_predict_test_set(spark, sf_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT is_fraud, flagged AS prediction, count(*) AS row_count FROM {_TEST_SCORES_SQL} GROUP BY ALL ORDER BY ALL
"""


def holdout_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 on the test set, overall and per category."""
    return evaluation.metrics_by_category(_predict_test_set(spark, sf_dir))


HOLDOUT_QUALITY_SQL = f"""
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS row_count,
       avg((flagged = is_fraud)::INT) AS accuracy,
       sum(flagged * is_fraud) / nullif(sum(flagged), 0) AS fraud_precision,
       sum(flagged * is_fraud) / nullif(sum(is_fraud), 0) AS fraud_recall,
       2 * sum(flagged * is_fraud) / nullif(sum(flagged + is_fraud), 0) AS f1
FROM (SELECT lower(trim(category, ' ')) AS category, is_fraud, flagged FROM {_TEST_SCORES_SQL})
GROUP BY ROLLUP (category)
"""


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts and misclassified amounts on the test set for each alert threshold."""
    return evaluation.threshold_sweep(_predict_test_set(spark, sf_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT pct::INT AS threshold_pct,
       count(*) FILTER (above AND is_fraud = 1) AS true_positives,
       count(*) FILTER (above AND is_fraud = 0) AS false_positives,
       count(*) FILTER (NOT above AND is_fraud = 1) AS false_negatives,
       count(*) FILTER (NOT above AND is_fraud = 0) AS true_negatives,
       coalesce(sum(amt) FILTER (amt > 0 AND NOT above AND is_fraud = 1), 0) AS missed_amt,
       coalesce(sum(amt) FILTER (amt > 0 AND above AND is_fraud = 0), 0) AS blocked_amt
FROM (
    SELECT pct, is_fraud, amt, round(score * 1e9) > pct * 1e7 AS above
    FROM range(1, 100) thresholds(pct) LEFT JOIN {_TEST_SCORES_SQL} ON true
)
GROUP BY pct
"""


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision on the test set."""
    return evaluation.ranking_metrics(_predict_test_set(spark, sf_dir))


RANKING_QUALITY_SQL = f"""
SELECT {sql.FRAUD_CASES} AS frauds, count(*) FILTER (is_fraud = 0) AS legitimate,
       (sum(middle_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * legitimate, 0) AS roc_area,
       avg(precision_here) FILTER (is_fraud = 1) AS average_precision
FROM (
    SELECT is_fraud, (rank() OVER (ORDER BY level) + count(*) OVER (ORDER BY level)) / 2 AS middle_rank,
           avg(is_fraud) OVER (ORDER BY level DESC) AS precision_here
    FROM (SELECT is_fraud, round(score, 9) AS level FROM {_TEST_SCORES_SQL})
)
"""


def calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a calibrated fraud probability per score band on the imbalanced training set, and save the mapping."""
    data = Dataset(spark, sf_dir)
    bands = evaluation.calibration(
        data.load_forest().score(filter_usable_rows(data.train))
    )
    calibration_table = SnapshotTable(
        spark, scratch_folder(spark, "calibration"), bands.schema
    )
    calibration_table.replace(bands)
    return calibration_table.read()


# Isotonic regression by the max-min formula: fit(i) = max over s <= i of min over e >= i of mean(bands s..e).
CALIBRATION_SQL = f"""
WITH bands AS MATERIALIZED (
    SELECT least(floor(round(100 * score, 7)), 99)::INT AS score_band, count(*) AS row_count,
           {sql.FRAUD_CASES} AS frauds
    FROM {sql.with_scores(f"(FROM history_train WHERE {sql.USABLE})")} GROUP BY ALL
), stretches AS (
    SELECT s.score_band AS first_band, e.score_band AS last_band,
           sum(e.frauds) OVER so_far / sum(e.row_count) OVER so_far AS mean
    FROM bands s JOIN bands e ON e.score_band >= s.score_band
    WINDOW so_far AS (PARTITION BY s.score_band ORDER BY e.score_band)
)
SELECT score_band, row_count, frauds, max(least_mean) AS calibrated_probability
FROM (
    SELECT bands.*, first_band, min(mean) AS least_mean
    FROM bands JOIN stretches ON score_band BETWEEN first_band AND last_band GROUP BY ALL
)
GROUP BY ALL
"""


def permutation_importance(
    spark: SparkSession, sf_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute the saved forest's permutation feature importance on the test set."""
    data = Dataset(spark, sf_dir)
    return evaluation.permutation_importance(
        filter_usable_rows(data.test), data.load_forest(), seed
    )


def labels_with_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the labelled transactions with their stored predictions."""
    data = Dataset(spark, sf_dir)
    return reconciliation.join_stored_predictions(
        data.test.select("row_id", "trans_num", "amt", "is_fraud"), data.scored
    )


LABELS_WITH_VERDICTS_SQL = f"""
SELECT row_id, trans_num, amt, is_fraud, prediction FROM history_test JOIN {_STORED_VERDICTS_SQL} USING (trans_num)
"""


def daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily metrics for the stored predictions against the labels."""
    data = Dataset(spark, sf_dir)
    return reconciliation.compute_daily_metrics(data.test, data.scored)


DAILY_QUALITY_SQL = f"""
SELECT trans_date_trans_time::DATE AS txn_date, count(*) AS labelled_rows,
       count(*) - count(prediction) AS unscored_rows,
       count(*) FILTER (is_fraud = 1 AND prediction = 1) AS caught,
       count(*) FILTER (is_fraud = 1 AND prediction = 0) AS missed,
       count(*) FILTER (is_fraud = 0 AND prediction = 1) AS false_alarms,
       avg((is_fraud = prediction)::INT) AS accuracy
FROM history_test LEFT JOIN {_STORED_VERDICTS_SQL} USING (trans_num)
WHERE is_fraud IN (0, 1) GROUP BY ALL
"""


def _predict_test_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    data = Dataset(spark, sf_dir)
    return predict(filter_usable_rows(data.test), data.load_forest())
