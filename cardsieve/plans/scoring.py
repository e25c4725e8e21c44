"""Batch scoring queries that use the saved forest."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.upkeep import score_in_bulk
from cardsieve.operators import scoring
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.workspace import new_store
from cardsieve.schemas import FEATURES
from cardsieve.sources.dataset import Dataset

_SCORABLE_SQL = f"(FROM raw_transactions WHERE {sql.SCORABLE})"


def batch_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source transaction's fraud probability and prediction. Rows that cannot be scored are quarantined."""
    data = Dataset(spark, sf_dir)
    scored = score_in_bulk(data.raw, data.load_forest(), new_store(spark))
    return scored.select("trans_num", "cc_num", "amt", "fraud_probability", "is_fraud")


BATCH_SCORES_SQL = f"""
SELECT trans_num, cc_num, amt, score AS fraud_probability, flagged AS is_fraud FROM {sql.with_scores(_SCORABLE_SQL)}
"""


def changed_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions whose stored prediction differs from the current forest's."""
    data = Dataset(spark, sf_dir)
    return scoring.find_changed_predictions(data.scored, data.load_forest())


CHANGED_VERDICTS_SQL = f"""
SELECT trans_num, trans_date_trans_time, amt, is_fraud AS old_verdict, flagged AS new_verdict,
       score AS fraud_probability
FROM {sql.with_scores(f"(FROM processed_transactions WHERE {sql.FINITE_FEATURES})")}
WHERE is_fraud IS DISTINCT FROM flagged
"""


def explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-feature score contributions for each flagged source transaction."""
    data = Dataset(spark, sf_dir)
    return scoring.explain_flagged(data.raw, data.load_forest())


_CREDITS_SQL = ", ".join(
    f"sum(if(credited = {index}, credit, 0)) / count(*) FILTER (credited = -1) AS from_{name}"
    for index, name in enumerate(FEATURES)
)
EXPLANATIONS_SQL = f"""
WITH RECURSIVE {sql.forest_traversal_ctes(_SCORABLE_SQL)}
SELECT trans_num, avg(share) FILTER (feature_index < 0) AS fraud_probability,
       avg(share) FILTER (credited = -1) AS baseline, {_CREDITS_SQL}
FROM numbered JOIN walk USING (row_no)
GROUP BY row_no, trans_num HAVING fraud_probability > 0.5
"""
