"""Card behaviour and fraud network queries for investigators and future models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import anomalies, cards, networks
from cardsieve.operators.features import with_derived_features
from cardsieve.plans import shared_sql as sql
from cardsieve.sources.dataset import Dataset

_TIMED_HISTORY_SQL = f"""(
    SELECT row_id, cc_num, trans_date_trans_time AS t, merchant, {sql.PURCHASE_AMOUNT} AS amt
    FROM history_train WHERE cc_num IS NOT NULL AND t IS NOT NULL
)"""


def derived_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive distance from home, hour, weekday and cardholder age for each labelled transaction."""
    features_df = with_derived_features(Dataset(spark, sf_dir).train)
    return features_df.select(
        "row_id", "distance_km", "hour_of_day", "day_of_week", "age_years"
    )


DERIVED_FEATURES_SQL = f"""
SELECT row_id, {sql.distance_km("lat", "long", "merch_lat", "merch_long")} AS distance_km,
       hour(t)::INT AS hour_of_day, isodow(t)::INT AS day_of_week,
       if(dob <= t::DATE, year(t) - year(dob) - (strftime(t, '%m%d') < strftime(dob, '%m%d'))::INT, NULL)::INT
           AS age_years
FROM (SELECT *, trans_date_trans_time AS t FROM history_train)
"""


def velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute card velocity features over the 1-hour and 24-hour windows preceding each labelled transaction."""
    return cards.with_velocity_features(Dataset(spark, sf_dir).train)


VELOCITY_SQL = f"""
SELECT r.row_id, count(*) FILTER (e.t >= r.t - INTERVAL 1 HOUR) AS rows_1h,
       count(*) FILTER (e.t >= r.t - INTERVAL 24 HOUR) AS rows_24h,
       coalesce(sum(e.amt) FILTER (e.t >= r.t - INTERVAL 24 HOUR), 0) AS spend_24h,
       count(DISTINCT e.merchant) FILTER (e.t >= r.t - INTERVAL 24 HOUR) AS merchants_24h,
       min(epoch_us(r.t) - epoch_us(e.t)) // 1000000 AS seconds_since_previous
FROM {_TIMED_HISTORY_SQL} r LEFT JOIN {_TIMED_HISTORY_SQL} e ON e.cc_num = r.cc_num AND e.t < r.t
GROUP BY r.row_id
"""


def spending_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each labelled purchase with all prior purchases on the same card."""
    return cards.spending_baseline(Dataset(spark, sf_dir).train)


SPENDING_BASELINE_SQL = f"""
WITH purchases AS (FROM {_TIMED_HISTORY_SQL} WHERE amt IS NOT NULL)
SELECT r.row_id, count(e.amt) AS prior_rows, avg(e.amt) AS prior_mean, max(e.amt) AS prior_max,
       r.amt / prior_mean AS amt_ratio,
       if(r.merchant IS NULL, NULL, count(*) FILTER (e.merchant = r.merchant) = 0) AS new_merchant
FROM purchases r LEFT JOIN purchases e ON e.cc_num = r.cc_num AND e.t < r.t
GROUP BY r.row_id, r.amt, r.merchant
"""


def impossible_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect consecutive source transactions on a card whose locations are too far apart for the elapsed time."""
    return cards.detect_impossible_travel(Dataset(spark, sf_dir).raw)


IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT cc_num, p.trans_num AS previous_trans_num, trans_num, trans_date_trans_time,
       {sql.distance_km("p.merch_lat", "p.merch_long", "merch_lat", "merch_long")} AS distance_km,
       (epoch_us(trans_date_trans_time) - epoch_us(p.trans_date_trans_time)) / 1e6 AS gap_seconds
FROM (
    SELECT *, lag(r) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num, merch_lat, merch_long) AS p
    FROM raw_transactions r
    WHERE cc_num IS NOT NULL AND trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
      AND {sql.has_valid_coordinates("merch_lat", "merch_long")}
)
WHERE distance_km > 200 AND distance_km > 900 * gap_seconds / 3600
"""


def fraud_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each card's flagged transactions into episodes, consolidating related alerts into one case."""
    return cards.sessionize_fraud_episodes(Dataset(spark, sf_dir).scored)


FRAUD_EPISODES_SQL = f"""
WITH flags AS (
    SELECT cc_num, trans_date_trans_time AS t, merchant, amt,
           t > lag(t) OVER (PARTITION BY cc_num ORDER BY t) + INTERVAL 60 MINUTE AS after_pause
    FROM processed_transactions WHERE is_fraud = 1 AND cc_num IS NOT NULL AND t IS NOT NULL
)
SELECT cc_num, min(t) AS first_time, max(t) AS last_time, count(*) AS flagged_rows,
       count(DISTINCT merchant) AS merchants, coalesce(sum({sql.PURCHASE_AMOUNT}), 0) AS flagged_amt
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cc_num ORDER BY t) AS episode FROM flags)
GROUP BY cc_num, episode
"""


def fraud_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fraud rings by linking cards flagged at the same merchant on the same day."""
    return networks.find_fraud_rings(Dataset(spark, sf_dir).scored)


FRAUD_RINGS_SQL = """
WITH RECURSIVE flags AS (
    SELECT DISTINCT cc_num, merchant, trans_date_trans_time::DATE AS txn_date FROM processed_transactions
    WHERE is_fraud = 1 AND cc_num IS NOT NULL AND merchant IS NOT NULL AND txn_date IS NOT NULL
), links AS (
    SELECT DISTINCT a.cc_num AS a, b.cc_num AS b FROM flags a JOIN flags b USING (merchant, txn_date)
), reach AS (
    SELECT cc_num, cc_num AS origin FROM flags
    UNION
    SELECT b, origin FROM reach JOIN links ON a = cc_num WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_cards
FROM (SELECT cc_num, min(origin) AS ring_id FROM reach GROUP BY cc_num)
"""


def propagated_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each card by propagating risk from flagged cards through shared merchants."""
    return networks.propagate_risk(Dataset(spark, sf_dir).scored)


_RISK_STEPS_SQL = ", ".join(f"""risk_{step + 1} AS (
        SELECT cc_num, own_risk, 0.5 * own_risk + 0.5 * avg(mean) AS risk
        FROM (SELECT merchant, avg(risk) AS mean FROM edges JOIN risk_{step} USING (cc_num) GROUP BY merchant)
        JOIN edges USING (merchant) JOIN risk_0 USING (cc_num)
        GROUP BY cc_num, own_risk
    )""" for step in range(10))
PROPAGATED_RISK_SQL = f"""
WITH known AS (FROM processed_transactions WHERE cc_num IS NOT NULL AND merchant IS NOT NULL),
edges AS MATERIALIZED (SELECT DISTINCT cc_num, merchant FROM known),
risk_0 AS MATERIALIZED (
    SELECT cc_num, avg(if(is_fraud = 1, 1, 0)) AS own_risk, own_risk AS risk FROM known GROUP BY cc_num
), {_RISK_STEPS_SQL}
FROM risk_10
"""


def hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells in which at least 25% of purchases are flagged."""
    return networks.hotspots(Dataset(spark, sf_dir).scored)


HOTSPOTS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT floor(4 * merch_lat)::INT AS cell_y, floor(4 * merch_long)::INT AS cell_x,
           count(*) AS row_count, {sql.FRAUD_CASES} AS fraud_cases
    FROM processed_transactions WHERE {sql.has_valid_coordinates("merch_lat", "merch_long")}
    GROUP BY ALL HAVING 4 * fraud_cases >= row_count
), reach AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM hot
    UNION
    SELECT h.cell_y, h.cell_x, origin
    FROM reach r JOIN hot h ON abs(h.cell_y - r.cell_y) <= 1 AND abs(h.cell_x - r.cell_x) <= 1
)
SELECT hot.*, origin[1] AS hotspot_y, origin[2] AS hotspot_x, count(*) OVER area AS hotspot_cells,
       (sum(fraud_cases) OVER area)::BIGINT AS hotspot_cases
FROM hot JOIN (SELECT cell_y, cell_x, min(origin) AS origin FROM reach GROUP BY ALL) USING (cell_y, cell_x)
WINDOW area AS (PARTITION BY origin)
"""


def anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all source transactions by an unsupervised anomaly score."""
    return anomalies.anomaly_scores(Dataset(spark, sf_dir).raw)


def duplicate_charges(
    spark: SparkSession, sf_dir: str, max_gap: timedelta = cards.DUPLICATE_GAP
) -> DataFrame:
    """Detect purchases charged again under a new transaction id within `max_gap` (two minutes by default)."""
    return cards.detect_duplicate_charges(Dataset(spark, sf_dir).raw, max_gap)


DUPLICATE_CHARGES_SQL = f"""
WITH charges AS (
    SELECT cc_num, merchant, amt, trans_num, min(trans_date_trans_time) AS t FROM raw_transactions
    WHERE cc_num IS NOT NULL AND merchant IS NOT NULL AND trans_num IS NOT NULL AND {sql.PURCHASE_AMOUNT} IS NOT NULL
    GROUP BY ALL HAVING t IS NOT NULL
), marked AS (
    SELECT *, coalesce(t > lag(t) OVER same + INTERVAL 120 SECOND, true) AS opens FROM charges
    WINDOW same AS (PARTITION BY cc_num, merchant, amt ORDER BY t, trans_num)
)
SELECT cc_num, merchant, amt, trans_num, t AS trans_date_trans_time,
       last_value(if(opens, trans_num, NULL) IGNORE NULLS) OVER same AS original_trans_num,
       last_value(if(opens, t, NULL) IGNORE NULLS) OVER same AS original_time
FROM marked WINDOW same AS (PARTITION BY cc_num, merchant, amt ORDER BY t, trans_num) QUALIFY NOT opens
"""


def compromised_merchants(
    spark: SparkSession, sf_dir: str, horizon: timedelta = cards.COMPROMISE_HORIZON
) -> DataFrame:
    """Compute the lift in subsequent card fraud per merchant and week to identify likely points of compromise."""
    return cards.compromised_merchants(Dataset(spark, sf_dir).train, horizon)


COMPROMISED_MERCHANTS_SQL = """
WITH visits AS (
    SELECT merchant, date_trunc('week', trans_date_trans_time)::DATE AS week_start, cc_num, EXISTS (
        FROM history_train f WHERE f.cc_num = v.cc_num AND f.is_fraud = 1
        AND f.trans_date_trans_time > v.trans_date_trans_time
        AND f.trans_date_trans_time <= v.trans_date_trans_time + INTERVAL 720 HOUR
    ) AS hit
    FROM history_train v
    WHERE is_fraud = 0 AND merchant IS NOT NULL AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
), weeks AS (
    SELECT merchant, week_start, count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num) FILTER (hit) AS hit_cards
    FROM visits GROUP BY ALL
)
SELECT *, cards * sum(hit_cards) OVER week / sum(cards) OVER week AS expected_cards,
       hit_cards / nullif(expected_cards, 0) AS lift
FROM weeks WINDOW week AS (PARTITION BY week_start)
"""
