"""Per-card features and fraud signals derived from each card's transaction history.

The data can be heavily skewed towards a single card, so windows are partitioned by card alone only after the
rows have been aggregated to one per time bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to,
    timedelta_to_micros,
    utc_date,
)
from cardsieve.functions.geo import great_circle_km, is_valid_coordinate
from cardsieve.functions.numbers import purchase_amount, total
from cardsieve.functions.verdicts import is_fraud
from cardsieve.operators.frames import union_all
from cardsieve.operators.ordered import (
    max_aggregate,
    min_aggregate,
    get_consecutive_pairs,
    with_running_aggregates,
    sum_aggregate,
)
from cardsieve.operators.skew import Sample, find_hot_keys, skew_join
from cardsieve.schemas import TIME_COLUMN
from cardsieve.scratch import materialize

EPISODE_GAP = timedelta(minutes=60)
MIN_TRAVEL_KM = 200.0
MAX_SPEED_KMH = 900.0
DUPLICATE_GAP = timedelta(seconds=120)
COMPROMISE_HORIZON = timedelta(days=30)


def card_profiles(history: DataFrame) -> DataFrame:
    """Return the labelled row count, fraud count and mean purchase amount for each card."""
    return (
        history.dropna(subset="cc_num")
        .groupBy("cc_num")
        .agg(
            F.count("*").alias("history_rows"),
            F.count_if(is_fraud()).alias("history_frauds"),
            F.avg(purchase_amount()).alias("usual_amt"),
        )
    )


def with_card_profile(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the card profile and add `amt_ratio`, the amount over the card's mean. Unknown cards get counts of 0."""
    enriched = skew_join(transactions, profiles, ["cc_num"]).fillna(
        0, ["history_rows", "history_frauds"]
    )
    return enriched.withColumn("amt_ratio", F.try_divide("amt", "usual_amt"))


def spending_baseline(history: DataFrame) -> DataFrame:
    """Compare each purchase with the card's strictly earlier ones: count, mean, maximum and a new-merchant flag."""
    purchases = _select_card_events(
        history, "row_id", "merchant", purchase_amount().alias("amt")
    ).dropna(subset="amt")
    prior_aggs = {
        "prior_rows": sum_aggregate("one"),
        "prior_sum": sum_aggregate("amt"),
        "prior_max": max_aggregate("amt"),
    }
    sample = Sample.stored(purchases.select("cc_num", "time", "merchant"))
    with_prior_stats = with_running_aggregates(
        purchases.withColumn("one", F.lit(1)),
        ["cc_num"],
        "time",
        before=prior_aggs,
        sample=sample,
    )

    join_keys = ["cc_num", "merchant"]
    first_visits = purchases.groupBy(*join_keys).agg(F.min("time").alias("first_visit"))
    prior_mean = F.try_divide("prior_sum", "prior_rows")
    return skew_join(
        with_prior_stats,
        first_visits,
        join_keys,
        hot=find_hot_keys(purchases, join_keys, sample),
    ).select(
        "row_id",
        "prior_rows",
        prior_mean.alias("prior_mean"),
        "prior_max",
        F.try_divide("amt", prior_mean).alias("amt_ratio"),
        (F.col("time") == F.col("first_visit")).alias("new_merchant"),
    )


def with_velocity_features(history: DataFrame) -> DataFrame:
    """Compute the card's activity in the 1-hour and 24-hour windows strictly before each transaction.

    A sliding window frame would be quadratic in a hot card's daily row count. Instead, each 24-hour window is
    split into a prefix of the current day and a suffix of the previous one. Events become markers keyed by card
    and day, each applying to all later or all earlier times of that day, and two running sums aggregate them.
    Amounts are never subtracted, so a very large one causes no rounding error after it leaves the window.
    """
    events = _select_card_events(
        history, "row_id", "merchant", purchase_amount().alias("amt")
    )
    markers = materialize(
        union_all(
            [
                *_transaction_markers(events),
                _merchant_markers(events),
                _last_seen_markers(events),
            ]
        ),
        "marks",
    )

    metrics = ["rows_1h", "rows_24h", "spend_24h", "merchants_24h"]
    is_backward = F.col("moment") % 2 == 1
    directional_cols = {
        f"since_{name}": F.when(~is_backward, F.col(name)) for name in metrics
    }
    directional_cols |= {
        f"until_{name}": F.when(is_backward, F.col(name)) for name in metrics
    }
    running_totals = with_running_aggregates(
        markers.withColumns(directional_cols).drop(*metrics),
        ["cc_num", "day"],
        "moment",
        before={
            "previous": max_aggregate("seen"),
            **{f"today_{name}": sum_aggregate(f"since_{name}") for name in metrics},
        },
        after={f"yesterday_{name}": sum_aggregate(f"until_{name}") for name in metrics},
    )
    return running_totals.dropna(subset="row_id").select(
        "row_id",
        *(
            (F.col(f"today_{name}") + F.col(f"yesterday_{name}")).alias(name)
            for name in metrics
        ),
        F.expr(f"(seen - previous) DIV {MICROS_PER_SECOND}").alias(
            "seconds_since_previous"
        ),
    )


def detect_impossible_travel(
    transactions: DataFrame,
    min_km: float = MIN_TRAVEL_KM,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Find consecutive purchases on a card that are over `min_km` apart and imply a speed above `max_speed_kmh`."""
    order_cols = ["time", "trans_num", "merch_lat", "merch_long"]
    geolocated = transactions.filter(
        is_valid_coordinate(F.col("merch_lat"), F.col("merch_long"))
    ).dropna(subset="trans_num")
    previous = F.col("previous")
    current = F.col("current")
    distance_km = great_circle_km(
        previous.merch_lat, previous.merch_long, current.merch_lat, current.merch_long
    )
    gap_micros = current.time - previous.time
    return (
        get_consecutive_pairs(
            _select_card_events(geolocated, *order_cols[1:]), ["cc_num"], order_cols
        )
        .filter(
            distance_km
            > F.greatest(F.lit(min_km), gap_micros / MICROS_PER_HOUR * max_speed_kmh)
        )
        .select(
            "cc_num",
            previous.trans_num.alias("previous_trans_num"),
            current.trans_num.alias("trans_num"),
            F.timestamp_micros(current.time).alias(TIME_COLUMN),
            distance_km.alias("distance_km"),
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def sessionize_fraud_episodes(
    scored: DataFrame, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each card's flagged transactions, starting a new episode when they are more than `gap` apart.

    Rows in the same time bucket of width `gap` always share an episode. Episodes are therefore assigned to
    buckets, whose number per card is bounded by the time range, and then joined back to the rows.
    """
    gap_micros = timedelta_to_micros(gap)
    if gap_micros <= 0:
        raise ValueError("the gap between episodes must be positive")
    flagged = _select_card_events(
        scored.filter(is_fraud()), "merchant", purchase_amount().alias("amt")
    )
    flagged = flagged.withColumn("slot", floor_to(F.col("time"), gap_micros))

    bucket_window = Window.partitionBy("cc_num").orderBy("slot")
    is_new_episode = F.col("opens") - F.lag("closes").over(bucket_window) > gap_micros
    bucket_episodes = (
        flagged.groupBy("cc_num", "slot")
        .agg(F.min("time").alias("opens"), F.max("time").alias("closes"))
        .withColumn("after_pause", is_new_episode)
        .select(
            "cc_num",
            "slot",
            F.count_if("after_pause").over(bucket_window).alias("episode"),
        )
    )
    return (
        skew_join(flagged, bucket_episodes, ["cc_num", "slot"], "inner")
        .groupBy("cc_num", "episode")
        .agg(
            F.timestamp_micros(F.min("time")).alias("first_time"),
            F.timestamp_micros(F.max("time")).alias("last_time"),
            F.count("*").alias("flagged_rows"),
            F.count_distinct("merchant").alias("merchants"),
            total("amt").alias("flagged_amt"),
        )
        .drop("episode")
    )


def detect_duplicate_charges(
    transactions: DataFrame, gap: timedelta = DUPLICATE_GAP
) -> DataFrame:
    """Find charges that repeat a card, merchant and amount under a new transaction ID within `gap`.

    Each duplicate is returned with the first charge of its session. Charges in the same time bucket always share
    a session, so sessions are assigned per bucket, as in `sessionize_fraud_episodes`.
    """
    gap_micros = timedelta_to_micros(gap)
    if gap_micros < 0:
        raise ValueError("the gap between duplicates must not be negative")
    duplicate_keys = ["cc_num", "merchant", "amt"]
    charge = F.struct("time", "trans_num")
    charges = _select_card_events(
        transactions, "merchant", "trans_num", purchase_amount().alias("amt")
    ).dropna()
    charges = charges.groupBy(*duplicate_keys, "trans_num").agg(
        F.min("time").alias("time")
    )
    charges = materialize(
        charges.withColumn("slot", floor_to(F.col("time"), gap_micros + 1)), "charges"
    )

    bucket_window = Window.partitionBy(*duplicate_keys).orderBy("slot")
    continues_session = (
        F.try_subtract("first.time", F.lag("last").over(bucket_window)) <= gap_micros
    )
    bucket_sessions = (
        charges.groupBy(*duplicate_keys, "slot")
        .agg(
            F.min(charge).alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("charges"),
        )
        .withColumn(
            "opener", F.when(~continues_session.eqNullSafe(True), F.col("first"))
        )
        .withColumn("original", F.last("opener", ignorenulls=True).over(bucket_window))
        .filter((F.col("charges") > 1) | F.col("opener").isNull())
        .select(*duplicate_keys, "slot", "original")
    )
    return (
        skew_join(charges, bucket_sessions, [*duplicate_keys, "slot"], "inner")
        .filter(charge != F.col("original"))
        .select(
            *duplicate_keys,
            "trans_num",
            F.timestamp_micros("time").alias(TIME_COLUMN),
            F.col("original.trans_num").alias("original_trans_num"),
            F.timestamp_micros("original.time").alias("original_time"),
        )
    )


def compromised_merchants(
    history: DataFrame, horizon: timedelta = COMPROMISE_HORIZON
) -> DataFrame:
    """Count the cards used legitimately per merchant and week, and how many then had fraud within `horizon`.

    `lift` is the merchant's rate relative to that of all merchants in the same week. A high lift suggests that
    card numbers may have been stolen there.
    """
    time = F.col("time")
    is_legitimate_visit = (F.col("is_fraud") == 0) & F.col("merchant").isNotNull()
    events = _select_card_events(
        history.filter(is_fraud() | is_legitimate_visit), "merchant", "is_fraud"
    )
    events = events.withColumn("fraud_time", F.when(is_fraud(), time))
    visits = with_running_aggregates(
        events, ["cc_num"], "time", after={"next_fraud": min_aggregate("fraud_time")}
    ).filter(is_legitimate_visit)

    visit_date = utc_date(F.timestamp_micros(time))
    has_fraud_in_horizon = F.try_subtract("next_fraud", time) <= timedelta_to_micros(
        horizon
    )
    weekly_counts = (
        visits.groupBy(
            "merchant",
            F.date_sub(visit_date, F.weekday(visit_date)).alias("week_start"),
            "cc_num",
        )
        .agg(F.bool_or(has_fraud_in_horizon).alias("is_hit"))
        .groupBy("merchant", "week_start")
        .agg(F.count("*").alias("cards"), F.count_if("is_hit").alias("hit_cards"))
    )
    weekly_counts = materialize(weekly_counts, "merchant-weeks")
    baseline_rates = weekly_counts.groupBy("week_start").agg(
        (F.sum("hit_cards") / F.sum("cards")).alias("usual_rate")
    )
    expected_cards = F.col("cards") * F.col("usual_rate")
    with_expected = skew_join(weekly_counts, baseline_rates, ["week_start"]).select(
        *weekly_counts.columns, expected_cards.alias("expected_cards")
    )
    return with_expected.withColumn("lift", F.try_divide("hit_cards", "expected_cards"))


def _select_card_events(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `cc_num`, `time` in epoch microseconds and `columns`, dropping rows with a null card or timestamp."""
    valid_df = transactions.filter(
        F.col("cc_num").isNotNull() & F.col(TIME_COLUMN).isNotNull()
    )
    return valid_df.select("cc_num", F.unix_micros(TIME_COLUMN).alias("time"), *columns)


def _build_markers(
    events: DataFrame, time: Column, is_backward: Column | bool, **values: Column | int
) -> DataFrame:
    """Build markers that apply after `time` within its day or, if `is_backward`, up to and including `time`.

    The sort key `moment` is twice the time of day, plus one for backward markers so that they sort last on ties.
    """
    sort_key = 2 * F.pmod(time, F.lit(MICROS_PER_DAY)) + F.lit(is_backward).cast("int")
    value_cols = (F.lit(value).alias(name) for name, value in values.items())
    return events.select(
        "cc_num",
        floor_to(time, MICROS_PER_DAY).alias("day"),
        sort_key.alias("moment"),
        *value_cols,
    )


def _transaction_markers(events: DataFrame) -> list[DataFrame]:
    """Build markers for when each transaction enters and leaves the 1-hour and 24-hour windows."""
    time, amt = F.col("time"), F.col("amt")
    hour_crosses_midnight = (
        F.pmod(time, F.lit(MICROS_PER_DAY)) >= MICROS_PER_DAY - MICROS_PER_HOUR
    )
    return [
        _build_markers(
            events,
            time,
            False,
            row_id=F.col("row_id"),
            seen=time,
            rows_1h=1,
            rows_24h=1,
            spend_24h=amt,
        ),
        _build_markers(
            events,
            time + MICROS_PER_HOUR,
            hour_crosses_midnight,
            rows_1h=F.when(hour_crosses_midnight, 1).otherwise(-1),
        ),
        _build_markers(events, time + MICROS_PER_DAY, True, rows_24h=1, spend_24h=amt),
    ]


def _merchant_markers(events: DataFrame) -> DataFrame:
    """Build markers for the 24-hour distinct merchant count.

    A merchant counts after the day's first visit, and before that until the previous day's last visit expires.
    """
    time = F.col("time")
    visits = (
        events.dropna(subset="merchant")
        .select(
            "cc_num",
            "merchant",
            F.posexplode(F.array(time, time + MICROS_PER_DAY)).alias("lapsing", "time"),
        )
        .groupBy("cc_num", "merchant", floor_to(time, MICROS_PER_DAY))
        .agg(
            F.min(F.when(F.col("lapsing") == 0, time)).alias("first_visit"),
            F.max(F.when(F.col("lapsing") == 1, time)).alias("lapses"),
        )
    )
    carryover_end = F.when(
        F.col("lapses").isNotNull(), F.least("lapses", "first_visit")
    )
    boundaries = visits.select(
        "cc_num",
        F.posexplode(F.array("first_visit", carryover_end)).alias("carried", "time"),
    )
    return _build_markers(
        boundaries.dropna(subset="time"), time, F.col("carried") == 1, merchants_24h=1
    )


def _last_seen_markers(events: DataFrame) -> DataFrame:
    """Build a start-of-day marker with the card's previous transaction time for each day the card is active."""
    active_days = events.groupBy(
        "cc_num", floor_to(F.col("time"), MICROS_PER_DAY).alias("day")
    ).agg(F.max("time").alias("last"))
    last_seen = F.lag("last").over(Window.partitionBy("cc_num").orderBy("day"))
    return active_days.select(
        "cc_num", "day", F.lit(-2).alias("moment"), last_seen.alias("seen")
    )
