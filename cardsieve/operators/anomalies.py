"""Unsupervised anomaly scoring and ranking of transactions.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each signal is binned, and a transaction's
score is the sum of the centered surprisals of its bins. The method needs no training set, takes a few passes
regardless of data size, and identifies the signal that contributes most.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import hour_of_day
from cardsieve.functions.geo import distance_from_home_km
from cardsieve.functions.numbers import purchase_amount
from cardsieve.operators.ordered import with_running_aggregates, sum_aggregate
from cardsieve.operators.skew import skew_join
from cardsieve.schemas import TIME_COLUMN
from cardsieve.scratch import materialize

# Every signal maps to bins 0 to 63, which bounds the histogram size for any input.
_NUM_BINS = 64
_SCORE_SCALE = 10**9


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's `anomaly_score`, `anomaly_rank` (1 is most anomalous) and `main_signal`.

    The score is in nats and has mean 0. Null signals contribute nothing to a row's score.
    """
    purchases = transactions.select(
        "trans_num",
        "cc_num",
        TIME_COLUMN,
        "amt",
        F.log2(purchase_amount()).alias("size"),
        distance_from_home_km().alias("distance_km"),
    )
    card_baselines = purchases.groupBy("cc_num").agg(F.avg("size").alias("usual_size"))
    signals = {
        "amount": 2 * F.col("size"),
        "amount_for_card": F.col("size") - F.col("usual_size") + (_NUM_BINS + 1) / 2,
        "distance_from_home": F.log2(1 + F.col("distance_km")),
        "hour": hour_of_day(TIME_COLUMN),
    }
    bins = {name: _bin_index(value) for name, value in signals.items()}
    binned = materialize(
        skew_join(purchases, card_baselines, ["cc_num"]).withColumns(bins), "signals"
    )
    bin_counts = (
        binned.unpivot([], list(signals), "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
        .collect()
    )

    surprisals = {
        name: _centered_surprisal(
            F.col(name),
            {row.bin: row["count"] for row in bin_counts if row.signal == name},
        )
        for name in signals
    }
    signal_scores = (
        F.struct(value.alias("nats"), F.lit(name).alias("name"))
        for name, value in surprisals.items()
    )
    top_signal = F.greatest(*signal_scores)
    scored = binned.select(
        "trans_num",
        "cc_num",
        TIME_COLUMN,
        "amt",
        sum(surprisals.values()).alias("anomaly_score"),
        F.when(top_signal["nats"] > 0, top_signal["name"]).alias("main_signal"),
    )
    quantized = scored.withColumns(
        {"level": F.floor(F.col("anomaly_score") * _SCORE_SCALE), "one": F.lit(1)}
    )
    ranked = with_running_aggregates(
        quantized, [], "level", after={"odder": sum_aggregate("one")}
    )
    return ranked.select(*scored.columns, (F.col("odder") + 1).alias("anomaly_rank"))


def _bin_index(value: Column) -> Column:
    return (
        F.when(value < 0, 0)
        .when(value >= _NUM_BINS, _NUM_BINS - 1)
        .otherwise(value.cast("int"))
    )


def _centered_surprisal(bin_col: Column, histogram: Mapping[int, int]) -> Column:
    """Return the bin's surprisal (information content) minus the signal's entropy, in nats."""
    n_rows = sum(histogram.values())
    surprisals = {
        bin_idx: math.log(n_rows / count) for bin_idx, count in histogram.items()
    }
    entropy = math.fsum(
        histogram[bin_idx] / n_rows * nats for bin_idx, nats in surprisals.items()
    )
    centered = F.lit(
        [surprisals.get(bin_idx, entropy) - entropy for bin_idx in range(_NUM_BINS)]
    )
    return F.coalesce(F.get(centered, bin_col), F.lit(0.0))
