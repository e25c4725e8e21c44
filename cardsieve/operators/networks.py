"""Graph-based fraud analysis: fraud rings, risk propagation and geographic hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import utc_date
from cardsieve.functions.geo import is_valid_coordinate
from cardsieve.functions.verdicts import case_counts, is_fraud
from cardsieve.operators.frames import union_all
from cardsieve.operators.graph import connected_components
from cardsieve.operators.skew import find_hot_keys, skew_join
from cardsieve.schemas import TIME_COLUMN
from cardsieve.scratch import materialize

CELLS_PER_DEGREE = 4
HOT_CELL_SHARE = 0.25

# Cell IDs are row-major. Rows are wider than the longitude range, so adjacency never wraps to the next row.
_GRID_WIDTH = 2 * 360 * CELLS_PER_DEGREE

# Iterations within one query plan reuse the edge shuffles; materializing between plans truncates the lineage.
_MATERIALIZE_INTERVAL = 5


def find_fraud_rings(scored_df: DataFrame) -> DataFrame:
    """Group flagged cards into rings: connected components of cards flagged at the same merchant on the same day.

    Each card is linked only to the smallest card number for that merchant and day, avoiding pairwise edges.
    """
    join_keys = ["merchant", "txn_date"]
    flagged_df = (
        scored_df.filter(is_fraud())
        .select("cc_num", "merchant", utc_date(TIME_COLUMN).alias("txn_date"))
        .dropna()
    )
    min_cards_df = flagged_df.groupBy(*join_keys).agg(F.min("cc_num").alias("b"))
    edges_df = skew_join(flagged_df, min_cards_df, join_keys, "inner").select(
        F.col("cc_num").alias("a"), "b"
    )
    rings_df = materialize(
        connected_components(edges_df).toDF("cc_num", "ring_id"), "rings"
    )
    return skew_join(
        rings_df,
        rings_df.groupBy("ring_id").agg(F.count("*").alias("ring_cards")),
        ["ring_id"],
        "inner",
    )


def propagate_risk(
    scored_df: DataFrame, prior_weight: float = 0.5, num_iterations: int = 10
) -> DataFrame:
    """Return each card's flagged rate and its `risk` after propagation through shared merchants.

    Each iteration sets a merchant's risk to the mean risk of its cards. A card's risk then becomes the weighted
    average of its own flagged rate, with weight `prior_weight`, and the mean risk of its merchants.
    """
    pair_counts_df = (
        scored_df.dropna(subset=["cc_num", "merchant"])
        .groupBy("cc_num", "merchant")
        .agg(*case_counts())
    )
    pair_counts_df = materialize(pair_counts_df, "visits")
    edges_df = pair_counts_df.select("cc_num", "merchant")
    hot_card_keys = find_hot_keys(edges_df, ["cc_num"])
    hot_merchant_keys = find_hot_keys(edges_df, ["merchant"])
    prior_df = pair_counts_df.groupBy("cc_num").agg(
        (F.sum("fraud_cases") / F.sum("row_count")).alias("own_risk")
    )
    prior_df = materialize(prior_df, "own-risk")

    weighted_risk = prior_weight * F.max("own_risk") + (1 - prior_weight) * F.avg(
        "risk"
    )
    card_risk_df = prior_df.withColumn("risk", F.col("own_risk"))
    for iteration in range(num_iterations):
        if iteration and iteration % _MATERIALIZE_INTERVAL == 0:
            card_risk_df = materialize(card_risk_df, "card-risk")
        card_to_merchant_df = skew_join(
            edges_df, card_risk_df.drop("own_risk"), ["cc_num"], hot=hot_card_keys
        )
        merchant_risk_df = card_to_merchant_df.groupBy("merchant").agg(
            F.avg("risk").alias("risk")
        )
        merchant_to_card_df = skew_join(
            edges_df, merchant_risk_df, ["merchant"], hot=hot_merchant_keys
        )
        by_card = union_all([prior_df, merchant_to_card_df]).groupBy("cc_num")
        card_risk_df = by_card.agg(
            F.max("own_risk").alias("own_risk"), weighted_risk.alias("risk")
        )
    return card_risk_df


def hotspots(scored_df: DataFrame, min_fraud_rate: float = HOT_CELL_SHARE) -> DataFrame:
    """Return grid cells with a flagged rate of at least `min_fraud_rate`, clustering adjacent cells into hotspots."""
    lat = F.col("merch_lat")
    long = F.col("merch_long")
    cell_id = F.floor(lat * CELLS_PER_DEGREE) * _GRID_WIDTH + F.floor(
        long * CELLS_PER_DEGREE
    )
    cells_df = (
        scored_df.filter(is_valid_coordinate(lat, long))
        .groupBy(cell_id.alias("node"))
        .agg(*case_counts())
    )
    hot_cells_df = materialize(
        cells_df.filter(F.col("fraud_cases") >= min_fraud_rate * F.col("row_count")),
        "hot-cells",
    )

    # Link each cell to itself, its eastern neighbour and its three northern neighbours, if they meet the threshold.
    neighbour_ids = F.array(
        *(
            F.col("node") + offset
            for offset in (0, 1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
        )
    )
    edges_df = hot_cells_df.select(
        F.col("node").alias("a"), F.explode(neighbour_ids).alias("b")
    )
    edges_df = edges_df.join(
        hot_cells_df.select(F.col("node").alias("b")), "b", "left_semi"
    )
    clustered_df = materialize(
        hot_cells_df.join(connected_components(edges_df), "node"), "hotspots"
    )
    hotspot_totals_df = clustered_df.groupBy("component").agg(
        F.count("*").alias("hotspot_cells"), F.sum("fraud_cases").alias("hotspot_cases")
    )
    return skew_join(clustered_df, hotspot_totals_df, ["component"], "inner").select(
        *_cell_coordinates(F.col("node"), "cell"),
        "row_count",
        "fraud_cases",
        *_cell_coordinates(F.col("component"), "hotspot"),
        "hotspot_cells",
        "hotspot_cases",
    )


def _cell_coordinates(cell_id: Column, prefix: str) -> list[Column]:
    y = F.floor(cell_id / _GRID_WIDTH + 0.5)
    return [
        y.cast("int").alias(f"{prefix}_y"),
        (cell_id - y * _GRID_WIDTH).cast("int").alias(f"{prefix}_x"),
    ]
