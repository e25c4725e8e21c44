"""Model inputs that can be read off a single transaction."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    age_years,
    day_of_week,
    hour_of_day,
    utc_date,
    truncate_to_seconds,
)
from cardsieve.functions.geo import distance_from_home_km
from cardsieve.functions.numbers import all_present
from cardsieve.functions.text import normalize_category, concat_matching_names
from cardsieve.schemas import FEATURES, TIME_COLUMN

# Inputs that mean the same next year and in another town, which raw time and coordinates don't.
ENGINEERED_FEATURES = (
    "amt",
    "city_pop",
    "category_code",
    "hour_of_day",
    "age_years",
    "distance_km",
)
ENGINEERED_SOURCE_COLUMNS = (
    TIME_COLUMN,
    "category",
    "amt",
    "lat",
    "long",
    "city_pop",
    "dob",
    "merch_lat",
    "merch_long",
)

# Stands for an unknown hour, age or distance. It lies below all real values, so a tree can split it off.
_UNKNOWN = -1


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """The pipeline stage that packs the features, unscaled, into the vector column `features`."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The same vector as a plain array of doubles, which any tool can read."""
    return F.array(*(F.col(name).cast("double") for name in features)).alias("features")


def split_by_missing_features(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """The rows with all features, packed as `features`, and the others with their `bad_columns`."""
    missing = concat_matching_names(
        {name: ~all_present([name]) for name in features}
    ).alias("bad_columns")
    complete = all_present(features)
    return rows.filter(complete).select("*", feature_array(features)), rows.filter(
        ~complete
    ).select("*", missing)


def with_derived_features(rows: DataFrame) -> DataFrame:
    """Add `distance_km` from home, `hour_of_day`, `day_of_week` and `age_years`; null where unknown."""
    return rows.withColumns(
        {
            "distance_km": distance_from_home_km(),
            "hour_of_day": hour_of_day(TIME_COLUMN),
            "day_of_week": day_of_week(TIME_COLUMN),
            "age_years": age_years(F.col("dob"), utc_date(TIME_COLUMN)),
        }
    )


def with_engineered_inputs(rows: DataFrame) -> DataFrame:
    """Add what the engineered model reads. Training and scoring both come through here; no row is dropped."""
    # With the time cut as it is for storing, a transaction gets the same inputs before and after it is stored.
    tidied = rows.withColumns(
        {
            TIME_COLUMN: truncate_to_seconds(TIME_COLUMN),
            "category_name": normalize_category(),
        }
    )
    return with_derived_features(tidied).fillna(
        _UNKNOWN, ["hour_of_day", "age_years", "distance_km"]
    )
