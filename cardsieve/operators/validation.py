"""Validation rules that determine whether a transaction can be scored or stored."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.numbers import all_finite, is_finite
from cardsieve.functions.text import concat_matching_names
from cardsieve.schemas import FEATURES, get_text_limits


def unscorable_reason() -> Column:
    """Return the reject reason ('no_trans_num' or 'bad_feature'), or null for a row with an id and finite features."""
    return F.when(F.col("trans_num").isNull(), "no_trans_num").when(
        ~all_finite(FEATURES), "bad_feature"
    )


def bad_features() -> Column:
    """Return the comma-separated names of non-finite features for rows whose `reason` is 'bad_feature'."""
    return F.when(
        F.col("reason") == "bad_feature",
        concat_matching_names({name: ~is_finite(name) for name in FEATURES}),
    )


def split_scorable(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into scorable and rejected rows, adding `reason` and `bad_features` to the latter."""
    reason = unscorable_reason()
    rejected_df = transactions.filter(reason.isNotNull()).withColumn("reason", reason)
    return transactions.filter(reason.isNull()), rejected_df.withColumn(
        "bad_features", bad_features()
    )


def has_overlong_text(schema: StructType) -> Column:
    """Return a condition that is true when any string column exceeds its declared length. Never evaluates to null."""
    return reduce(or_, _build_overlong_conditions(schema).values()).eqNullSafe(True)


def split_by_text_limits(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows by declared string length, adding `overlong_columns` to the latter."""
    is_rejected = has_overlong_text(schema)
    overlong_columns = concat_matching_names(_build_overlong_conditions(schema))
    return df.filter(~is_rejected), df.filter(is_rejected).withColumn(
        "overlong_columns", overlong_columns
    )


def _build_overlong_conditions(schema: StructType) -> dict[str, Column]:
    # Byte length is available in constant time, so only count code points when it exceeds the limit.
    limits = get_text_limits(schema).items()
    return {
        name: (F.octet_length(name) > limit) & (F.length(name) > limit)
        for name, limit in limits
    }
