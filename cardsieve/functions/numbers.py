"""Predicates and arithmetic for numeric columns that may be null, NaN or infinite."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that the column is not null, NaN or infinite. Never returns null."""
    return all_finite([column])


def all_finite(columns: Iterable[str]) -> Column:
    """Check that all the columns are finite."""
    return _for_all(
        columns, "`{0}` IS NOT NULL AND abs(double(`{0}`)) < double('Infinity')"
    )


def all_present(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null or NaN. Infinite values count as present."""
    return _for_all(columns, "`{0}` IS NOT NULL AND NOT isnan(`{0}`)")


def purchase_amount() -> Column:
    """Return `amt` for purchases, or null for refunds, zeros and non-finite values."""
    return F.when((F.col("amt") > 0) & (F.col("amt") < math.inf), F.col("amt"))


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def uniform_draw(seed: int, key_columns: Iterable[str]) -> Column:
    """Hash the seed and key columns to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand``, the result is unaffected by row order, partitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )


def _for_all(columns: Iterable[str], predicate_template: str) -> Column:
    return F.expr(" AND ".join(map(predicate_template.format, columns)))
