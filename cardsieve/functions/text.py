"""String formatting for names, IDs and alert messages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chat message templates; %s is the short transaction ID.
CANCEL_REQUEST_TEMPLATE = "🔻 Please cancel this transaction %s because it is fraud."
SUCCESS_NOTICE_TEMPLATE = "🟢 Success: Transaction %s is valid."


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space. Nulls are skipped, so two nulls give an empty string."""
    return F.concat_ws(" ", first_name, last_name)


def short_id(trans_num: Column | str) -> Column:
    """Return the display ID: '#' followed by the first dash-separated segment of `trans_num`."""
    return F.concat(F.lit("#"), F.substring_index(trans_num, "-", 1))


def alert_message(trans_num: Column | str, is_fraud: Column) -> Column:
    """Return a cancellation request if `is_fraud` is 1, otherwise a success notice."""

    def render_template(template: str) -> Column:
        return F.replace(F.lit(template), F.lit("%s"), short_id(trans_num))

    return F.when(is_fraud == 1, render_template(CANCEL_REQUEST_TEMPLATE)).otherwise(
        render_template(SUCCESS_NOTICE_TEMPLATE)
    )


def normalize_category() -> Column:
    """Trim and lowercase `category` to remove inconsistencies from manual entry."""
    return F.lower(F.trim("category"))


def normalize_state() -> Column:
    """Trim and uppercase `state`."""
    return F.upper(F.trim("state"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))
