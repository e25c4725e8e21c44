"""Strict CSV field parsing.

Spark's casts are lenient: they accept surrounding whitespace, '1.5d', 'inf' and dates with trailing text. Here a
field matches a type only if it follows that type's export format exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-string candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")

# Accepted format for each type.
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?|NaN",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}

# Matches a field and its trailing comma. The field is either double-quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def try_parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` as the given type, returning null if it is out of range, an invalid date or malformed."""
    if type_name == "string":
        return text
    cast_input = F.concat(text, F.lit("Z")) if type_name == "timestamp" else text
    return F.when(
        _matches_type_pattern(text, type_name), cast_input.try_cast(type_name)
    )


def compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the `INFERRED_TYPES` that `text` can be parsed as, with the first type in the lowest bit."""

    def to_bitmask(*type_names: str) -> int:
        return sum(1 << INFERRED_TYPES.index(name) for name in type_names)

    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            to_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), to_bitmask("bigint", "double"))
        .otherwise(to_bitmask("double"))
    )
    # Fast path: letters sort after digits, so values that start with one (except NaN) skip regex matching.
    return (
        F.when((text >= "A") & (text != "NaN"), 0)
        .when(_matches_type_pattern(text, "bigint"), integer_mask)
        .when(_matches_type_pattern(text, "double"), to_bitmask("double"))
        .when(try_parse_as(text, "date").isNotNull(), to_bitmask("date"))
        .when(try_parse_as(text, "timestamp").isNotNull(), to_bitmask("timestamp"))
        .otherwise(0)
    )


def _matches_type_pattern(text: Column, type_name: str) -> Column:
    return text.rlike(rf"\A(?:{_TYPE_PATTERNS[type_name]})\z")
