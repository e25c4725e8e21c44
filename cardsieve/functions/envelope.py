"""Parsing of the CDC JSON envelope: ``{"payload": {"op": ..., "source": {...}, "before": row, "after": row}}``.

``from_json`` is fast but lenient: it ignores text after the first value, accepts some malformed documents and coerces
any JSON value to a string. Each message is parsed with it once, and only the few ambiguous results are validated
against a second parse, which reads each requested field as a variant to preserve its original JSON type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cardsieve.schemas import WIRE_SCHEMA, get_columns_of_type, build_schema

_TEXT_SQL = "CAST(value AS STRING)"

# Wrap the message in an array between two sentinels that hold its hash. A message cannot contain its own hash, so
# parsing three items with both sentinels intact means the message was exactly one JSON value.
_SENTINEL_SQL = "xxhash64(value)"
_WRAPPED_JSON_SQL = f"""concat('{{"items":[{{"mark":', {_SENTINEL_SQL}, '}},', {_TEXT_SQL}, ',{{"mark":', {_SENTINEL_SQL}, '}}]}}')"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_IS_SINGLE_OBJECT = f"""size(json.items) = 3 AND get(json.items, 1) IS NOT NULL
    AND get(json.items, 0).mark = get(json.items, 2).mark AND get(json.items, 0).mark = {_SENTINEL_SQL}"""
_IS_VALID_JSON = f"json_object_keys({_WRAPPED_JSON_SQL}) IS NOT NULL"

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# True if the string `x` may have been coerced from an object, array, boolean or floating-point number.
_LOOKS_COERCED = "x LIKE '{%' OR x LIKE '[%' OR x IN ('true', 'false') OR x LIKE '%.%' AND x RLIKE '^[-.0-9E]+$'"


def message_text() -> Column:
    """Cast the message value to a string."""
    return F.expr(_TEXT_SQL)


def parse_envelope(field_names: Sequence[str]) -> Column:
    """Parse the envelope with the given after-image fields, returning null if the message is not a JSON object.

    A missing or wrongly typed field becomes null without affecting the other fields.
    """
    after_schema = StructType(
        [field for field in WIRE_SCHEMA if field.name in field_names]
    )
    image_schemas = {
        "before": build_schema(trans_num=StringType()),
        "after": after_schema,
    }
    payload_schema = build_schema(
        op=StringType(),
        source=build_schema(lsn=LongType(), ts_ms=LongType()),
        **image_schemas,
    )
    string_exprs = [
        _payload_field_sql(image, name)
        for image, schema in image_schemas.items()
        for name in get_columns_of_type(schema, StringType)
    ]
    validated_exprs = [
        _payload_field_sql("op"),
        _payload_field_sql("source"),
        *(
            _validated_image_sql(image, schema)
            for image, schema in image_schemas.items()
        ),
    ]
    variant_sql = _from_json(
        build_schema(
            **{
                image: _uniform_struct(VariantType(), schema.names)
                for image, schema in image_schemas.items()
            }
        )
    )
    envelope_sql = f"""CASE
        WHEN ({_IS_SINGLE_OBJECT}) IS NOT TRUE THEN NULL
        WHEN json._corrupt_record IS NULL AND exists(array({", ".join(string_exprs)}), x -> {_LOOKS_COERCED}) IS NOT TRUE
            THEN struct({_payload_field_sql()})
        WHEN {_IS_VALID_JSON}
            THEN {_let("sent", variant_sql, f"struct(struct({', '.join(validated_exprs)}) AS payload)")}
    END"""
    return F.expr(_let("json", _from_json(payload_schema), envelope_sql))


def after_image_types() -> Column:
    """Map each after-image field name to its value's SQL type name, or return null if there is no after-image.

    Null values and fields outside the wire schema are reported as VOID.
    """
    known_entries = (
        f"'{name}', schema_of_variant({_payload_field_sql('after', name, of='sent')})"
        for name in WIRE_SCHEMA.names
    )
    type_names_sql = "transform(names, name -> coalesce(substring_index(try_element_at(known, name), '(', 1), 'VOID'))"
    type_map_sql = _let(
        "names",
        f"array_distinct(map_keys({_payload_field_sql('after')}))",
        f"map_from_arrays(names, {type_names_sql})",
    )
    variant_sql = _from_json(
        build_schema(after=_uniform_struct(VariantType(), WIRE_SCHEMA.names))
    )
    type_map_sql = _let(
        "sent",
        variant_sql,
        _let("known", f"map({', '.join(known_entries)})", type_map_sql),
    )
    is_parseable = (
        f"{_IS_SINGLE_OBJECT} AND (json._corrupt_record IS NULL OR {_IS_VALID_JSON})"
    )
    parsed_sql = _from_json(build_schema(after=MapType(StringType(), StringType())))
    return F.expr(_let("json", parsed_sql, f"IF({is_parseable}, {type_map_sql}, NULL)"))


def ensure_payload_wrapper() -> Column:
    """Return the message value, wrapped under a `payload` key if it is a JSON object without one."""
    is_unwrapped = (
        ~F.array_contains(F.json_object_keys(message_text()), "payload")
        & parse_envelope(["amt"]).isNotNull()
    )
    return F.when(
        is_unwrapped, F.concat(F.lit(b'{"payload":'), "value", F.lit(b"}"))
    ).otherwise(F.col("value"))


def parse_quoted_numbers() -> Column:
    """Parse the numeric after-image fields into a struct, also accepting strings that are valid JSON numbers."""
    numeric_fields = [field for field in WIRE_SCHEMA if field.dataType != StringType()]
    cast_exprs = (
        f"try_cast(regexp_substr({_payload_field_sql('after', name)}, r'{_JSON_NUMBER_PATTERN}') AS {type_name}) AS {name}"
        for name, type_name in (
            (field.name, field.dataType.simpleString()) for field in numeric_fields
        )
    )
    parsed_sql = _from_json(
        build_schema(
            after=_uniform_struct(
                StringType(), [field.name for field in numeric_fields]
            )
        )
    )
    return F.expr(_let("json", parsed_sql, f"struct({', '.join(cast_exprs)})"))


def _from_json(payload_schema: StructType) -> str:
    items_type = ArrayType(build_schema(mark=LongType(), payload=payload_schema))
    schema = build_schema(items=items_type, _corrupt_record=StringType())
    return f"from_json({_WRAPPED_JSON_SQL}, '{schema.simpleString()}', {_STRICT_JSON_OPTIONS})"


def _uniform_struct(data_type: DataType, field_names: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys(field_names, data_type))


def _let(name: str, value_sql: str, body_sql: str) -> str:
    """Bind `name` to `value_sql` within `body_sql`, using a lambda argument so the value is evaluated only once."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _payload_field_sql(*path: str, of: str = "json") -> str:
    return ".".join([f"get({of}.items, 1).payload", *path])


def _validated_image_sql(image: str, schema: StructType) -> str:
    fields_sql = ", ".join(
        f"{_validated_value_sql(image, field)} AS {field.name}" for field in schema
    )
    return f"IF({_payload_field_sql(image)} IS NULL, NULL, struct({fields_sql})) AS {image}"


def _validated_value_sql(image: str, field: StructField) -> str:
    """Build SQL that validates a field against its original JSON type.

    String fields accept strings and integers. Double fields accept numbers, 'NaN', 'Infinity' and '-Infinity'.
    """
    parsed_sql = _payload_field_sql(image, field.name)
    variant_sql = _payload_field_sql(image, field.name, of="sent")
    if field.dataType == StringType():
        # An object with duplicate keys cannot be parsed as a variant, so fall back to the coercion heuristic.
        is_valid_string = f"""coalesce(to_json({variant_sql}) RLIKE '^"|^-?[0-9]+$', NOT {_let("x", parsed_sql, _LOOKS_COERCED)})"""
        return f"IF({is_valid_string}, {parsed_sql}, NULL)"
    if field.dataType == DoubleType():
        string_sql = f"try_variant_get({variant_sql}, '$', 'string')"
        return f"IF({string_sql} IN ('NaN', 'Infinity', '-Infinity'), double({string_sql}), {parsed_sql})"
    return parsed_sql
