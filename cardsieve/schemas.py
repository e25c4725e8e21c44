"""The transaction schema, and the wire, scored and labelled schemas derived from it."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_columns_of_type(schema: StructType, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in schema if isinstance(field.dataType, data_type)]


def _replace_fields(schema: StructType, **replacements: StructType) -> StructType:
    return build_schema(
        *(replacements.get(field.name, StructType([field])) for field in schema)
    )


TIME_COLUMN = "trans_date_trans_time"

# The model's input columns, in feature vector order.
FEATURES = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")

# Schema of the source transactions table.
RAW_SCHEMA = build_schema(
    trans_date_trans_time=TimestampType(),
    cc_num=LongType(),
    merchant=StringType(),
    category=StringType(),
    amt=DoubleType(),
    first=StringType(),
    last=StringType(),
    gender=StringType(),
    street=StringType(),
    city=StringType(),
    state=StringType(),
    zip=StringType(),
    lat=DoubleType(),
    long=DoubleType(),
    city_pop=IntegerType(),
    job=StringType(),
    dob=DateType(),
    trans_num=StringType(),
    unix_time=LongType(),
    merch_lat=DoubleType(),
    merch_long=DoubleType(),
)

# Change messages encode the timestamp as epoch microseconds and the date of birth as epoch days.
WIRE_SCHEMA = _replace_fields(
    RAW_SCHEMA,
    trans_date_trans_time=build_schema(trans_date_trans_time=LongType()),
    dob=build_schema(dob=LongType()),
)

NORMALIZED_SCHEMA = _replace_fields(
    RAW_SCHEMA, first=build_schema(full_name=StringType()), last=build_schema()
)
SCORED_SCHEMA = build_schema(NORMALIZED_SCHEMA, is_fraud=IntegerType())
HISTORY_SCHEMA = build_schema(
    build_schema(row_id=LongType()), RAW_SCHEMA, is_fraud=IntegerType()
)

POSITION_SCHEMA = build_schema(msg_partition=LongType(), msg_offset=LongType())
MESSAGES_SCHEMA = build_schema(
    POSITION_SCHEMA, msg_time=TimestampType(), value=BinaryType()
)

CSV_ARCHIVE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

FOREST_NODES_SCHEMA = build_schema(
    node_id=LongType(),
    tree_id=LongType(),
    node_depth=IntegerType(),
    feature_index=IntegerType(),
    threshold=DoubleType(),
    left_id=LongType(),
    right_id=LongType(),
    legit_count=LongType(),
    fraud_count=LongType(),
)

# Maximum string lengths, in Unicode code points.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {"full_name": 510, "gender": 10, "state": 10, "zip": 20}


def get_text_limits(schema: StructType) -> dict[str, int]:
    """Return the maximum length of each string column in `schema`."""
    return {
        name: TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)
        for name in get_columns_of_type(schema, StringType)
    }
