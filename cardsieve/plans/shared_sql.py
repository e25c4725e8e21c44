"""DuckDB SQL fragments shared by several queries. They favour readability over performance."""

from pyspark.sql.types import StructField, StructType

from cardsieve.schemas import (
    FEATURES,
    NORMALIZED_SCHEMA,
    RAW_SCHEMA,
    WIRE_SCHEMA,
    get_text_limits,
)

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_ARRAY = f"[{FEATURE_LIST}]::DOUBLE[]"
RAW_COLUMNS = ", ".join(f'"{name}"' for name in RAW_SCHEMA.names)
NORMALIZED_COLUMNS = ", ".join(f'"{name}"' for name in NORMALIZED_SCHEMA.names)

FINITE_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
PRESENT_FEATURES = " AND ".join(f"{name}::TEXT NOT LIKE '%nan'" for name in FEATURES)
SCORABLE = f"trans_num IS NOT NULL AND {FINITE_FEATURES}"
USABLE = f"is_fraud IN (0, 1) AND {FINITE_FEATURES}"

PURCHASE_AMOUNT = "CASE WHEN amt > 0 AND isfinite(amt) THEN amt END"
FRAUD_CASES = "count(*) FILTER (is_fraud = 1)"
SHORT_ID = "'#' || split_part(trans_num, '-', 1)"
CANCEL_REQUEST = (
    f"'🔻 Please cancel this transaction ' || {SHORT_ID} || ' because it is fraud.'"
)
SUCCESS_NOTICE = f"'🟢 Success: Transaction ' || {SHORT_ID} || ' is valid.'"


def within_text_limits(schema: StructType) -> str:
    """Build a predicate that checks every string column against its maximum length."""
    return " AND ".join(
        f'coalesce(length("{name}"), 0) <= {limit}'
        for name, limit in get_text_limits(schema).items()
    )


def has_valid_coordinates(lat: str, long: str) -> str:
    """Build a predicate that checks the coordinates are in range. Parquet statistics omit NaN, so it is excluded first."""
    return f"isfinite({lat} + {long}) AND abs({lat}) <= 90 AND abs({long}) <= 180"


def distance_km(lat_a: str, long_a: str, lat_b: str, long_b: str) -> str:
    """Build an expression for the haversine distance between two points; null if either has invalid coordinates."""
    return f"""CASE
        WHEN {has_valid_coordinates(lat_a, long_a)} AND {has_valid_coordinates(lat_b, long_b)}
        THEN 2 * 6371 * asin(least(1, sqrt(
            sin(radians({lat_b} - {lat_a}) / 2) ^ 2
            + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({long_b} - {long_a}) / 2) ^ 2)))
    END"""


def forest_traversal_ctes(relation: str) -> str:
    """Build the traversal CTEs: `numbered` adds row numbers to `relation`, and `walk` lists the nodes each row visits."""
    return f"""
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
    shares AS (SELECT *, fraud_count / (legit_count + fraud_count) AS share FROM forest_nodes),
    walk AS (
        SELECT row_no, {FEATURE_ARRAY} AS x, feature_index, threshold, left_id, right_id, share,
               -1 AS credited, share AS credit
        FROM numbered JOIN shares ON node_depth = 0
        UNION ALL
        SELECT row_no, x, n.feature_index, n.threshold, n.left_id, n.right_id, n.share,
               w.feature_index, n.share - w.share
        FROM walk w JOIN shares n ON n.node_id = if(x[w.feature_index + 1] <= w.threshold, w.left_id, w.right_id)
        WHERE w.feature_index >= 0
    )"""


def with_scores(relation: str) -> str:
    """Build a subquery that adds the saved forest's `score` and a 0/1 `flagged` column to `relation`."""
    return f"""(
    WITH RECURSIVE {forest_traversal_ctes(relation)},
    scores AS (SELECT row_no, avg(share) AS score FROM walk WHERE feature_index < 0 GROUP BY row_no)
    SELECT * EXCLUDE (row_no), (score > 0.5)::INT AS flagged FROM numbered JOIN scores USING (row_no)
    )"""


def normalized(relation: str) -> str:
    """Build a subquery that adds `full_name` to source-table rows and truncates their timestamps to seconds."""
    return f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(trans_date_trans_time) // 1000000 * 1000000) AS trans_date_trans_time),
           concat_ws(' ', "first", "last") AS full_name
    FROM {relation}
    )"""


def _json_value(path: str, type_name: str) -> str:
    text = f"json_extract_string(doc, '$.payload.{path}')"
    json_type = f"json_type(doc, '$.payload.{path}')"
    type_check = f"{json_type} IN ('BIGINT', 'UBIGINT')" + {
        "string": f" OR {json_type} = 'VARCHAR'",
        "double": f" OR {json_type} = 'DOUBLE' OR {text} IN ('NaN', 'Infinity', '-Infinity')",
    }.get(type_name, "")
    return f"CASE WHEN {type_check} THEN try_cast({text} AS {type_name}) END"


def _after_field(field: StructField) -> str:
    return f'{_json_value(f"after.{field.name}", field.dataType.simpleString())} AS "{field.name}"'


# Every message with its envelope and the wire-format fields of its after-image.
DECODED = f"""(
    SELECT msg_partition, msg_offset, msg_time, value, doc,
           coalesce(json_type(doc, '$.payload.after') = 'OBJECT', false) AS has_after,
           {_json_value("op", "string")} AS op,
           {_json_value("source.lsn", "bigint")} AS lsn,
           {_json_value("source.ts_ms", "bigint")} AS ts_ms,
           {_json_value("before.trans_num", "string")} AS before_trans_num,
           {", ".join(map(_after_field, WIRE_SCHEMA))}
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS doc
        FROM (SELECT *, try(decode(value)) AS text FROM change_messages)
    )
)"""

# The decoded messages, converted to the source table's types.
AFTER_IMAGES = f"""(
    SELECT * REPLACE (
        make_timestamp(trans_date_trans_time) AS trans_date_trans_time,
        DATE '1970-01-01' + try_cast(dob AS INT) AS dob
    )
    FROM {DECODED}
)"""

# The accepted messages with their scores.
SCORED_MESSAGES = with_scores(f"(FROM {AFTER_IMAGES} WHERE {SCORABLE})")

# The messages that have an LSN and a transaction key, exposed as `changed_id`.
KEYED_MESSAGES = f"""(
    SELECT *, op IS NOT DISTINCT FROM 'd' AND before_trans_num IS NOT NULL AS deleted,
           if(deleted, before_trans_num, trans_num) AS changed_id
    FROM {AFTER_IMAGES}
    WHERE lsn IS NOT NULL AND changed_id IS NOT NULL
)"""
