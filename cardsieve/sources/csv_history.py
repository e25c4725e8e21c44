"""Read labelled history from CSV exports: comma-separated UTF-8 with a header, one record per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsieve.functions.csv_fields import try_parse_as, split_fields, unquote
from cardsieve.functions.text import concat_matching_names
from cardsieve.operators.skew import can_broadcast
from cardsieve.schemas import FEATURES, HISTORY_SCHEMA, get_columns_of_type
from cardsieve.scratch import materialize

LINES_PER_PART = 500_000

_REQUIRED_COLUMNS = (*FEATURES, "is_fraud")

# Spark's CSV reader fails on lines with too many fields. Line breaks never occur within a line, so using them as
# the separator and quote characters makes the reader handle only the header and return each line unparsed.
_RAW_LINE_CSV_OPTIONS = {
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "charToEscapeQuoteEscaping": "\n",
}


class HeaderError(ValueError):
    """Raised when a CSV header is missing a column required for training."""


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all records at `path` using the fixed history schema, adding the source `file_name`.

    Malformed records have a `reason`, 'field_count' or 'bad_value', and the latter also have `bad_columns`. Both
    are null for valid records. `line` holds the raw text. Blank lines are skipped.
    """
    column_indices = {
        name: F.lit(index) for index, name in enumerate(HISTORY_SCHEMA.names)
    }
    return _parse_lines(
        _read_lines(spark, path),
        column_indices,
        F.lit(len(column_indices)),
        HISTORY_SCHEMA.names,
    )


def read_history_by_header(
    spark: SparkSession, path: str, checked: Sequence[str] = tuple(HISTORY_SCHEMA.names)
) -> DataFrame:
    """Read records like `read_history`, resolving columns from each file's header. The unnamed column is `row_id`.

    Every file with records must include the feature and label columns. Other missing columns are null. Unparseable
    values in columns outside `checked` become null without marking the record as malformed.
    """
    first_block_df = _read_lines(spark, path, header=False).filter("is_first_block")
    header_line = F.min_by("line", "place").alias("line")
    lines_by_file = first_block_df.withColumn(
        "place", F.monotonically_increasing_id()
    ).groupBy("file", "file_name")
    header_names = F.transform(split_fields("line"), unquote)
    column_indices = (
        F.nullif(F.array_position(header_names, name), F.lit(0)) - 1
        for name in ["", *HISTORY_SCHEMA.names[1:]]
    )
    headers_df = lines_by_file.agg(header_line, F.count("*").alias("lines")).filter(
        "lines > 1"
    )
    headers_df = headers_df.select(
        "file",
        "file_name",
        F.size(header_names).alias("width"),
        F.array(*column_indices).alias("places"),
    )
    headers_df = materialize(headers_df, "headers")

    column_indices = {
        name: F.col("places")[index].cast("int")
        for index, name in enumerate(HISTORY_SCHEMA.names)
    }
    missing_df = headers_df.select(
        "file_name",
        concat_matching_names(
            {name: column_indices[name].isNull() for name in _REQUIRED_COLUMNS}
        ),
    ).dropna()
    if invalid_header := missing_df.orderBy("file_name").first():
        raise HeaderError("the header of {} lacks {}".format(*invalid_header))
    headers_df = headers_df.drop("file_name")
    lines_df = _read_lines(spark, path).join(
        F.broadcast(headers_df) if can_broadcast(headers_df) else headers_df, "file"
    )
    return _parse_lines(lines_df, column_indices, F.col("width"), checked)


def compute_export_id(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at `path` from metadata alone. Adding, removing or modifying a file changes the result."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))))
    ).first()[0]


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore CSV files under `folder` from the (file_name, line_no, line) rows in `archive`.

    Each file becomes a ``file_name=NAME`` partition whose part files all start with the original header, so large
    files can be written in parallel.
    """
    part_id = F.floor((F.col("line_no") - 2) / lines_per_part)
    records_df = archive.filter(F.col("line_no") > 1).withColumn("part", part_id)
    parts_df = records_df.select("file_name", "part").distinct()
    headers_df = parts_df.join(
        archive.filter(F.col("line_no") == 1), "file_name", "left"
    )
    # Use a placeholder for a blank or missing header, or readers would treat the first record as the header.
    headers_df = headers_df.withColumn(
        "line", F.when(F.trim("line") != "", F.col("line")).otherwise(",")
    )
    (
        records_df.unionByName(headers_df)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )


def restore_set(archive: DataFrame, folder: str, name: str) -> str:
    """Restore the archived files matching ``NAME-*`` under `folder` and return the output path."""
    path = f"{folder}/{name}"
    restore_files(archive.filter(F.col("file_name").startswith(f"{name}-")), path)
    return path


def _read_lines(spark: SparkSession, path: str, *, header: bool = True) -> DataFrame:
    lines_df = (
        spark.read.options(
            header=header, recursiveFileLookup=True, **_RAW_LINE_CSV_OPTIONS
        )
        .schema("line string")
        .csv(path)
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        _file_name().alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("is_first_block"),
        "line",
    )


def _parse_lines(
    lines_df: DataFrame,
    column_indices: dict[str, Column],
    expected_field_count: Column,
    checked: Sequence[str],
) -> DataFrame:
    # The generator blocks predicate pushdown. Otherwise, each pushed-down filter would split the line again.
    split_df = lines_df.withColumn("fields", F.explode(F.array(split_fields("line"))))
    field_count_mismatch = F.size("fields") != expected_field_count
    fields_df = split_df.select(
        "file_name",
        "line",
        field_count_mismatch,
        *(F.get("fields", index) for index in column_indices.values()),
    )
    raw_df = fields_df.toDF(
        "file_name", "line", "misshapen", *(f"{name}_text" for name in column_indices)
    )

    is_non_empty = {
        name: ~F.col(f"{name}_text").isin("", '""') for name in column_indices
    }
    data_types = {
        name: HISTORY_SCHEMA[name].dataType.simpleString() for name in column_indices
    }
    parsed_columns = {
        name: F.when(
            is_non_empty[name],
            try_parse_as(unquote(F.col(f"{name}_text")), data_types[name]),
        )
        for name in column_indices
    }
    non_string_columns = [
        name
        for name in checked
        if name not in get_columns_of_type(HISTORY_SCHEMA, StringType)
    ]
    bad_columns = concat_matching_names(
        {name: F.col(name).isNull() & is_non_empty[name] for name in non_string_columns}
    )
    reason = F.when(F.col("misshapen"), "field_count").when(
        F.col("bad_columns").isNotNull(), "bad_value"
    )
    checked = raw_df.withColumns(parsed_columns).withColumn(
        "bad_columns", F.when(~F.col("misshapen"), bad_columns)
    )
    return checked.select(
        "file_name", *column_indices, "bad_columns", reason.alias("reason"), "line"
    )


def _file_name() -> Column:
    """Return the record's source file name, or the original file name for a restored part file."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = F.col("_metadata.file_path")
    partition_value = F.substring_index(
        F.substring_index(path, "/file_name=", -1), "/", 1
    )
    basename = percent_decode(F.substring_index(path, "/", -1))
    return F.when(
        path.contains("/file_name="), percent_decode(percent_decode(partition_value))
    ).otherwise(basename)
