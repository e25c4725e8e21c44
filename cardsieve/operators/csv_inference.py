"""Per-file CSV schema inference over all lines, for any number of files at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.csv_fields import (
    INFERRED_TYPES,
    compatible_types_mask,
    split_fields,
    unquote,
)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type compatible with all its values.

    `lines` has `file_name`, `line_no` and `line`. Lines whose field count differs from the header's are ignored.
    Values are aggregated by field count before the join with the header, so raw lines are never shuffled,
    regardless of file size.
    """
    join_keys = ["file_name", "width", "column_index"]
    text = F.col("text")
    header = _explode_fields(lines.filter(F.col("line_no") == 1))
    column_stats = (
        _explode_fields(lines.filter(F.col("line_no") > 1))
        .filter(~F.col("field").isin("", '""'))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("filled_rows"),
            F.bit_and(compatible_types_mask(text)).alias("fit_all"),
        )
    )
    candidate_types = (
        F.when(F.getbit("fit_all", F.lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    )
    return header.join(column_stats, join_keys, "left").select(
        "file_name",
        "column_index",
        F.when(text == "", F.format_string("_c%d", "column_index"))
        .otherwise(text)
        .alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.zeroifnull("filled_rows").alias("filled_rows"),
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    tokenized = lines.select("file_name", split_fields("line").alias("fields"))
    # The array is never empty. The outer variant only stops Spark from inferring a filter that repeats the split.
    fields = F.posexplode_outer("fields").alias("column_index", "field")
    with_field_count = tokenized.withColumn("width", F.size("fields"))
    return with_field_count.select("file_name", "width", fields).withColumn(
        "text", unquote(F.col("field"))
    )
