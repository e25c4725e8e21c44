"""Helpers for creating DataFrames, aligning their schemas and unioning them."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing columns with null."""
    existing_columns = set(df.columns)
    select_exprs = []
    for field in schema:
        source_expr = f"`{field.name}`" if field.name in existing_columns else "NULL"
        select_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*select_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, prepending `label_column` with the keyword name of each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def create_placeholder_row(df: DataFrame) -> DataFrame:
    """Create one row with no columns. Union it with a report's input so that empty groups still appear."""
    return df.sparkSession.range(0, 1, 1, 1).drop("id")
