"""Helpers for creating and combining DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this doesn't start a Python worker."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def frame_from_generator(spark: SparkSession, generator: Column) -> DataFrame:
    """Create a DataFrame, such as a calendar or parameter grid, from a generator over literals (e.g. ``explode``)."""
    return spark.range(1, numPartitions=1).select(generator)
