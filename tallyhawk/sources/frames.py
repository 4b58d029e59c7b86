"""Helpers for creating, casting and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it does not require a Python worker."""
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    casts = (
        f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in parse_schema(schema)
    )
    return df.selectExpr(*casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row. Column names must be unique across the inputs."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aggregates,
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
