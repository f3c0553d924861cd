"""Create small DataFrames from in-memory data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan so no tasks are needed."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=struct_type.names), struct_type
    )
