"""Column and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor)).cast("int")


def explode_range(
    start: Column | int, stop: Column | int, step: Column | int = 1
) -> Column:
    """Explode the inclusive range from ``start`` to ``stop``; emit no rows if ``stop < start``."""
    start, stop = lit(start), lit(stop)
    return explode(when(start <= stop, sequence(start, stop, lit(step))))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated exactly once per row.

    Spark inlines a plain projection into pushed-down filters, and codegen defers a projection
    into the loop of a downstream join or ``explode``. Neither applies to generator output, so
    the columns are wrapped in a single-row ``inline``.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased_cols))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct, even for empty input."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))
