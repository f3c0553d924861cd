"""Distributed ranking for groups or tables that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from shelfmatch.functions.columns import ColumnOrName
from shelfmatch.operators.skew import Lookup
from shelfmatch.settings import ROWS_PER_TASK
from shelfmatch.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``rank``.

    For counts up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles
    at most that many rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a distributed sort.

    Each range partition numbers its own rows, and only one count per partition is collected to
    compute the offsets. The input is materialised because a range sort reads it twice. The sorted
    rows are materialised so that row numbers stay stable across task retries.
    """
    sorted_df = materialize(
        materialize(df)
        .orderBy(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_row_id, _), start_position in zip(
        partition_stats, start_positions
    ):
        offsets[partition_id] = start_position - first_row_id
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(output_col, col("_row") + offset).drop("_range", "_row")


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and ``group_size``. ``by`` must not be null.

    Groups that fit in one task use a window function. Larger groups use a distributed sort.
    """
    rows = materialize(df)
    large_groups = _find_large_groups(rows, by)
    window = Window.partitionBy(*by)
    window_cols = {
        "group_size": F.count("*").over(window),
        output_col: row_number().over(window.orderBy(*order_by)).cast("bigint"),
    }
    if not large_groups.measured.row_count:
        return rows.withColumns(window_cols)

    large_result = number_large_groups(
        large_groups.join(rows, by), by, order_by, output_col
    )
    return (
        large_groups.join(rows, by, "left_anti")
        .withColumns(window_cols)
        .unionByName(large_result)
    )


def with_next_value(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's next higher ``value_col`` as ``output_col``, or null for its last row.

    ``by`` must not be null and values must be distinct within a group; nulls sort first.
    Groups too large for one task use a distributed sort and a self-join instead of ``lead``.
    """
    rows = materialize(df)
    large_groups = _find_large_groups(rows, by)
    next_value = lead(value_col).over(Window.partitionBy(*by).orderBy(value_col))
    if not large_groups.measured.row_count:
        return rows.withColumn(output_col, next_value)

    ranked = with_global_row_number(
        large_groups.join(rows, by, "left_semi"), [*by, value_col], "_place"
    )
    next_rows = ranked.select(*by, col("_place") - 1, value_col).toDF(
        *by, "_place", output_col
    )
    large_result = ranked.join(next_rows, [*by, "_place"], "left").drop("_place")
    return (
        large_groups.join(rows, by, "left_anti")
        .withColumn(output_col, next_value)
        .unionByName(large_result)
    )


def _find_large_groups(df: DataFrame, by: Sequence[str]) -> Lookup:
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("group_size"))
    return Lookup(
        group_sizes.filter(col("group_size") > ROWS_PER_TASK.value(df.sparkSession))
    )


def number_large_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group using a distributed sort. ``by`` must not be null."""
    ranked = with_global_row_number(df, [*by, *order_by], output_col)
    group_starts = Lookup(ranked.groupBy(*by).agg(F.min(output_col).alias("_start")))
    group_row_number = col(output_col) - col("_start") + 1
    return (
        group_starts.join(ranked, by)
        .withColumn(output_col, group_row_number)
        .drop("_start")
    )


def with_min_rank(
    df: DataFrame, by: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Assign rows tied on ``by`` their minimum position, using null-safe equality."""
    # A struct key makes the join null-safe: unlike plain join keys, null fields compare equal.
    keyed = df.withColumn("_tie", struct(*by))
    ties = keyed.groupBy("_tie").agg(
        F.min(position_col).alias(output_col), F.count("*").alias("_size")
    )
    return (
        Lookup(ties.filter(col("_size") > 1))
        .join(keyed, ["_tie"], "left")
        .select(*df.columns, coalesce(output_col, position_col).alias(output_col))
    )
