"""Replay archived input so that file-based jobs can be rerun on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfmatch.operators.skew import repartition_if_small

DEFAULT_LOADS = 3


def unpack_lines(lines: DataFrame, output_dir: str) -> str:
    """Append archived ``line_text`` values to ``output_dir`` as text files and return that path.

    The output is partitioned by ``file_name`` so that errors can be traced to their source file.
    """
    rebalanced = lines.select("file_name", "line_text").hint("rebalance", "file_name")
    rebalanced.write.mode("append").partitionBy("file_name").text(output_dir)
    return output_dir


def append_parquet(df: DataFrame, output_dir: str) -> None:
    """Append archived rows to a Parquet directory."""
    repartition_if_small(df).write.mode("append").parquet(output_dir)


def arrival_epoch_seconds() -> Column:
    """Convert ``received_at`` to epoch seconds, regardless of the session time zone."""
    return expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)"
    )


def build_load_filters(
    df: DataFrame, arrival: Column, num_loads: int = DEFAULT_LOADS
) -> list[Column]:
    """Build one filter per load by splitting the integer ``arrival`` into equal-width ranges.

    The first and last ranges are open-ended, so the filters can also be applied to other tables.
    """
    start, end = (
        value or 0 for value in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = [
        start + (end - start + 1) * i // num_loads for i in range(1, num_loads)
    ]
    load_id_col = sum(
        ((arrival >= boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [load_id_col == load_id for load_id in range(num_loads)]
