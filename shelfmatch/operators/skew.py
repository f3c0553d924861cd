"""Utilities for balancing partitions and handling data skew, especially in joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from shelfmatch.settings import BROADCAST_BYTES, ROWS_PER_TASK
from shelfmatch.sources.workspace import materialize_with_metrics

# Any key outside the top 10,000 accounts for less than 0.01% of the work.
_MAX_HOT_KEYS = 10_000

# Enough salts to spread a key evenly across partitions; more would only replicate lookup rows.
_SALTS_PER_PARTITION = 16

# Evaluating this many join pairs costs about as much as shuffling and sorting one row.
_PAIRS_PER_ROW = 50

# Below this input size per core, scanning a small number of files leaves some cores idle.
_BYTES_PER_CORE = 4 * 1024 * 1024

# Below this input size, a single task is faster than a shuffle.
_MIN_REPARTITION_BYTES = 200 * 1024

# Per-field overhead in a hash table: the field's slot, padding and share of the row overhead.
_FIELD_BYTES = 16


class Lookup:
    """The smaller side of a join, materialized once with size metrics.

    The table is broadcast if it fits within the broadcast limit. Otherwise it uses a shuffle join
    with hot keys salted. ``metrics`` are extra aggregates computed in the same pass; their values
    are available in ``measured``, along with ``row_count`` and ``size_in_bytes``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        total_bytes = coalesce(F.sum(estimate_row_bytes(df.schema)), lit(0))
        self.rows, self.measured = materialize_with_metrics(
            df, row_count=count("*"), size_in_bytes=total_bytes, **metrics
        )
        self.is_small = self.measured.size_in_bytes <= _broadcast_limit(df.sparkSession)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table (inner, left, semi or anti); see ``salted_join``."""
        if self.is_small:
            return facts.join(broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how, key_counts)

    def gathered(self) -> DataFrame:
        """Return the rows, coalesced to one partition if small so that grouping avoids a shuffle."""
        fits_one_task = self.measured.row_count <= ROWS_PER_TASK.value(
            self.rows.sparkSession
        )
        return self.rows.coalesce(1) if self.is_small and fits_one_task else self.rows


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size, in bytes, of each row with this schema."""
    return expr(_row_bytes_sql(schema))


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    size_exprs = [f"{_FIELD_BYTES * len(schema)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            size_exprs.append(_row_bytes_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType)):
            size_exprs.append(f"coalesce(octet_length(string({name})), 0)")
        if isinstance(field.dataType, ArrayType):
            size_exprs.append(f"{_FIELD_BYTES} * coalesce(array_size({name}), 0)")
    return " + ".join(size_exprs)


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return BROADCAST_BYTES.value(spark)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti), salting hot keys across multiple tasks.

    Each key's salt count scales with its number of fact rows or join pairs. Only the lookup rows
    of hot keys are replicated. Pass precomputed ``key_counts`` (the ``on`` columns and
    ``row_count``) to avoid an extra scan of ``facts``.
    """
    on = list(on)
    # Identify hot keys by hash, which has a fixed size and is also defined for null keys.
    key_hash = xxhash64(*[col(key).cast(lookup.schema[key].dataType) for key in on])
    counts = (
        facts.select(*on, lit(1).alias("row_count"))
        if key_counts is None
        else key_counts
    )
    hot_keys, metrics = materialize_with_metrics(
        _find_hot_keys(counts, lookup, key_hash), size=count("*")
    )
    if not metrics.size:
        return facts.join(lookup.hint("merge"), on, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        annotated = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return fan_out(
            annotated.withColumn("_salt", salt).drop("_key", "_salts"), *on, "_salt"
        )

    # The salt is deterministic across task retries. The partition ID spreads out duplicate rows.
    # Hashing only the ID columns, when present, lets Spark prune the other columns.
    id_cols = [
        name for name in facts.columns if name.endswith("_id") and name not in on
    ]
    row_hash = xxhash64(spark_partition_id(), *(id_cols or facts.columns))
    num_salts = coalesce("_salts", lit(1))
    salted_facts = with_salt(facts, pmod(row_hash, num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(
    key_counts: DataFrame, lookup: DataFrame, key_hash: Column
) -> DataFrame:
    """Return each ``_key`` that is too large for one task, with its salt count in ``_salts``."""
    spark = key_counts.sparkSession
    key = key_hash.alias("_key")
    cost_per_fact = greatest(col("count") / _PAIRS_PER_ROW, lit(1))
    num_tasks = ceil(col("facts") * cost_per_fact / ROWS_PER_TASK.value(spark))
    max_salts = lit(_SALTS_PER_PARTITION * _shuffle_partitions(spark))
    return (
        key_counts.groupBy(key)
        .agg(F.sum("row_count").alias("facts"))
        .join(
            lookup.groupBy(key).count().filter(col("count") > _PAIRS_PER_ROW),
            "_key",
            "left",
        )
        .select("_key", least(num_tasks, "facts", max_salts).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Evenly repartition small but compute-heavy data that AQE would coalesce based on size."""
    return df.repartition(_shuffle_partitions(df.sparkSession), *keys)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input files are too few and small to use them all."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        _MIN_REPARTITION_BYTES < size_bytes < cores * _BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores, *keys)
    return df
