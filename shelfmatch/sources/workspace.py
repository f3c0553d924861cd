"""Checkpoint and scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it then gets a temporary
    folder. On a cluster, a ``file:`` folder is refused unless it proves to be a shared mount.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, "")
    is_cluster = not sc.master.startswith("local")
    if is_cluster and not configured_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    checkpoint_dir = sc.getCheckpointDir()
    if (
        not checkpoint_dir
        or urlparse(configured_dir).path.strip("./") not in checkpoint_dir
    ):
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfmatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    if (
        is_cluster
        and urlparse(checkpoint_dir).scheme == "file"
        and not _is_shared_mount(spark, checkpoint_dir)
    ):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} names {configured_dir}, which executors do not share"
        )
    return checkpoint_dir


@cache
def _is_shared_mount(spark: SparkSession, path: str) -> bool:
    """Check whether files that executors write under ``path`` are visible to the driver."""
    num_tasks = spark.sparkContext.defaultParallelism
    probe_path = f"{path}/probe-{uuid.uuid4().hex}"
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(probe_path)
    return spark.read.schema("id long").parquet(probe_path).count() == num_tasks


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *, release_shuffles: bool = False, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """``materialize`` the DataFrame and compute numeric aggregates in the same pass.

    With ``release_shuffles``, Spark deletes the DataFrame's shuffle files as soon as the
    checkpoint is written instead of waiting for garbage collection.
    """
    # An Observation object would leave the session unserialisable, which breaks fitted ML models.
    observed = df.observe(
        "measured", *[column.alias(name) for name, column in aggregates.items()]
    )
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("measured")
    if release_shuffles:
        observed._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed, Row(
        **{name: metrics.get(index) for index, name in enumerate(aggregates)}
    )
