"""Test that intermediate results are checkpointed to shared storage to survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmatch.sources.files import make_folder
from shelfmatch.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize_with_metrics,
    get_shared_dir,
)


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df, metrics = materialize_with_metrics(
        spark.range(10).repartition(3), total=F.sum("id")
    )
    assert metrics.total == 45 and df.count() == 10
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()


@pytest.mark.parametrize("earlier", [None, "file:/tmp/earlier"])
def test_cluster_session_requires_checkpoint_dir_config(earlier):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: earlier)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_accepts_local_path_only_on_shared_mount(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert get_shared_dir(spark).startswith("file:")
    # Simulate executors writing to their local disks, so the driver sees an empty directory.
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda _, path: make_folder(spark, path)
    )
    with pytest.raises(RuntimeError, match="do not share"):
        get_shared_dir(spark.newSession())
