"""Directory operations for any Hadoop-compatible file system. None of them deletes data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """List a directory's entry names in one call, or return an empty set if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def require_disjoint_paths(
    spark: SparkSession, output_path: str, other_paths: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the output path equals, is inside or contains any other path."""

    def normalize_path(path: str) -> str:
        return _resolve_path(spark, path)[1].toString().rstrip("/") + "/"

    target = normalize_path(output_path)
    for other in map(normalize_path, other_paths):
        if target.startswith(other) or other.startswith(target):
            raise ValueError(
                f"{output_path} is replaced by every run and must not overlap {other}"
            )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` when the block succeeds.

    Spark's overwrite mode clears the target before writing, so a failed run would destroy the
    last good output. Here the previous output stays in place until the new one is complete, then
    moves to a sibling ``_<name>.replaced-<id>`` directory for rollback or a retention job.
    """
    file_system, target = _resolve_path(spark, path)
    run_id = uuid.uuid4().hex
    staging_path, backup_path = (
        target.getParent().suffix(f"/_{target.getName()}.{state}-{run_id}")
        for state in ("incoming", "replaced")
    )
    yield staging_path.toString()

    moves = [(target, backup_path)] if file_system.exists(target) else []
    for source, destination in [*moves, (staging_path, target)]:
        if not file_system.rename(source, destination):
            raise OSError(
                f"could not move {source.toString()} to {destination.toString()}"
            )
