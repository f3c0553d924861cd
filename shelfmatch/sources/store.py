"""Persistent tables on plain Parquet, updated through numbered incremental loads.

Each load writes only its changes to a new directory, which is committed by Spark's ``_SUCCESS``
marker. Loads are therefore atomic and idempotent: a replayed load is detected and skipped.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.files import exists, list_folder
from shelfmatch.sources.local import create_empty_df

# Tiered compaction: this many directories at one level are merged into one at the next. Each row
# is rewritten once per level, and a read scans only a few directories per level.
COMPACT_EVERY = 8

# Some clusters disable the _SUCCESS marker, but it is required to commit a load.
_MARK_FINISHED = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Folder(NamedTuple):
    first_load: int
    last_load: int
    path: str


class AppendTable:
    """An append-only table. Loads must be applied in ascending order.

    ``bucket`` is an optional bounded integer expression computed from each row. If given, the
    data is partitioned by it, so readers can scan only the buckets they need.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket: Column | None = None
    ):
        self._spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._bucket = bucket

    def has_load(self, load_id: int) -> bool:
        """Return whether the load has been committed."""
        return bool(self._folders(load_id, load_id))

    def append(self, load_id: int, rows: DataFrame) -> None:
        """Append a load and compact if due. Skip loads that are already committed."""
        if self.has_load(load_id):
            return
        self._write(load_id, load_id, rows)
        compaction_span = 1
        while (load_id + 1) % (compaction_span * COMPACT_EVERY) == 0:
            compaction_span *= COMPACT_EVERY
        if compaction_span > 1:
            first_load = load_id + 1 - compaction_span
            self._write(
                first_load, load_id, self._scan(self._folders(first_load, load_id))
            )

    def read(
        self, before: float = math.inf, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to loads earlier than ``before`` or to ``buckets``."""
        return self._scan(self._folders(0, before - 1), buckets)

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan(self._folders(load_id, load_id))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the given rows."""
        return [row[0] for row in rows.select(self._bucket).distinct().collect()]

    def unseen(self, rows: DataFrame, keys: Sequence[str], before: int) -> DataFrame:
        """Return rows whose ``keys`` were not stored in their bucket prior to load ``before``.

        Small inputs are broadcast, so the stored rows are scanned without a shuffle.
        """
        if not self._folders(0, before - 1):
            return rows
        incoming = Lookup(rows)
        existing = incoming.join(
            self.read(before, self.buckets_of(incoming.rows)), keys, "left_semi"
        )
        return incoming.rows.join(existing, list(keys), "left_anti")

    def _write(self, first_load: int, last_load: int, rows: DataFrame) -> None:
        output_dir = (
            f"{self.path}/{first_load:012d}-{last_load:012d}-{uuid.uuid4().hex}"
        )
        typed = rows.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        writer = typed.write
        if self._bucket is not None:
            bucketed = typed.withColumn("bucket", self._bucket).hint(
                "rebalance", "bucket"
            )
            writer = bucketed.write.partitionBy("bucket")
        writer.option(_MARK_FINISHED, "true").parquet(output_dir)

    def _folders(self, first_load: int, last_load: float) -> list[_Folder]:
        """Return the fewest committed directories that cover the load range without overlap."""
        candidates = [
            _Folder(*map(int, name.split("-")[:2]), f"{self.path}/{name}")
            for name in list_folder(self._spark, self.path)
        ]
        selected = []
        for folder in sorted(
            candidates, key=lambda folder: (-folder.last_load, folder)
        ):
            in_range = first_load <= folder.first_load and folder.last_load <= last_load
            if in_range and exists(self._spark, f"{folder.path}/_SUCCESS"):
                selected.append(folder)
                last_load = folder.first_load - 1
        return selected

    def _scan(
        self, folders: list[_Folder], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [folder.path for folder in folders]
        if buckets is not None:
            partitions = {f"bucket={bucket}" for bucket in buckets}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partitions & list_folder(self._spark, path)
            ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts.

    ``merge_fn`` must reduce new and stored rows to one per key, regardless of how they are batched.
    Each load writes only its own merged rows; loads are merged together on read and compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        bucket: Column | None = None,
    ):
        super().__init__(spark, path, schema, bucket)
        self._combine = merge_fn

    def upsert(self, load_id: int, rows: DataFrame) -> None:
        """Upsert a load into the table. Skip loads that are already committed."""
        self.append(load_id, rows)

    def read(
        self, before: float = math.inf, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        return self._combine(super().read(before, buckets)).select(self._schema.names)

    def _write(self, first_load: int, last_load: int, rows: DataFrame) -> None:
        super()._write(first_load, last_load, self._combine(rows))
