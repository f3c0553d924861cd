"""Shared streaming utilities: sources, state store configuration and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmatch.kernels.repeats import first_of_each_key
from shelfmatch.sources.files import make_folder
from shelfmatch.sources.local import create_empty_df
from shelfmatch.sources.tables import SCHEMAS
from shelfmatch.sources.workspace import materialize

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, **options: str | int
) -> DataFrame:
    """Read a table's Parquet files as a stream. ``options`` are passed to the file source."""
    make_folder(spark, input_dir)
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Spark shuffles all duplicates to the task that holds their key's state. Deduplicating each Arrow
    batch first limits skew: a hot key making up a third of the stream drops to one row in thousands.
    """
    batch_deduplicated = stream.mapInArrow(
        partial(first_of_each_key, key=key), stream.schema
    )
    return batch_deduplicated.dropDuplicates([key])


def start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint under ``path``.

    With an ``interval`` such as ``"1 minute"`` it runs indefinitely; otherwise it processes the
    available data and stops. Duplicates can arrive arbitrarily late, so no watermark can bound the
    deduplication state. It is kept off-heap in RocksDB unless the session configures a state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{path}/progress").trigger(**trigger)
    # The query copies the session config on start, so the config can be restored immediately.
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class MicroBatchJob(ABC):
    """Base class for jobs that write micro-batches to tables, using the batch ID as the load ID.

    Spark replays interrupted batches and the tables skip loads that are already committed, which
    together give exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job or resume it from its checkpoint; see ``start_query``."""
        writer = self.select_rows(stream).writeStream.foreachBatch(self._hand_over)
        return start_query(self.spark, writer, self.path, interval)

    def select_rows(self, stream: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``apply_batch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one materialised micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. A union uses its left
        # side's session, so this moves the batch back into the job's session.
        self.apply_batch(
            batch_id,
            create_empty_df(self.spark, batch_df.schema).union(materialize(batch_df)),
        )
