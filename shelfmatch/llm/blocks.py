"""Store documents in blocks of a few megabytes that send lookup requests to the ``shards``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from shelfmatch.llm import batches
from shelfmatch.llm.shards import (
    FAN_OUT,
    REQUEST_SCHEMA,
    CountLookup,
    MergedRequests,
    Shards,
)
from shelfmatch.settings import Setting
from shelfmatch.sources.workspace import materialize_with_metrics

# Bytes of text a task processes at a time. Larger documents are never split.
BLOCK_BYTES = Setting("spark.shelfmatch.llm.blockBytes", 3 << 20)

# A shard that only sums counts can handle the keys of this many blocks.
_BLOCKS_PER_COUNTING_SHARD = 2

_COMPRESSION_LEVEL = 5


class BlockStore:
    """A DataFrame with non-null ``text``, stored as compressed blocks in the shared directory."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._block_bytes = block_bytes = BLOCK_BYTES.value(self._spark)

        def compress_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(record_batches, block_bytes):
                yield pa.record_batch(
                    {"size": [block.nbytes], "rows": [_compress_batch(block)]}
                )

        compressed = rows.mapInArrow(compress_blocks, "size long, rows binary")
        blocks = compressed.withColumn("block", monotonically_increasing_id())
        self._stored, metrics = materialize_with_metrics(blocks, size=F.sum("size"))
        self.total_bytes = metrics.size or 0

    def shards(self, blocks_per_shard: int = 1) -> Shards:
        """Allocate a shard for every ``blocks_per_shard`` blocks, and at least one per core."""
        min_shards = math.ceil(self.total_bytes / self._block_bytes / blocks_per_shard)
        parallelism = self._spark.sparkContext.defaultParallelism
        return Shards.at_least(max(min_shards, parallelism), FAN_OUT.value(self._spark))

    def total_counts(
        self, count: Callable[[pa.RecordBatch], MergedRequests]
    ) -> tuple[DataFrame, Row]:
        """Return materialised ``CountLookup`` responses and their ``distinct`` and ``total`` sums."""
        shards = self.shards(_BLOCKS_PER_COUNTING_SHARD)

        def build_requests(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                for block_id, rows in zip(batch["block"], batch["rows"]):
                    yield from shards.address(
                        block_id.as_py(), count(_decompress_batch(rows))
                    ).to_batches()

        return materialize_with_metrics(
            shards.consult(
                self._stored.mapInArrow(build_requests, REQUEST_SCHEMA), CountLookup()
            ),
            release_shuffles=True,
            **{name: coalesce(F.sum(name), lit(0)) for name in ("distinct", "total")},
        )

    def revisit(
        self,
        responses: DataFrame,
        kernel: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``kernel`` with each block's ID, rows and lookup responses."""

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return kernel(
                block["block"][0].as_py(),
                _decompress_batch(block["rows"][0]),
                block_responses,
            )

        blocks = self._stored.select("block", "rows").groupBy("block")
        return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
            process_block, schema
        )


def _rebatch(
    record_batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of text, regardless of the input batch sizes."""
    pending = []
    for batch in filter(len, record_batches):
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        *full_batches, last_batch = (
            rows[row_slice]
            for row_slice in batches.batch_slices(rows["text"], target_bytes)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending


def _compress_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue(), _COMPRESSION_LEVEL)


def _decompress_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(rows.as_buffer())).read_next_batch()
