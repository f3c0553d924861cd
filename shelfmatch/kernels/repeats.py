"""Deduplicate rows within a batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def first_of_each_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, keeping the first row."""
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), batch[key]))
