"""Corpus-wide lookups for every position of every text, at a few bytes per request.

One row per n-gram would shuffle many times the corpus size. Instead, a block of documents sends
each distinct request once to the *shard* that owns its hash range, with all requests for a shard
packed into one row. Responses are returned in request order, so positions are never shuffled.

Packing only helps while each row holds many requests. With more than ``FAN_OUT`` shards, requests
are therefore routed in several steps, as in a tree aggregation. Each step deduplicates them, and
no task receives data from many more than ``FAN_OUT`` others, regardless of key skew.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from shelfmatch.llm import batches
from shelfmatch.settings import Setting

FAN_OUT = Setting("spark.shelfmatch.llm.fanOut", 2048)

REQUEST_SCHEMA = "asker long, shard long, payload binary"

# Summing the last two columns over all responses gives the totals across all shards.
RESPONSE_SCHEMA = f"{REQUEST_SCHEMA}, distinct long, total long"


class MergedRequests(NamedTuple):
    """Deduplicated requests (``questions``), sorted by their 64-bit ``keys``.

    ``spread`` maps their responses back to the original requests.
    """

    keys: np.ndarray
    questions: np.ndarray
    spread: Callable[[np.ndarray], np.ndarray]


class ShardedLookup(ABC):
    """Base class for a lookup type. Requests that affect each other must share a key."""

    question_type: np.dtype
    answer_type: np.dtype

    @abstractmethod
    def merge(self, requests: np.ndarray) -> MergedRequests:
        """Merge duplicate requests."""

    @abstractmethod
    def answer(self, requests: np.ndarray) -> np.ndarray:
        """Compute the responses to all merged requests in a key range."""

    def tally(self, requests: np.ndarray) -> tuple[int, int]:
        """Return these requests' contribution to the ``distinct`` and ``total`` counts."""
        return 0, 0

    def answers_in(self, messages: pa.Table) -> np.ndarray:
        """Unpack the responses for one requester, in request order."""
        return _unpack_records(messages.sort_by("shard"), self.answer_type)[0]


class CountLookup(ShardedLookup):
    """Lookup of corpus-wide key counts. ``tally`` counts only keys with the lowest bit set."""

    question_type = np.dtype([("key", "<u8"), ("count", "<i8")])
    answer_type = np.dtype("<i8")

    def merge(self, requests: np.ndarray) -> MergedRequests:
        return self.of(requests["key"], requests["count"])

    def of(self, keys: np.ndarray, counts: np.ndarray | None = None) -> MergedRequests:
        """Build merged requests from keys that each occur once, or ``counts`` times if given."""
        keys, inverse = np.unique(keys, return_inverse=True)
        requests = np.empty(len(keys), self.question_type)
        requests["key"], requests["count"] = keys, np.bincount(inverse, counts)
        return MergedRequests(keys, requests, lambda totals: totals[inverse])

    def answer(self, requests: np.ndarray) -> np.ndarray:
        return requests["count"]

    def tally(self, requests: np.ndarray) -> tuple[int, int]:
        flagged_counts = requests["count"][requests["key"] & 1 == 1]
        return np.count_nonzero(flagged_counts), flagged_counts.sum()


@dataclass(frozen=True)
class Shards:
    """``fan_out ** steps`` equal key ranges. Each step resolves one digit of the shard id."""

    fan_out: int
    steps: int

    @classmethod
    def at_least(cls, count: int, max_fan_out: int) -> Shards:
        """Create roughly ``count`` shards, using as few steps as ``max_fan_out`` allows."""
        steps = max(math.ceil(math.log(count, max_fan_out)), 1)
        return cls(math.ceil(count ** (1 / steps)), steps)

    def address(
        self, sender_id: int, merged: MergedRequests, step: int = 0
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows for a block or, after step 0, an intermediate shard."""
        final_shard = (merged.keys >> 32) * np.uint64(self.fan_out**self.steps) >> 32
        stride = self.fan_out ** (self.steps - 1 - step)
        salt = sender_id if step else xxhash.xxh32_intdigest(str(sender_id).encode())
        shard = (final_shard - final_shard % stride + salt % stride).astype(np.int64)
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        payloads = _pack_records(merged.questions, np.append(starts, len(shard)))
        sender_ids = np.full(len(starts), sender_id)
        return pa.table(
            {"asker": sender_ids, "shard": shard[starts], "payload": payloads}
        )

    def consult(
        self, requests_df: DataFrame, lookup: ShardedLookup, step: int = 0
    ) -> DataFrame:
        """Run the lookup and return one ``RESPONSE_SCHEMA`` row per request row."""

        def respond(messages: pa.Table) -> pa.Table:
            shard_requests = _ShardRequests(messages, lookup)
            requests = shard_requests.merged.questions
            return shard_requests.reply(
                lookup.answer(requests), *lookup.tally(requests)
            )

        def forward(messages: pa.Table) -> pa.Table:
            shard = messages["shard"][0].as_py()
            return self.address(
                shard, _ShardRequests(messages, lookup).merged, step + 1
            )

        def route_back(messages: pa.Table, responses: pa.Table) -> pa.Table:
            totals = [
                responses[name].to_numpy().sum() for name in ("distinct", "total")
            ]
            return _ShardRequests(messages, lookup).reply(
                lookup.answers_in(responses), *totals
            )

        by_shard = requests_df.groupBy("shard")
        if step == self.steps - 1:
            return by_shard.applyInArrow(respond, RESPONSE_SCHEMA)
        results = self.consult(
            by_shard.applyInArrow(forward, REQUEST_SCHEMA), lookup, step + 1
        )
        return by_shard.cogroup(results.groupBy("asker")).applyInArrow(
            route_back, RESPONSE_SCHEMA
        )


class _ShardRequests:
    """The requests received by one shard, sorted so that task retries are deterministic."""

    def __init__(self, messages: pa.Table, lookup: ShardedLookup):
        messages = messages.sort_by("asker")
        requests, self._offsets = _unpack_records(messages, lookup.question_type)
        self._addresses = messages.select(["asker", "shard"])
        self.merged = lookup.merge(requests)

    def reply(self, responses: np.ndarray, distinct: int, total: int) -> pa.Table:
        is_first_row = np.arange(len(self._addresses)) == 0
        payloads = _pack_records(self.merged.spread(responses), self._offsets)
        return (
            self._addresses.append_column("payload", payloads)
            .append_column("distinct", [is_first_row * distinct])
            .append_column("total", [is_first_row * total])
        )


def _is_numeric(dtype: np.dtype) -> bool:
    """Check for a dtype without text. Numbers compress best byte-transposed, and text as is."""
    return "text" not in (dtype.names or ())


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress the records between consecutive offsets. Sorted keys are delta-encoded."""
    compressor = zstandard.ZstdCompressor(1 if _is_numeric(records.dtype) else 3)

    def pack(chunk: np.ndarray) -> bytes:
        if not _is_numeric(chunk.dtype):
            return compressor.compress(chunk.tobytes())
        if chunk.dtype.names:
            chunk["key"][1:] = np.diff(chunk["key"])
        stream = compressor.compressobj(chunk.nbytes)
        compressed = []
        for byte_plane in chunk.view(np.uint8).reshape(len(chunk), -1).T:
            compressed.append(stream.compress(byte_plane.tobytes()))
            compressed.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*compressed, stream.flush()])

    return pa.array(
        [pack(records[a:b].copy()) for a, b in pairwise(offsets)], pa.binary()
    )


def _unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all messages and return the concatenated records and per-message offsets."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack(payload: bytes) -> np.ndarray:
        data = np.frombuffer(decompress(payload), np.uint8)
        if _is_numeric(dtype):
            data = data.reshape(dtype.itemsize, -1).T.flatten()
            if dtype.names:
                keys = data.view(dtype)["key"]
                keys[:] = keys.cumsum()
        return data

    chunks = list(map(unpack, messages["payload"].to_pylist()))
    offsets = batches.lengths_to_offsets(
        [len(chunk) // dtype.itemsize for chunk in chunks]
    )
    return np.concatenate([np.zeros(0, np.uint8), *chunks]).view(dtype), offsets
