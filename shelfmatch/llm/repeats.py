"""Exact substring deduplication across documents, using a suffix array from a prefix-free parse.

A rolling hash selects some fixed-length substrings as *triggers*. A *phrase* runs from one trigger
to the end of the next; the distinct phrases form the dictionary, and their sequence is the parse.
No phrase suffix containing the closing trigger is a prefix of another. Corpus suffixes can
therefore be sorted by their phrase suffix's rank in the dictionary, then by the rank of the
following parse suffix (Boucher et al. 2019). Duplicate substrings are adjacent in that order.

Three properties allow a distributed implementation that is still exact:

- A substring is a trigger if its minimum rolling hash is at its first or last position (a closed
  syncmer, Edgar 2021). Unlike a modulo test, this bounds the phrase length, so every substring of
  the repeat length contains a complete trigger.
- Suffixes are compared only up to the repeat length. Equal suffixes share a closing trigger, so
  the suffix array splits into independent partitions by trigger. To avoid skew, the suffixes of a
  hot trigger are partitioned by their own hash instead.
- A trigger that occurs only once in the corpus cannot be part of a repeat, so its phrase is not
  sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from shelfmatch.llm import batches
from shelfmatch.llm.blocks import BlockStore
from shelfmatch.llm.shards import (
    REQUEST_SCHEMA,
    CountLookup,
    MergedRequests,
    ShardedLookup,
)
from shelfmatch.settings import ROWS_PER_TASK

_MAX_DOC_ID = np.iinfo(np.int64).max
_ROLLING_BASE = np.uint32(0x9E3779B1)

# In a run like "aaaa" every position is a trigger, so copy phrases in batches to bound memory use.
_PHRASES_PER_BATCH = 1 << 18

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 offsets, end exclusive) and the
    ``kept`` bytes. A span may split a character, which then appears in ``text`` as U+FFFD. Repeats
    within a document, or between rows with the same id, do not count as duplicates.
    """
    if length < 2:
        raise ValueError("repeats are at least 2 bytes long")
    text = coalesce(col("text").cast("binary"), lit(b""))
    store = BlockStore(docs.select(col("doc_id").cast("long"), text.alias("text")))
    # Collisions between truncated trigger hashes only cause extra sorting.
    hash_bits = min(max(store.total_bytes.bit_length() + 4, 32), 64)
    layout = _ParseLayout(length, ROWS_PER_TASK.value(docs.sparkSession), hash_bits)
    shards = store.shards()
    lookup = _SuffixLookup(layout)

    def build_requests(
        block_id: int, rows: pa.RecordBatch, counts: pa.Table
    ) -> pa.Table:
        return shards.address(
            block_id, _SharedPhrases(_Parse(rows, layout), counts).merged
        )

    def deduplicate_block(
        _: int, rows: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        parse = _Parse(rows, layout)
        shared_phrases = _SharedPhrases(
            parse, responses.filter(pc.invert(responses["is_verdict"]))
        )
        repeat_masks = lookup.answers_in(responses.filter(responses["is_verdict"]))
        return _remove_repeated_spans(
            rows, parse, shared_phrases.repeat_starts(repeat_masks)
        )

    counts, _ = store.total_counts(
        lambda rows: CountLookup().of(_Parse(rows, layout).hashes)
    )
    repeat_masks = shards.consult(
        store.revisit(counts, build_requests, REQUEST_SCHEMA), lookup
    )
    all_responses = counts.withColumn("is_verdict", lit(False)).union(
        repeat_masks.withColumn("is_verdict", lit(True))
    )
    deduped_text = make_valid_utf8(col("kept").cast("string"))
    return store.revisit(all_responses, deduplicate_block, _RESULT_SCHEMA).withColumn(
        "text", deduped_text
    )


@dataclass(frozen=True)
class _ParseLayout:
    """Parse parameters. A substring's *lead* is the offset from its start to its first trigger."""

    length: int
    hot_trigger: int
    hash_bits: int

    @property
    def max_lead(self) -> int:
        """The largest lead that leaves a 7-byte rolling hash window and fits a 32-bit mask."""
        return min(max(self.length - 8, 0) // 2, 31)

    @property
    def trigger(self) -> int:
        return self.length - self.max_lead


class _Parse:
    """The phrases of a block, each identified by the position and hash of its closing trigger.

    Substrings that start in a phrase and fit within its document have leads ``low`` to ``high``.
    """

    def __init__(self, rows: pa.RecordBatch, layout: _ParseLayout):
        self.layout = layout
        self.data, self.offsets = batches.flatten_bytes(rows["text"])
        self.padded = np.pad(self.data, (layout.max_lead, layout.length))
        positions = _trigger_positions(self.padded[layout.max_lead :], layout)
        positions = positions[positions < len(self.data)]
        doc_idx = batches.offsets_to_segment_ids(
            np.searchsorted(positions, self.offsets)
        )
        low = np.maximum(positions + layout.length - self.offsets[doc_idx + 1], 0)
        high = np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - self.offsets[doc_idx]
        )
        valid_idx = np.flatnonzero(low <= high)
        self.positions = positions[valid_idx]
        self.low = low[valid_idx].astype(np.uint8)
        self.high = high[valid_idx].astype(np.uint8)
        self.holders = (
            rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_idx[valid_idx]]
        )
        triggers = sliding_window_view(self.padded, layout.trigger)[layout.max_lead :]
        hashes = [
            _row_hashes(triggers[batch])
            for batch in _split_into_batches(self.positions)
        ]
        dropped_bits = 64 - layout.hash_bits
        self.hashes = np.concatenate(hashes) >> dropped_bits << dropped_bits


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _PHRASES_PER_BATCH + 1)


def _trigger_positions(data: np.ndarray, layout: _ParseLayout) -> np.ndarray:
    """Return trigger start offsets, at least one per ``max_lead + 1`` consecutive positions."""
    span = layout.max_lead + 2
    window_size = layout.trigger - span + 1
    hashes = np.zeros(len(data) - window_size + 1, np.uint32)
    for offset in range(window_size):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _ROLLING_BASE
    rolling_min, width = hashes, 1
    while width < span:
        step = min(width, span - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return np.flatnonzero(
        (rolling_min == hashes[: 1 - span]) | (rolling_min == hashes[span - 1 :])
    )


def _row_hashes(matrix: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(matrix), np.uint64)
    for column in np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view("<u8").T:
        hashes = batches.chain_hash(hashes, column)
    return hashes


class _SuffixLookup(ShardedLookup):
    """Looks up which substrings starting in a phrase also occur in an earlier document.

    In a request, ``holder`` is the document id and ``text`` is the phrase plus a prefix of the
    following parse suffix, with the closing trigger at offset ``max_lead``. The request covers the
    leads ``low`` to ``high``, and the response is a bitmask with one bit per lead.
    """

    answer_type = np.dtype("<u4")

    def __init__(self, layout: _ParseLayout):
        self._layout = layout
        self._places = np.arange(-layout.max_lead, layout.length)
        lead_fields = [("low", np.uint8), ("high", np.uint8), ("is_hot", bool)]
        self.question_type = np.dtype(
            [("text", np.uint8, self._places.shape), *lead_fields, ("holder", "<i8")]
        )

    def merge(self, requests: np.ndarray) -> MergedRequests:
        layout = self._layout
        low = requests["low"]
        high = requests["high"]
        text = requests["text"] * (self._places >= -high[:, None].astype(int))
        text *= self._places < layout.length - low[:, None].astype(int)
        unique_idx, group_ids = batches.distinct_rows(
            np.column_stack([text, low, high])
        )
        text = text[unique_idx]
        is_hot = requests["is_hot"][unique_idx]
        shard_keys = _row_hashes(text[:, layout.max_lead : layout.length])
        shard_keys[is_hot] = _row_hashes(text[is_hot])

        order = np.argsort(shard_keys, kind="stable")
        merged = requests.take(unique_idx[order])
        inverse = np.argsort(order)[group_ids]
        merged["text"] = text[order]
        np.minimum.at(merged["holder"], inverse, requests["holder"])
        all_leads = (2 << high.astype(np.int64)) - (1 << low.astype(np.int64))
        local_masks = (
            all_leads * (requests["holder"] > merged["holder"][inverse])
        ).astype(np.uint32)
        return MergedRequests(
            shard_keys[order], merged, lambda masks: masks[inverse] | local_masks
        )

    def answer(self, requests: np.ndarray) -> np.ndarray:
        return _find_earlier_occurrences(requests, self._layout)


class _SharedPhrases:
    """The ``merged`` lookup requests for a block's phrases whose trigger occurs more than once."""

    def __init__(self, parse: _Parse, counts: pa.Table):
        layout = parse.layout
        lookup = _SuffixLookup(parse.layout)
        trigger_counts = (
            CountLookup().of(parse.hashes).spread(CountLookup().answers_in(counts))
        )
        texts = sliding_window_view(parse.padded, layout.max_lead + layout.length)
        self._parts, requests = [], []
        for idx in _split_into_batches(np.flatnonzero(trigger_counts > 1)):
            phrases = np.empty(len(idx), lookup.question_type)
            positions = parse.positions[idx]
            phrases["text"], phrases["holder"] = texts[positions], parse.holders[idx]
            phrases["low"], phrases["high"] = parse.low[idx], parse.high[idx]
            phrases["is_hot"] = trigger_counts[idx] > layout.hot_trigger
            deduped = lookup.merge(phrases)
            batch_requests, offsets = _split_hot_phrases(deduped.questions)
            requests.append(batch_requests)
            self._parts.append((positions, deduped.spread, offsets))
        self.merged = lookup.merge(np.concatenate(requests))

    def repeat_starts(self, repeat_masks: np.ndarray) -> np.ndarray:
        """Decode the response bitmasks into the start positions of duplicate substrings."""
        remaining = self.merged.spread(repeat_masks)
        starts = []
        for positions, expand, offsets in self._parts:
            batch_masks, remaining = np.split(remaining, offsets[-1:])
            masks = expand(np.bitwise_or.reduceat(batch_masks, offsets[:-1]))
            starts += [positions[masks >> lead & 1 == 1] - lead for lead in range(32)]
        return np.concatenate(starts)


def _split_hot_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split hot-trigger phrases into one request per lead; return requests and phrase offsets."""
    offsets = batches.lengths_to_offsets(
        phrases["is_hot"] * (phrases["high"] - phrases["low"]) + 1
    )
    phrase_idx = batches.offsets_to_segment_ids(offsets)
    requests = phrases.take(phrase_idx)
    requests["low"] += (np.arange(len(phrase_idx)) - offsets[phrase_idx]).astype(
        np.uint8
    )
    requests["high"] = np.where(requests["is_hot"], requests["low"], requests["high"])
    return requests, offsets


def _find_earlier_occurrences(requests: np.ndarray, layout: _ParseLayout) -> np.ndarray:
    """Return a bitmask per shard request of the leads whose substring is in an earlier document."""
    parse_order, lcp = _build_parse_suffix_array(requests["text"][:, layout.max_lead :])
    requests = requests.take(parse_order)
    low, high, doc_ids = (
        np.ascontiguousarray(requests[n]) for n in ("low", "high", "holder")
    )
    phrases = np.column_stack([requests["text"][:, : layout.length], high])
    unique_idx, phrase_ids = batches.distinct_rows(phrases)
    dictionary = phrases[unique_idx]
    max_leads = high[unique_idx]

    masks = np.zeros(len(requests), np.uint32)
    suffix_rank = np.cumsum(lcp < layout.trigger)[unique_idx]
    for lead in range(layout.max_lead + 1):
        if lead:
            # Rank dictionary suffixes by first byte, then by the rank of the remaining suffix.
            extendable_idx = np.flatnonzero(max_leads >= lead)
            first_byte = dictionary[extendable_idx, layout.max_lead - lead].astype(
                np.int64
            )
            sort_keys = first_byte << 32 | suffix_rank[extendable_idx]
            suffix_rank[extendable_idx] = np.unique(sort_keys, return_inverse=True)[1]
        active_idx = np.flatnonzero((low <= lead) & (lead <= high))
        sorted_suffixes = np.sort(
            suffix_rank[phrase_ids[active_idx]] << 32 | active_idx
        )
        ranks = sorted_suffixes >> 32
        active_idx = sorted_suffixes & 0xFFFFFFFF
        parse_ranks = np.cumsum(lcp < layout.length - lead)[active_idx]
        is_group_start = np.diff(ranks << 32 | parse_ranks, prepend=-1) != 0
        min_doc_ids = np.minimum.reduceat(
            doc_ids[active_idx], np.flatnonzero(is_group_start)
        )
        duplicate_idx = active_idx[
            doc_ids[active_idx] > min_doc_ids[np.cumsum(is_group_start) - 1]
        ]
        masks[parse_order[duplicate_idx]] |= np.uint32(1 << lead)
    return masks


def _build_parse_suffix_array(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and its longest common prefix (LCP) array, in bytes.

    Phrases are prefix-free, so comparing their bytes is the same as comparing their ranks.
    """
    prefix_len = prefixes.shape[1]
    order = np.argsort(np.ascontiguousarray(prefixes).view(f"S{prefix_len}").ravel())
    sorted_prefixes = prefixes[order]
    mismatch = sorted_prefixes[1:] != sorted_prefixes[:-1]
    return order, np.append(
        0, np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), prefix_len)
    )


def _remove_repeated_spans(
    rows: pa.RecordBatch, parse: _Parse, repeat_starts: np.ndarray
) -> pa.Table:
    """Remove the substrings starting at ``repeat_starts`` from the block's documents."""
    coverage_deltas = np.zeros(len(parse.data) + 1, np.int32)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + parse.layout.length] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    starts, ends = batches.find_runs(is_removed, parse.offsets)
    span_offsets = np.searchsorted(starts, parse.offsets)
    output_offsets = (
        parse.offsets - batches.lengths_to_offsets(ends - starts)[span_offsets]
    )
    doc_starts = parse.offsets[batches.offsets_to_segment_ids(span_offsets)]
    spans = batches.struct_array(start=starts - doc_starts, end=ends - doc_starts)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(parse.offsets),
            "spans": batches.list_array(span_offsets, spans),
            "kept": batches.between(parse.data[~is_removed], output_offsets).cast(
                pa.binary()
            ),
        }
    )
