"""Per-field or per-section token counts for documents that are tokenized once, as a whole.

Tokenizing each section separately produces different tokens at the boundaries, so those counts do
not add up to what a model sees. Instead, each token's character span is joined to the sections it
overlaps, and an explicit attribution rule assigns tokens that cross a boundary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

from shelfmatch.llm import batches
from shelfmatch.llm.corpus import text_or_empty

# Assign a token to the first or last section it overlaps, or to the one with the largest overlap.
ATTRIBUTION_RULES = ("first", "last", "largest")

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SECTIONS_TYPE = "array<struct<name:string,gap:int,length:int>>"
_COUNTS = (
    "doc_id long, n_tokens long, n_unassigned long, "
    "sections array<struct<name:string,start:long,end:long,n_tokens:long,n_crossing:long>>"
)


def line_sections(text: Column) -> Column:
    """Return one section per line of the text, including its line feed."""
    lines = regexp_extract_all(text, lit(r"[^\n]*+\n|[^\n]++"), 0)
    return transform(lines, lambda line: _section("line", lit(0), line))


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Sections exclude separators."""
    texts = [text_or_empty(field) for field in fields]
    sections = [
        _section(field, lit(len(separator) if index else 0), text)
        for index, (field, text) in enumerate(zip(fields, texts))
    ]
    return concat_ws(separator, *texts), array(*sections)


def _section(name: str, gap: Column, content: Column) -> Column:
    return struct(
        lit(name).alias("name"), gap.alias("gap"), length(content).alias("length")
    )


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    text: Column | None = None,
    sections: Column | None = None,
    rule: str = "largest",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens`` and ``sections``, without a shuffle.

    ``ranks_path`` is a tiktoken rank file on the driver. ``sections`` is an array of ``name``,
    ``gap`` after the previous section and ``length``, in code points; it defaults to one per line.
    Sections are truncated at the end of the text, and null or negative gaps and lengths count as 0.

    Each output section has ``start``, ``end``, ``n_tokens`` and ``n_crossing``, the number of its
    tokens that extend beyond it. ``rule`` is one of ``ATTRIBUTION_RULES``; ties go to the earlier
    section. A token containing part of a character spans that character. Tokens outside all
    sections count as ``n_unassigned``, so the counts always add up. A null text has no tokens.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule is one of {ATTRIBUTION_RULES}")
    text = text_or_empty() if text is None else make_valid_utf8(coalesce(text, lit("")))
    sections = line_sections(text) if sections is None else sections
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks_broadcast.value, pattern)
        for batch in record_batches:
            for row_slice in batches.batch_slices(batch["text"]):
                yield _count_section_tokens(batch[row_slice], encoder, rule)

    inputs = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        coalesce(sections.cast(_SECTIONS_TYPE), array()).alias("sections"),
    )
    return inputs.mapInArrow(count_partition, _COUNTS)


class _Encoder:
    def __init__(self, ranks_data: bytes, pattern: str):
        entries = map(bytes.split, ranks_data.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._encoding = self._encoding_with(pattern)
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._lengths[list(self._ranks.values())] = list(map(len, self._ranks))

    def token_lengths(self, text: str) -> np.ndarray:
        """Return the byte length of each token in the text."""
        try:
            ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            parts = regex.findall(self._pattern, text)
            ids = [
                token for part in parts for token in self._unsplit.encode_ordinary(part)
            ]
        return self._lengths[ids]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding_with(r"[\s\S]+")

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _count_section_tokens(
    batch: pa.RecordBatch, encoder: _Encoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section, using code point offsets into the batch's concatenated texts."""
    data, byte_offsets = batches.flatten_bytes(batch["text"])
    lengths = [encoder.token_lengths(text) for text in batch["text"].to_pylist()]
    token_offsets = batches.lengths_to_offsets(list(map(len, lengths)))
    token_bounds = batches.lengths_to_offsets(np.concatenate(lengths))
    byte_to_char = batches.lengths_to_offsets(data >> 6 != 0b10)
    token_starts = byte_to_char[token_bounds[:-1] + 1] - 1
    token_ends = byte_to_char[token_bounds[1:]]

    names, gaps, sizes = batch["sections"].flatten().flatten()
    gaps, sizes = (
        np.maximum(n.fill_null(0).to_numpy(), np.int64(0)) for n in (gaps, sizes)
    )
    offsets = batches.lengths_to_offsets(batch["sections"].value_lengths().to_numpy())
    doc = batches.offsets_to_segment_ids(offsets)
    bounds = batches.lengths_to_offsets(gaps + sizes)
    doc_starts = byte_to_char[byte_offsets[doc]]
    doc_ends = byte_to_char[byte_offsets[doc + 1]]
    ends = doc_starts + bounds[1:] - bounds[offsets[doc]]
    starts = np.minimum(ends - sizes, doc_ends)
    ends = np.minimum(ends, doc_ends)

    token, section, overlap = _assign_tokens_to_sections(
        token_starts, token_ends, starts, ends, rule
    )
    crosses_boundary = overlap < token_ends[token] - token_starts[token]
    section_counts = batches.struct_array(
        name=names,
        start=starts - doc_starts,
        end=ends - doc_starts,
        n_tokens=np.bincount(section, minlength=len(starts)),
        n_crossing=np.bincount(section[crosses_boundary], minlength=len(starts)),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_unassigned": np.diff(
                token_offsets - np.searchsorted(token, token_offsets)
            ),
            "sections": batches.list_array(offsets, section_counts),
        }
    )


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interval-join the sorted tokens and sections, and pick each token's section by ``rule``."""
    non_empty = np.flatnonzero(ends > starts)
    first = np.searchsorted(ends[non_empty], token_starts, side="right")
    offsets = batches.lengths_to_offsets(
        np.searchsorted(starts[non_empty], token_ends) - first
    )
    token = batches.offsets_to_segment_ids(offsets)
    section = non_empty[first[token] + np.arange(len(token)) - offsets[token]]
    overlap = np.minimum(token_ends[token], ends[section])
    overlap -= np.maximum(token_starts[token], starts[section])

    is_selected = np.diff(offsets)[token] == 1
    ambiguous = np.flatnonzero(~is_selected)
    sort_key = {"first": section, "last": -section, "largest": -overlap}[rule]
    ambiguous = ambiguous[np.lexsort((sort_key[ambiguous], token[ambiguous]))]
    is_selected[ambiguous[np.diff(token[ambiguous], prepend=-1) != 0]] = True
    return token[is_selected], section[is_selected], overlap[is_selected]
