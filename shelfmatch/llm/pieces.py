"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the pieces scans the text once. At each position its output links
give every piece that ends there, and each relaxes the best score of that position (Viterbi).

For a unigram model the scores are log-probabilities, and the best path is the encoding. BPE scores
are merge ranks, so their sum is meaningless. Instead, two pieces may be adjacent only if applying
BPE merges to their characters reproduces the pair. Exactly one path satisfies this at every step,
and it is the BPE encoding (Berglund and van der Merwe 2023). Both model types produce the same ids
as SentencePiece, except that user-defined symbols get no precedence and rounding may break unigram
ties differently.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from shelfmatch.llm import batches
from shelfmatch.llm.corpus import text_or_empty

# SentencePiece's whitespace marker. This module treats it as a regular space throughout.
_SPACE_MARK = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0

# Per-task entry limit for each of two caches: encoded segments and piece pair checks.
_MAX_CACHE_SIZE = 500_000


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document as ``doc_id``, piece ``ids`` and ``round_trip``, without a shuffle.

    ``model_path`` is a SentencePiece model on the driver. ``round_trip`` is true if decoding the
    ids reproduces the text. It is false if the model normalises or lacks a character, or if the
    text contains U+2581, which decodes to a space. A null or empty text has no ids.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def make_kernel():
        processor = SentencePieceProcessor(model_proto=model.value)
        encoder = Encoder(Vocabulary.of(processor))
        decoder = _Decoder(processor)

        def encode(texts: pa.Array) -> pa.Array:
            originals = texts.to_pylist()
            ids = encoder.encode([processor.normalize(text) for text in originals])
            round_trip = [a == b for a, b in zip(decoder.decode(ids), originals)]
            return batches.struct_array(ids=ids, round_trip=round_trip)

        return encode

    encode_udf = batches.make_text_udf(
        make_kernel, "ids array<int>, round_trip boolean"
    )
    encoded = docs.select("doc_id", encode_udf(text_or_empty()).alias("encoded"))
    return encoded.select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null ``ids`` and control pieces decode to an empty string. A null or out-of-range id decodes
    as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(SentencePieceProcessor(model_proto=model.value))
        for ids in id_batches:
            for row_slice in batches.batch_slices_by_size(
                4 * ids.value_lengths().to_numpy()
            ):
                yield pa.array(decoder.decode(ids[row_slice]), pa.string())

    ids = coalesce(col("ids").cast("array<long>"), F.array())
    return encoded.select("doc_id", arrow_udf(decode, "string")(ids).alias("text"))


@dataclass(frozen=True)
class Vocabulary:
    """The id and score of each matchable piece, plus the unknown and byte fallback ids."""

    pieces: dict[str, tuple[int, float]]
    unknown_id: int
    byte_ids: tuple[int, ...] = ()

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> Vocabulary:
        """Build the vocabulary from a loaded model."""
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): (
                i,
                processor.get_score(i),
            )
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(pieces, processor.unk_id(), tuple(filter(processor.is_byte, ids)))

    @property
    def is_bpe(self) -> bool:
        """Whether all scores are integers, which indicates BPE merge ranks."""
        return all(float(score).is_integer() for _, score in self.pieces.values())


class Encoder:
    """Encodes normalised texts within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        self._may_follow = (
            lru_cache(_MAX_CACHE_SIZE)(self._stay_apart) if vocabulary.is_bpe else None
        )
        self._known: dict[bytes, bytes] = {}
        self._packed_piece = cache(self._pack_piece)

        self._automaton = ahocorasick.Automaton()
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._may_cut[pair] = False
        self._automaton.make_automaton()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the piece ids for each text.

        Text can be split safely between two bytes that are never adjacent within a piece. The
        resulting segments are mostly words, and each distinct segment is encoded only once.
        """
        normalised = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in texts], pa.string()
        )
        data, offsets = batches.flatten_bytes(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = batches.between(data, boundaries).dictionary_encode()

        if len(self._known) > _MAX_CACHE_SIZE:
            self._known.clear()
        id_cache = self._known
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            id_cache.get(segment) or self._packed_ids(segment)
            for segment in unique_segments
        ]
        ids, ends = batches.flatten_bytes(
            pa.array(packed, pa.binary()).take(segments.indices)
        )
        ids = ids.view(np.int32)
        id_offsets = ends[np.searchsorted(boundaries, offsets)] // 4

        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        repeats = np.flatnonzero(
            (ids[1:] == ids[:-1]) & (ids[1:] == self._vocabulary.unknown_id)
        )
        repeats = np.setdiff1d(repeats + 1, id_offsets)
        id_offsets -= np.searchsorted(repeats, id_offsets)
        return batches.list_array(id_offsets, np.delete(ids, repeats))

    def _packed_ids(self, segment: bytes) -> bytes:
        packed = b"".join(map(self._packed_piece, self._best_path(segment.decode())))
        # Longer segments rarely repeat, and caching them would make memory usage unbounded.
        if len(segment) <= 32:
            self._known[segment] = packed
        return packed

    def _pack_piece(self, piece: str) -> bytes:
        vocabulary = self._vocabulary
        if piece in vocabulary.pieces:
            ids = [vocabulary.pieces[piece][0]]
        elif vocabulary.byte_ids:
            ids = [vocabulary.byte_ids[byte] for byte in piece.encode()]
        else:
            ids = [vocabulary.unknown_id]
        return array("i", ids).tobytes()

    def _best_path(self, text: str) -> list[str]:
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = [
                (position, (character, 1, self._unknown_score))
                for position, character in enumerate(text)
                if character not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Index -1 of both lists is a sentinel for the start of the text.
        best_score = [-math.inf] * len(text)
        last_piece = [""] * (len(text) + 1)
        is_valid_pair = self._may_follow
        best_score.append(0.0)
        for end, (piece, length, score) in matches:
            score += best_score[end - length]
            if score > best_score[end] and (
                not is_valid_pair or is_valid_pair(last_piece[end - length], piece)
            ):
                best_score[end], last_piece[end] = score, piece

        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last_piece[end])
            end -= len(last_piece[end])
        return path[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merges (best rank first, then leftmost) reproduce the two pieces."""
        parts = list(left + right)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [get_score(a + b, -math.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class _Decoder:
    def __init__(self, processor: SentencePieceProcessor):
        def decode_piece(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()

        ids = list(range(processor.get_piece_size()))
        self._unknown_id = processor.unk_id()
        self._surfaces = pa.array(map(decode_piece, ids), pa.large_binary())
        # The dummy prefix space that the model adds to every text is stripped when decoding.
        has_leading_space = np.strings.startswith(
            processor.id_to_piece(ids), _SPACE_MARK
        )
        self._prefix_bytes = has_leading_space & processor.normalize("a").startswith(
            _SPACE_MARK
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, ends = batches.flatten_bytes(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(
            ends[batches.lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        ):
            if start < end:
                start += self._prefix_bytes[
                    ids[np.searchsorted(ends, start, side="right") - 1]
                ]
            texts.append(data[start:end].tobytes().decode(errors="replace"))
        return texts
