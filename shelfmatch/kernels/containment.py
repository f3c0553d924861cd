"""Vectorized token-level containment of phrases in batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmatch.kernels.signatures import Signatures, length_class
from shelfmatch.kernels.subsequence import common_lengths

# Match predicate over the longest common subsequence (LCS) length, token length and word length.
# A rule must be monotonic in the LCS length and return the same result for all pairs whose LCS
# length is zero.
TokenRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Code points are bucketed modulo this value, which has no collisions among a-z and 0-9.
_CHARACTER_CLASSES = 38

# Batch size that bounds memory use when comparing many words with many tokens.
_COMPARISONS_AT_ONCE = 200_000

# Comparing a word with this many tokens is no slower than generating its signatures.
_TOKENS_WORTH_SIGNATURES = 200


class _TokenizedTexts(NamedTuple):
    """A text column flattened into an array of word IDs. An empty text takes one unused slot."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class _Vocabulary:
    """The distinct words of a batch, compared by dictionary ID."""

    def __init__(self, words: pa.Array, rule: TokenRule):
        self._rule = rule
        texts = [word or " " for word in words.to_numpy(zero_copy_only=False)]
        self._words = pa.array(texts, pa.string())
        self._lengths = np.fromiter(map(len, texts), np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        class_bits = np.int64(1) << code_points % _CHARACTER_CLASSES
        self._classes = np.bitwise_or.reduceat(
            class_bits, self._lengths.cumsum() - self._lengths
        )

    def match(self, tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Apply the rule to each pair, computing the LCS only where its bounds are inconclusive."""
        lengths = self._lengths[tokens], self._lengths[words]
        token_masks = self._classes[tokens]
        word_masks = self._classes[words]
        shared_classes = np.bitwise_count(token_masks & word_masks)
        upper_bound = np.minimum(
            lengths[0] - (np.bitwise_count(token_masks) - shared_classes),
            lengths[1] - (np.bitwise_count(word_masks) - shared_classes),
        )
        # The upper bound is exact for equal words, and conclusive if it gives the same result as 0.
        matches = self._rule(upper_bound, *lengths)
        undecided = np.flatnonzero((matches != self._rule(0, 1, 1)) & (tokens != words))

        size = len(self._words)
        pairs, inverse = np.unique(
            tokens[undecided] * size + words[undecided], return_inverse=True
        )
        lcs_lengths = common_lengths(
            *map(self._words.take, divmod(pairs, size))
        ).to_numpy()[inverse]
        matches[undecided] = self._rule(
            lcs_lengths, lengths[0][undecided], lengths[1][undecided]
        )
        return matches


def containments(
    haystack: pa.Array,
    fields: Mapping[str, pa.Array],
    needles: Mapping[str, Sequence[str]],
    rule: TokenRule,
) -> pa.StructArray:
    """Score each needle by the fraction of its tokens that match at its best alignment.

    A needle is a sequence of fields. All texts must be words joined by single spaces. A score is
    null if the haystack or any of the needle's fields is null.
    """
    words, (tokenized, *encoded_fields) = _dictionary_encode_words(
        [haystack, *fields.values()]
    )
    vocabulary = _Vocabulary(words, rule)
    encoded_fields = dict(zip(fields, encoded_fields))
    rows = np.repeat(np.arange(len(haystack)), np.maximum(tokenized.sizes, 1))
    remaining = (tokenized.starts + tokenized.sizes)[rows] - np.arange(len(rows))
    widths = {name: field.sizes[rows] for name, field in encoded_fields.items()}

    # hits[field][position]: number of the field's tokens that match if it starts at that position.
    hits = {name: np.zeros(len(rows), np.int32) for name in encoded_fields}
    for name, field in encoded_fields.items():
        positions = np.flatnonzero(widths[name] <= remaining)
        for offset in range(widths[name][positions].max(initial=0)):
            positions = positions[widths[name][positions] > offset]
            tokens = field.words[field.starts[rows[positions]] + offset]
            hits[name][
                positions[vocabulary.match(tokens, tokenized.words[positions + offset])]
            ] += 1

    hit_positions = {name: np.flatnonzero(counts) for name, counts in hits.items()}

    def score_best_alignment(needle: Sequence[str]) -> pa.Array:
        """Sum field hits by implied needle start position and return each row's best score."""
        size = sum(encoded_fields[name].sizes for name in needle)
        totals = np.zeros(len(rows), np.int32)
        max_hits = np.zeros(len(haystack), np.int32)
        offsets = np.zeros_like(size)
        for name in needle:
            positions = hit_positions[name]
            row = rows[positions]
            starts = positions - offsets[row]
            in_bounds = (starts >= tokenized.starts[row]) & (
                remaining[positions] + offsets[row] >= size[row]
            )
            totals[starts[in_bounds]] += hits[name][positions[in_bounds]]
            np.maximum.at(max_hits, row[in_bounds], totals[starts[in_bounds]])
            offsets += encoded_fields[name].sizes
        texts = [haystack, *(fields[name] for name in needle)]
        is_null = np.any(
            [text.is_null().to_numpy(zero_copy_only=False) for text in texts], axis=0
        )
        return pa.array(max_hits / np.maximum(size, 1), mask=is_null)

    return pa.StructArray.from_arrays(
        list(map(score_best_alignment, needles.values())), list(needles)
    )


def find_contained_needles(
    texts: pa.Array,
    needles: pa.ListArray,
    least_share: float,
    rule: TokenRule | None,
    as_substrings: bool,
    threshold_pct: int | None = None,
) -> pa.ListArray:
    """For each text, return the indices of the ``needles`` rows that have a matching needle.

    A needle matches if the text contains at least ``least_share`` of its tokens. A token is
    contained if it matches any word under ``rule`` or, with ``as_substrings``, is a substring of
    one. Prefix filtering checks a needle only against texts containing one of its rarest tokens.
    For the documented rule, pass its ``threshold_pct`` to avoid comparing all word-token pairs.
    """
    words, (encoded_texts, encoded_needles) = _dictionary_encode_words(
        [texts, needles.flatten()]
    )
    distinct_ids = np.unique(encoded_texts.words), np.unique(encoded_needles.words)
    token_matches = (
        [_find_matching_tokens(words, *distinct_ids, rule, threshold_pct)]
        if rule
        else []
    )
    token_matches += (
        [_find_substring_tokens(words, *distinct_ids)] if as_substrings else []
    )
    word_ids, token_ids = np.hstack(token_matches)

    num_texts = len(texts)
    sizes = np.maximum(encoded_needles.sizes, 1)
    text_ids = np.repeat(np.arange(num_texts), np.maximum(encoded_texts.sizes, 1))
    needle_ids = np.repeat(np.arange(len(sizes)), sizes)
    positions, match_idx = _equi_join_indices(encoded_texts.words, word_ids)
    # Empty needles get a sentinel token that every text contains.
    tokens = np.where(
        encoded_needles.sizes[needle_ids] == 0, len(words), encoded_needles.words
    )
    postings = np.union1d(
        token_ids[match_idx] * num_texts + text_ids[positions],
        len(words) * num_texts + np.arange(num_texts),
    )
    doc_freq = np.bincount(postings // num_texts)
    posting_starts = doc_freq.cumsum() - doc_freq

    remaining = (encoded_needles.starts + sizes)[needle_ids] - np.arange(len(tokens))
    probes = np.lexsort((doc_freq[tokens], needle_ids))[
        remaining / sizes[needle_ids] >= least_share
    ]
    batch_ids = doc_freq[tokens[probes]].cumsum() // _COMPARISONS_AT_ONCE
    needle_rows = pc.list_parent_indices(needles).to_numpy()
    matches = []
    for batch in np.split(probes, np.flatnonzero(np.diff(batch_ids)) + 1):
        probe_idx, posting_idx = _expand_ranges(
            posting_starts[tokens[batch]], doc_freq[tokens[batch]]
        )
        text = postings[posting_idx] % num_texts
        needle = needle_ids[batch[probe_idx]]
        pair_idx, positions = _expand_ranges(
            encoded_needles.starts[needle], sizes[needle]
        )
        keys = tokens[positions] * num_texts + text[pair_idx]
        hits = np.bincount(
            pair_idx, postings[np.searchsorted(postings, keys)] == keys, len(text)
        )
        matches.append(
            (text * len(needles) + needle_rows[needle])[
                hits / sizes[needle] >= least_share
            ]
        )

    matches = np.unique(np.concatenate(matches))
    offsets = np.searchsorted(matches, np.arange(num_texts + 1) * len(needles)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, (matches % len(needles)).astype(np.int32))


def _find_matching_tokens(
    dictionary: pa.Array,
    words: np.ndarray,
    tokens: np.ndarray,
    rule: TokenRule,
    threshold_pct: int | None,
) -> np.ndarray:
    """Return matching (word, token) pairs as a 2 x N array of ``dictionary`` indices."""
    if threshold_pct and min(len(words), len(tokens)) > _TOKENS_WORTH_SIGNATURES:
        candidates = _iter_candidate_pairs(
            dictionary.take(words), dictionary.take(tokens), threshold_pct
        )
    else:
        num_pairs = len(words) * len(tokens)
        candidates = (
            np.divmod(
                np.arange(start, min(start + _COMPARISONS_AT_ONCE, num_pairs)),
                len(tokens),
            )
            for start in range(0, num_pairs, _COMPARISONS_AT_ONCE)
        )
    vocabulary = _Vocabulary(dictionary, rule)
    pairs = (
        np.stack([words[word_idx], tokens[token_idx]])
        for word_idx, token_idx in candidates
    )
    return np.hstack([pair[:, vocabulary.match(pair[1], pair[0])] for pair in pairs])


def _iter_candidate_pairs(
    words: pa.Array, tokens: pa.Array, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of (word, token) pairs that share a signature, in bounded batches."""
    classes = set(map(length_class, pc.utf8_length(tokens).unique().to_pylist()))
    token_sigs = pa.concat_arrays(list(Signatures(threshold_pct).of(tokens)))
    order = np.argsort(token_sigs.values.to_numpy())
    keys = token_sigs.values.to_numpy()[order]
    token_idx = pc.list_parent_indices(token_sigs).to_numpy()[order]
    offset = 0
    for word_sigs in Signatures(threshold_pct, sum(1 << bit for bit in classes)).of(
        words
    ):
        probes = word_sigs.values.to_numpy()
        word_idx = pc.list_parent_indices(word_sigs).to_numpy() + offset
        starts = np.searchsorted(keys, probes)
        sizes = np.searchsorted(keys, probes, "right") - starts
        batch_ids = sizes.cumsum() // _COMPARISONS_AT_ONCE
        for batch in np.split(
            np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            probe_idx, key_idx = _expand_ranges(starts[batch], sizes[batch])
            pairs = np.unique(
                word_idx[batch[probe_idx]] * len(tokens) + token_idx[key_idx]
            )
            yield np.divmod(pairs, len(tokens))
        offset += len(word_sigs)


def _find_substring_tokens(
    dictionary: pa.Array, words: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Return (word, token) substring matches as a 2 x N array of ``dictionary`` indices."""
    token_ids = dict(zip(dictionary.take(tokens).to_pylist(), tokens.tolist()))
    widths = set(map(len, token_ids)) - {0}
    pairs = [
        (word_id, token_ids[substring])
        for word_id, text in zip(words.tolist(), dictionary.take(words).to_pylist())
        for width in widths
        for start in range(len(text) - width + 1)
        if (substring := text[start : start + width]) in token_ids
    ]
    return np.array(list(set(pairs)), np.int64).reshape(-1, 2).T


def _equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of every pair of equal values."""
    order = np.argsort(right)
    starts, stops = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    left_idx, sorted_right_idx = _expand_ranges(starts, stops - starts)
    return left_idx, order[sorted_right_idx]


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + sizes - sizes.cumsum())[range_idx],
    )


def _dictionary_encode_words(
    columns: Sequence[pa.Array],
) -> tuple[pa.Array, list[_TokenizedTexts]]:
    """Tokenize all columns and encode their words with a shared dictionary."""
    filled = [column.fill_null("") for column in columns]
    splits = [pc.split_pattern(column, " ") for column in filled]
    encoded = pa.concat_arrays([split.values for split in splits]).dictionary_encode()
    boundaries = np.cumsum([len(split.values) for split in splits])
    ids_by_column = np.split(encoded.indices.to_numpy().astype(np.int64), boundaries)

    texts = []
    for column, split, word_ids in zip(filled, splits, ids_by_column):
        offsets = split.offsets.to_numpy().astype(np.int64)
        sizes = np.diff(offsets) * (pc.binary_length(column).to_numpy() > 0)
        texts.append(_TokenizedTexts(word_ids, offsets[:-1], sizes))
    return encoded.dictionary, texts
