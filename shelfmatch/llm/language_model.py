"""Score text with an n-gram language model represented as a weighted backoff automaton.

Each history seen in training is a state. It has an arc for each word seen after it, and a failure
arc to the history one word shorter (Allauzen, Mohri and Roark 2003). A text is scored in a single
left-to-right pass that tracks the current state and sums the weights of the arcs taken.

The model is unpruned, so it grows with the corpus and stays distributed: counts are aggregated in
shards, and each block of documents builds only the part of the automaton that it can reach.
N-grams are keyed by 63-bit hashes; the chance of any collision among a billion is about 5%.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmatch.llm import batches
from shelfmatch.llm.batches import Words
from shelfmatch.llm.blocks import BlockStore
from shelfmatch.llm.corpus import text_or_empty
from shelfmatch.llm.shards import CountLookup, MergedRequests

# End-of-text token, which also serves as the history for the first word of the next text.
_BOUNDARY_TOKEN = 0

# States for the empty history and for the history containing only the boundary token.
_ROOT, _START = 0, 1

# Blocks are split into chunks of this many tokens, so each step is vectorised across chunks.
_CHUNK_SIZE = 128

_RESULT_SCHEMA = (
    "doc_id long, in_training boolean, n_tokens long, n_known long, unigram_score double, "
    "score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto 1995) over add-one unigrams.

    ``P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)``, which sums to one for any ``a``.
    Here ``a = strength * c(h) ** growth``, since frequent histories have more distinct successors.
    """

    strength: float = 8.0
    growth: float = 0.65

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    in_training: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train a model on the documents that are ``in_training`` and score all documents with it.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null
    or empty text has only the end token. Training rows are not deduplicated.
    The result has ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``score`` (log10 probability), ``unigram_score`` (log10 probability under
    add-one unigrams alone) and ``perplexity``. Out-of-vocabulary words share one vocabulary
    entry, so every score is 0 if there is no training text.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    block_store = BlockStore(
        docs.select(
            col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            in_training.eqNullSafe(True).alias("in_training"),
        )
    )
    total_counts, (vocab_size, train_tokens) = block_store.total_counts(
        lambda rows: _Ngrams(rows, order).questions()
    )

    def score_block(_: int, rows: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        ngrams = _Ngrams(rows, order)
        counts = np.append(
            train_tokens, ngrams.questions().spread(CountLookup().answers_in(responses))
        )
        unigram_total = train_tokens + vocab_size + 1
        weights = _Automaton(ngrams, counts, unigram_total, smoothing).read(
            ngrams.tokens
        )
        token_counts = counts[_START + ngrams.tokens]
        doc_starts = ngrams.offsets[:-1]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "in_training": rows["in_training"],
                "n_tokens": np.diff(ngrams.offsets),
                "n_known": batches.count_per_segment(token_counts > 0, ngrams.offsets),
                "unigram_score": np.add.reduceat(
                    np.log10((token_counts + 1) / unigram_total), doc_starts
                ),
                "score": np.add.reduceat(weights, doc_starts),
            }
        )

    return block_store.revisit(total_counts, score_block, _RESULT_SCHEMA).withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


class _Ngrams:
    """A block's ``tokens`` and distinct n-grams, indexed by increasing length from the root.

    Each n-gram has a ``history`` (all but the last word), a last ``word``, a ``shorter`` backoff
    n-gram (all but the first word), a hash in ``keys`` and its frequency in the block's training
    rows in ``counts``. A key's lowest bit flags unigrams. ``levels`` holds one slice per length.
    """

    def __init__(self, rows: pa.RecordBatch, order: int):
        words = Words.of(pc.ascii_lower(rows["text"]))
        hashes = np.append(np.uint64(_BOUNDARY_TOKEN), words.hashes())
        self.width = len(hashes)
        self.tokens = np.insert(words.ids + 1, words.offsets[1:], _BOUNDARY_TOKEN)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        doc_lengths = np.diff(self.offsets)
        positions = np.arange(len(self.tokens)) - np.repeat(
            self.offsets[:-1], doc_lengths
        )
        in_training = np.repeat(
            rows["in_training"].to_numpy(zero_copy_only=False), doc_lengths
        )

        ngram_ids = _START + self.tokens
        self.history = self.shorter = np.full(_START + self.width, _ROOT, np.int32)
        self.word = np.arange(-_START, self.width, dtype=np.int32)
        self.keys = np.append(np.uint64(0), hashes | 1)
        self.counts = np.bincount(ngram_ids[in_training], minlength=len(self.keys))
        self.levels = [slice(_START, len(self.keys))]
        for length in range(2, order + 1):
            mask = positions >= length - 2
            history = np.where(positions == 0, _START, np.roll(ngram_ids, 1))[mask]
            labels, inverse = np.unique(
                history * self.width + self.tokens[mask], return_inverse=True
            )
            history, word = np.divmod(labels, self.width)
            backoff_ids = np.empty(len(labels), np.int32)
            backoff_ids[inverse] = ngram_ids[mask]
            ngram_ids[mask] = len(self.keys) + inverse
            self.levels.append(slice(len(self.keys), len(self.keys) + len(labels)))
            keys = batches.chain_hash(self.keys[history], hashes[word]) >> 1 << 1
            counts = np.bincount(inverse[in_training[mask]], minlength=len(labels))
            self.history = np.append(self.history, history.astype(np.int32))
            self.word = np.append(self.word, word.astype(np.int32))
            self.shorter = np.append(self.shorter, backoff_ids)
            self.keys, self.counts = np.append(self.keys, keys), np.append(
                self.counts, counts
            )

    def questions(self) -> MergedRequests:
        """Build lookup requests for the global training count of each n-gram except the root."""
        return CountLookup().of(self.keys[_START:], self.counts[_START:])


class _Automaton:
    """The states and arcs reachable from one block's texts, with log10 weights."""

    def __init__(
        self,
        ngrams: _Ngrams,
        counts: np.ndarray,
        unigram_total: int,
        smoothing: Smoothing,
    ):
        self._width = ngrams.width
        self._memory = len(ngrams.levels) - 1
        unigrams = ngrams.levels[0]
        highest_order = ngrams.levels[-1]
        prior = smoothing.prior(counts[: highest_order.start])
        total = counts[: highest_order.start] + prior
        self._failure_weight = np.log10(prior / total)
        self._failure_target = ngrams.shorter

        probability = (counts + 1) / unigram_total
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            backoff_prob = probability[ngrams.shorter[level]]
            probability[level] = (
                counts[level] + prior[history] * backoff_prob
            ) / total[history]

        target = np.arange(len(counts), dtype=np.int32)
        target[ngrams.word == _BOUNDARY_TOKEN] = _START
        target = np.where(target >= highest_order.start, ngrams.shorter[target], target)
        target[counts == 0] = _ROOT
        # The root also has arcs for out-of-vocabulary words, so backoff always terminates.
        is_arc = counts > 0
        is_arc[unigrams] = True
        self._labels = (
            ngrams.history[is_arc] * np.int64(self._width) + ngrams.word[is_arc]
        )
        self._weight = np.log10(probability[is_arc])
        self._target = target[is_arc]

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over ``tokens`` and return each token's log10 weight.

        A state depends only on the last few tokens, so overlapping the chunks by that many
        tokens gives the same states as a single sequential pass.
        """
        padding = (self._memory, -len(tokens) % _CHUNK_SIZE)
        padded = np.pad(tokens, padding, constant_values=_BOUNDARY_TOKEN)
        starts = np.arange(0, len(tokens), _CHUNK_SIZE)
        states = np.full(len(starts), _ROOT)
        weights = [
            self._step(states, padded[starts + i])
            for i in range(self._memory + _CHUNK_SIZE)
        ]
        return np.column_stack(weights[self._memory :]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until an arc matches its token."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state = states[pending]
            label = state * self._width + tokens[pending]
            arc = np.searchsorted(self._labels, label, side="right") - 1
            has_arc = self._labels[arc] == label
            weights[pending] += np.where(
                has_arc, self._weight[arc], self._failure_weight[state]
            )
            states[pending] = np.where(
                has_arc, self._target[arc], self._failure_target[state]
            )
            pending = pending[~has_arc]
        return weights
