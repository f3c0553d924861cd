"""Quality filtering by a text's likelihood ratio between trusted documents and the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets
is fitted to the trusted documents and one to the whole corpus (Xie et al. 2023). A text's score
is its log-likelihood ratio divided by its number of n-grams.

A heavily duplicated text would skew the raw distribution towards its own n-grams and be rejected
regardless of quality. Exact and near duplicates therefore share a capped weight in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfmatch.llm import batches
from shelfmatch.llm.batches import IS_WORD_BYTE, Words
from shelfmatch.llm.copies import FULL_WEIGHT, fit_duplicate_weights, signatures
from shelfmatch.llm.corpus import sample_labelled_documents, text_or_empty

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Tokens are runs of letters and digits (1) or of punctuation (2). Non-ASCII bytes count as letters.
_TOKEN_CLASSES = IS_WORD_BYTE * np.array(
    [1 if value > 127 or chr(value).isalnum() else 2 for value in range(256)], np.uint8
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios and the minimum passing score, in nats per n-gram.

    The threshold is negative because scores in a clean corpus are distributed around zero.
    """

    log_ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        raw_docs: DataFrame,
        buckets: int = 10_000,
        threshold: float = -0.25,
        copy_share: float = 0.002,
    ) -> QualityModel:
        """Fit the model on n-gram counts from both DataFrames' ``text``, with add-one smoothing.

        A duplicate group's weight is capped at ``copy_share`` of the corpus, with a minimum of one
        document. If either DataFrame has no tokens, there is nothing to compare and all scores are
        zero.
        """
        texts = trusted_docs.select(text_or_empty(), lit(0)).union(
            raw_docs.select(text_or_empty(), lit(1))
        )
        get_weights = fit_duplicate_weights(
            raw_docs, lambda batch: _Tokens(batch).signatures(), copy_share
        )

        def count_ngrams(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * buckets)
            for batch in record_batches:
                for row_slice in batches.batch_slices(batch["text"]):
                    tokens = _Tokens(batch["text"][row_slice])
                    bucket_ids, doc_idx = tokens.ngrams(buckets)
                    cell = (
                        batch["side"][row_slice].to_numpy()[doc_idx] * buckets
                        + bucket_ids
                    )
                    counts += np.bincount(
                        cell, get_weights(tokens.signatures())[doc_idx], 2 * buckets
                    )
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": nonzero_idx, "n": counts[nonzero_idx].astype(np.int64)}
            )

        partial_counts = texts.toDF("text", "side").mapInArrow(
            count_ngrams, "cell long, n long"
        )
        counts = np.zeros((2, buckets))
        for cell, total in partial_counts.groupBy("cell").sum("n").collect():
            counts.flat[cell] = total / FULL_WEIGHT
        totals = counts.sum(axis=1, keepdims=True)
        target, background = np.log((counts + 1) / (totals + buckets))
        return cls(
            target - background if totals.all() else np.zeros(buckets), threshold
        )


def sample_high_quality_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 200_000
) -> DataFrame:
    """Return the texts whose ``quality`` label is 1, from a sample of at most ``max_rows`` ids."""
    return (
        sample_labelled_documents(docs, labels, "quality", max_rows)
        .filter("label = 1")
        .select("text")
    )


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id``, metrics, ``score`` and filter flags, without a shuffle.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in 8-word windows that repeat within the text.
    ``base_failed`` flags texts with fewer than 20 words or more than 30% repeated words; ``kept``
    flags the remaining texts whose score meets the threshold. Null or empty text gets zero for
    every metric and fails.
    """
    metrics = col("measures")
    return docs.select("doc_id", _compute_metrics(model).alias("measures")).select(
        "doc_id",
        *[metrics[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")],
        *[metrics[name].alias(name) for name in ("n_dup_lines", "n_repeat_words")],
        _fails_base_rules(metrics).alias("base_failed"),
        _passes_quality_filter(metrics, model).alias("kept"),
        metrics["score"].alias("score"),
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the input rows that ``assess_quality`` flags as ``kept``, unchanged."""
    return docs.filter(_passes_quality_filter(_compute_metrics(model), model))


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _passes_quality_filter(metrics: Column, model: QualityModel) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["score"] >= model.threshold)


def _compute_metrics(model: QualityModel) -> Column:
    log_ratios = model.log_ratios

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(texts)
        words = Words.of(texts)
        is_skipped_byte = ~IS_WORD_BYTE[data] | (data >> 6 == 0b10)
        bucket_ids, doc_idx = _Tokens(texts).ngrams(len(log_ratios))
        n_ngrams = np.bincount(doc_idx, minlength=len(texts))
        return batches.struct_array(
            n_words=np.diff(words.offsets),
            word_chars=np.diff(offsets)
            - batches.count_per_segment(is_skipped_byte, offsets),
            n_symbols=batches.count_per_segment(_IS_SYMBOL[data], offsets),
            n_dup_lines=[
                _count_duplicate_lines(text)
                for text in texts.cast("binary").to_pylist()
            ],
            n_repeat_words=batches.count_per_segment(
                _in_repeated_window(words), words.offsets
            ),
            score=np.bincount(doc_idx, log_ratios[bucket_ids], len(texts))
            / np.maximum(n_ngrams, 1),
        )

    return batches.make_text_udf(lambda: compute_batch_metrics, _METRICS_SCHEMA)(
        text_or_empty()
    )


class _Tokens:
    """Token hashes for a batch of texts, stored in flat arrays."""

    def __init__(self, texts: pa.Array):
        tokens = Words.of(texts, _TOKEN_CLASSES)
        self._offsets = tokens.offsets
        self._owner = batches.offsets_to_segment_ids(tokens.offsets)
        self._unigrams = tokens.hashes()[tokens.ids]
        self._bigrams = batches.chain_hash(self._unigrams[:-1], self._unigrams[1:])

    def ngrams(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and document index of every unigram and bigram.

        Bigrams of two identical tokens share one bucket, so repetition of any token is detected.
        """
        unigrams, doc_idx = self._unigrams, self._owner
        bigrams = self._bigrams * (unigrams[:-1] != unigrams[1:])
        same_doc = doc_idx[:-1] == doc_idx[1:]
        hashes = np.concatenate([unigrams, bigrams[same_doc]])
        return (hashes % np.uint64(buckets)).astype(np.int64), np.append(
            doc_idx, doc_idx[1:][same_doc]
        )

    def signatures(self) -> np.ndarray:
        """Return the MinHash signature of each text's 4-token shingles."""
        same_doc = self._owner[:-3] == self._owner[3:]
        shingles = batches.chain_hash(self._bigrams[:-2], self._bigrams[2:])[same_doc]
        return signatures(shingles, np.maximum(np.diff(self._offsets) - 3, 0))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within their text. Hash matches are verified exactly."""
    doc_idx = batches.offsets_to_segment_ids(words.offsets)
    n_windows = max(len(doc_idx) - REPEAT_WINDOW + 1, 0)
    hashes = doc_idx[:n_windows].copy()
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * 1_000_003 + words.ids[offset : offset + n_windows]
    _, group_ids = batches.distinct_rows(hashes[:, None])
    same_doc = doc_idx[:n_windows] == doc_idx[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero((np.bincount(group_ids)[group_ids] > 1) & same_doc)

    positions = starts[:, None] + np.arange(REPEAT_WINDOW)
    _, group_ids = batches.distinct_rows(
        np.column_stack([doc_idx[starts], words.ids[positions]])
    )
    is_repeated = np.zeros(len(doc_idx), bool)
    is_repeated[positions[np.bincount(group_ids)[group_ids] > 1]] = True
    return is_repeated
