"""Detect and remove benchmark contamination in training text using only DataFrame functions.

The set of benchmark n-gram hashes is broadcast if its measured size allows, and otherwise uses a
salted shuffle join. Every document n-gram is probed against that set. The few candidates that
match are verified word by word against the benchmark, and only those are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfmatch.llm.corpus import (
    KEY,
    with_document_key,
    text_or_empty,
    replace_changed_text,
)
from shelfmatch.operators.skew import Lookup

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


class Contamination:
    """N-gram overlap between documents and a benchmark with ``item_id`` and ``text`` columns.

    Words are compared after ASCII lowercasing. An n-gram is ``ngram_size`` consecutive words of
    an item; a shorter item yields one n-gram, and an item without words yields none. A document
    word is a *hit* if any matching n-gram covers it. A document is *contaminated* if it has a hit
    and at least ``min_percent`` of its words are hits. Null texts have no words. Items that share
    an id count as one; an item with a null id produces hits but is omitted from ``item_ids``.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        ngram_size: int = 13,
        min_percent: int = 5,
    ):
        keyed_docs = with_document_key(docs)
        overlaps = Lookup(_find_overlaps(keyed_docs, benchmark, ngram_size))
        self._rows = overlaps.join(keyed_docs, KEY, "left")
        self._n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long")
        self._n_hit = coalesce(array_size("hit_words"), lit(0)).cast("long")
        self._min_percent = min_percent

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated`` and the match details.

        ``hit_words`` holds the zero-based hit positions and ``item_ids`` the matched items.
        """
        return self._rows.select(
            "doc_id",
            self._n_words.alias("n_words"),
            self._n_hit.alias("n_hit"),
            coalesce("hit_words", array()).alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
        ).withColumn(
            "contaminated", self._is_contaminated(col("n_hit"), col("n_words"))
        )

    def without_documents(self) -> DataFrame:
        """Drop contaminated documents and return the remaining input rows unchanged."""
        return self._rows.filter(
            ~self._is_contaminated(self._n_hit, self._n_words)
        ).select("row.*")

    def without_spans(self) -> DataFrame:
        """Return all input rows with hit words and their trailing separators removed."""
        prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        segments = regexp_extract_all(
            "text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )

        def remove_hits(words: Column) -> Column:
            keep_indices = array_except(sequence(lit(0), size(words) - 1), "hit_words")
            return array_join(transform(keep_indices, lambda i: words[i]), "")

        cleaned_text = concat(prefix, transform(array(segments), remove_hits)[0])
        return replace_changed_text(self._rows, self._n_hit > 0, cleaned_text)

    def _is_contaminated(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (100 * n_hit >= self._min_percent * n_words)


def _find_overlaps(
    keyed_docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return sorted ``hit_words`` and ``item_ids`` for each document with at least one match."""
    ngram_lookup = Lookup(_benchmark_windows(benchmark, ngram_size))
    hash_lookup = Lookup(ngram_lookup.rows.select(xxhash64("window").alias("hash")))
    widths = [
        row[0] for row in ngram_lookup.rows.select(size("window")).distinct().collect()
    ]
    tokenized_docs = keyed_docs.select(
        *KEY, _words(col("text")).alias("words")
    ).withColumn("width", explode(lit(sorted(widths) or [ngram_size])))
    doc_ngrams = _explode_windows(tokenized_docs, *KEY).withColumn(
        "hash", xxhash64("window")
    )
    hits = ngram_lookup.join(
        hash_lookup.join(doc_ngrams, ["hash"], "left_semi"), ["window"]
    )
    hit_positions = sequence("start", col("start") + size("window") - 1)
    return hits.groupBy(*KEY).agg(
        _sorted_union(hit_positions).alias("hit_words"),
        _sorted_union("item_ids").alias("item_ids"),
    )


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select("item_id", _words(text_or_empty()).alias("words"))
    width = greatest(least(size("words"), lit(ngram_size)), lit(1))
    return (
        _explode_windows(items.withColumn("width", width), "item_id")
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _explode_windows(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per ``window`` of ``width`` words, with its ``start``."""
    max_start = size("words") - col("width")
    starts = df.withColumn(
        "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    ngram = F.slice("words", col("start") + 1, col("width"))
    return starts.select(*keep_cols, "start", ngram.alias("window"))


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
