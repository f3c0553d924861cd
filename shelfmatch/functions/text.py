"""Text normalisation and tokenisation shared by all comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    trim,
    when,
)

from shelfmatch.functions.columns import (
    ColumnOrName,
    as_column,
    explode_range,
    evaluate_once,
)

# Matches everything except letters, decimal digits and whitespace up to U+FFFF. Like the separator
# pattern, it short-circuits on plain ASCII to avoid Unicode property lookups.
_NOISE_PATTERN = r"[^\p{Alnum} ](?<![\p{L}\p{Nd}\p{IsWhite_Space}&&[\x00-\x{FFFF}]])"

# Leading, trailing or inter-token whitespace. No-break spaces alone do not split a token.
_NO_BREAK_SPACE_PATTERN = r"[\xA0\x{2007}\x{202F}]"
_SEPARATOR_PATTERN = (
    rf"(?! ?[!-~])(?<!{_NO_BREAK_SPACE_PATTERN})"
    rf"(?:{_NO_BREAK_SPACE_PATTERN}*+\p{{IsWhite_Space}}++|\A{_NO_BREAK_SPACE_PATTERN}++|{_NO_BREAK_SPACE_PATTERN}++\z)"
)
_SPECIAL_WHITESPACE_PATTERN = r"[^ -~](?<=\p{IsWhite_Space})"

# Spark scans from the start of a string to reach a position, so long strings are chunked first.
_CHUNK_SIZE = 128


def normalize(text: ColumnOrName) -> Column:
    """Strip punctuation and symbols, then lowercase: ``QX-7.5 (Red)`` becomes ``qx75 red``."""
    return lower(regexp_replace(text, _NOISE_PATTERN, ""))


def tidy_spaces(normalized: ColumnOrName) -> Column:
    """Collapse whitespace in normalised text, as ``to_words`` does. Most rows skip the rewrite."""
    text = as_column(normalized)
    needs_cleanup = text.contains("  ") | text.rlike(_SPECIAL_WHITESPACE_PATTERN)
    return trim(
        when(needs_cleanup, regexp_replace(text, _SEPARATOR_PATTERN, " ")).otherwise(
            text
        )
    )


def to_words(text: ColumnOrName) -> Column:
    """Normalise raw text to tokens separated by single spaces; null for null input."""
    return trim(regexp_replace(normalize(text), _SEPARATOR_PATTERN, " "))


def split_words(words: ColumnOrName) -> Column:
    """Split the output of ``to_words`` into an array of tokens."""
    return array_remove(split(words, " "), "")


def tokenize(text: ColumnOrName) -> Column:
    """Split raw text into normalised tokens, keeping order and duplicates; null for null input."""
    return split_words(to_words(text))


def maker_key(manufacturer: ColumnOrName) -> Column:
    """Return the manufacturer's space-separated tokens; empty if it is null or has no tokens."""
    return coalesce(to_words(manufacturer), lit(""))


def remove_spaces(words: ColumnOrName) -> Column:
    """Remove the spaces from the output of ``to_words``."""
    return replace(words, lit(" "))


def compact_code(*texts: ColumnOrName) -> Column:
    """Concatenate the tokens of raw strings, so ``QX 750`` and ``QX-750`` yield the same code.

    Null inputs are skipped.
    """
    return remove_spaces(to_words(concat_ws(" ", *texts)))


def substrings(
    text: ColumnOrName, width: Column | int, step: Column | int = 1
) -> Column:
    """Return every ``step``-th substring of length ``width``, in order; empty for shorter text."""
    last_start = length(text) - width + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start, lit(step)))
    ngrams = transform(starts, lambda start: substring(text, start, width))
    return coalesce(ngrams, array())


def explode_substrings(df: DataFrame, text: str, width: Column | int) -> DataFrame:
    """Emit a row per substring (``piece``) of length ``width``, with 0-based offset ``place``."""
    chunk = substring(text, col("_start") + 1, width + (_CHUNK_SIZE - 1))
    return (
        df.withColumn("_start", explode_range(0, length(text) - width, _CHUNK_SIZE))
        .withColumn("_stretch", chunk)
        .withColumn("_offset", explode_range(0, length("_stretch") - width))
        .select(
            *df.columns,
            (col("_start") + col("_offset")).alias("place"),
            substring("_stretch", col("_offset") + 1, width).alias("piece"),
        )
    )


def explode_word_ngrams(
    df: DataFrame, words: ColumnOrName, max_n: int = 3
) -> DataFrame:
    """Emit a row per n-gram (``run``) of up to ``max_n`` words, concatenated without spaces.

    This recovers codes that were split across tokens. N-grams at the end of the text are repeated.
    """
    indexed_df = evaluate_once(df, _tokens=split_words(words)).withColumn(
        "_first", explode_range(0, array_size("_tokens") - 1)
    )
    window_tokens = [get("_tokens", col("_first") + offset) for offset in range(max_n)]
    ngrams = [concat_ws("", *window_tokens[:size]) for size in range(1, max_n + 1)]
    return indexed_df.select(*df.columns, explode(array(*ngrams)).alias("run"))
