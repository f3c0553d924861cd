"""Edit distances and threshold-based fuzzy equality for raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    greatest,
    least,
    levenshtein,
    lit,
    nanvl,
    nullif,
    regexp_count,
    try_divide,
    when,
)

from shelfmatch.functions.columns import ColumnOrName

# Above this relative length difference, the difference is used to approximate the edit distance.
LENGTH_GAP_LIMIT = 0.6


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units; characters above U+FFFF count twice."""
    return F.length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def longer_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the longer string's UTF-16 length, the denominator for relative distances."""
    return greatest(utf16_length(left), utf16_length(right))


def relative_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return edit distance over the longer length; null if either is null or both are empty."""
    return try_divide(levenshtein(left, right), longer_length(left, right))


def length_gap(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute length difference divided by the longer length."""
    difference = F.abs(utf16_length(left) - utf16_length(right))
    return try_divide(difference, longer_length(left, right))


def bounded_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the relative distance, or the much cheaper length gap if that rules out a match."""
    gap = length_gap(left, right)
    return when(gap > LENGTH_GAP_LIMIT, gap).otherwise(relative_distance(left, right))


def edit_distance_within(
    left: ColumnOrName, right: ColumnOrName, max_edits: Column
) -> Column:
    """Return the edit distance, or exit early with -1 once it exceeds ``max_edits``."""
    return call_function("levenshtein", left, right, max_edits)


def min_threshold(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the smaller of two thresholds, ignoring null and NaN."""
    null_double = lit(None).cast("double")
    return least(nanvl(left, null_double), nanvl(right, null_double))


def fuzzy_equal(
    left: ColumnOrName, right: ColumnOrName, threshold: Column | float
) -> Column:
    """Check whether the relative distance is at most ``threshold``; false if either is null."""
    length = longer_length(left, right)
    max_ratio = greatest(lit(threshold), lit(0.0))
    edits = edit_distance_within(
        left, right, ceil(least(max_ratio, lit(1.0)) * length).cast("int")
    )
    distance = try_divide(nullif(edits, lit(-1)), length)
    return coalesce(distance <= threshold, lit(False))
