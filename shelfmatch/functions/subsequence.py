"""Longest common subsequence (LCS) functions for raw strings, compared by code point.

Spark has no built-in LCS, so these use Arrow UDFs with a bit-parallel algorithm that processes
one machine word of characters at a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, when

from shelfmatch.functions.columns import ColumnOrName
from shelfmatch.kernels.subsequence import common_lengths, common_subsequences

DEFAULT_MAX_LENGTH_RATIO = 0.20


def lcs_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the LCS length of two strings of any length; null if either is null."""
    return arrow_udf(common_lengths, "int")(left, right)


def lcs_text(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return one LCS of two strings of any length; null if either is null."""
    return arrow_udf(common_subsequences, "string")(left, right)


def filter_subsequence_by_length(
    lcs: Column, left: ColumnOrName, max_ratio: float = DEFAULT_MAX_LENGTH_RATIO
) -> Column:
    """Return ``lcs`` if ``length(lcs) / (length(left) + 1) <= max_ratio``, otherwise null."""
    return when(length(lcs) / (length(left) + 1) <= max_ratio, lcs)
