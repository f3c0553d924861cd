"""Fuzzy containment of one token sequence (the needle) in another (the haystack).

Inputs must be normalised with ``to_words``. Tokens are matched by longest common subsequence, which
Spark has no built-in for. Nested higher-order functions can express it, but they are interpreted
per token and run several times slower than NumPy on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfmatch.functions.columns import ColumnOrName
from shelfmatch.kernels.containment import TokenRule, containments
from shelfmatch.rules import AS_WRITTEN, DEFAULT_RULES, MatchRules


def containment(
    needle: ColumnOrName, haystack: ColumnOrName, rules: MatchRules = DEFAULT_RULES
) -> Column:
    """Return the fraction (0 to 1) of needle tokens matching the haystack at the best alignment.

    Returns 0 if the needle is empty or longer than the haystack, and null if either is null.
    """
    return phrase_containments(
        haystack, {"needle": needle}, {"share": ["needle"]}, rules
    )["share"]


def phrase_containments(
    haystack: ColumnOrName,
    fields: Mapping[str, ColumnOrName],
    phrases: Mapping[str, Sequence[str]],
    rules: MatchRules = DEFAULT_RULES,
) -> Column:
    """Return a struct of containment scores, one per phrase (a concatenation of ``fields``).

    Each field is compared with the haystack only once, even if several phrases use it.
    """
    field_names = list(fields)
    rule = token_rule(rules)

    def compute_scores(*texts: pa.Array) -> pa.Array:
        return containments(texts[0], dict(zip(field_names, texts[1:])), phrases, rule)

    schema = StructType([StructField(name, DoubleType()) for name in phrases])
    return arrow_udf(compute_scores, schema)(haystack, *fields.values())


def token_rule(rules: MatchRules) -> TokenRule:
    """Return the configured token rule as a vectorised predicate on arrays of lengths."""
    if rules.token_rule == AS_WRITTEN:
        return lambda lcs_len, token_len, word_len: 5 * lcs_len < word_len
    percent = rules.token_percent
    return lambda lcs_len, token_len, word_len: 100 * lcs_len > percent * np.maximum(
        token_len, word_len
    )
