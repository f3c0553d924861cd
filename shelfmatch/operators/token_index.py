"""An inverted index from listing words to candidate catalog records.

Each record is indexed by a few *anchor* tokens, at least one of which must occur in any matching
text. Each distinct word is matched to anchors once, using equi-joins on signatures. The index only
generates candidate pairs: it has no false negatives, and callers fully score the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    array_union,
    arrow_udf,
    bit_or,
    call_function,
    col,
    contains,
    count,
    explode,
    floor,
    least,
    left,
    lit,
    row_number,
    split,
)

from shelfmatch.functions.columns import ColumnOrName, evaluate_once, union_by_name
from shelfmatch.functions.containment import containment
from shelfmatch.functions.text import split_words, explode_substrings
from shelfmatch.kernels.signatures import EXACT_LENGTHS, Signatures
from shelfmatch.operators.skew import Lookup, fan_out
from shelfmatch.rules import MatchRules
from shelfmatch.sources.workspace import materialize

# Prefix lengths for substring lookups. Each token uses the largest one that fits its length.
_PROBE_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 12, 16)

# Added to every text's words. Empty search patterns match everything and are indexed under it.
_WILDCARD_TOKEN = ""

WordRelation = Callable[..., DataFrame]


def explode_lookup_words(words: ColumnOrName) -> Column:
    """Explode a text into the ``word`` keys used to probe the index from ``build_index``."""
    return explode(array_union(split(words, " "), lit([_WILDCARD_TOKEN]))).alias("word")


def build_index(
    words: DataFrame,
    patterns: DataFrame,
    matchers: Sequence[WordRelation],
    least_share: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Map each ``word`` to candidate rows of ``patterns``, whose search text is in ``needle``.

    ``matchers`` holds ``similar_words``, ``enclosing_words`` or both. Any text that matches at least
    ``least_share`` of a pattern's tokens under those matchers has a word that maps to the pattern.
    """
    record_cols = [name for name in patterns.columns if name not in (*by, "needle")]
    pattern_tokens = split("needle", " ")
    tokens = patterns.select(
        *by, explode(split_words("needle")).alias("token")
    ).distinct()
    vocabulary = fan_out(words.groupBy(*by, "word").count())
    matches = materialize(
        union_by_name(*[matcher(vocabulary, tokens, by=by) for matcher in matchers])
    )

    # Anchors that match the fewest texts generate the fewest candidate pairs.
    token_counts = matches.groupBy(*by, "token").agg(F.sum("count").alias("uses"))
    anchors = select_anchor_tokens(
        patterns,
        pattern_tokens,
        [*record_cols, "needle"],
        least_share,
        by,
        token_counts,
    )
    postings = matches.join(anchors, [*by, "token"]).select(*by, "word", *record_cols)
    wildcards = patterns.filter(col("needle") == _WILDCARD_TOKEN).select(
        *by, "needle", *record_cols
    )
    return postings.union(wildcards).distinct()


def select_anchor_tokens(
    records: DataFrame,
    tokens: ColumnOrName,
    keys: Sequence[str],
    least_share: float | Column,
    by: Sequence[str] = (),
    uses: DataFrame | None = None,
) -> DataFrame:
    """Select enough of each record's rarest tokens that reaching ``least_share`` requires one.

    Token frequencies come from ``uses`` or are counted over the records, grouped by ``by``. This
    keeps words like "imaging" or "zoom" out of the index. Records must be unique on ``by`` and
    ``keys``. Returns those columns and ``token``; records without tokens are omitted.
    """
    exploded = records.select(
        *by,
        *keys,
        array_size(tokens).alias("token_count"),
        explode(tokens).alias("token"),
    )
    if uses is None:
        uses = exploded.groupBy(*by, "token").agg(count("*").alias("uses"))
    rarest_first = Window.partitionBy(*by, *keys).orderBy(
        "uses", -F.length("token"), "token"
    )
    remaining = col("token_count") - row_number().over(rarest_first) + 1
    return (
        exploded.join(uses.hint("merge"), [*by, "token"], "left")
        .withColumn("reachable", remaining / col("token_count"))
        .filter(col("reachable") >= least_share)
        .select(*by, *keys, "token")
    )


def similar_words(
    words: DataFrame, tokens: DataFrame, rules: MatchRules, by: Sequence[str] = ()
) -> DataFrame:
    """Fuzzy-join ``word`` to ``token`` under ``rules`` and return the distinct matching rows."""
    candidates = TokenIndex(tokens, rules, by).candidates(words).distinct()
    scored = evaluate_once(candidates, share=containment("token", "word", rules))
    return scored.filter("share = 1").drop("share")


class TokenIndex:
    """A signature index over rows with a non-null ``token`` (see ``kernels.signatures``)."""

    def __init__(self, tokens: DataFrame, rules: MatchRules, by: Sequence[str] = ()):
        self._percent = rules.token_percent
        self._keys = [*by, "signature"]
        length = F.length("token")
        log_bucket = F.length(F.bin(floor(length / EXACT_LENGTHS)))
        length_bucket = least(length, EXACT_LENGTHS - 1 + log_bucket)
        length_bit = call_function("shiftleft", lit(1).cast("bigint"), length_bucket)
        self.filed = Lookup(
            self._signed(tokens, "token", None), lengths=bit_or(length_bit)
        )

    def candidates(self, words: DataFrame) -> DataFrame:
        """Join each ``word`` to its candidate tokens, returning one row per shared signature."""
        word_signatures = self._signed(words, "word", self.filed.measured.lengths or 0)
        return self.filed.join(word_signatures, self._keys).drop("signature")

    def _signed(
        self, df: DataFrame, text_col: str, length_mask: int | None
    ) -> DataFrame:
        percent = self._percent

        def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            generator = Signatures(percent, length_mask)
            for texts in batches:
                yield from generator.of(texts)

        signatures = arrow_udf(compute_signatures, "array<bigint>")(text_col)
        return df.withColumn("signature", explode(array_distinct(signatures)))


def enclosing_words(
    words: DataFrame, tokens: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each ``word`` to every non-empty ``token`` it contains, once per occurrence."""
    widths = lit(list(_PROBE_WIDTHS))
    probes = explode_substrings(
        words.withColumn("width", explode(widths)), "word", col("width")
    )
    prefix_length = array_max(
        F.filter(widths, lambda width: width <= F.length("token"))
    )
    return (
        probes.join(
            tokens.withColumn("piece", left("token", prefix_length)), [*by, "piece"]
        )
        .filter(contains("word", "token"))
        .drop("width", "place", "piece")
    )
