"""Fuzzy joins on relative edit distance, implemented as equi-joins on string segments.

If two strings are at most k edits apart and the longer is split into k + 2 segments, two segments
appear unchanged at nearly the same positions in the shorter. Only strings that share such a
segment pair are compared, and no match is missed. Strings must be normalised and non-empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfmatch.functions.columns import explode_range, evaluate_once, int_div
from shelfmatch.functions.distance import edit_distance_within
from shelfmatch.functions.text import substrings
from shelfmatch.operators.skew import Lookup, fan_out
from shelfmatch.settings import DIRECT_GROUP_SIZE
from shelfmatch.sources.workspace import materialize

# Above this many edits there are too many segment pairs, so join on one segment out of k + 1.
_MAX_SEGMENT_PAIR_EDITS = 5

# The number of probe positions is cubic in the edit count; above this limit, positions are ignored.
_MAX_POSITIONAL_EDITS = 12

# Strings up to this length are compared inside the join to avoid shuffling false positives.
# Longer strings are compared after the join, once per pair instead of once per shared segment.
_SHORT_TEXT_LENGTH = 128

_SIDES = ("left", "right")


@dataclass(frozen=True)
class EditTolerance:
    """A limit of ``ratio`` edits per character of the longer string, capped at ``most_edits``."""

    ratio: float
    most_edits: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 0.5:
            raise ValueError(
                f"ratio must be above 0 and at most 0.5, not {self.ratio!r}"
            )

    @property
    def fraction(self) -> Fraction:
        """The ratio as an exact fraction, so that 0.2 allows exactly one edit in five."""
        return Fraction(str(self.ratio))

    def edits(self, longer_length: Column) -> Column:
        """Return the maximum edit distance for a pair whose longer string has this length."""
        numerator, denominator = self.fraction.as_integer_ratio()
        max_edits = int_div(longer_length.cast("bigint") * numerator, denominator)
        return (
            max_edits
            if self.most_edits is None
            else least(max_edits, lit(self.most_edits))
        )

    def longest_partner(self, length: Column) -> Column:
        """Return the maximum length of a string that can match one of the given length."""
        numerator, denominator = (1 - self.fraction).as_integer_ratio()
        max_length = int_div(length.cast("bigint") * denominator, numerator)
        return (
            max_length
            if self.most_edits is None
            else least(max_length, length + self.most_edits)
        )

    def measure(self, left: str, right: str) -> Column:
        """Return the edit distance between two columns, or -1 if it exceeds the tolerance."""
        return edit_distance_within(
            left, right, self.edits(greatest(F.length(left), F.length(right)))
        )


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    tolerance: EditTolerance,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join distinct rows whose ``by`` columns are equal and ``on`` keys are within ``tolerance``.

    Intended for names and codes. Adds ``edits`` and ``relative_distance`` to both sides' columns.
    """
    candidates = fuzzy_join_candidates(
        materialize(left), materialize(right), on, tolerance, by
    )
    return _verify_candidates(
        _prefilter_candidates(candidates, on, tolerance).distinct(), on, tolerance
    )


def fuzzy_join_candidates(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    tolerance: EditTolerance,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate pairs for ``fuzzy_join``, with one row per shared segment key."""
    return _join_on_segments(left, right, on, tolerance, by, least_gap=0).unionByName(
        _join_on_segments(right, left, on[::-1], tolerance, by, least_gap=1)
    )


def fuzzy_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: tuple[str, str],
    tolerance: EditTolerance,
    by: Sequence[str],
) -> DataFrame:
    """Fuzzy join a large fact table to a lookup table with small ``by`` groups.

    Like ``fuzzy_join``, but ``facts`` may contain duplicates; ``lookup`` rows must be distinct.
    To avoid shuffling the facts, each is compared directly with the lookup rows of compatible
    length in its group. Only groups larger than ``DIRECT_GROUP_SIZE`` are joined on segments.
    """
    fact_key, lookup_key = on
    direct_limit = DIRECT_GROUP_SIZE.value(facts.sparkSession)
    lookup = materialize(lookup)
    large_groups = Lookup(
        lookup.groupBy(*by).count().filter(col("count") > direct_limit).drop("count")
    )

    length = F.length(lookup_key)
    match_lengths = explode_range(
        length - tolerance.edits(length), tolerance.longest_partner(length)
    )
    length_index = Lookup(
        large_groups.join(lookup, by, "left_anti").withColumn("length", match_lengths)
    )
    candidates = length_index.join(
        facts.withColumn("length", F.length(fact_key)), [*by, "length"]
    )
    direct_matches = _verify_candidates(
        _prefilter_candidates(candidates, on, tolerance).drop("length"), on, tolerance
    )
    if not large_groups.measured.row_count:
        return direct_matches

    facts = large_groups.join(facts, by)
    keys = facts.select(*by, fact_key).distinct()
    matched_keys = Lookup(
        fuzzy_join(keys, large_groups.join(lookup, by), on, tolerance, by)
    )
    return direct_matches.unionByName(matched_keys.join(facts, [*by, fact_key]))


def fuzzy_self_join(
    df: DataFrame, key: str, tolerance: EditTolerance, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``left``/``right`` pair of unequal keys within ``tolerance``, once per group."""
    left, right = (df.select(*by, col(key).alias(side)) for side in _SIDES)
    candidates = _join_on_segments(
        left, right, _SIDES, tolerance, by, least_gap=0
    ).filter((F.length("left") > F.length("right")) | (col("left") > col("right")))
    return _verify_candidates(
        _prefilter_candidates(candidates, _SIDES, tolerance).distinct(),
        _SIDES,
        tolerance,
    )


def _join_on_segments(
    longer: DataFrame,
    shorter: DataFrame,
    on: tuple[str, str],
    tolerance: EditTolerance,
    by: Sequence[str],
    least_gap: int,
) -> DataFrame:
    """Join rows once per shared segment key, if the first key is at least ``least_gap`` longer."""
    index = Lookup(_with_segment_keys(longer, on[0], tolerance))
    probes = _with_probe_keys(fan_out(shorter), on[1], tolerance, least_gap)
    joined = index.join(probes, [*by, "piece"]).drop("piece")
    return joined.filter(F.length(on[0]) - F.length(on[1]) >= least_gap)


def _prefilter_candidates(
    candidates: DataFrame, on: tuple[str, str], tolerance: EditTolerance
) -> DataFrame:
    both_short = (F.length(on[0]) <= _SHORT_TEXT_LENGTH) & (
        F.length(on[1]) <= _SHORT_TEXT_LENGTH
    )
    return candidates.filter(
        when(both_short, tolerance.measure(*on) >= 0).otherwise(True)
    )


def _verify_candidates(
    candidates: DataFrame, on: tuple[str, str], tolerance: EditTolerance
) -> DataFrame:
    return (
        evaluate_once(candidates, edits=tolerance.measure(*on))
        .filter(col("edits") >= 0)
        .withColumn("relative_distance", col("edits") / greatest(*map(F.length, on)))
    )


def _nonpositional_params(tolerance: EditTolerance) -> tuple[int, int]:
    """Return the minimum string length and the segment width for non-positional join keys."""
    min_length = math.ceil((_MAX_POSITIONAL_EDITS + 1) / tolerance.fraction)
    return min_length, min_length // (_MAX_POSITIONAL_EDITS + 2)


class _Segmentation:
    """An even split of a string into segments, with pairs indexed by ``_first`` and ``_second``.

    When the join key uses a single segment, that segment is paired with itself.
    """

    def __init__(self, length: Column, tolerance: EditTolerance):
        self._length = length
        self.edits = tolerance.edits(length)
        self.spare = (self.edits <= _MAX_SEGMENT_PAIR_EDITS).cast("int")

    def with_couples(self, df: DataFrame) -> DataFrame:
        first = col("_first")
        last = when(self.spare == 1, self.edits + 1).otherwise(first)
        indexed = df.withColumn("_first", explode_range(0, self.edits))
        return indexed.withColumn("_second", explode_range(first + self.spare, last))

    def key(self, text_col: str, shifts: Sequence[Column | int] = (0, 0)) -> Column:
        def segment_start(index: Column) -> Column:
            return int_div(index * self._length, self.edits + 1 + self.spare)

        indices = col("_first"), col("_second")
        segments = [
            substring(
                text_col,
                segment_start(index) + 1 + shift,
                segment_start(index + 1) - segment_start(index),
            )
            for index, shift in zip(indices, shifts)
        ]
        return xxhash64(self._length, *indices, *segments).alias("piece")


def _nonpositional_keys(segments: Column) -> Column:
    hashes = transform(array_distinct(segments), lambda segment: xxhash64(segment))
    return explode(hashes).alias("piece")


def _with_segment_keys(
    df: DataFrame, text_col: str, tolerance: EditTolerance
) -> DataFrame:
    """Explode the longer side of the join into one row per segment key (``piece``)."""
    length, (length_threshold, width) = F.length(text_col), _nonpositional_params(
        tolerance
    )
    segmentation = _Segmentation(length, tolerance)
    positional = segmentation.with_couples(df.filter(length < length_threshold))
    return positional.select(*df.columns, segmentation.key(text_col)).union(
        df.filter(length >= length_threshold).select(
            "*", _nonpositional_keys(substrings(text_col, width, width))
        )
    )


def _with_probe_keys(
    df: DataFrame, text_col: str, tolerance: EditTolerance, least_gap: int
) -> DataFrame:
    """Explode rows into probe keys (``piece``) for matches at least ``least_gap`` longer.

    Every match has an unchanged segment pair with no more edits than segments before, between and
    after the two. This bounds how far each segment can shift (as in Pass-Join; Li et al., 2011).
    """
    length, (length_threshold, width) = F.length(text_col), _nonpositional_params(
        tolerance
    )
    max_length = tolerance.longest_partner(length)
    match_length = col("_partner")
    segmentation = _Segmentation(match_length, tolerance)

    def explode_shifts(
        prev_shift: Column | int, edits_between: Column, edits_before: Column
    ) -> Column:
        edits_after = segmentation.edits - edits_before
        return explode_range(
            greatest(prev_shift - edits_between, length - match_length - edits_after),
            least(prev_shift + edits_between, length - match_length + edits_after),
        )

    first = col("_first")
    second = col("_second") - segmentation.spare
    match_lengths = explode_range(
        length + least_gap, least(max_length, lit(length_threshold - 1))
    )
    positional = (
        segmentation.with_couples(df.withColumn("_partner", match_lengths))
        .withColumn("_first_shift", explode_shifts(0, first, first))
        .withColumn(
            "_second_shift", explode_shifts(col("_first_shift"), second - first, second)
        )
        .select(
            *df.columns,
            segmentation.key(text_col, [col("_first_shift"), col("_second_shift")]),
        )
    )
    nonpositional_keys = _nonpositional_keys(substrings(text_col, width))
    return positional.union(
        df.filter(max_length >= length_threshold).select("*", nonpositional_keys)
    )
