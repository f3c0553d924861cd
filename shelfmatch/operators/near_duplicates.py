"""Near-duplicate detection by edit distance for texts that share many common phrases.

Like the joins in ``edit_join``, this has no false negatives, but it targets titles, not short names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    call_function,
    col,
    concat,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    pmod,
    row_number,
    shiftright,
    when,
)

from shelfmatch.functions.columns import explode_range
from shelfmatch.functions.text import explode_substrings
from shelfmatch.operators.edit_join import EditTolerance
from shelfmatch.operators.skew import Lookup, fan_out
from shelfmatch.settings import DIRECT_GROUP_SIZE
from shelfmatch.sources.workspace import materialize

_SIDES = ("left", "right")

# A text's sketch is a bitmap of its hashed character bigrams, stored in these 64-bit columns.
_SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(4))


def find_near_duplicates(
    texts: DataFrame, by: Sequence[str], tolerance: EditTolerance
) -> DataFrame:
    """Find pairs of rows in each ``by`` group whose ``text`` is within the edit tolerance.

    Texts must be distinct within their group and rows must have a unique ``id``. Returns the ids as
    ``left`` and ``right``. Groups of at most ``DIRECT_GROUP_SIZE`` texts use a self-join, which is
    cheaper than indexing them.
    """
    limit = DIRECT_GROUP_SIZE.value(texts.sparkSession)
    group_sizes = Lookup(
        texts.groupBy(*by).count().filter("count > 1"), largest=F.max("count")
    )
    counted = group_sizes.join(texts.select(*by, "id", "text"), by)
    within_tolerance = tolerance.measure("left_text", "right_text") >= 0

    left, right = (
        _alias_join_side(counted.filter(col("count") <= limit), by, s, "text")
        for s in _SIDES
    )
    direct_pairs = left.join(right, list(by)).filter(
        (col("left") < col("right")) & within_tolerance
    )
    if (group_sizes.measured.largest or 0) <= limit:
        return direct_pairs.select(*_SIDES)

    large_group_rows = materialize(
        _with_sketch(fan_out(counted.filter(col("count") > limit), "id"))
    )
    candidates = _join_on_rare_segments(large_group_rows, by, tolerance)
    for side in _SIDES:
        candidates = candidates.join(
            _alias_join_side(large_group_rows, (), side, "text"), side
        )
    return direct_pairs.select(*_SIDES).union(
        candidates.filter(within_tolerance).select(*_SIDES)
    )


def _alias_join_side(
    texts: DataFrame, keys: Sequence[str], side: str, *columns: str
) -> DataFrame:
    renamed = [col(name).alias(f"{side}_{name}") for name in columns]
    return texts.select(*keys, col("id").alias(side), *renamed)


def _with_sketch(texts: DataFrame) -> DataFrame:
    """Add ``length`` and the sketch columns. Bigrams include an end-of-text marker."""
    bit = pmod(F.hash("piece"), 64 * len(_SKETCH_COLUMNS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    sketch_words = [
        bit_or(when(shiftright(bit, 6) == word, mask).otherwise(0)).alias(name)
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    bigrams = explode_substrings(
        texts.withColumn("text", concat("text", lit("$"))), "text", 2
    )
    sketches = bigrams.groupBy("id").agg(*sketch_words)
    return texts.withColumn("length", F.length("text")).join(sketches, "id")


def _join_on_rare_segments(
    texts: DataFrame, by: Sequence[str], tolerance: EditTolerance
) -> DataFrame:
    """Generate candidate pairs by joining on each text's k + 1 rarest segments, for k allowed edits.

    Each text is split into far more than k + 1 segments. Titles share common phrases, so an even
    split into only k + 1 would pair most of a group.
    """
    width = max(1, math.floor(Fraction(2, 5) / tolerance.fraction))
    length = col("length")
    features = ("length", "place", *_SKETCH_COLUMNS)
    ngrams = explode_substrings(texts, "text", width).select(
        *by, "piece", "id", *features
    )
    ngram_counts = Lookup(ngrams.groupBy(*by, "piece").count().filter("count > 1"))
    rarity_window = Window.partitionBy("id").orderBy(asc_nulls_first("count"), "place")
    rare_segments = (
        ngram_counts.join(
            ngrams.filter(col("place") % width == 0), [*by, "piece"], "left"
        )
        .withColumn("rarity", row_number().over(rarity_window))
        .filter(isnotnull("count") & (col("rarity") <= tolerance.edits(length) + 1))
    )

    def length_bucket(size: Column) -> Column:
        return floor(log(size) / tolerance.ratio)

    keys = [*by, "piece", "size_class"]
    probe_buckets = explode_range(
        length_bucket(length - tolerance.edits(length)), length_bucket(length)
    )
    longer = _alias_join_side(
        rare_segments.withColumn("size_class", probe_buckets), keys, "left", *features
    )
    shorter = _alias_join_side(
        ngrams.withColumn("size_class", length_bucket(length)), keys, "right", *features
    )
    pairs = Lookup(longer).join(shorter, keys)
    return (
        pairs.filter(_passes_distance_prefilter(tolerance)).select(*_SIDES).distinct()
    )


def _passes_distance_prefilter(tolerance: EditTolerance) -> Column:
    """Check length, position and sketch bounds without reading the texts.

    One edit shifts a segment by at most one position and clears at most two sketch bits.
    """
    max_edits = tolerance.edits(col("left_length"))
    length_diff = col("left_length") - col("right_length")
    shift = col("left_place") - col("right_place")
    cleared_bits = expr(
        " + ".join(
            f"bit_count(left_{word} & ~right_{word})" for word in _SKETCH_COLUMNS
        )
    )
    return (
        (cleared_bits <= 2 * max_edits)
        & (F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
        & ((length_diff > 0) | ((length_diff == 0) & (col("left") < col("right"))))
    )
