"""Extract the model code from a title without knowing the product.

A code is a word containing a digit, optionally with the previous word ("FP 80") or the next one
("E190 II"), and optionally stripped of a colour or region suffix ("E180-BK"). A classifier ranks
these candidates. It is trained on confirmed matches, whose titles contain a known catalog code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from shelfmatch.functions.columns import ColumnOrName, explode_range, evaluate_once
from shelfmatch.functions.text import compact_code, remove_spaces
from shelfmatch.learning import classifier
from shelfmatch.learning.classifier import DECISION_THRESHOLD, term

# Matches a word in its original spelling, from its first alphanumeric character to its last.
_RAW_WORD_PATTERN = r"[\p{L}\p{Nd}](?:[^\p{IsWhite_Space},]*[\p{L}\p{Nd}])?"

# Regex replacements, applied in order, that give a word's shape: "XSB-V85s" becomes "A-A0a".
_SHAPE_REPLACEMENTS = (
    (r"\p{L}{4,}", "_"),
    (r"\p{Lu}+", "A"),
    (r"\p{Ll}+", "a"),
    (r"\d+", "0"),
)

_MAX_SUFFIX_LENGTH = 2

# Most candidates are negatives, so positive features are rare and regularisation must be weak.
_RIDGE = 3e-5


def extract_raw_words(title: ColumnOrName) -> Column:
    """Split a title into words, preserving case and internal punctuation."""
    return regexp_extract_all(title, lit(_RAW_WORD_PATTERN), 0)


def train_code_extractor(confirmed_pairs: DataFrame, path: str) -> None:
    """Fit on prepared pairs that are true matches, and save the model."""
    known_codes = evaluate_once(
        confirmed_pairs, code=remove_spaces("model_words")
    ).select("title", "code")
    examples = _generate_code_candidates(known_codes).withColumn(
        "is_code", compact_code("model") == col("code")
    )
    classifier.train(examples, "is_code", path, _RIDGE)


def extract_model_codes(listings: DataFrame, path: str) -> DataFrame:
    """Return ``listing_id`` and ``model``, as spelled, for titles predicted to contain a code."""
    candidates = classifier.predict(
        _generate_code_candidates(listings.select("listing_id", "title")), path
    )
    return (
        candidates.filter(col("probability") >= DECISION_THRESHOLD)
        .groupBy("listing_id")
        .agg(F.max(struct("probability", "model"))["model"].alias("model"))
        .withColumn("model", array_join(extract_raw_words("model"), " "))
    )


def _generate_code_candidates(listings: DataFrame) -> DataFrame:
    """Return one row with ``model`` and ``terms`` per candidate code in each title."""
    words = evaluate_once(listings, words=extract_raw_words("title")).select(
        "*", posexplode("words").alias("place", "core")
    )
    prev_word, next_word = (
        coalesce(get("words", col("place") + offset), lit("")) for offset in (-1, 1)
    )
    digit_words = evaluate_once(
        words.filter(col("core").rlike(r"\d")),
        before=prev_word,
        after=next_word,
        before_shape=_word_shape(prev_word),
        after_shape=_word_shape(next_word),
        core_shape=_word_shape(col("core")),
        core_digits=regexp_count("core", lit(r"\d")),
        core_tail=regexp_extract("core", r"\d(\D*+)\z", 1),
    )

    flag_values = explode(lit([False, True]))
    spans = digit_words.withColumn("with_before", flag_values).withColumn(
        "with_after", flag_values
    )
    trailing_word = when(col("with_after"), col("after"))
    spans = evaluate_once(
        spans.filter(
            "(before != '' OR NOT with_before) AND (after != '' OR NOT with_after)"
        ),
        span=concat_ws(
            " ", when(col("with_before"), col("before")), "core", trailing_word
        ),
        tail=concat_ws(" ", "core_tail", trailing_word),
    )
    suffix_length = length(
        regexp_extract("tail", rf"[A-Z]{{1,{_MAX_SUFFIX_LENGTH}}}\z", 0)
    )

    def cross_features(*columns: str) -> Column:
        return term("+".join(columns), concat_ws("|", *columns))

    terms = array(
        cross_features("with_before", "before"),
        cross_features("with_before", "before_shape", "core_shape"),
        cross_features("with_before", "before_shape"),
        cross_features("with_before", "core_shape"),
        cross_features("core_digits"),
        cross_features("with_after", "after"),
        cross_features("with_after", "after_shape"),
        cross_features("suffix", "tail"),
        cross_features("suffix", "with_after"),
    )
    model_code = left("span", length("span") - col("suffix"))
    return spans.withColumn("suffix", explode_range(0, suffix_length)).select(
        *listings.columns, model_code.alias("model"), terms.alias("terms")
    )


def _word_shape(word: Column) -> Column:
    for pattern, replacement in _SHAPE_REPLACEMENTS:
        word = regexp_replace(word, pattern, replacement)
    return word
