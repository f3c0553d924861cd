"""A trained classifier for listing-product pairs, replacing hand-tuned weights and thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    explode,
    get,
    getbit,
    inline,
    isnull,
    left,
    length,
    lit,
    min_by,
    negative,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from shelfmatch.functions.columns import evaluate_once, union_by_name
from shelfmatch.functions.text import remove_spaces, split_words
from shelfmatch.learning import classifier
from shelfmatch.learning.accessories import listing_terms
from shelfmatch.learning.classifier import term
from shelfmatch.operators import scoring
from shelfmatch.operators.matching import Matcher
from shelfmatch.operators.ranking import with_group_row_number
from shelfmatch.operators.records import prepare_listings, with_title_forms
from shelfmatch.operators.search import SearchSpec
from shelfmatch.operators.skew import fan_out
from shelfmatch.sources.workspace import materialize

# Length of the prefix used to look up a model code in a large block.
_PREFIX_LENGTH = 8


def train_pair_classifier(labelled_pairs: DataFrame, path: str) -> None:
    """Fit on prepared pairs with ``is_match``, and save the model."""
    classifier.train(_with_terms(labelled_pairs), "is_match", path)


def score_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Add the match ``probability`` to prepared listing-product pairs."""
    return classifier.predict(_with_terms(pairs), path)


def predict_best_products(matcher: Matcher, path: str) -> DataFrame:
    """Return the most likely ``product_id`` and its ``probability`` for each blocked listing.

    A listing's candidates with identical features have the same probability, and ties are broken by
    ``TIE_BREAK_ORDER``. Only the first candidate of each such equivalence class is therefore scored.
    """
    blocked = matcher.in_blocks(
        matcher.delivered.select("listing_id", "title", "manufacturer")
    )
    titles = _with_search_words(_with_title_code(with_title_forms(blocked))).drop(
        "title"
    )
    search_spec = SearchSpec(
        _class_representative_needles,
        as_tokens=True,
        as_substrings=True,
        words="searched_words",
    )
    features = _with_pair_features(matcher.pairs(titles, search_spec, scores_all=True))
    feature_cols = ["flags", "code_ending"]
    product_cols = ["tie_rank", "product_id"]
    representative = min_by("product_id", "tie_rank").alias("product_id")
    candidate_classes = (
        fan_out(
            features.select("listing_id", *feature_cols, *product_cols), "listing_id"
        )
        .groupBy("listing_id", *feature_cols)
        .agg(F.min("tie_rank").alias("tie_rank"), representative)
        .groupBy("listing_id")
        .agg(collect_list(struct(*feature_cols, *product_cols)).alias("classes"))
    )
    listings = prepare_listings(candidate_classes.join(matcher.listings, "listing_id"))
    candidate_terms = (
        evaluate_once(listings, own_terms=listing_terms())
        .select("listing_id", "own_terms", inline("classes"))
        .select(
            "listing_id",
            *product_cols,
            concat(_pair_terms(), "own_terms").alias("terms"),
        )
    )
    best_product = F.min(struct(negative("probability"), *product_cols))["product_id"]
    return (
        classifier.predict(candidate_terms, path)
        .groupBy("listing_id")
        .agg(
            best_product.alias("product_id"), F.max("probability").alias("probability")
        )
    )


def _class_representative_needles(entries: DataFrame) -> DataFrame:
    """Build search keys that retrieve the first entry of every candidate class for any title.

    A model in the title retrieves its own entry. All other entries differ only by family, and those
    whose family is not in the title are equivalent. The first entry that the title does not mention
    either ranks first in its group or follows a mentioned one, so each key also retrieves the next
    entry: the family's next model and, from a family's first entry, the next family's first entry.
    """
    model_keys = array(
        "model_words", left(remove_spaces("model_words"), lit(_PREFIX_LENGTH))
    )
    keyed_entries = entries.select(
        "product_maker", "product", "family_words", model_keys.alias("names")
    )
    ranked_models = _rank_entries(keyed_entries, col("product.family"))
    keys_with_family = array_append("names", col("family_words"))
    first_per_family = ranked_models.filter("place = 1").withColumn(
        "names", keys_with_family
    )
    ranked_families = _rank_entries(first_per_family, isnull("product.family"))

    def explode_keys(ranked: DataFrame) -> DataFrame:
        lagged = ranked.selectExpr(
            "line", "place + 1 AS place", "names AS names_before"
        )
        keys = array_union("names", coalesce("names_before", array()))
        joined = ranked.join(lagged, ["line", "place"], "left")
        return joined.withColumn("needle", explode(array_compact(keys)))

    match_all = ranked_families.filter("place = 1").withColumn("needle", lit(""))
    search_keys = union_by_name(
        explode_keys(ranked_models), explode_keys(ranked_families), match_all
    )
    return materialize(
        search_keys.select("product_maker", "product.product_id", "needle").distinct()
    )


def _rank_entries(entries: DataFrame, subgroup: Column) -> DataFrame:
    """Add the row number ``place`` within ``line``, a key of raw manufacturer and ``subgroup``."""
    group_key = array("product.manufacturer", subgroup.cast("string"))
    keyed_entries = entries.drop("place", "group_size").withColumn("line", group_key)
    return with_group_row_number(keyed_entries, ["line"], ["product"], "place")


def _with_search_words(listings: DataFrame) -> DataFrame:
    """Add ``searched_words``: the title's tokens, plus a space-free text prefix starting at each."""

    def get_prefix(_: Column, i: Column) -> Column:
        return left(
            concat_ws("", F.slice("tokens", i + 1, _PREFIX_LENGTH)), lit(_PREFIX_LENGTH)
        )

    return (
        listings.withColumn("tokens", split_words("title_words"))
        .withColumn(
            "searched_words", concat_ws(" ", "tokens", transform("tokens", get_prefix))
        )
        .drop("tokens")
    )


def _with_title_code(listings: DataFrame) -> DataFrame:
    return evaluate_once(listings, title_code=remove_spaces("title_words"))


def code_ending() -> Column:
    """Return the title text after ``model_words``, or null if no full match starts a word.

    Matching ignores spaces within the code. The ending is the rest of the word or, if the code ends
    at a word boundary, a space and the next word. This distinguishes a colour or region suffix
    (same product) from a version marker such as "II" (different product).
    """
    code = remove_spaces("model_words")

    def find_ending(positions: Column) -> Column:
        """``positions`` maps each character of ``title_code`` to its index in ``title_words``."""

        def get_ending_at(pos: Column, start: Column) -> Column:
            starts_word = ~get(positions, start - 1).eqNullSafe(pos - 1)
            is_code = substr("title_code", start + 1, length(code)) == code
            remainder = substr(
                "title_words", get(positions, start + length(code) - 1) + 2
            )
            return when(starts_word & is_code, regexp_extract(remainder, "^ ?[^ ]*", 0))

        return array_min(transform(positions, get_ending_at))

    characters = split("title_words", "")
    positions = array_compact(transform(characters, lambda c, pos: when(c != " ", pos)))
    is_in_title = (code != "") & contains("title_code", code)
    return when(is_in_title, transform(array(positions), find_ending)[0])


def _feature_flags() -> dict[str, Column]:
    tests = {name: scoring.cheap_test(name) for name in scoring.CHEAP_TESTS}
    return scoring.evidence() | tests | {"no_family": isnull("family_text")}


def _with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add all product-dependent features: the ``flags`` bitmask and ``code_ending``."""
    bits = [
        flag.cast("int") * (1 << i) for i, flag in enumerate(_feature_flags().values())
    ]
    scored = scoring.with_similarity(evaluate_once(pairs, code_ending=code_ending()))
    return scored.withColumn("flags", sum(bits))


def _pair_terms() -> Column:
    ending = col("code_ending")
    return array(
        *[
            term(name, getbit("flags", lit(i)) == 1)
            for i, name in enumerate(_feature_flags())
        ],
        term("code_named", ending.isNotNull()),
        term("code_alone", substring_index(ending, " ", 1) == ""),
        term("code_ending", regexp_replace(ending, r"\d+", "0")),
    )


def _with_terms(pairs: DataFrame) -> DataFrame:
    features = _with_pair_features(_with_title_code(pairs))
    return features.withColumn("terms", concat(_pair_terms(), listing_terms()))
