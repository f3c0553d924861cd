"""Match listings to products by title alone, ignoring the listing's manufacturer field.

Both searches are set-similarity joins with a prefix filter (Bayardo et al., 2007): each product is
indexed only by its rarest tokens or n-grams, so common ones generate no candidate pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    arrays_overlap,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from shelfmatch.functions.columns import ColumnOrName, evaluate_once, int_div
from shelfmatch.functions.text import compact_code, maker_key, substrings, tokenize
from shelfmatch.kernels.fragments import (
    fragment_bitmasks,
    fragment_hashes,
    fragment_containments,
)
from shelfmatch.operators.records import SCORED_FIELDS, is_usable_product
from shelfmatch.operators.skew import Lookup, fan_out, repartition_if_small
from shelfmatch.operators.token_index import select_anchor_tokens
from shelfmatch.sources.workspace import materialize, materialize_with_metrics

# Tolerance for comparing cosine similarities with each other or with the threshold.
COSINE_TOLERANCE = 1e-9

_TRIGRAM_LENGTH = 3

# An n-gram found in more titles than this is a poor anchor, even if it is rare in the catalog.
_FREQUENT_NGRAM_THRESHOLD = 1000

# Approximate number of titles to sample when identifying frequent n-grams.
_TITLE_SAMPLE_SIZE = 250_000


def match_by_idf_cosine(
    listings: DataFrame, products: DataFrame, min_cosine: float = 0.75
) -> DataFrame:
    """Return each listing's best ``product_id`` by ``cosine``, if it is at least ``min_cosine``.

    Both sides are sets of catalog tokens, weighted by ``ln(1 + product count / document frequency)``.
    Ties are broken by the smallest ``product_id``.
    """
    tokens = sort_array(array_distinct(tokenize(concat_ws(" ", *SCORED_FIELDS))))
    token_sets, metrics = materialize_with_metrics(
        products.filter(is_usable_product())
        .groupBy(tokens.alias("tokens"))
        .agg(F.min("product_id").alias("product_id"), count("*").alias("copies")),
        products=F.sum("copies"),
    )
    product_tokens = token_sets.select(
        "product_id", "copies", explode("tokens").alias("token")
    )
    doc_freqs = product_tokens.groupBy("token").agg(F.sum("copies").alias("holders"))
    vocabulary = Lookup(doc_freqs.withColumn("token_id", monotonically_increasing_id()))
    listing_tokens = repartition_if_small(listings, "listing_id").select(
        "listing_id", explode(tokenize("title")).alias("token")
    )

    # The prefilters allow for rounding error; only the final check applies the actual threshold.
    min_cosine_squared = (min_cosine - 2 * COSINE_TOLERANCE) ** 2

    def build_prefixes(token_rows: DataFrame, side: str) -> DataFrame:
        known_tokens = vocabulary.join(token_rows, ["token"])
        return _select_prefix_tokens(
            known_tokens, side, min_cosine_squared, metrics.products or 0
        )

    index = Lookup(
        build_prefixes(product_tokens, "product").drop("product_masses", "token_mass")
    )
    probes = build_prefixes(listing_tokens, "listing")
    if not index.is_small:
        # A salted join counts its keys first, which would scan and group all titles twice.
        probes = materialize(probes)

    # As the catalog grows, more products share a single token with a title by chance.
    # Keep such a pair only if that token alone meets the threshold.
    shares_other_tokens = arrays_overlap(
        array_remove("product_tokens", col("token_id")), "listing_tokens"
    )
    squared_norm_product = col("listing_mass") * col("product_mass")

    def meets_threshold(dot_product: Column) -> Column:
        return dot_product * dot_product >= squared_norm_product * min_cosine_squared

    pairs = index.join(probes, ["token_id"]).filter(
        meets_threshold(least("listing_rest", "product_rest"))
        & (meets_threshold(col("token_mass")) | shares_other_tokens)
    )

    def is_shared(_: Column, position: Column) -> Column:
        return array_contains("product_tokens", col("listing_tokens")[position])

    cosine = _sum_squared_weights(F.filter("listing_masses", is_shared)) / sqrt(
        squared_norm_product
    )
    max_cosine = F.max("cosine").over(Window.partitionBy("listing_id"))
    return (
        evaluate_once(pairs, cosine=cosine)
        .filter(col("cosine") >= min_cosine - 2 * COSINE_TOLERANCE)
        .select("listing_id", "product_id", "cosine", max_cosine.alias("highest"))
        .filter(col("highest") >= min_cosine - COSINE_TOLERANCE)
        .filter(col("cosine") >= col("highest") - COSINE_TOLERANCE)
        .groupBy("listing_id")
        .agg(F.min("product_id").alias("product_id"), F.max("cosine").alias("cosine"))
    )


def _sum_squared_weights(squared_weights: ColumnOrName) -> Column:
    return aggregate(squared_weights, lit(0.0), lambda acc, x: acc + x)


def _select_prefix_tokens(
    known_tokens: DataFrame, side: str, min_cosine_squared: float, product_count: int
) -> DataFrame:
    """Return a row for each token that could be the highest-weighted shared token of a match.

    With tokens sorted rarest first, keep those whose suffix sum of squared weights (``rest``) is at
    least ``min_cosine_squared`` times the set's squared norm (``mass``). Token sets are shuffled as
    integers, and weights are computed after the shuffle.
    """

    def squared_idf(doc_freq: Column) -> Column:
        return F.pow(log1p(product_count / doc_freq), 2)

    rarest_first = sort_array(collect_set(struct("holders", "token_id")))
    token_sets = (
        known_tokens.groupBy(f"{side}_id")
        .agg(rarest_first.alias("terms"))
        .withColumn("tokens", col("terms.token_id"))
        .withColumn("masses", transform("terms.holders", squared_idf))
        .withColumn("mass", _sum_squared_weights("masses"))
    )
    position = col("place")
    exploded = token_sets.select("*", posexplode("tokens").alias("place", "token_id"))
    suffix_sum = _sum_squared_weights(
        F.slice("masses", position + 1, array_size("masses"))
    )
    side_cols = [
        col(name).alias(f"{side}_{name}")
        for name in ("tokens", "masses", "mass", "rest")
    ]
    return (
        exploded.withColumn("rest", suffix_sum)
        .filter(col("rest") >= col("mass") * min_cosine_squared)
        .select(
            f"{side}_id",
            "token_id",
            col("masses")[position].alias("token_mass"),
            *side_cols,
        )
    )


def find_trigram_candidates(
    listings: DataFrame,
    products: DataFrame,
    min_overlap: float = 0.9,
    anchor_width: int = 5,
) -> DataFrame:
    """Return pairs where the title contains at least ``min_overlap`` of the product's trigrams.

    Each pair includes its exact ``overlap``.

    Product text is split into n-grams of ``anchor_width`` characters with no shared trigrams. A
    product allowed to miss k trigrams is indexed by k + 1 of these n-grams. Width 3 gives full
    recall, but there are so few distinct trigrams that each maps to many products in a large
    catalog. Wider anchors stay selective and only miss titles where their trigrams are not contiguous.

    Anchor selection avoids n-grams that are frequent in titles, estimated from a bounded sample.
    Every title is looked up and verified in the same task, so false positives are never shuffled.
    """
    miss_num, miss_denom = (1 - Fraction(str(min_overlap))).as_integer_ratio()
    valid_products = products.filter(
        is_usable_product() & (maker_key("manufacturer") != "")
    )
    texts = materialize(
        evaluate_once(valid_products, product_text=compact_code(*SCORED_FIELDS))
        .filter(length("product_text") >= _TRIGRAM_LENGTH)
        .select("product_id", "product_text")
        .withColumn(
            "trigrams", array_distinct(substrings("product_text", _TRIGRAM_LENGTH))
        )
    )

    # Extract n-grams from the end of the text, which holds the model and so the rarest characters.
    width = least(length("product_text"), lit(anchor_width))
    starts = sequence(
        length("product_text") - width + 1, lit(1), _TRIGRAM_LENGTH - 1 - width
    )
    ngrams = transform(starts, lambda start: substring("product_text", start, width))
    max_misses = int_div(array_size("trigrams") * miss_num, miss_denom)
    product_ngrams = evaluate_once(texts, fragments=array_distinct(ngrams)).withColumn(
        "intact_share", (array_size("fragments") - max_misses) / array_size("fragments")
    )
    titles = repartition_if_small(listings, "listing_id").select("listing_id", "title")
    frequent_ngrams = materialize(_find_frequent_ngrams(titles, anchor_width))
    catalog_counts = (
        product_ngrams.select(explode("fragments").alias("token"))
        .groupBy("token")
        .count()
    )
    ngram_hash = _ngram_hashes("token", _TRIGRAM_LENGTH, anchor_width)[
        length("token") - _TRIGRAM_LENGTH
    ]
    ngram_counts = (
        evaluate_once(catalog_counts, piece=ngram_hash)
        .join(frequent_ngrams, "piece", "left")
        .select("token", (col("count") + zeroifnull("row_count")).alias("uses"))
    )
    product_cols = ["product_id", "product_text"]
    anchors = select_anchor_tokens(
        product_ngrams,
        "fragments",
        [*product_cols, "intact_share"],
        col("intact_share"),
        uses=ngram_counts,
    )
    postings = _with_trigram_bits(
        anchors.select(ngram_hash.alias("piece"), *product_cols), "product"
    )
    index = Lookup(postings, shortest=F.min(length("product_text")))
    min_width = min(index.measured.shortest or anchor_width, anchor_width)

    titles_with_bits = _with_trigram_bits(_normalize_titles(titles), "title")
    probes = _explode_title_ngrams(titles_with_bits, min_width, anchor_width)
    if not index.is_small:
        # Most title n-grams have no match, so prefilter if the anchor hashes alone can be broadcast.
        anchor_hashes = Lookup(index.rows.select("piece").distinct())
        probes = (
            anchor_hashes.join(probes, ["piece"], "left_semi")
            if anchor_hashes.is_small
            else probes
        )

    def compute_overlap(product_texts: pa.Array, title_texts: pa.Array) -> pa.Array:
        return fragment_containments(product_texts, title_texts, _TRIGRAM_LENGTH)

    # A bit set only in the product's mask implies a missing trigram. This prunes nearly all pairs.
    min_misses = expr(
        "bit_count(product_low & ~title_low) + bit_count(product_high & ~title_high)"
    )
    may_qualify = min_misses <= int_div(
        octet_length("product_text").cast("long") * miss_num, miss_denom
    )
    pairs = index.join(probes, ["piece"], key_counts=frequent_ngrams).filter(
        may_qualify
    )
    return (
        evaluate_once(
            pairs,
            overlap=arrow_udf(compute_overlap, "double")("product_text", "title_text"),
        )
        .filter(col("overlap") >= min_overlap)
        .select("listing_id", "product_id", "overlap")
        .distinct()
    )


def _ngram_hashes(text_col: str, min_width: int, max_width: int) -> Column:
    """Hash the n-grams of a text column. Integer lookups are much faster than string lookups."""

    def compute_hashes(texts: pa.Array) -> pa.Array:
        return fragment_hashes(texts, min_width, max_width)

    return arrow_udf(compute_hashes, "array<bigint>")(text_col)


def _with_trigram_bits(df: DataFrame, side: str) -> DataFrame:
    def compute_bitmasks(texts: pa.Array) -> pa.Array:
        return fragment_bitmasks(texts, _TRIGRAM_LENGTH)

    bitmask = arrow_udf(compute_bitmasks, "low bigint, high bigint")(f"{side}_text")
    return evaluate_once(
        df, **{f"{side}_{half}": bitmask[half] for half in ("low", "high")}
    )


def _normalize_titles(titles: DataFrame) -> DataFrame:
    return evaluate_once(titles, title_text=compact_code("title")).drop("title")


def _explode_title_ngrams(
    titles: DataFrame, min_width: int, max_width: int
) -> DataFrame:
    return titles.withColumn(
        "piece", explode(_ngram_hashes("title_text", min_width, max_width))
    )


def _find_frequent_ngrams(titles: DataFrame, width: int) -> DataFrame:
    """Return frequent n-gram hashes (``piece``) with estimated title counts (``row_count``)."""
    sample_factor = max(math.ceil(titles.count() / _TITLE_SAMPLE_SIZE), 1)
    sample = fan_out(
        titles.filter(pmod(xxhash64("listing_id"), sample_factor) == 0), "listing_id"
    )
    return (
        _explode_title_ngrams(_normalize_titles(sample.distinct()), width, width)
        .groupBy("piece")
        .agg((count("*") * sample_factor).alias("row_count"))
        .filter(col("row_count") > _FREQUENT_NGRAM_THRESHOLD)
    )
