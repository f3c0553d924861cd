"""Sample- and sketch-based estimates whose cost does not grow with the largest group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    try_divide,
    xxhash64,
)

from shelfmatch.functions.columns import ColumnOrName
from shelfmatch.functions.money import AMOUNT_TYPE, MAX_DECIMALS
from shelfmatch.functions.text import maker_key, normalize, to_words
from shelfmatch.operators.matching import match_listings
from shelfmatch.operators.records import deduplicate_listings, is_usable_listing
from shelfmatch.operators.sampling import DEFAULT_SEED, simple_sample
from shelfmatch.operators.skew import fan_out, repartition_if_small
from shelfmatch.operators.token_index import explode_lookup_words
from shelfmatch.sources.workspace import materialize_with_metrics

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# A KLL quantile sketch of this size has a rank error of about 0.15%.
_KLL_SIZE = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_coverage(
    listings: DataFrame,
    products: DataFrame,
    size: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the listing match rate from a random sample, without the cost of a full run."""
    listing_count = listings.select("listing_id").distinct().count()
    distinct_listings = deduplicate_listings(listings).select(
        "listing_id", "title", "manufacturer"
    )
    sample = fan_out(
        simple_sample(distinct_listings, ["listing_id"], size, listing_count, seed)
    )
    sample_size = lit(min(size, listing_count)).cast("bigint")
    return match_listings(sample, products).agg(
        lit(listing_count).cast("bigint").alias("listing_count"),
        sample_size.alias("sample_size"),
        try_divide(count("*"), sample_size).alias("estimated_coverage"),
    )


def estimate_distinct_titles(listings: DataFrame) -> DataFrame:
    """Estimate distinct titles per maker, which is the scoring workload after deduplication."""
    # Hash the titles first because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64(normalize("title")), _HLL_REGISTER_BITS)
    return (
        repartition_if_small(listings.filter(is_usable_listing()))
        .groupBy(maker_key("manufacturer").alias("maker_key"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(sketch).alias("distinct_titles"),
        )
    )


def estimate_price_quantiles(
    offers: DataFrame, group_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the offer count and approximate ``p05``, ``p50`` and ``p95`` prices per group.

    The sketch stores integer thousandths instead of doubles, so each quantile is an observed amount.
    """
    scale = 10**MAX_DECIMALS
    sketch = kll_sketch_agg_bigint((col("amount") * scale).cast("bigint"), _KLL_SIZE)
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(19,0)")
        / scale
        for name, rank in _QUANTILES.items()
    }
    return (
        offers.groupBy(*group_by)
        .agg(count("*").alias("offer_count"), sketch.alias("sketch"))
        .withColumns(
            {name: amount.cast(AMOUNT_TYPE) for name, amount in quantiles.items()}
        )
        .drop("sketch")
    )


def find_frequent_tokens(listings: DataFrame, min_frequency: float = 0.01) -> DataFrame:
    """Find tokens that occur in at least a ``min_frequency`` fraction of distinct listings' titles.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    # Every title emits an empty token, so its count equals the number of titles.
    counts, metrics = materialize_with_metrics(
        listings.select(explode_lookup_words(to_words("title")))
        .groupBy("word")
        .count(),
        titles=F.max("count"),
    )
    is_frequent = col("count") / (metrics.titles or 1) >= min_frequency
    return counts.filter((col("word") != "") & is_frequent).toDF(
        "token", "listing_count"
    )
