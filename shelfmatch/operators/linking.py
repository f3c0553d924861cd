"""Record linkage within a table or between two catalogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, negative, sha2, struct, unhex

from shelfmatch.functions.columns import ColumnOrName, evaluate_once
from shelfmatch.functions.text import compact_code, maker_key, normalize
from shelfmatch.operators.assignment import assign_one_to_one
from shelfmatch.operators.components import with_cluster_aggregates
from shelfmatch.operators.edit_join import EditTolerance, fuzzy_lookup, fuzzy_self_join
from shelfmatch.operators.near_duplicates import find_near_duplicates
from shelfmatch.operators.prices import filter_valid_offers
from shelfmatch.operators.records import count_makers, deduplicate_listings
from shelfmatch.sources.workspace import materialize

ALIAS_TOLERANCE = EditTolerance(0.2, most_edits=2)
FAMILY_TOLERANCE = EditTolerance(0.2)
REPOST_TOLERANCE = EditTolerance(0.1)
CATALOG_LINK_TOLERANCE = EditTolerance(0.25)


def cluster_makers(
    listings: DataFrame, products: DataFrame, tolerance: EditTolerance = ALIAS_TOLERANCE
) -> DataFrame:
    """Cluster similar maker keys and map each to its cluster's canonical spelling.

    The canonical key has the most products. Ties are broken by most listings, then smallest key.
    """
    maker_counts = materialize(
        count_makers(products, "node", "products")
        .join(
            count_makers(deduplicate_listings(listings), "node", "listings"),
            "node",
            "full",
        )
        .fillna(0)
    )
    canonical_key = F.min(struct(negative("products"), negative("listings"), "node"))[
        "node"
    ]
    edges = fuzzy_self_join(maker_counts, "node", tolerance)
    clustered = with_cluster_aggregates(
        maker_counts, edges, canonical_key.alias("standard_maker")
    )
    return clustered.select(
        col("node").alias("maker_key"), "standard_maker", "cluster_size"
    )


def cluster_products(
    products: DataFrame, tolerance: EditTolerance = FAMILY_TOLERANCE
) -> DataFrame:
    """Assign each product record to a cluster of duplicates.

    Records with the same maker are linked if they share a name, or share a model and have similar
    or missing families. Each record connects to one node for its name and one for its model and
    family, so the edge count is linear rather than quadratic in the number of duplicates.
    ``product_id`` may be a struct of numbers when records come from multiple sources.
    """
    products = materialize(
        products.select(
            "product_id",
            _node_id("product", col("product_id").cast("string")).alias("node"),
            maker_key("manufacturer").alias("maker"),
            *[
                compact_code(field).alias(field)
                for field in ("product_name", "model", "family")
            ],
        )
    )

    def variant_node(family: ColumnOrName) -> Column:
        return _node_id("variant", "maker", "model", family)

    with_name = products.filter("maker != '' AND product_name != ''")
    with_model = products.filter("maker != '' AND model != ''")
    model_keys = ["maker", "model"]
    families = (
        with_model.filter("family != ''").select(*model_keys, "family").distinct()
    )
    without_family = with_model.filter("family = ''").select(model_keys).distinct()
    similar_families = fuzzy_self_join(families, "family", tolerance, model_keys)
    edges = (
        with_name.select("node", _node_id("name", "maker", "product_name"))
        .union(with_model.select("node", variant_node("family")))
        .union(
            families.join(without_family, model_keys).select(
                variant_node("family"), variant_node(lit(""))
            )
        )
        .union(similar_families.select(variant_node("left"), variant_node("right")))
        .toDF("left", "right")
    )
    clustered = with_cluster_aggregates(
        products, edges, F.min("product_id").alias("cluster_id")
    )
    return clustered.select("product_id", "cluster_id", "cluster_size")


def _node_id(node_type: str, *parts: ColumnOrName) -> Column:
    """Build a graph node id. Normalised text has no slashes, so different parts never collide."""
    return concat_ws("/", lit(node_type), *parts)


def cluster_reposts(
    listings: DataFrame,
    currencies: DataFrame,
    tolerance: EditTolerance = REPOST_TOLERANCE,
) -> DataFrame:
    """Transitively cluster listings with the same maker and price and near-duplicate titles.

    Listings with identical titles share a node, so only distinct titles are compared.
    """
    group_cols = ["maker", "currency", "amount"]
    offers = evaluate_once(
        filter_valid_offers(deduplicate_listings(listings), currencies),
        maker=maker_key("manufacturer"),
        text=normalize("title"),
    )
    digest = unhex(sha2(_node_id("title", *group_cols, "text"), 256))
    listings = materialize(
        offers.filter("text != ''").select(
            "listing_id", *group_cols, "text", digest.alias("node")
        )
    )
    titles = listings.select(*group_cols, "text", col("node").alias("id")).distinct()
    edges = find_near_duplicates(titles, group_cols, tolerance)
    cluster_id = F.min("listing_id").alias("cluster_id")
    clustered = with_cluster_aggregates(listings, edges, cluster_id, least_size=2)
    return clustered.select("listing_id", "cluster_id", "cluster_size")


def link_catalogs(
    left: DataFrame,
    right: DataFrame,
    id_cols: tuple[str, str],
    tolerance: EditTolerance = CATALOG_LINK_TOLERANCE,
) -> DataFrame:
    """Link the records of two catalogs one-to-one.

    Records are candidates if they share a maker and their family and model codes are within
    ``tolerance``. The closest pairs are assigned first. Returns both sides' ``id_cols`` and
    ``relative_distance``.
    """

    def prepare_join_keys(df: DataFrame, id_col: str, side: str) -> DataFrame:
        join_keys = {
            "block": maker_key("manufacturer"),
            f"{side}_code": compact_code("family", "model"),
        }
        return materialize(
            evaluate_once(df, **join_keys)
            .filter(f"block != '' AND {side}_code != ''")
            .select(*join_keys, col(id_col).alias(f"{side}_id"))
        )

    left = prepare_join_keys(left, id_cols[0], "left")
    right = prepare_join_keys(right, id_cols[1], "right")
    code_cols = ("left_code", "right_code")
    left_codes = left.drop("left_id").distinct()
    right_codes = right.drop("right_id").distinct()
    code_matches = fuzzy_lookup(
        left_codes, right_codes, code_cols, tolerance, ["block"]
    )
    candidates = code_matches.select(
        "block", *code_cols, col("relative_distance").alias("distance")
    )
    return assign_one_to_one(left, right, candidates).toDF(
        *id_cols, "relative_distance"
    )
