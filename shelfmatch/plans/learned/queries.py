"""Train models on the input tables, holding out every fifth listing for evaluation.

Models and tables are saved under ``output``, by default a new directory in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from shelfmatch.functions.text import maker_key
from shelfmatch.learning import (
    accessories,
    makers,
    model_codes,
    new_products,
    pairs,
    weights,
)
from shelfmatch.learning.classifier import DECISION_THRESHOLD, is_held_out
from shelfmatch.operators.records import count_makers, deduplicate_listings
from shelfmatch.operators.reviews import compute_accessory_consensus
from shelfmatch.operators.skew import Lookup
from shelfmatch.plans.inputs import read_labelled_pairs, read_matcher
from shelfmatch.sources.files import publishing
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize, new_unique_path


def em_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cheap test's match weight by unsupervised expectation-maximization."""
    return weights.estimate_test_weights(read_matcher(spark, data_dir))


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each similarity feature from the labelled pairs."""
    return weights.learn_score_weights(read_labelled_pairs(spark, data_dir))


def learned_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate similarity scores to match probabilities."""
    return weights.calibrate_similarity(read_labelled_pairs(spark, data_dir))


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train ``pair_model`` on the training split and score the held-out labelled pairs."""
    labelled_pairs = materialize(read_labelled_pairs(spark, data_dir))
    model_path = f"{_folder(spark, output)}/pair_model"
    pairs.train_pair_classifier(labelled_pairs.filter(~is_held_out()), model_path)
    scored = pairs.score_pairs(labelled_pairs.filter(is_held_out()), model_path)
    return scored.select("listing_id", "product_id", "is_match", "probability")


def learned_best_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely product for each listing with candidates, using ``pair_model``.

    Returns all predictions and writes those flagged as ``accepted``.
    """
    output_dir = _folder(spark, output)
    training_pairs = read_labelled_pairs(spark, data_dir).filter(~is_held_out())
    pairs.train_pair_classifier(training_pairs, f"{output_dir}/pair_model")
    best_products = pairs.predict_best_products(
        read_matcher(spark, data_dir), f"{output_dir}/pair_model"
    )
    predictions = materialize(
        best_products.withColumn("accepted", col("probability") >= DECISION_THRESHOLD)
    )
    with publishing(spark, f"{output_dir}/accepted") as staging_path:
        predictions.filter("accepted").drop("accepted").write.parquet(staging_path)
    return predictions


def learned_accessory_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the accessory label and ``accessory_model`` probability per listing with a title."""
    tables = Tables(spark, data_dir)
    labels = compute_accessory_consensus(tables.match_reviews)
    listings = deduplicate_listings(tables.listings).join(labels, "listing_id", "left")
    model_path = _train_accessory_model(tables, _folder(spark, output))
    scored = accessories.score_accessories(listings, model_path)
    return scored.select("listing_id", "is_accessory", "probability")


def learned_maker_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the manufacturer from the title for listings missing one and for held-out listings."""
    tables = Tables(spark, data_dir)
    catalog_makers = count_makers(tables.products, "maker", "products")
    titled_listings = (
        deduplicate_listings(tables.listings)
        .filter(isnotnull("title"))
        .select("listing_id", "title", maker_key("manufacturer").alias("maker"))
    )
    is_known_maker = isnotnull("products")
    listings = materialize(
        Lookup(catalog_makers)
        .join(titled_listings, ["maker"], "left")
        .filter(is_known_maker | (col("maker") == ""))
        .select(
            "listing_id",
            "title",
            when(is_known_maker, col("maker")).alias("known_maker"),
        )
    )
    is_training_row = isnotnull("known_maker") & ~is_held_out()
    maker_terms = makers.learn_manufacturer_terms(listings.filter(is_training_row))
    return makers.predict_manufacturers(
        listings.filter(~is_training_row), maker_terms
    ).drop("title")


def learned_new_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group unmatched listings by uncatalogued product and propose a catalog entry for each."""
    confirmed_matches = materialize(
        read_labelled_pairs(spark, data_dir).filter("is_match")
    )
    output_dir = _folder(spark, output)
    code_model_path = f"{output_dir}/code_model"
    model_codes.train_code_extractor(confirmed_matches, code_model_path)
    accessory_model_path = _train_accessory_model(Tables(spark, data_dir), output_dir)
    matcher = read_matcher(spark, data_dir)
    return new_products.propose_products(
        matcher, confirmed_matches, accessory_model_path, code_model_path
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_unique_path(spark, "learned")


def _train_accessory_model(tables: Tables, output_dir: str) -> str:
    """Train the accessory filter and return the saved model's path."""
    model_path = f"{output_dir}/accessory_model"
    labels = compute_accessory_consensus(tables.match_reviews).filter(~is_held_out())
    labelled_listings = deduplicate_listings(
        Lookup(labels).join(tables.listings, ["listing_id"])
    )
    accessories.train_accessory_filter(labelled_listings, model_path)
    return model_path
