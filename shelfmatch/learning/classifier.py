"""Logistic regression on hashed terms, shared by the machine learning jobs."""

from __future__ import annotations

import logging
import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    count,
    lit,
)

from shelfmatch.functions.columns import evaluate_once
from shelfmatch.kernels.terms import predict_probabilities
from shelfmatch.sources.files import publishing
from shelfmatch.sources.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 2**15
HOLDOUT_MODULUS = 5

# Minimum probability for a positive prediction.
DECISION_THRESHOLD = 0.5

_EXAMPLES_PER_TASK = 10_000


def is_held_out() -> Column:
    """Flag rows in the holdout set. Splitting by listing keeps a listing's labels together."""
    return col("listing_id") % HOLDOUT_MODULUS == 0


def term(name: str, value: Column) -> Column:
    """Build the feature term ``name=value``. A null value gives a null term, which is ignored."""
    return concat(lit(f"{name}="), value.cast("string"))


def train(
    examples: DataFrame, label_col: str, path: str, reg_param: float = 5e-4
) -> None:
    """Fit a model on the string array ``terms`` and a boolean label, and save it at ``path``.

    One empty example per class is added as a prior, so the weights stay finite even when the
    training set is empty or has only one class. An existing model at the path is replaced once
    the new one is fully written.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>"), col("id").cast("double")
    )
    labelled = examples.select(
        "terms", col(label_col).cast("double").alias("label")
    ).union(prior)
    example_counts, metrics = materialize_with_metrics(
        labelled.groupBy("terms", "label").count(), rows=count("*")
    )
    # Every iteration runs one task per partition, so use only as many partitions as needed.
    # Sorting makes the fit independent of the input row order.
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(math.ceil(metrics.rows / _EXAMPLES_PER_TASK), parallelism)
    sorted_df = example_counts.repartition(
        num_partitions, "terms"
    ).sortWithinPartitions("terms", "label")
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    model = estimator.fit(materialize(_hash_terms(sorted_df).drop("terms")))
    with publishing(examples.sparkSession, path) as staging_dir:
        model.save(staging_dir)
    logger.info("saved a model of %s at %s", label_col, path)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` by scoring each row's ``terms`` with the model saved at ``path``."""
    model = LogisticRegressionModel.load(path)
    weights = model.coefficients.toArray()
    intercept = model.intercept

    def predict_batch(terms: pa.Array) -> pa.Array:
        return predict_probabilities(terms, weights, intercept)

    return evaluate_once(df, probability=arrow_udf(predict_batch, "double")("terms"))


def _hash_terms(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", array_compact("terms")))
