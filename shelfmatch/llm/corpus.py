"""Helpers for reading corpus tables and joining results back to their documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from shelfmatch.operators.sampling import simple_sample
from shelfmatch.operators.skew import repartition_if_small

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ("id_hash", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a single small file."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_held_out(num_folds: int, test_fold: int = 2) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to the test fold (false if null)."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(test_fold)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, non-null ``text``, the ``KEY`` columns and the input ``row`` struct."""
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def replace_changed_text(
    keyed_docs: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Restore the input rows from the output of ``with_document_key``, applying text updates.

    Rows matching ``is_changed`` get ``new_text`` and, if the column exists, a new ``n_chars``.
    """
    schema = keyed_docs.schema["row"].dataType
    updated = col("row").withField("text", col("text"))
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", length("text").cast(schema["n_chars"].dataType)
        )
    return (
        keyed_docs.select("row", when(is_changed, new_text).alias("text"))
        .select(when(col("text").isNull(), col("row")).otherwise(updated).alias("row"))
        .select("row.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids and return their documents' ``text`` and ``label``.

    Ids are sampled by hash. Null labels and ids with conflicting labels are dropped. The row
    limit keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sample = simple_sample(
        valid_labels.drop("highest"), ["doc_id"], max_rows, valid_labels.count()
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sample), "doc_id").select("text", "label")
