"""Build a master catalog by resolving and merging product records from multiple sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, negative, struct, when

from shelfmatch.functions.columns import union_by_name
from shelfmatch.functions.text import to_words
from shelfmatch.operators.linking import cluster_products
from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.tables import publish_tables
from shelfmatch.sources.workspace import materialize

MASTER_KEY = ("master_source", "master_record_id")

_TEXT_FIELDS = ("product_name", "manufacturer", "model", "family")


def publish_master_catalog(sources: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Publish the output of ``consolidate`` and return each stored record joined to its master."""
    masters, record_map = consolidate(sources)
    tables = publish_tables(
        masters.sparkSession, path, masters=masters, record_map=record_map
    )
    records = Lookup(tables["masters"]).join(tables["record_map"], MASTER_KEY)
    return records.select("source", "record_id", *masters.columns)


def consolidate(sources: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return the master products and the mapping from ``source`` and ``record_id`` to master.

    ``sources`` is keyed by name, highest priority first. Each has a unique ``record_id``, the four
    text fields and an ``announced`` timestamp. Records are ordered by source priority, then by id.

    Each cluster from ``cluster_products`` becomes one master, keyed by its first record. It holds
    the ``record_count``, the earliest ``announced`` and, per text field, the most frequent raw
    value containing a token (null if there is none). Ties are broken by record order.
    """
    source_records = materialize(
        union_by_name(
            *[
                _prepare_source_records(df, rank)
                for rank, df in enumerate(sources.values())
            ]
        )
    )
    records = materialize(
        source_records.join(cluster_products(source_records), "product_id")
    )

    def unpack_key(key: str, prefix: str = "") -> list[Column]:
        source = lit(list(sources))[col(f"{key}.rank")]
        return [
            source.alias(f"{prefix}source"),
            col(key).record_id.alias(f"{prefix}record_id"),
        ]

    master_key_cols = unpack_key("cluster_id", "master_")
    masters = (
        records.groupBy("cluster_id")
        .agg(count("*").alias("record_count"), F.min("announced").alias("announced"))
        .join(_most_frequent_values(records), "cluster_id", "left")
        .select(*master_key_cols, "record_count", *_TEXT_FIELDS, "announced")
    )
    return masters, records.select(*unpack_key("product_id"), *master_key_cols)


def _prepare_source_records(records: DataFrame, rank: int) -> DataFrame:
    key = struct(lit(rank).alias("rank"), "record_id")
    return records.select(key.alias("product_id"), *_TEXT_FIELDS, "announced")


def _most_frequent_values(records: DataFrame) -> DataFrame:
    """Return the most frequent value of each text field per cluster.

    Values are pre-aggregated so that no single task holds all the values of a large cluster.
    """
    value_counts = (
        records.unpivot(
            ["cluster_id", "product_id"], list(_TEXT_FIELDS), "field", "value"
        )
        .filter(to_words("value") != "")
        .groupBy("cluster_id", "field", "value")
        .agg(count("*").alias("uses"), F.min("product_id").alias("first"))
    )
    sort_key = struct(negative("uses"), "first", "value")
    mode_exprs = [
        F.min(when(col("field") == field, sort_key))["value"].alias(field)
        for field in _TEXT_FIELDS
    ]
    return value_counts.groupBy("cluster_id").agg(*mode_exprs)
