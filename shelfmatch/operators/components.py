"""Graph clustering by connected components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from shelfmatch.kernels.links import merge_links, merge_links_by_batch
from shelfmatch.operators.skew import Lookup, salted_join
from shelfmatch.settings import ROWS_PER_TASK
from shelfmatch.sources.workspace import materialize, materialize_with_metrics


def with_cluster_aggregates(
    df: DataFrame, edges: DataFrame, *aggregates: Column, least_size: int = 1
) -> DataFrame:
    """Add ``cluster_size`` and ``aggregates``, both computed over each row's cluster.

    Rows share a cluster if their ``node`` values are equal or connected through ``edges``.
    Clusters with fewer than ``least_size`` rows are dropped.
    """
    labeled = (
        Lookup(connected_components(edges))
        .join(df, ["node"], "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = labeled.groupBy("root").agg(
        *aggregates, count("*").alias("cluster_size")
    )
    return Lookup(clusters.where(col("cluster_size") >= least_size)).join(
        labeled, ["root"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``left`` and ``right``. Roots and isolated nodes have no output row.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase
    the edge count and converge in few iterations even on long chains. The small-star step merges
    all connected edges within a partition, so smaller graphs need fewer iterations. Each batch is
    also merged before the shuffle, which reduces a high-degree node to one edge per batch.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "root"
    )
    links, metrics = materialize_with_metrics(
        edges.select(*endpoints), links=count("*")
    )
    num_partitions = (
        math.ceil(metrics.links / ROWS_PER_TASK.value(edges.sparkSession)) or 1
    )
    schema = links.schema
    while True:
        links = materialize(
            links.mapInPandas(merge_links_by_batch, schema)
            .repartition(num_partitions, "node")
            .mapInPandas(merge_links, schema)
        )
        if num_partitions == 1 or _is_star_forest(links):
            return links
        links = _compress_paths(links)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge and no root has an outgoing edge."""
    endpoints = links.select("node", lit(1).alias("outgoing")).union(
        links.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees.where("outgoing = 1 AND n > 1").isEmpty()


def _compress_paths(links: DataFrame) -> DataFrame:
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "above")
    with_grandparents = salted_join(links, parents, ["root"], "left")
    return with_grandparents.select("node", coalesce("above", "root").alias("root"))
