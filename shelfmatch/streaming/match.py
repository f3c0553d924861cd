"""End-to-end streaming match job for incoming listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, struct, to_json, unhex

from shelfmatch.functions.columns import union_by_name
from shelfmatch.jobs.match import match_records, build_record_catalog
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import DEFAULT_RULES, MatchRules
from shelfmatch.sources import json_lines
from shelfmatch.sources.results import write_results
from shelfmatch.sources.store import AppendTable, UpsertTable
from shelfmatch.sources.workspace import materialize
from shelfmatch.streaming.base import MicroBatchJob, deduplicate_stream


class MatchStream(MicroBatchJob):
    """Validates incoming lines (see ``stream_lines``) and merges their matches per product.

    Each product's matched rows are stored in ``matches`` and its running total in ``products``.
    A batch updates both without reading existing data, as streaming state deduplicates records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products_path: str,
        currencies: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path)
        lines = json_lines.read_lines(spark, products_path)
        self._product_lines = materialize(json_lines.validate_product_lines(lines))
        self._catalog = build_record_catalog(self._product_lines)
        self._currencies = currencies
        self._rules = rules

        product_id_type = self._catalog.products.schema[
            "product_id"
        ].dataType.simpleString()
        listing_id_type = json_lines.LISTING_JSON_SCHEMA.simpleString()
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            "source string, file_name string, line_text string, reason string",
        )
        self._matches = AppendTable(
            spark,
            f"{path}/matches",
            f"listing_id {listing_id_type}, product_id {product_id_type}, product_name string, similarity double",
        )
        self._products = UpsertTable(
            spark,
            f"{path}/products",
            f"product_id {product_id_type}, group_size bigint",
            _sum_group_sizes,
        )

    def select_rows(self, stream: DataFrame) -> DataFrame:
        validated = json_lines.validate_listing_lines(stream, self._currencies)
        digest = unhex(sha2(to_json(struct(*json_lines.LISTING_FIELDS)), 256))
        records = validated.filter(json_lines.is_valid()).drop("file_name", "line_text")
        deduplicated = deduplicate_stream(
            records.withColumn("digest", digest), "digest"
        ).drop("digest")
        return union_by_name(validated.filter(json_lines.is_bad()), deduplicated)

    def apply_batch(self, load_id: int, batch_df: DataFrame) -> None:
        # Quarantine invalid catalog lines once, with the first batch.
        product_lines = self._product_lines.filter(lit(load_id == 0))
        invalid_lines = json_lines.bad_lines(
            product_lines, batch_df, ["file_name", "line_text"]
        )
        self.quarantine.append(load_id, invalid_lines)

        self._matches.append(
            load_id, match_records(batch_df, self._catalog, self._rules)
        )
        new_matches = self._matches.read_load(load_id).withColumn("group_size", lit(1))
        self._products.upsert(load_id, new_matches)

    def read(self) -> DataFrame:
        """Return one row per matched listing, as ``read_results`` does for the batch job."""
        matches = Lookup(self._products.read()).join(
            self._matches.read(), ["product_id"]
        )
        return matches.select("product_name", "listing_id.*", "group_size")

    def publish(self, output_path: str) -> None:
        """Write the current results in the batch job's format."""
        write_results(self._matches.read(), output_path)


def _sum_group_sizes(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(F.sum("group_size").alias("group_size"))
