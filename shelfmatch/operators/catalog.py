"""Product catalog preparation for matching."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, struct

from shelfmatch.operators.blocking import (
    ManufacturerIndex,
    count_spellings,
    substring_blocks,
)
from shelfmatch.operators.records import (
    SCORED_FIELDS,
    TIE_BREAK_ORDER,
    is_usable_product,
    prepare_products,
)
from shelfmatch.operators.skew import Lookup
from shelfmatch.rules import DOCUMENTED, MatchRules


class Catalog:
    """Products prepared once, to be matched against any number of listing batches.

    Records are deduplicated on ``SCORED_FIELDS`` so that each product is scored only once. The
    resulting *entry* is the record that wins the tie-break, with the record count in ``copies``.
    With ``merge_copies=False`` every record is its own entry, for reports that list each pair.
    An entry's ``tie_rank`` increases monotonically in ``TIE_BREAK_ORDER``.
    """

    def __init__(self, products: DataFrame, merge_copies: bool = True):
        self.products = products.filter(is_usable_product())
        if merge_copies:
            records = (
                self.products.groupBy(*SCORED_FIELDS)
                .agg(
                    F.min(struct("product_name", "product_id")).alias("first"),
                    count("*").alias("copies"),
                )
                .select(*SCORED_FIELDS, "first.*", "copies")
            )
        else:
            records = self.products.withColumn("copies", lit(1).cast("bigint"))
        ranked = records.orderBy(*TIE_BREAK_ORDER).withColumn(
            "tie_rank", monotonically_increasing_id()
        )
        self.entries = Lookup(prepare_products(ranked, "copies", "tie_rank"))
        self._maker_indexes: dict[MatchRules, ManufacturerIndex] = {}

    def with_entries(self, entries: DataFrame) -> Catalog:
        """Return a copy of the catalog with different entries for the same makers."""
        catalog = copy(self)
        catalog.entries = Lookup(entries)
        return catalog

    def makers(self) -> DataFrame:
        """Return entry and product counts per ``product_maker``, including the empty key."""
        return (
            self.entries.gathered()
            .groupBy("product_maker")
            .agg(
                count("*").alias("entry_count"), F.sum("copies").alias("product_count")
            )
        )

    def blocks(
        self,
        listings: DataFrame,
        rules: MatchRules,
        every_block: bool = True,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Pair ``count_spellings`` rows with ``makers`` rows and add their ``block_score``."""
        if rules.token_rule != DOCUMENTED or not every_block:
            return substring_blocks(listings, self.makers(), self.entries.rows, rules)
        if rules not in self._maker_indexes:
            self._maker_indexes[rules] = ManufacturerIndex(self.makers(), rules)
        return self._maker_indexes[rules].blocks(count_spellings(listings, counts))
