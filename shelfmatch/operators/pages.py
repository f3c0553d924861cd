"""Sorted arrays per group, with distributed sorting and pagination for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
)

from shelfmatch.operators.ranking import number_large_groups
from shelfmatch.operators.skew import Lookup, estimate_row_bytes
from shelfmatch.settings import ROWS_PER_TASK
from shelfmatch.sources.workspace import materialize

_MOST_PER_PAGE = 5_000

# Maximum row size that Spark supports.
ROW_LIMIT_BYTES = 2**31 - 16


class GroupTooLargeError(ValueError):
    """Raised when a group is too large to collect into a single row."""


class SortedGroups:
    """Collects ``item`` values in ascending order for each group. ``by`` must not be null.

    ``whole`` contains ``by`` and ``items`` for every group that fits in one task. Pass
    ``largest_group``, if known, to skip counting the groups when they all fit.
    """

    def __init__(
        self, rows: DataFrame, by: Sequence[str], largest_group: int | None = None
    ):
        self._by = list(by)
        self._limit = ROWS_PER_TASK.value(rows.sparkSession)
        self._rows = small_group_rows = rows.select(*by, "item")
        self.has_large = False
        if largest_group is None or largest_group > self._limit:
            self._rows = small_group_rows = materialize(self._rows)
            group_sizes = self._rows.groupBy(*by).agg(
                count("*").alias("group_size"),
                F.sum(estimate_row_bytes(rows.select("item").schema)).alias(
                    "group_bytes"
                ),
            )
            large_groups = group_sizes.filter(col("group_size") > self._limit)
            self._large = Lookup(large_groups, most_bytes=F.max("group_bytes"))
            self.has_large = self._large.measured.row_count > 0
        if self.has_large:
            small_group_rows = self._large.join(self._rows, by, "left_anti")
        self.whole = small_group_rows.groupBy(*by).agg(
            sort_array(collect_list("item")).alias("items")
        )

    def pages(self) -> DataFrame:
        """Paginate the large groups. Requires ``has_large``.

        Returns ``by``, ``page`` (1-based), ``is_last`` and ``items``.
        """
        page_size = min(self._limit, _MOST_PER_PAGE)
        large_group_rows = self._large.join(self._rows, self._by)
        return (
            number_large_groups(large_group_rows, self._by, ["item"], "place")
            .groupBy(*self._by, ceil(col("place") / page_size).alias("page"))
            .agg(
                F.max(col("place") == col("group_size")).alias("is_last"),
                sort_array(collect_list("item")).alias("items"),
            )
        )

    def lists(self) -> DataFrame:
        """Return ``by`` and ``items`` for every group. The final task only concatenates sorted pages."""
        if not self.has_large:
            return self.whole
        if (size := self._large.measured.most_bytes) > ROW_LIMIT_BYTES:
            raise GroupTooLargeError(
                f"a group of about {size} bytes exceeds a row; use pages"
            )
        sorted_pages = sort_array(collect_list(struct("page", "items")))["items"]
        concatenated = (
            self.pages().groupBy(*self._by).agg(flatten(sorted_pages).alias("items"))
        )
        return self.whole.unionByName(concatenated)
