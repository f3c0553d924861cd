"""Candidate pair generation for large blocks without a cross join.

A maker with many products and listings has too many pairs to score. In nearly all of them, though,
the title contains neither the product's model nor its family. A ``SearchSpec`` defines which pairs
a caller needs, and a superset of those is retrieved using the title's words: in memory when the
maker's entries fit in one task, and through the token index otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shelfmatch.functions.columns import explode_range
from shelfmatch.functions.containment import token_rule
from shelfmatch.kernels.containment import find_contained_needles
from shelfmatch.operators.ranking import top_n_per_group
from shelfmatch.operators.scoring import MIN_PRESENCE_SHARE
from shelfmatch.operators.skew import Lookup, fan_out
from shelfmatch.operators.token_index import (
    build_index,
    enclosing_words,
    similar_words,
    explode_lookup_words,
)
from shelfmatch.rules import DOCUMENTED, MatchRules
from shelfmatch.settings import ROWS_PER_TASK

# Fields that distinguish products from the same maker.
_FIELDS = ("family", "model")

# Task memory used by one listing with its words and pairs, as an equivalent number of plain rows.
_ROWS_PER_LISTING = 40

# The same estimate for one catalog entry with its search terms.
_ROWS_PER_ENTRY = 20

# A row-wise transform that adds columns to listings.
DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SearchSpec:
    """Defines the catalog entries' search terms (``needles``), match modes and column to search.

    If each entry's terms are independent of other entries, ``own_needles`` also returns them as an array.
    """

    needles: Callable[[DataFrame], DataFrame]
    as_tokens: bool
    as_substrings: bool
    words: str = "title_words"
    own_needles: Callable[[], Column] | None = None

    @classmethod
    def by_entry(
        cls, own_needles: Callable[[], Column], **match_modes: bool
    ) -> SearchSpec:
        """Create a spec whose array of search terms is derived from each entry independently."""

        def explode_terms(entries: DataFrame) -> DataFrame:
            return _needles(entries, explode(own_needles()))

        return cls(explode_terms, own_needles=own_needles, **match_modes)

    def with_needles(self, entries: DataFrame) -> DataFrame:
        """Return the entries to search for, with their search terms in the ``_needles`` array."""
        if self.own_needles:
            return entries.withColumn("_needles", self.own_needles())
        keys = ["product_maker", "product_id"]
        terms = collect_set("needle").alias("_needles")
        return entries.join(self.needles(entries).groupBy(keys).agg(terms), keys)


def _needles(entries: DataFrame, needle: Column) -> DataFrame:
    return entries.select("product_maker", "product_id", needle.alias("needle"))


def _concat_field_words(fields: Sequence[str]) -> Column:
    return trim(concat_ws(" ", *[f"{field}_words" for field in fields]))


def _family_and_model() -> Column:
    return array(_concat_field_words(_FIELDS))


def _family_or_model() -> Column:
    return array_distinct(array_compact(array("family_words", "model_words")))


def _top_entries_per_field_subset(entries: DataFrame, count: int) -> DataFrame:
    """Return the top entries and their search terms for each subset of fields a title may match.

    Entries that differ only in unmatched fields tie, and matching more fields never lowers a
    score. So only the first ``count`` tied entries can be among a listing's top matches.
    """

    def mask_unmatched(field: str, subset: Sequence[str]) -> Column:
        is_unmatched = lit(field not in subset) & (col(f"{field}_words") != "")
        return when(is_unmatched, "*").otherwise(col(f"{field}_text"))

    subset_keys = [
        struct(
            array(*[mask_unmatched(field, subset) for field in _FIELDS]),
            _concat_field_words(subset),
        )
        for subset in ((), ("family",), ("model",), _FIELDS)
    ]
    distinct_keys = array_distinct(array(*subset_keys))
    exploded = entries.select("*", inline(distinct_keys).alias("alike", "needle"))
    top_entries = top_n_per_group(
        exploded, ["product.manufacturer", "alike", "needle"], ["product"], count
    )
    return _needles(top_entries, col("needle")).distinct()


# Every pair that scores above MAX_SIMILARITY_WITHOUT_MODEL under the documented rule.
STRONG_PAIRS = SearchSpec.by_entry(
    _family_and_model, as_tokens=True, as_substrings=False
)

# Every pair whose title contains the model or the family as a plain substring.
SUBSTRING_PAIRS = SearchSpec.by_entry(
    _family_or_model, as_tokens=False, as_substrings=True
)


def build_top_pairs_search(count: int, above_cheap_cutoff: bool = False) -> SearchSpec:
    """Build a spec that finds each listing's top ``count`` pairs under the documented rule.

    With ``above_cheap_cutoff``, it also finds the top pairs remaining after any cheap score cut-off.
    """
    return SearchSpec(
        partial(_top_entries_per_field_subset, count=count),
        as_tokens=True,
        as_substrings=above_cheap_cutoff,
    )


def max_entries_per_task(spark: SparkSession) -> int:
    """Return the maximum number of entries per maker to pass to ``search_blocks``."""
    return ROWS_PER_TASK.value(spark) // _ROWS_PER_ENTRY


def search_blocks(
    blocked: DataFrame,
    entries: DataFrame,
    spec: SearchSpec,
    rules: MatchRules,
    key_counts: DataFrame,
    prepare: DataFrameTransform,
) -> DataFrame:
    """Join each blocked listing to the entries in its block that match ``spec``.

    A maker's listings are salted into buckets of bounded size, based on ``row_count`` in
    ``key_counts``, and each bucket is cogrouped with all of the maker's entries. This avoids
    shuffling words, pairs and the columns that ``prepare`` adds.
    """
    bucket_size = ROWS_PER_TASK.value(blocked.sparkSession) / _ROWS_PER_LISTING
    required_buckets = ceil(F.sum("row_count") / bucket_size).alias("_parts")
    hot_keys = Lookup(
        key_counts.groupBy("product_maker").agg(required_buckets).where("_parts > 1")
    )
    num_buckets = coalesce("_parts", lit(1))
    keys = ["product_maker", "_part"]

    def repartition_with_salt(
        df: DataFrame, salt: Column, counts: DataFrame | None = None
    ) -> DataFrame:
        with_bucket_count = hot_keys.join(df, ["product_maker"], "left", counts)
        return fan_out(
            with_bucket_count.select(*df.columns, salt.alias("_part")), *keys
        )

    # Include the partition id to spread duplicate rows across buckets.
    salt_hash = xxhash64(spark_partition_id(), "listing_id")
    salted_listings = prepare(
        repartition_with_salt(blocked, pmod(salt_hash, num_buckets), key_counts)
    )
    replicated_entries = repartition_with_salt(
        spec.with_needles(entries), explode_range(0, num_buckets - 1)
    )

    listing_schema = salted_listings.drop("_part").schema
    entry_schema = entries.drop("product_maker").schema
    schema = (
        StructType()
        .add(
            "_listings",
            ArrayType(
                StructType([*listing_schema]).add("_found", ArrayType(IntegerType()))
            ),
        )
        .add("_entries", ArrayType(entry_schema))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    words_col = spec.words
    as_substrings = spec.as_substrings
    rule = token_rule(rules) if spec.as_tokens else None
    percent = rules.token_percent if rules.token_rule == DOCUMENTED else None

    def match_cogroup(listings: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return one row that stores each record once. Pairs are indices until Spark explodes them."""
        if not len(listings) or not len(candidates):
            return arrow_schema.empty_table()
        texts = listings[words_col].combine_chunks()
        terms = candidates["_needles"].combine_chunks()
        match_indices = find_contained_needles(
            texts, terms, MIN_PRESENCE_SHARE, rule, as_substrings, percent
        )
        left = listings.select(listing_schema.names).append_column(
            "_found", match_indices
        )
        list_arrays = [
            pa.ListArray.from_arrays(
                [0, len(side)], side.to_struct_array().combine_chunks()
            )
            for side in (left, candidates.select(entry_schema.names))
        ]
        return pa.table(list_arrays, schema.names).cast(arrow_schema)

    return (
        salted_listings.groupBy(keys)
        .cogroup(replicated_entries.groupBy(keys))
        .applyInArrow(match_cogroup, schema)
        .select(inline("_listings"), "_entries")
        .withColumn("_place", explode("_found"))
        .withColumn("_entry", get("_entries", col("_place")))
        .select(*listing_schema.names, "_entry.*")
    )


def search_crowded_blocks(
    blocked: DataFrame, entries: DataFrame, spec: SearchSpec, rules: MatchRules
) -> DataFrame:
    """Return one row per blocked listing and matching ``product_id`` in its block, via the token index.

    Words are shuffled with a hash of the title rather than the title itself. A hash collision can
    add pairs but never drop one.
    """
    relations = [partial(similar_words, rules=rules)] if spec.as_tokens else []
    relations += [enclosing_words] if spec.as_substrings else []

    hashed = blocked.withColumn("title_hash", xxhash64(spec.words))
    words = hashed.select(
        "product_maker", "title_hash", explode_lookup_words(spec.words)
    )
    index = build_index(
        words, spec.needles(entries), relations, MIN_PRESENCE_SHARE, ["product_maker"]
    )
    candidates = (
        Lookup(index).join(words, ["product_maker", "word"]).drop("word").distinct()
    )
    return (
        Lookup(candidates)
        .join(hashed, ["product_maker", "title_hash"])
        .drop("title_hash")
    )
