"""Match listings to a catalog: blocking, cheap scoring, full scoring and best-match selection."""

from __future__ import annotations

from copy import copy
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    struct,
)

from shelfmatch.functions.columns import ColumnOrName, as_column, union_by_name
from shelfmatch.operators import scoring, search
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.ranking import top_n_per_group, with_next_value
from shelfmatch.operators.records import (
    PAIR_KEYS,
    SCORED_FIELDS,
    TIE_BREAK_ORDER,
    catalog_entry_key,
    is_usable_listing,
    with_title_forms,
)
from shelfmatch.operators.skew import Lookup, repartition_if_small
from shelfmatch.rules import DEFAULT_RULES, DOCUMENTED, MatchRules
from shelfmatch.settings import DIRECT_GROUP_SIZE, MIN_PAIRS_FOR_INDEX
from shelfmatch.sources.workspace import materialize

# Approximate cost of fully scoring a pair, relative to running its cheap checks.
_FULL_SCORE_COST = 25

# Exclusive upper bound on tie ranks, so one bigint can encode similarity (in 0.5 steps) and rank.
_TIE_RANK_RANGE = 2**56


def match_listings(
    listings: DataFrame,
    products: DataFrame,
    *columns: str,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Match each listing to its best qualifying product, if any; see ``Matcher.best``."""
    return Matcher(listings, Catalog(products), rules).best(*columns)


class Matcher:
    """Pipeline stages for matching one set of listings against a catalog.

    ``listings`` requires ``listing_id``, ``title`` and ``manufacturer``; duplicates count once.
    Blocks are computed on construction and shared by all stages. Each pair has the columns of the
    prepared listing, its block and the catalog entry. Under the as-written token rule, or with
    ``every_block=False``, blocks in which no pair can pass the cheap cutoff are pruned.
    ``counts`` (one ``row_count`` per ``manufacturer``) avoids an extra scan of the listings.
    """

    def __init__(
        self,
        listings: DataFrame,
        catalog: Catalog,
        rules: MatchRules = DEFAULT_RULES,
        every_block: bool = True,
        counts: DataFrame | None = None,
    ):
        self.catalog = catalog
        self.rules = rules
        self.blocks = Lookup(
            catalog.blocks(listings, rules, every_block, counts),
            most_entries=F.max("entry_count"),
            pair_count=expr("sum(double(row_count) * entry_count)"),
        )
        self._delivered = repartition_if_small(listings, "listing_id")

    @property
    def listings(self) -> DataFrame:
        """The listings deduplicated on ``listing_id``, including unusable ones."""
        return self._delivered.dropDuplicates(["listing_id"])

    @property
    def delivered(self) -> DataFrame:
        """The listings without deduplication, which avoids a shuffle."""
        return self._delivered

    def with_similarity_cutoff(self, cutoff: float) -> Matcher:
        """Return a matcher with a different similarity cutoff, reusing the blocks."""
        matcher = copy(self)
        matcher.rules = replace(self.rules, similarity_cutoff=cutoff)
        return matcher

    def with_catalog(self, catalog: Catalog) -> Matcher:
        """Return a matcher for different entries of the same makers, reusing the blocks."""
        matcher = copy(self)
        matcher.catalog = catalog
        return matcher

    def narrowed(self, listings: DataFrame, catalog: Catalog | None = None) -> Matcher:
        """Return a matcher for a subset of the listings and products, reusing the blocks."""
        matcher = self.with_catalog(catalog or self.catalog)
        matcher._delivered = repartition_if_small(listings, "listing_id")
        return matcher

    def in_blocks(self, listings: DataFrame) -> DataFrame:
        """Join usable listings to their blocks, repeating each once per matching catalog maker."""
        usable = listings.filter(is_usable_listing())
        return self.blocks.join(usable, ["manufacturer"], key_counts=self.blocks.rows)

    def pairs(
        self,
        blocked: DataFrame,
        search_spec: search.SearchSpec | None = None,
        scores_all: bool = False,
        prepare: search.DataFrameTransform = lambda listings: listings,
    ) -> DataFrame:
        """Generate candidate pairs from ``in_blocks`` rows and the entries in their blocks.

        With a ``search_spec``, makers with more than ``DIRECT_GROUP_SIZE`` entries yield only the
        pairs found by that search instead of the full cross product. Set ``scores_all`` if every
        pair will be fully scored; large runs then apply the search to smaller makers too.
        ``prepare`` adds columns to the listings, after the shuffle where possible.
        """
        entries = self.catalog.entries
        spark = blocked.sparkSession
        max_entries = self.blocks.measured.most_entries or 0
        entry_count = col("entry_count")
        direct_limit = DIRECT_GROUP_SIZE.value(spark)
        task_limit = max(direct_limit, search.max_entries_per_task(spark))
        pair_count = self.blocks.measured.pair_count or 0
        if scores_all and pair_count > MIN_PAIRS_FOR_INDEX.value(spark):
            direct_limit //= _FULL_SCORE_COST
        if search_spec is None or max_entries <= direct_limit:
            return entries.join(
                prepare(blocked), ["product_maker"], key_counts=self.blocks.rows
            )

        def filter_inputs(condition: Column) -> tuple[DataFrame, DataFrame]:
            makers = (
                self.blocks.rows.filter(condition).select("product_maker").distinct()
            )
            return blocked.filter(condition), Lookup(makers).join(
                entries.rows, ["product_maker"]
            )

        counts = self.blocks.rows.filter(entry_count <= direct_limit)
        direct_listings = prepare(blocked.filter(entry_count <= direct_limit))
        pair_dfs = [entries.join(direct_listings, ["product_maker"], key_counts=counts)]
        if direct_limit < task_limit:
            fits_in_task = entry_count.between(direct_limit + 1, task_limit)
            counts = self.blocks.rows.filter(fits_in_task)
            pair_dfs.append(
                search.search_blocks(
                    *filter_inputs(fits_in_task),
                    search_spec,
                    self.rules,
                    counts,
                    prepare,
                )
            )
        if max_entries > task_limit:
            large_block_listings, large_block_entries = filter_inputs(
                entry_count > task_limit
            )
            candidates = search.search_crowded_blocks(
                prepare(large_block_listings),
                large_block_entries,
                search_spec,
                self.rules,
            )
            pair_dfs.append(entries.join(candidates, ["product_maker", "product_id"]))
        return union_by_name(*pair_dfs)

    def cheap_pairs(self) -> DataFrame:
        """Return the pairs whose ``cheap_score`` is above the cheap cutoff."""
        return self._cheap_pairs(self.listings, self._cheap_search())

    def qualifying_pairs(self, repeats: bool = False) -> DataFrame:
        """Return the pairs above both cutoffs, with their ``similarity``.

        ``repeats=True`` skips deduplication, which avoids shuffling all listings.
        """
        listings = self._delivered if repeats else self.listings
        return self._qualifying_pairs(listings, self._cheap_search())

    def contenders(self) -> DataFrame:
        """Return qualifying pairs that include each listing's best match, possibly duplicated."""
        top_pair_search = search.build_top_pairs_search(1, above_cheap_cutoff=True)
        search_spec = (
            top_pair_search
            if self.rules.token_rule == DOCUMENTED
            else self._cheap_search()
        )
        return self._qualifying_pairs(self._delivered, search_spec)

    def best(self, *columns: str) -> DataFrame:
        """Return the best match for each matched ``listing_id``.

        Each row has the listing's ``columns``, ``product_id``, ``product_name`` and ``similarity``.
        """
        entries = self.catalog.entries
        if not entries.is_small:
            # Sorting the pairs by name is cheaper than another shuffle to look up the best entry.
            return keep_best_pairs(self.contenders(), *columns)
        best_tie_rank = decode_tie_rank(F.min(encode_sort_key())).alias("tie_rank")
        best_matches = (
            self.contenders()
            .groupBy("listing_id", *columns)
            .agg(best_tie_rank, F.max("similarity").alias("best"))
        )
        match_cols = (
            "product_id",
            "product.product_name",
            col("best").alias("similarity"),
        )
        return entries.join(best_matches, ["tie_rank"]).select(
            "listing_id", *columns, *match_cols
        )

    def best_except(self, excluded_pairs: DataFrame) -> DataFrame:
        """Like ``best``, but exclude the given (``listing_id``, ``product_id``) pairs.

        An entry's first eligible duplicate is either its first record or directly follows an
        excluded one. Only those are considered, so each excluded pair adds one row regardless of
        the number of duplicates.
        """
        products = self.catalog.products.select(
            "product_id", struct(*TIE_BREAK_ORDER).alias("product")
        )
        entry_key = catalog_entry_key().alias("entry")
        with_next = with_next_value(
            products.select("*", entry_key), ["entry"], "product", "next"
        )
        next_duplicates = Lookup(with_next.filter(isnotnull("next")).drop("product"))
        scored = self.qualifying_pairs().select("listing_id", "product", "similarity")
        primary_pairs = materialize(scored.select("*", entry_key))
        fallback_pairs = (
            next_duplicates.join(excluded_pairs, ["product_id"])
            .select("listing_id", "entry", col("next").alias("product"))
            .join(primary_pairs.drop("product"), ["listing_id", "entry"])
        )
        candidates = primary_pairs.unionByName(fallback_pairs).select(
            "*", "product.product_id"
        )
        return keep_best_pairs(
            candidates.join(excluded_pairs, list(PAIR_KEYS), "left_anti")
        )

    def unmatched(self) -> DataFrame:
        """Return the listings with no matching product, including unusable ones."""
        matched_ids = self.contenders().select("listing_id").distinct()
        return self.listings.join(matched_ids, "listing_id", "left_anti")

    def sized_blocks(self, listings: DataFrame | None = None) -> DataFrame:
        """Return ``listing_count`` and ``product_count`` for each pair of maker keys.

        This counts the candidate pairs without generating them. Pass already deduplicated
        ``listings`` to avoid a shuffle.
        """
        return (
            self.in_blocks(self.listings if listings is None else listings)
            .groupBy("listing_maker", "product_maker", "product_count")
            .agg(F.count("*").alias("listing_count"))
        )

    def rank_products(self, pairs: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` products per listing from scored pairs, with their ``rank``.

        Duplicate products that were scored as one entry are ranked separately. Pairs are sorted
        and shuffled using numeric keys instead of the tie-break strings.
        """
        records = self.catalog.products.withColumn("copy", struct(*TIE_BREAK_ORDER))
        entry_id = first("product_id").over(
            Window.partitionBy(*SCORED_FIELDS).orderBy("copy")
        )
        top_duplicates = Lookup(
            top_n_per_group(records, SCORED_FIELDS, ["copy"], count)
            .select(entry_id.alias("product_id"), "copy")
            .orderBy("copy")
            .select("product_id", col("copy.product_id").alias("copy_id"))
            .withColumn("copy_rank", monotonically_increasing_id())
        )
        scored = pairs.select(
            "listing_id", "product_id", encode_sort_key().alias("standing")
        )
        top_pairs = top_n_per_group(scored, ["listing_id"], ["standing"], count).select(
            "listing_id",
            "product_id",
            decode_similarity(col("standing")).alias("similarity"),
        )
        if not top_duplicates.is_small:
            # A shuffle join counts its keys first, so materialize to avoid scoring all pairs twice.
            top_pairs = materialize(top_pairs)
        products = top_duplicates.join(top_pairs, ["product_id"])
        rank_order = [desc("similarity"), "copy_rank"]
        return top_n_per_group(products, ["listing_id"], rank_order, count).select(
            "listing_id", "rank", col("copy_id").alias("product_id"), "similarity"
        )

    def _cheap_search(self) -> search.SearchSpec | None:
        needs_substring = self.rules.cheap_cutoff >= scoring.MAX_CHEAP_SCORE_MAKER_ONLY
        return search.SUBSTRING_PAIRS if needs_substring else None

    def _cheap_pairs(
        self,
        listings: DataFrame,
        search_spec: search.SearchSpec | None,
        *predicates: Column,
    ) -> DataFrame:
        """Return the pairs that pass ``predicates`` and the cheap cutoff, evaluated in the join."""
        is_selective = self._cheap_search() is not None
        if is_selective:
            # The cutoff implies this predicate, which rejects most pairs at half the cost.
            predicates = (*predicates, scoring.title_contains_model_or_family())
        condition = reduce(
            and_, [*predicates, scoring.cheap_score() > self.rules.cheap_cutoff]
        )
        blocked = self.in_blocks(listings)
        pairs = self.pairs(
            blocked, search_spec, scores_all=not is_selective, prepare=with_title_forms
        )
        return pairs.filter(condition).withColumn("cheap_score", scoring.cheap_score())

    def _qualifying_pairs(
        self, listings: DataFrame, search_spec: search.SearchSpec | None
    ) -> DataFrame:
        cutoff = self.rules.similarity_cutoff
        implied_predicates = []
        if cutoff >= scoring.MAX_SIMILARITY_WITHOUT_FAMILY:
            implied_predicates.append(isnotnull("family_text"))
        if (
            cutoff >= scoring.MAX_SIMILARITY_WITHOUT_MODEL
            and self.rules.token_rule == DOCUMENTED
        ):
            implied_predicates.append(scoring.may_name_model(self.rules.token_percent))
            search_spec = search.STRONG_PAIRS
        pairs = self._cheap_pairs(listings, search_spec, *implied_predicates)
        return scoring.with_similarity(pairs, self.rules).filter(
            col("similarity") > cutoff
        )


def standing(score: ColumnOrName = "similarity") -> Column:
    """Build a struct sort key that orders pairs by descending score, then ``TIE_BREAK_ORDER``."""
    return struct((0 - as_column(score)).alias("shortfall"), "product")


def encode_sort_key(similarity: ColumnOrName = "similarity") -> Column:
    """Encode ``standing`` as a bigint, so finding its minimum needs no sort or string shuffle."""
    return (
        col("tie_rank") - (as_column(similarity) * 2).cast("bigint") * _TIE_RANK_RANGE
    )


def decode_tie_rank(sort_key: Column) -> Column:
    """Extract ``tie_rank``, which identifies a catalog entry, from an ``encode_sort_key`` value."""
    return pmod(sort_key, _TIE_RANK_RANGE)


def decode_similarity(sort_key: Column) -> Column:
    """Extract the similarity from an ``encode_sort_key`` value."""
    return (decode_tie_rank(sort_key) - sort_key) / (2 * _TIE_RANK_RANGE)


def keep_best_pairs(
    pairs: DataFrame, *columns: str, score: str = "similarity"
) -> DataFrame:
    """Keep the highest-scoring pair per ``listing_id`` and ``columns``."""
    return (
        pairs.groupBy("listing_id", *columns)
        .agg(F.min(standing(score))["product"].alias("best"), F.max(score).alias(score))
        .select("listing_id", *columns, "best.product_id", "best.product_name", score)
    )
