"""DuckDB reference SQL for the matching stages."""

from shelfmatch.plans import sql

CHEAP_SCORES_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT listing_id, product_id, maker_in_maker, maker_in_title, model_in_title, family_in_title,
       cheap_score
FROM cheap"""

FULL_SCORES_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT listing_id, product_id, combination, presence, penalty, similarity FROM scored"""

BEST_PRODUCT_SQL = f"SELECT * FROM {sql.matches()}"

SCORE_GIVEN_PAIRS_SQL = f"""
WITH shown AS (
    SELECT * FROM (SELECT DISTINCT listing_id, product_id FROM match_reviews)
    JOIN {sql.usable_listings()} USING (listing_id)
    JOIN {sql.usable_products()} USING (product_id)),
given AS MATERIALIZED {sql.with_cheap_score("shown")}
SELECT listing_id, product_id, block_score, cheap_score, similarity, similarity_as_written
FROM {sql.with_similarity("given")}
JOIN {sql.block_scores("given")} USING (listing_maker, product_maker)
JOIN (SELECT listing_id, product_id, similarity AS similarity_as_written
      FROM {sql.with_similarity("given", sql.AS_WRITTEN_RULE)}) USING (listing_id, product_id)"""

PRODUCT_RESULTS_SQL = f"""
SELECT product_id, product_name, count(*) AS listing_count, max(similarity) AS best_similarity,
       list(struct_pack(listing_id, title, manufacturer, currency, price)
            ORDER BY similarity DESC, listing_id) AS listings
FROM {sql.matches()} JOIN {sql.LISTINGS} USING (listing_id) GROUP BY ALL"""

PRODUCT_RESULT_PAGES_SQL = f"""
SELECT product_id, product_name, group_size, page, count(*) AS listing_count,
       max(similarity) AS best_similarity,
       list(struct_pack(listing_id, title, manufacturer, currency, price)
            ORDER BY similarity DESC, listing_id) AS listings
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS group_size,
             (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, listing_id) + 99)
                 // 100 AS page
      FROM {sql.matches()} JOIN {sql.LISTINGS} USING (listing_id))
GROUP BY ALL"""

MATCHES_BY_SCORE_SQL = f"""
SELECT listing_id, product_id, similarity,
       row_number() OVER (ORDER BY similarity DESC, listing_id) AS overall_rank,
       row_number() OVER (
           PARTITION BY product_id ORDER BY similarity DESC, listing_id) AS product_rank
FROM {sql.matches()}"""

LISTINGS_SORTED_SQL = f"""
SELECT listing_id, manufacturer, title,
       rank() OVER (ORDER BY manufacturer NULLS FIRST, title NULLS FIRST) AS sort_rank,
       row_number() OVER (
           ORDER BY manufacturer NULLS FIRST, title NULLS FIRST, listing_id) AS sort_position
FROM {sql.LISTINGS}"""
