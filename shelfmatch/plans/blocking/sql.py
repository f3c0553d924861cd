"""DuckDB reference SQL for the blocking queries."""

from shelfmatch.plans import sql

PRODUCTS_BY_MAKER_SQL = f"""
SELECT {sql.maker_key("manufacturer")} AS maker_key, count(*) AS product_count,
       count(DISTINCT manufacturer) AS spellings,
       list(product_id ORDER BY product_id) AS product_ids
FROM products WHERE manufacturer IS NOT NULL GROUP BY ALL"""

LISTINGS_BY_MAKER_SQL = f"""
SELECT {sql.maker_key("manufacturer")} AS maker_key, sum(uses)::BIGINT AS listing_count,
       count(*) AS spellings, first(manufacturer ORDER BY uses DESC, manufacturer) AS top_spelling
FROM (SELECT manufacturer, count(*) AS uses FROM {sql.LISTINGS} GROUP BY ALL)
WHERE manufacturer IS NOT NULL GROUP BY ALL"""

MAKER_BLOCKS_SQL = f"SELECT * FROM {sql.blocks(sql.LISTING_MAKERS, sql.PRODUCT_MAKERS)}"

CANDIDATE_PAIRS_SQL = (
    f"WITH {sql.STAGE_CTES} SELECT listing_id, product_id, block_score FROM candidate"
)

BLOCK_SIZES_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT product_maker, count(DISTINCT product_id) AS product_count,
       count(DISTINCT listing_id) AS listing_count, count(DISTINCT listing_maker) AS listing_makers,
       count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS pair_share
FROM candidate GROUP BY product_maker"""

_MAKER_DISTANCES = f"""(
    SELECT *, edits / greatest(length(listing_maker), length(product_maker)) AS relative_distance
    FROM (SELECT listing_maker, product_maker,
                 ({sql.edits("listing_maker", "product_maker")})::INT AS edits
          FROM {sql.LISTING_MAKERS} JOIN {sql.PRODUCT_MAKERS}
          ON length(listing_maker) / length(product_maker) BETWEEN 0.5 AND 2))"""

MAKER_FUZZY_JOIN_SQL = (
    f"SELECT * FROM {_MAKER_DISTANCES} WHERE relative_distance <= 0.2"
)

UNKNOWN_MAKER_SUGGESTIONS_SQL = f"""
SELECT listing_maker, listing_count, product_maker AS suggested_maker, relative_distance
FROM {sql.LISTING_MAKERS} ANTI JOIN ({MAKER_BLOCKS_SQL}) USING (listing_maker)
LEFT JOIN (SELECT * FROM {_MAKER_DISTANCES} WHERE relative_distance <= 0.4) USING (listing_maker)
QUALIFY row_number() OVER (
    PARTITION BY listing_maker ORDER BY relative_distance, product_maker) = 1"""
