"""DuckDB reference SQL for the exact values that the estimates are validated against."""

from shelfmatch.plans import sql

EXACT_DISTINCT_TITLES_SQL = f"""
SELECT {sql.maker_key("manufacturer")} AS maker_key, count(*) AS row_count,
       count(DISTINCT {sql.normalize("title")}) AS distinct_titles
FROM listings WHERE title IS NOT NULL AND manufacturer IS NOT NULL GROUP BY ALL"""

SORTED_AMOUNTS_SQL = f"""
SELECT currency, product_id IS NOT NULL AS is_matched, list(amount ORDER BY amount) AS amounts
FROM {sql.PRICED_LISTINGS} LEFT JOIN {sql.matches()} USING (listing_id) GROUP BY ALL"""

FREQUENT_UNMATCHED_TOKENS_SQL = f"""
WITH unmatched AS MATERIALIZED (
    SELECT * FROM {sql.LISTINGS} ANTI JOIN {sql.matches()} USING (listing_id)
    WHERE title IS NOT NULL)
SELECT token, count(DISTINCT listing_id) AS listing_count
FROM (SELECT listing_id, unnest({sql.tokens("title")}) AS token FROM unmatched)
GROUP BY token HAVING 100 * listing_count >= (SELECT count(*) FROM unmatched)"""

_TRIGRAMS = (
    "unnest([code[i:i + 2] FOR i IN generate_series(1, length(code) - 2)]) AS trigram"
)

TRIGRAM_OVERLAPS_SQL = f"""
WITH product_gram AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM (
        SELECT DISTINCT product_id, {_TRIGRAMS}
        FROM (SELECT *, {sql.code("maker")} || {sql.code("family")} || {sql.code("model")} AS code
              FROM {sql.usable_products()} WHERE product_maker <> ''))),
listing_gram AS (
    SELECT DISTINCT listing_id, {_TRIGRAMS}
    FROM (SELECT *, {sql.code("title")} AS code FROM listings))
SELECT listing_id, product_id, count(*) / min(size) AS overlap
FROM listing_gram JOIN product_gram USING (trigram) GROUP BY ALL HAVING overlap >= 0.9"""
