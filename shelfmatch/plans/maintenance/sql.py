"""DuckDB reference SQL for the final state of the incrementally maintained tables."""

from shelfmatch.plans import sql

_RECORD_COLUMNS = (
    "product_id, product_name, manufacturer, model, family, announced_date"
)

CATALOG_MERGE_SQL = f"""
WITH deciding AS (
    SELECT * FROM product_changes WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT {_RECORD_COLUMNS}, change_id AS last_change_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT {_RECORD_COLUMNS}, NULL FROM products ANTI JOIN deciding USING (product_id)"""

MATCHES_AFTER_CHANGES = sql.matches(products=f"({CATALOG_MERGE_SQL})")

REMATCH_AFTER_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT listing_id, was.product_id AS old_product_id, was.similarity AS old_similarity,
           now.product_id AS new_product_id, now.similarity AS new_similarity,
           CASE WHEN was.product_id IS NULL THEN 'gained'
                WHEN now.product_id IS NULL THEN 'lost'
                WHEN was.product_id <> now.product_id THEN 'moved'
                WHEN was.similarity <> now.similarity THEN 'rescored' END AS outcome
    FROM {sql.matches()} AS was FULL JOIN {MATCHES_AFTER_CHANGES} AS now USING (listing_id))
WHERE outcome IS NOT NULL"""

INCREMENTAL_MATCH_MERGE_SQL = f"""
SELECT title, manufacturer, currency, amount, product_id, similarity, count(*) AS sightings,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM {sql.matches()} JOIN {sql.OFFERS} USING (listing_id) GROUP BY ALL"""
