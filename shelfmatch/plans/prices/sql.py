"""DuckDB reference SQL for the price queries."""

from shelfmatch.plans import sql

DISTINCT_LISTINGS_SQL = f"""
SELECT title, manufacturer, currency, amount, min(listing_id) AS first_listing_id,
       count(*) AS copies
FROM {sql.OFFERS} GROUP BY ALL"""

_MATCHED_OFFERS = f"""(
    SELECT listing_id, product_id, currency, amount, count(*) OVER same_market AS offer_count,
           median(amount::DECIMAL(24, 4)) OVER same_market AS middle
    FROM {sql.matches()} JOIN {sql.PRICED_LISTINGS} USING (listing_id) WHERE amount > 0
    WINDOW same_market AS (PARTITION BY product_id, currency))"""

PRODUCT_PRICE_SUMMARY_SQL = f"""
SELECT product_id, currency, offer_count, min(amount) AS min_amount, max(amount) AS max_amount,
       middle::DOUBLE AS median_amount,
       first(listing_id ORDER BY amount, listing_id) AS cheapest_listing_id
FROM {_MATCHED_OFFERS} GROUP BY ALL"""

PRICE_OUTLIER_MATCHES_SQL = f"""
SELECT listing_id, product_id, currency, amount, middle::DOUBLE AS median_amount,
       if(amount < middle, 'low', 'high') AS side
FROM {_MATCHED_OFFERS}
WHERE offer_count >= 5 AND (4 * amount::DECIMAL(24, 4) < middle OR amount > 4 * middle)"""
