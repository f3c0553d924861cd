"""DuckDB reference SQL for the streaming jobs' expected results after all input is processed."""

from shelfmatch.plans import sql
from shelfmatch.plans.job.sql import MATCH_JOB_SQL
from shelfmatch.plans.maintenance.sql import MATCHES_AFTER_CHANGES

STREAM_MATCH_JOB_SQL = MATCH_JOB_SQL

STREAM_MATCH_LISTINGS_SQL = f"""
SELECT listing_id, product_id, similarity, if(product_id IS NULL, 'unmatched', 'matched') AS route
FROM {sql.LISTINGS} LEFT JOIN {sql.matches()} USING (listing_id)"""

STREAM_DAILY_COVERAGE_SQL = f"""
SELECT seen_at::DATE AS seen_day, count(*) FILTER (NOT is_late) AS listing_count,
       count(product_id) FILTER (NOT is_late) AS matched_listings,
       count(*) FILTER (is_late) AS late_listings,
       matched_listings / nullif(listing_count, 0) AS listing_coverage
FROM (SELECT *, received_at > seen_at + INTERVAL 48 HOUR AS is_late FROM {sql.LISTINGS})
LEFT JOIN {sql.matches()} USING (listing_id) WHERE seen_at IS NOT NULL GROUP BY seen_day"""

STREAM_LATEST_OFFERS_SQL = f"""
SELECT product_id, currency, listing_id, seen_at, amount,
       min(amount) OVER (PARTITION BY product_id, currency) AS lowest_amount
FROM {sql.matches()} JOIN {sql.OFFERS} USING (listing_id) WHERE seen_at IS NOT NULL AND amount > 0
QUALIFY row_number() OVER (
    PARTITION BY product_id, currency ORDER BY seen_at DESC, listing_id DESC) = 1"""

STREAM_MATCH_LIVE_CATALOG_SQL = f"SELECT * FROM {MATCHES_AFTER_CHANGES}"
