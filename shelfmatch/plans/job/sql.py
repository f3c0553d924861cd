"""DuckDB reference SQL for the matching job runs."""

from shelfmatch.plans import sql
from shelfmatch.plans.ingest.sql import (
    LISTING_SCAN_SQL,
    PRODUCT_SCAN_SQL,
    QUARANTINE_BAD_LINES_SQL,
)

_INPUT_CTES = f"""
product_record AS MATERIALIZED ({PRODUCT_SCAN_SQL}),
listing_record AS MATERIALIZED ({LISTING_SCAN_SQL}),
product AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY announced) AS product_id, *
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM product_record)),
listing AS MATERIALIZED (
    SELECT row_number() OVER () AS listing_id, title, manufacturer, currency,
           CASE decimals WHEN 0 THEN amount::DECIMAL(18, 0)::VARCHAR
                         WHEN 2 THEN amount::DECIMAL(18, 2)::VARCHAR
                         ELSE amount::VARCHAR END AS price
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM listing_record)
    JOIN currencies USING (currency))"""


def _matches(**settings: str | float) -> str:
    return sql.matches(listings="listing", products="product", **settings)


def _job_result_sql(**settings: str | float) -> str:
    return f"""
    WITH {_INPUT_CTES}
    SELECT product_name, title, manufacturer, currency, price,
           count(*) OVER (PARTITION BY product_id) AS group_size
    FROM {_matches(**settings)} JOIN listing USING (listing_id)"""


MATCH_JOB_SQL = _job_result_sql()
MATCH_JOB_AS_WRITTEN_SQL = _job_result_sql(rule=sql.AS_WRITTEN_RULE)
MATCH_JOB_CUSTOM_CUTOFFS_SQL = _job_result_sql(cheap_cutoff=1.0, similarity_cutoff=4.0)

STRICT_INPUT_CHECK_SQL = f"""
WITH {_INPUT_CTES},
line AS (
    SELECT 'products' AS source, *, line_id IN (SELECT line_id FROM product_record) AS is_valid
    FROM product_lines
    UNION ALL
    SELECT 'listings', *, line_id IN (SELECT line_id FROM listing_record) FROM listing_lines)
SELECT source, file_name, count(*) AS line_count, count(*) FILTER (is_valid) AS valid_lines,
       count(reason) AS bad_lines, min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       count(reason) = 0 AS accepted
FROM line LEFT JOIN ({QUARANTINE_BAD_LINES_SQL}) USING (source, file_name, line_id)
GROUP BY source, file_name"""

MATCH_COVERAGE_SQL = f"""
WITH {_INPUT_CTES}
SELECT *, matched_products / nullif(product_count, 0) AS product_coverage,
       matched_listings / nullif(listing_count, 0) AS listing_coverage
FROM (SELECT (SELECT count(*) FROM product_record) AS product_count,
             (SELECT count(*) FROM listing_record) AS listing_count,
             count(DISTINCT product_id) AS matched_products, count(*) AS matched_listings
      FROM {_matches()})"""

MATCH_PREVIEW_SQL = f"""
WITH {_INPUT_CTES},
assigned AS MATERIALIZED {_matches()},
ranked AS (
    SELECT product_id, row_number() OVER (
        ORDER BY top DESC, product_name, model, family NULLS FIRST, manufacturer, announced
    )::INT AS product_rank
    FROM (SELECT product_id, max(similarity) AS top FROM assigned GROUP BY ALL)
    JOIN product USING (product_id))
SELECT product_rank, product_name, title, manufacturer, currency, price, similarity
FROM ranked JOIN assigned USING (product_id) JOIN listing USING (listing_id)
WHERE product_rank <= 20"""
