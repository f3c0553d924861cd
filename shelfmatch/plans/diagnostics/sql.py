"""DuckDB reference SQL for the diagnostic queries."""

from shelfmatch.plans import sql

UNMATCHED_LISTINGS_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT listing_id,
       CASE WHEN title IS NULL OR manufacturer IS NULL THEN 'unusable'
            WHEN {sql.maker_key("manufacturer")} = '' THEN 'no_maker'
            WHEN listing_id NOT IN (SELECT listing_id FROM candidate) THEN 'no_block'
            WHEN best_similarity IS NULL THEN 'cheap_score'
            ELSE 'similarity' END AS reason,
       best_similarity
FROM {sql.LISTINGS} ANTI JOIN best USING (listing_id)
LEFT JOIN (SELECT listing_id, max(similarity) AS best_similarity FROM scored GROUP BY ALL)
USING (listing_id)"""

UNMATCHED_PRODUCTS_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT product_id, product_name,
       CASE WHEN product_id NOT IN (SELECT product_id FROM stocked) THEN 'unusable'
            WHEN family IS NULL THEN 'no_family'
            WHEN product_id NOT IN (SELECT product_id FROM candidate) THEN 'no_block'
            WHEN product_id NOT IN (SELECT product_id FROM cheap) THEN 'cheap_score'
            WHEN product_id NOT IN (SELECT product_id FROM qualified) THEN 'similarity'
            ELSE 'outscored' END AS reason
FROM products ANTI JOIN best USING (product_id)"""

MATCH_FUNNEL_SQL = f"WITH {sql.STAGE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS pair_count,
               count(DISTINCT listing_id) AS listing_count,
               count(DISTINCT product_id) AS product_count
        FROM {cte_name}"""
    for stage, cte_name in {
        "blocked": "candidate",
        "cheap": "cheap",
        "similar": "qualified",
        "assigned": "best",
    }.items()
)

AMBIGUOUS_MATCHES_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT listing_id, ids[1] AS product_id, ids[2] AS runner_up_id, scores[1] - scores[2] AS margin,
       len(ids) AS qualifying, len([score FOR score IN scores IF score = scores[1]]) AS tied
FROM (SELECT listing_id, list(product_id ORDER BY similarity DESC, {sql.TIE_BREAK_ORDER}) AS ids,
             list(similarity ORDER BY similarity DESC) AS scores
      FROM qualified GROUP BY ALL HAVING count(*) > 1)"""

MULTI_MODEL_MATCHES_SQL = rf"""
WITH {sql.STAGE_CTES},
mention AS (SELECT listing_id, product_id, unnest({sql.TITLE_NGRAMS}) AS code FROM best),
known AS (SELECT listing_id, array_to_string(model_tokens, '') AS code FROM candidate)
SELECT listing_id, product_id, count(DISTINCT code) AS model_count
FROM mention SEMI JOIN known USING (listing_id, code)
WHERE length(code) >= 4 AND regexp_matches(code, '\pL') AND regexp_matches(code, '[0-9]')
GROUP BY listing_id, product_id HAVING model_count >= 3"""

LISTING_FAULTS_BY_DAY_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS listing_count,
       count(*) FILTER ({sql.code("title")} = '') AS no_title,
       count(*) FILTER ({sql.code("manufacturer")} = '') AS no_maker,
       count(*) - count(decimals) AS bad_currency, count(decimals) - count(amount) AS bad_price,
       count(*) - count(*) FILTER (seen_at <= received_at) AS bad_time
FROM {sql.with_parsed_amount()} GROUP BY received_day"""

CUTOFF_SWEEP_SQL = f"""
WITH {sql.build_stage_ctes(cheap_cutoff=2.0, similarity_cutoff=3.0)},
grid AS (
    SELECT *, unnest([3, 4, 5, 6, 9, 12])::DOUBLE AS similarity_cutoff
    FROM (SELECT unnest([2, 2.5, 3])::DOUBLE AS cheap_cutoff)),
passed AS (
    SELECT * FROM qualified
    JOIN grid ON cheap_score > cheap_cutoff AND similarity > similarity_cutoff)
SELECT cheap_cutoff, similarity_cutoff, count(listing_id) AS matched_listings,
       count(DISTINCT product_id) AS matched_products
FROM grid LEFT JOIN {sql.winners("passed", "cheap_cutoff", "similarity_cutoff")}
USING (cheap_cutoff, similarity_cutoff) GROUP BY ALL"""

TOKEN_THRESHOLD_SWEEP_SQL = f"WITH usual AS MATERIALIZED {sql.matches()} " + " UNION ALL ".join(
    f"""SELECT {percent} AS token_percent, count(here.product_id) AS matched_listings,
               count(*) FILTER (usual.product_id IS NULL) AS gained,
               count(*) FILTER (here.product_id IS NULL) AS lost,
               count(*) FILTER (here.product_id <> usual.product_id) AS moved
        FROM {sql.matches(rule=sql.documented_rule(percent))} AS here
        FULL JOIN usual USING (listing_id)""" for percent in (70, 80, 90)
)

MATCH_RULE_DIFF_SQL = f"""
SELECT listing_id, documented.product_id AS documented_product_id,
       as_written.product_id AS as_written_product_id,
       CASE WHEN as_written_product_id IS NULL THEN 'documented_only'
            WHEN documented_product_id IS NULL THEN 'as_written_only'
            ELSE 'other_product' END AS difference
FROM {sql.matches()} AS documented
FULL JOIN {sql.matches(rule=sql.AS_WRITTEN_RULE)} AS as_written USING (listing_id)
WHERE documented.product_id IS DISTINCT FROM as_written.product_id"""

COVERAGE_BY_MAKER_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT *, matched_products / product_count AS product_coverage,
       matched_listings / nullif(listing_count, 0) AS listing_coverage
FROM (SELECT maker_key, product_count,
             (SELECT count(DISTINCT product_id) FROM best WHERE product_maker = maker_key)
                 AS matched_products,
             (SELECT count(DISTINCT listing_id) FROM candidate WHERE product_maker = maker_key)
                 AS listing_count,
             (SELECT count(*) FROM best WHERE product_maker = maker_key) AS matched_listings
      FROM (SELECT product_maker AS maker_key, count(*) AS product_count FROM stocked
            GROUP BY ALL))"""
