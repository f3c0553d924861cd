"""DuckDB reference SQL defining the expected results of the recovery queries."""

from shelfmatch.plans import sql

TOP_CANDIDATES_SQL = f"""
WITH {sql.STAGE_CTES},
open_pair AS MATERIALIZED (SELECT * FROM candidate ANTI JOIN best USING (listing_id))
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, {sql.TIE_BREAK_ORDER})::INT
           AS candidate_rank,
       product_id, similarity
FROM {sql.with_similarity("open_pair")} QUALIFY candidate_rank <= 3"""

MATCH_BY_TITLE_MAKER_SQL = f"""
WITH stand_in AS MATERIALIZED (
    WITH {sql.STAGE_CTES}
    SELECT listing_id, title, title AS manufacturer
    FROM {sql.LISTINGS} ANTI JOIN candidate USING (listing_id))
SELECT listing_id, product_id, similarity FROM {sql.matches(listings="stand_in")}"""

CONFUSABLE_MODELS_SQL = f"""
WITH item AS MATERIALIZED (
    SELECT product_id, {sql.maker_key("manufacturer")} AS maker, {sql.tokens("model")} AS words,
           {sql.tokens("family")} AS family
    FROM products),
sibling AS (
    SELECT a.product_id, b.product_id AS other_product_id,
           a.family IS NOT DISTINCT FROM b.family AS same_family,
           a.words AS needle, b.words AS haystack
    FROM item a JOIN item b USING (maker) WHERE maker <> '' AND a.words <> b.words)
SELECT * EXCLUDE (share) FROM {sql.with_containment("sibling")} WHERE share = 1"""

NEAREST_MODEL_SQL = f"""
WITH {sql.STAGE_CTES},
piece AS (
    SELECT DISTINCT listing_id, unnest({sql.TITLE_NGRAMS}) AS piece
    FROM offered ANTI JOIN best USING (listing_id)),
tried AS MATERIALIZED (
    SELECT listing_id, product_id, code, piece
    FROM (SELECT *, array_to_string(model_tokens, '') AS code FROM candidate)
    JOIN piece USING (listing_id)
    WHERE 5 * abs(length(code) - length(piece)) <= greatest(length(code), length(piece))),
measured AS MATERIALIZED (
    SELECT *, {sql.relative_distance("code", "piece")} AS relative_distance
    FROM (SELECT DISTINCT code, piece FROM tried))
SELECT listing_id, product_id, relative_distance
FROM tried JOIN measured USING (code, piece) WHERE relative_distance <= 0.2
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY relative_distance, length(code) DESC, product_id) = 1"""

CATALOG_GAPS_SQL = f"""
WITH mention AS (
    SELECT DISTINCT listing_id, {sql.maker_key("manufacturer")} AS listing_maker,
           unnest({sql.tokens("title")}) AS code
    FROM {sql.LISTINGS} ANTI JOIN {sql.matches()} USING (listing_id)),
known AS (
    SELECT {sql.maker_key("manufacturer")} AS product_maker,
           unnest(list_append({sql.tokens("model")}, {sql.code("model")})) AS code
    FROM products)
SELECT product_maker, code, count(*) AS listing_count, min(listing_id) AS first_listing_id
FROM mention JOIN {sql.blocks(sql.LISTING_MAKERS, sql.PRODUCT_MAKERS)} USING (listing_maker)
ANTI JOIN known USING (product_maker, code)
WHERE regexp_matches(code, '^[a-z].*[0-9]') GROUP BY ALL HAVING count(*) >= 3"""

WEIGHTED_TOKEN_MATCH_SQL = f"""
WITH stocked AS MATERIALIZED {sql.usable_products()},
holds AS (
    SELECT DISTINCT product_id,
           unnest(maker_tokens || coalesce(family_tokens, []) || model_tokens) AS token
    FROM stocked),
weight AS (
    SELECT token, ln(1 + (SELECT count(*) FROM stocked) / count(*)) ** 2 AS mass
    FROM holds GROUP BY token),
product_term AS (
    SELECT *, sum(mass) OVER (PARTITION BY product_id) AS product_mass
    FROM holds JOIN weight USING (token)),
listing_term AS (
    SELECT listing_id, token, sum(mass) OVER (PARTITION BY listing_id) AS listing_mass
    FROM (SELECT DISTINCT listing_id, unnest({sql.tokens("title")}) AS token FROM listings)
    JOIN weight USING (token)),
pair AS (
    SELECT listing_id, product_id,
           sum(mass) / sqrt(min(listing_mass) * min(product_mass)) AS cosine,
           max(cosine) OVER (PARTITION BY listing_id) AS highest
    FROM listing_term JOIN product_term USING (token) GROUP BY listing_id, product_id)
SELECT listing_id, min(product_id) AS product_id, max(cosine) AS cosine
FROM pair WHERE highest >= 0.75 - 1e-9 AND cosine >= highest - 1e-9 GROUP BY listing_id"""
