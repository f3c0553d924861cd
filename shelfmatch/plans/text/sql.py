"""DuckDB reference SQL defining the expected results of the text queries."""

from shelfmatch.plans import sql

NORMALIZE_LISTINGS_SQL = f"""
SELECT listing_id, {sql.normalize("title")} AS title_norm,
       {sql.normalize("manufacturer")} AS manufacturer_norm, currency, price
FROM {sql.LISTINGS}"""

NORMALIZE_PRODUCTS_SQL = f"""
SELECT product_id, {sql.lowercase("product_name")} AS name_lower,
       {sql.normalize("manufacturer")} AS manufacturer_norm,
       {sql.normalize("model")} AS model_norm, {sql.normalize("family")} AS family_norm,
       announced_date
FROM products"""

TOKENIZE_TITLES_SQL = f"""
SELECT listing_id, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS token
FROM (SELECT listing_id, {sql.tokens("title")} AS words FROM {sql.LISTINGS})"""

PRODUCT_PHRASES_SQL = f"""
WITH field AS (
    SELECT product_id, {sql.tokens("manufacturer")} AS maker, {sql.tokens("family")} AS family,
           {sql.tokens("model")} AS model
    FROM products WHERE manufacturer IS NOT NULL AND products.model IS NOT NULL),
phrase AS (
    SELECT product_id, 'maker_model' AS kind, maker || model AS words FROM field
    UNION ALL
    SELECT product_id, unnest(['maker_family', 'maker_family_model', 'family_model']),
           unnest([maker || family, maker || family || model, family || model])
    FROM field WHERE family IS NOT NULL)
SELECT product_id, kind, coalesce(array_to_string(words, ' '), '') AS phrase,
       len(words)::INT AS token_count, words = [] AS is_empty
FROM phrase"""

_SEARCHES = f"""(
    SELECT pair_id, {sql.tokens("left_text")} AS needle, {sql.tokens("right_text")} AS haystack
    FROM text_pairs)"""

WINDOW_CONTAINMENT_SQL = f"""
SELECT pair_id, documented.share AS documented_score, as_written.share AS as_written_score
FROM {sql.with_containment(_SEARCHES)} AS documented
JOIN {sql.with_containment(_SEARCHES, sql.AS_WRITTEN_RULE)} AS as_written USING (pair_id)"""

LCS_LENGTH_SQL = f"""
SELECT pair_id, CASE WHEN left_text || right_text IS NOT NULL
                     THEN {sql.common_length("left_text", "right_text")} END::INT AS common_length
FROM text_pairs"""

_RELATIVE_DISTANCE = sql.relative_distance("left_text", "right_text")

EDIT_DISTANCE_SQL = f"""
SELECT pair_id, ({sql.edits("left_text", "right_text")})::INT AS edits,
       {_RELATIVE_DISTANCE} AS relative_distance
FROM text_pairs"""

BOUNDED_DISTANCE_SQL = f"""
SELECT pair_id, if(gap > 0.6, gap, {_RELATIVE_DISTANCE}) AS distance, gap > 0.6 AS is_bound
FROM (SELECT *, {sql.utf16_length("left_text")} AS a, {sql.utf16_length("right_text")} AS b,
             abs(a - b) / nullif(greatest(a, b), 0) AS gap
      FROM text_pairs)"""

FUZZY_EQUAL_SQL = f"""
SELECT pair_id,
       list_min([t FOR t IN [left_threshold, right_threshold] IF NOT isnan(t)]) AS threshold,
       coalesce({_RELATIVE_DISTANCE} <= threshold, false) AS is_equal
FROM text_pairs"""
