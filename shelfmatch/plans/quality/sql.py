"""DuckDB reference SQL defining the expected results of the quality queries."""

from shelfmatch.plans import sql
from shelfmatch.plans.matching.sql import BEST_PRODUCT_SQL
from shelfmatch.plans.recovery.sql import MATCH_BY_TITLE_MAKER_SQL, NEAREST_MODEL_SQL

REVIEW_CONSENSUS_SQL = """
SELECT listing_id, product_id, count(*) AS votes,
       count(*) FILTER (verdict = 'match') AS match_votes,
       if(2 * match_votes = votes, NULL, 2 * match_votes > votes) AS is_match
FROM match_reviews WHERE verdict IS NOT NULL GROUP BY listing_id, product_id"""

VERDICT_AGREEMENT_SQL = """
SELECT reviewer, count(*) AS votes, count(*) FILTER (others <> 0) AS compared_votes,
       count(*) FILTER (others * if(verdict = 'match', 1, -1) > 0) AS agreeing_votes,
       agreeing_votes / nullif(compared_votes, 0) AS agreement
FROM (SELECT *, (SELECT sum(if(b.verdict = 'match', 1, -1)) FROM match_reviews b
                 WHERE b.listing_id = a.listing_id AND b.product_id = a.product_id
                   AND b.reviewer <> a.reviewer AND b.verdict IS NOT NULL) AS others
      FROM match_reviews a WHERE verdict IS NOT NULL)
GROUP BY reviewer"""

LABELLED_PAIRS = f"""(
    SELECT listing_id, product_id, is_match FROM ({REVIEW_CONSENSUS_SQL})
    SEMI JOIN {sql.usable_listings()} USING (listing_id)
    SEMI JOIN {sql.usable_products()} USING (product_id)
    WHERE is_match IS NOT NULL)"""

MATCH_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS token_rule,
               count(similarity) FILTER (is_match) AS true_positives,
               count(similarity) FILTER (NOT is_match) AS false_positives,
               count(*) FILTER (similarity IS NULL AND is_match) AS false_negatives,
               count(*) FILTER (similarity IS NULL AND NOT is_match) AS true_negatives,
               true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
               true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
        FROM {LABELLED_PAIRS} LEFT JOIN {sql.matches(rule=rule)} USING (listing_id, product_id)"""
    for name, rule in {
        "documented": sql.DOCUMENTED_RULE,
        "as_written": sql.AS_WRITTEN_RULE,
    }.items()
)

_SQL_BY_MATCH_PASS = {
    "main": BEST_PRODUCT_SQL,
    "title_maker": MATCH_BY_TITLE_MAKER_SQL,
    "nearest_model": NEAREST_MODEL_SQL,
}

MATCH_QUALITY_BY_PASS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS match_pass, count(found) AS predicted,
               count(found) FILTER (is_match) AS true_positives,
               true_positives / nullif(predicted, 0) AS match_precision,
               true_positives / nullif(count(*) FILTER (is_match), 0) AS match_recall
        FROM {LABELLED_PAIRS}
        LEFT JOIN (SELECT *, true AS found FROM ({matches_sql})) USING (listing_id, product_id)"""
    for name, matches_sql in _SQL_BY_MATCH_PASS.items()
)

PRECISION_RECALL_BY_CUTOFF_SQL = f"""
WITH {sql.build_stage_ctes(similarity_cutoff=0.0)},
label AS MATERIALIZED {LABELLED_PAIRS},
grid AS (SELECT unnest(range(31)) / 2 AS similarity_cutoff),
passed AS (SELECT * FROM qualified JOIN grid ON similarity > similarity_cutoff),
judged AS (
    SELECT * FROM {sql.winners("passed", "similarity_cutoff")}
    JOIN label USING (listing_id, product_id))
SELECT *, true_positives / nullif(predicted, 0) AS match_precision,
       true_positives / (SELECT nullif(count(*), 0) FROM label WHERE is_match) AS match_recall
FROM (SELECT similarity_cutoff, count(is_match) AS predicted,
             count(*) FILTER (is_match) AS true_positives
      FROM grid LEFT JOIN judged USING (similarity_cutoff) GROUP BY ALL)"""

BLOCKING_QUALITY_SQL = f"""
WITH {sql.STAGE_CTES},
truth AS MATERIALIZED (SELECT * FROM {LABELLED_PAIRS} WHERE is_match),
kept AS (
    SELECT 'equal_maker' AS scheme, listing_id, product_id
    FROM offered JOIN stocked ON listing_maker = product_maker AND product_maker <> ''
    UNION ALL SELECT 'fuzzy_maker', listing_id, product_id FROM candidate
    UNION ALL SELECT 'cheap_score', listing_id, product_id FROM cheap)
SELECT scheme, count(listing_id) AS pair_count,
       count(listing_id)
        / nullif((SELECT count(*) FROM offered) * (SELECT count(*) FROM stocked), 0) AS pair_share,
       count(is_match) AS true_pairs_kept,
       count(is_match) / (SELECT nullif(count(*), 0) FROM truth) AS completeness
FROM (SELECT unnest(['equal_maker', 'fuzzy_maker', 'cheap_score']) AS scheme)
LEFT JOIN kept USING (scheme) LEFT JOIN truth USING (listing_id, product_id) GROUP BY scheme"""
