"""DuckDB reference SQL for the training data of models with an exactly specified fit."""

from shelfmatch.plans import sql
from shelfmatch.plans.quality.sql import LABELLED_PAIRS

CHEAP_TEST_OUTCOMES_SQL = f"""
WITH {sql.STAGE_CTES}
SELECT maker_in_maker, maker_in_title, model_in_title, family_in_title FROM candidate"""

LABELLED_EVIDENCE_SQL = f"""
WITH labelled AS MATERIALIZED (
    SELECT * FROM {LABELLED_PAIRS}
    JOIN {sql.usable_listings()} USING (listing_id)
    JOIN {sql.usable_products()} USING (product_id))
SELECT listing_id, product_id, is_match, similarity, COLUMNS('has_.*'), penalty < 0 AS has_penalty
FROM {sql.with_similarity("labelled")}"""
