"""DuckDB reference SQL for the clustering queries."""

from shelfmatch.plans import sql
from shelfmatch.plans.ingest.sql import PRODUCT_SCAN_SQL

# Connected components over vertices `item` and symmetric edges `link`, labeled by minimum `id`.
_CLUSTERS_CTE = """
reach(id, relative) AS (
    SELECT id, id FROM item UNION SELECT id, b FROM reach JOIN link ON relative = a),
cluster AS (
    SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT id, min(relative) AS cluster_id FROM reach GROUP BY id))"""

MAKER_ALIAS_CLUSTERS_SQL = f"""
WITH RECURSIVE item AS MATERIALIZED (
    SELECT coalesce(listing_maker, product_maker) AS id, product_count, listing_count
    FROM {sql.LISTING_MAKERS} FULL JOIN {sql.PRODUCT_MAKERS} ON listing_maker = product_maker),
link AS MATERIALIZED (
    SELECT a, b FROM (SELECT id AS a FROM item)
    JOIN (SELECT id AS b FROM item) ON length(b) BETWEEN length(a) - 2 AND length(a) + 2
    WHERE {sql.edits("a", "b")} <= least(2, greatest(length(a), length(b)) // 5)),
{_CLUSTERS_CTE}
SELECT id AS maker_key,
       first_value(id) OVER (PARTITION BY cluster_id
           ORDER BY product_count DESC NULLS LAST, listing_count DESC NULLS LAST, id
       ) AS standard_maker,
       cluster_size
FROM cluster JOIN item USING (id)"""


def duplicate_clusters_sql(products: str) -> str:
    """Build SQL that assigns each ``product_id`` in a catalog table to its duplicate cluster."""
    return f"""
WITH RECURSIVE item AS MATERIALIZED (
    SELECT product_id AS id, {sql.maker_key("manufacturer")} AS maker,
           {sql.code("product_name")} AS name, {sql.code("model")} AS model,
           {sql.code("family")} AS family
    FROM {products}),
link AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM item x JOIN item y USING (maker, name)
    WHERE maker <> '' AND name <> ''
    UNION
    SELECT x.id, y.id FROM item x JOIN item y USING (maker, model)
    WHERE maker <> '' AND model <> ''
      AND ('' IN (x.family, y.family) OR {sql.relative_distance("x.family", "y.family")} <= 0.2)),
{_CLUSTERS_CTE}
SELECT id AS product_id, cluster_id, cluster_size FROM cluster"""


PRODUCT_DUPLICATE_CLUSTERS_SQL = duplicate_clusters_sql("products")

REPOST_CLUSTERS_SQL = f"""
WITH RECURSIVE item AS MATERIALIZED (
    SELECT listing_id AS id, {sql.maker_key("manufacturer")} AS maker, currency, amount,
           nullif({sql.normalize("title")}, '') AS wording
    FROM {sql.OFFERS}),
link AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM item x JOIN item y USING (maker, currency, amount)
    WHERE CASE WHEN x.wording = y.wording THEN true
               ELSE {sql.relative_distance("x.wording", "y.wording")} <= 0.1 END),
{_CLUSTERS_CTE}
SELECT id AS listing_id, cluster_id, cluster_size FROM cluster WHERE cluster_size > 1"""

_MAKER_AND_CODE_COLUMNS = f"""{sql.maker_key("manufacturer")} AS maker,
    {sql.code("family")} || {sql.code("model")} AS code"""

# Candidate pairs for one-to-one linking, in processing order. SQL cannot express the greedy step.
LINKABLE_PAIRS_SQL = f"""
SELECT * FROM (
    SELECT line_id, product_id, {sql.relative_distance("x.code", "y.code")} AS relative_distance
    FROM (SELECT line_id, {_MAKER_AND_CODE_COLUMNS} FROM ({PRODUCT_SCAN_SQL})) x
    JOIN (SELECT product_id, {_MAKER_AND_CODE_COLUMNS} FROM products
          WHERE product_name IS NOT NULL AND model IS NOT NULL) y USING (maker)
    WHERE '' NOT IN (maker, x.code, y.code))
WHERE relative_distance <= 0.25 ORDER BY relative_distance, line_id, product_id"""
