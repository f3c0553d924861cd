"""DuckDB reference SQL for the curation jobs."""

from shelfmatch.plans import sql
from shelfmatch.plans.clusters.sql import duplicate_clusters_sql
from shelfmatch.plans.ingest.sql import PRODUCT_SCAN_SQL

_FIELDS = ("product_name", "manufacturer", "model", "family")
_RECORD_COLUMNS = ", ".join(_FIELDS)


def _most_frequent_value_sql(field: str) -> str:
    return f"""(
    SELECT {field} FROM member WHERE cluster_id = total.cluster_id AND {sql.code(field)} <> ''
    GROUP BY {field} ORDER BY count(*) DESC, min(product_id) LIMIT 1) AS {field}"""


MASTER_CATALOG_JOB_SQL = f"""
WITH pool AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY source <> 'products', record_id) AS product_id, * FROM (
        SELECT 'products' AS source, product_id AS record_id, {_RECORD_COLUMNS},
               {sql.parse_utc_timestamp("announced_date")} AS announced
        FROM products
        UNION ALL
        SELECT 'product_lines', line_id, {_RECORD_COLUMNS}, announced FROM ({PRODUCT_SCAN_SQL}))),
member AS MATERIALIZED (SELECT * FROM pool JOIN ({duplicate_clusters_sql("pool")}) USING (product_id)),
total AS (
    SELECT cluster_id, arg_min(source, product_id) AS master_source,
           arg_min(record_id, product_id) AS master_record_id, count(*) AS record_count,
           min(announced) AS earliest
    FROM member GROUP BY cluster_id),
master AS (
    SELECT * EXCLUDE (earliest), {", ".join(map(_most_frequent_value_sql, _FIELDS))}, earliest AS announced
    FROM total)
SELECT source, record_id, master.* EXCLUDE (cluster_id)
FROM member JOIN master USING (cluster_id)"""

REVIEWED_MATCH_JOB_SQL = f"""
WITH {sql.STAGE_CTES},
offer AS MATERIALIZED (
    SELECT listing_id, dense_rank() OVER (ORDER BY title, manufacturer) AS offer_no
    FROM {sql.LISTINGS} SEMI JOIN offered USING (listing_id)),
vote AS MATERIALIZED (
    SELECT offer_no, product_id, verdict
    FROM match_reviews JOIN offer USING (listing_id) SEMI JOIN stocked USING (product_id)
    WHERE verdict IS NOT NULL),
tally AS (
    SELECT offer_no, product_id, count(*) AS votes, count_if(verdict = 'match') AS ayes
    FROM vote GROUP BY ALL),
confirmed AS (
    SELECT offer_no, first(product_id ORDER BY ayes DESC, product_id) AS product_id
    FROM tally WHERE ayes > votes / 2 GROUP BY offer_no),
accessory AS (
    SELECT offer_no, count_if(verdict = 'accessory') > count(*) / 2 AS is_accessory
    FROM vote GROUP BY offer_no),
allowed AS (
    SELECT * FROM qualified JOIN offer USING (listing_id)
    ANTI JOIN (FROM tally WHERE ayes < votes / 2) USING (offer_no, product_id)),
decided AS (
    SELECT listing_id,
           coalesce(confirmed.product_id, if(is_accessory, NULL, spared.product_id)) AS product_id,
           best.product_id AS auto_product_id,
           CASE WHEN confirmed.product_id IS NOT NULL THEN 'confirmed'
                WHEN is_accessory THEN 'accessory' ELSE 'scored' END AS basis
    FROM offer LEFT JOIN confirmed USING (offer_no) LEFT JOIN accessory USING (offer_no)
    LEFT JOIN best USING (listing_id)
    LEFT JOIN {sql.winners("allowed")} AS spared USING (listing_id))
SELECT * FROM decided WHERE coalesce(product_id, auto_product_id) IS NOT NULL"""

POINT_IN_TIME_MATCH_JOB_SQL = f"""
WITH edit AS MATERIALIZED (
    SELECT DISTINCT * FROM product_changes WHERE change_type IN ('upsert', 'delete')),
edition AS MATERIALIZED (
    SELECT row_number() OVER () AS edition_no, * FROM (
        SELECT product_id, {_RECORD_COLUMNS}, change_id FROM edit WHERE change_type = 'upsert'
        UNION ALL
        SELECT product_id, {_RECORD_COLUMNS}, NULL FROM products)),
{sql.build_stage_ctes(products="(SELECT * REPLACE (edition_no AS product_id) FROM edition)")},
sighting AS (SELECT listing_id, coalesce(seen_at, received_at) AS moment FROM {sql.LISTINGS}),
dated AS (
    SELECT qualified.* REPLACE (edition.product_id AS product_id), change_id, moment
    FROM qualified JOIN sighting USING (listing_id)
    JOIN edition ON qualified.product_id = edition_no),
in_force AS (
    SELECT * FROM dated WHERE change_id IS NOT DISTINCT FROM (
        SELECT edit.change_id FROM edit
        WHERE edit.product_id = dated.product_id AND changed_at <= moment
        ORDER BY changed_at DESC, edit.change_id DESC LIMIT 1))
SELECT listing_id, product_id, similarity, product_name, change_id, (
    SELECT min(changed_at) FROM edit
    WHERE edit.product_id = winner.product_id AND changed_at > moment) AS valid_until
FROM {sql.winners("in_force")} AS winner"""
