"""DuckDB statements for the corpus queries that can be fully expressed in SQL."""

DECONTAMINATION_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL SELECT NULL, item_id, true, text FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM numbered WHERE is_item AND width > 0
),
onward AS (
    SELECT * EXCLUDE word, list(word) OVER next_13 AS run
    FROM (
        SELECT row_id, item_id, is_item, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM numbered
    )
    WINDOW next_13 AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
),
windows AS MATERIALIZED (
    SELECT row_id, item_id, is_item, start, width, array_to_string(run[1 : width], ' ') AS gram
    FROM onward JOIN widths ON width <= len(run) AND (NOT is_item OR width = least(size, 13))
),
hits AS (
    SELECT own.row_id, item.item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM windows own JOIN windows item USING (gram)
    WHERE item.is_item AND NOT own.is_item
)
SELECT
    doc_id,
    any_value(size) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(
        string_agg(DISTINCT hits.item_id::VARCHAR, ',' ORDER BY hits.item_id::VARCHAR), ''
    )) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_id, doc_id, len(words) AS size FROM numbered WHERE NOT is_item)
LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id
"""
