"""DuckDB reference SQL for the lines that the scans must accept and reject."""

from shelfmatch.plans import sql


def _parse_json_lines_sql(table: str, required: list[str], optional: list[str]) -> str:
    """Build a subquery that extracts each line's JSON fields and reports errors in ``fault``.

    Explicitly rejects NaN and trailing commas such as ``[1,]``, which DuckDB would accept.
    """
    fields = ", ".join(
        f"""document ->> '$."{key}"' AS "{key}" """ for key in required + optional
    )
    json_type_sql = """coalesce(json_type(document, '$."{}"'), 'NULL')""".format
    type_mismatches = [f"{json_type_sql(key)} <> 'VARCHAR'" for key in required]
    type_mismatches += [
        f"{json_type_sql(key)} NOT IN ('VARCHAR', 'NULL')" for key in optional
    ]
    return rf"""(
    SELECT line_id, file_name, line_text, {fields},
           CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {" OR ".join(type_mismatches)} THEN 'bad_field' END AS fault
    FROM (SELECT *, regexp_replace(line_text, '"(\\.|[^"\\])*"', '""', 'g') AS outline,
                 if(json_valid(line_text) AND NOT regexp_matches(outline, '(?i),\s*[\]}}]|nan|inf'),
                    line_text, NULL) AS document
          FROM {table}))"""


_PRODUCT_KEYS = ["product_name", "manufacturer", "model", "announced-date"]
_LISTING_KEYS = ["title", "manufacturer", "currency", "price"]

_VALIDATED_PRODUCTS = f"""(
    SELECT *, "announced-date" AS date_text, {sql.parse_utc_timestamp("date_text")} AS announced,
           coalesce(fault, if(announced IS NULL, 'bad_date', NULL)) AS reason
    FROM {_parse_json_lines_sql("product_lines", _PRODUCT_KEYS, ["family"])})"""

_VALIDATED_LISTINGS = f"""(
    SELECT *, coalesce(fault, CASE WHEN decimals IS NULL THEN 'bad_currency'
                                   WHEN amount IS NULL THEN 'bad_price' END) AS reason
    FROM {sql.with_parsed_amount(_parse_json_lines_sql("listing_lines", _LISTING_KEYS, []))})"""

PRODUCT_SCAN_SQL = f"""
SELECT line_id, product_name, manufacturer, model, family, announced
FROM {_VALIDATED_PRODUCTS} WHERE reason IS NULL"""

LISTING_SCAN_SQL = f"""
SELECT line_id, title, manufacturer, currency, amount
FROM {_VALIDATED_LISTINGS} WHERE reason IS NULL"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT 'products' AS source, line_id, file_name, line_text, reason
FROM {_VALIDATED_PRODUCTS} WHERE reason <> 'blank'
UNION ALL
SELECT 'listings', line_id, file_name, line_text, reason
FROM {_VALIDATED_LISTINGS} WHERE reason <> 'blank'"""
