"""Published-table SQL: the valid-zone rows of each table job, stated over the landing extracts.

These statements describe what the staging jobs publish with the catalogue run timestamp; the
tests run them in DuckDB and compare them with the files the jobs write.
"""

from __future__ import annotations

from stagekit.plans.details import PUBLISHED_DETAILS_SQL

_AUDIT = "TIMESTAMP '2025-01-01 06:00:00' AS DataDate, CAST(NULL AS DATE) AS UpdateDate"


def _unchanged(table: str, label: str) -> str:
    return f"SELECT *, '{label}' AS SOURCE_ID, {_AUDIT} FROM {table}"


STAGE_COUNTRY_SQL = f"""
SELECT f[1] AS COUNTRY_CODE, replace(f[2], '"', '') AS COUNTRY_ID, replace(f[3], '"', '') AS COUNTRY_NAME,
       'LKP File' AS SOURCE_ID, {_AUDIT}
FROM (SELECT string_split(line, '|') AS f FROM country_lines) WHERE len(f) = 3
"""
STAGE_INVENTORY_LEVELS_SQL = _unchanged("inventory_levels", "INTERNAL_DB")
STAGE_ORDER_DETAILS_SQL = PUBLISHED_DETAILS_SQL
STAGE_ORDER_HEADER_SQL = _unchanged("order_header", "INTERNAL_DB")
STAGE_ORDER_METHOD_SQL = _unchanged("order_method", "LKP_File")
STAGE_PRODUCT_SQL = _unchanged("product", "INTERNAL_DB")
STAGE_PRODUCT_NAME_SQL = _unchanged("product_name_lookup", "LKP_File")
STAGE_RETAILER_SQL = _unchanged("retailer", "LKP_File")
STAGE_RETURN_ITEM_SQL = _unchanged("returned_item", "INTERNAL_DB")
STAGE_RETURN_REASON_SQL = _unchanged("return_reason", "LKP_File")
STAGE_WAREHOUSE_SQL = f"""
SELECT split_part(branch_code, chr(9), 1) AS branch_code, split_part(address1, chr(9), 1) AS address1, address2,
       split_part(city, chr(9), 1) AS city, prov_state, split_part(postal_zone, chr(9), 1) AS postal_zone,
       split_part(country_code, chr(9), 1) AS country_code,
       split_part(warehouse_branch_code, chr(9), 1) AS warehouse_branch_code,
       'LKP_File' AS SOURCE_ID, {_AUDIT}
FROM warehouse
"""

_PASS = "(d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0)"

STAGE_ALL_SQL = f"""
SELECT 'COUNTRY' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE len(string_split(line, '|')) = 3) AS BIGINT) AS rows_written FROM country_lines
UNION ALL SELECT 'INVENTORY_LEVELS', count(*), count(*) FROM inventory_levels
UNION ALL SELECT 'ORDER_DETAILS', (SELECT count(*) FROM order_details),
       (SELECT count(*) FROM order_details d JOIN order_header h ON h.order_number = d.order_number WHERE {_PASS})
UNION ALL SELECT 'ORDER_HEADER', count(*), count(*) FROM order_header
UNION ALL SELECT 'ORDER_METHOD', count(*), count(*) FROM order_method
UNION ALL SELECT 'PRODUCT', count(*), count(*) FROM product
UNION ALL SELECT 'PRODUCT_NAME', count(*), count(*) FROM product_name_lookup
UNION ALL SELECT 'RETAILER', count(*), count(*) FROM retailer
UNION ALL SELECT 'RETURN_ITEM', count(*), count(*) FROM returned_item
UNION ALL SELECT 'RETURN_REASON', count(*), count(*) FROM return_reason
UNION ALL SELECT 'WAREHOUSE', count(*), count(*) FROM warehouse
"""
