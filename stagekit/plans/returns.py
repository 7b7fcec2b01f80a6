"""Quality reports on returned items and the references from returns to order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.operators.checks import null_key_rows, orphan_rows, rows_with_parent
from stagekit.operators.lookups import checked_broadcast
from stagekit.plans.extracts import Extracts
from stagekit.plans.sales import CATALOG_RUN_TS, accepted_details
from stagekit.plans.staging import add_audit_columns

_PUBLISHED_LINE_SQL = """(SELECT d.order_detail_code FROM order_details d
   WHERE d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0
     AND EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number))"""


def return_null_codes(spark: SparkSession, root: str) -> DataFrame:
    """Returned items without a return code."""
    return null_key_rows(Extracts(spark, root)["returned_item"], "return_code")


RETURN_NULL_CODES_SQL = "SELECT * FROM returned_item WHERE return_code IS NULL"


def returns_without_detail(spark: SparkSession, root: str) -> DataFrame:
    """Returned items whose order detail code is not among the raw order lines (NULL reported)."""
    x = Extracts(spark, root)
    return orphan_rows(x["returned_item"], x["order_details"], "order_detail_code")


RETURNS_WITHOUT_DETAIL_SQL = """
SELECT * FROM returned_item r
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)
"""


def returns_with_detail(spark: SparkSession, root: str) -> DataFrame:
    """All returns minus the orphan returns (bag difference), i.e. returns with a raw order line.

    The bag difference of all rows minus the anti-join rows equals the semi join, which is how
    it is computed: one join, no regrouping of whole rows.
    """
    x = Extracts(spark, root)
    return rows_with_parent(x["returned_item"], x["order_details"], "order_detail_code")


RETURNS_WITH_DETAIL_SQL = """
SELECT * FROM returned_item r
WHERE EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)
"""


def published_line_codes(x: Extracts) -> DataFrame:
    """Detail codes of the lines the order-details job publishes (measure test and a header)."""
    lines = rows_with_parent(accepted_details(x), x["order_header"], "order_number")
    return lines.select("order_detail_code")


def returns_on_dropped_details(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose order line exists in the raw extract but was not published."""
    x = Extracts(spark, root)
    with_line = rows_with_parent(x["returned_item"], x["order_details"], "order_detail_code")
    return orphan_rows(with_line, published_line_codes(x), "order_detail_code")


RETURNS_ON_DROPPED_DETAILS_SQL = f"""
SELECT * FROM returned_item r
WHERE EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)
  AND NOT EXISTS (SELECT 1 FROM {_PUBLISHED_LINE_SQL} p WHERE p.order_detail_code = r.order_detail_code)
"""


def referential_closure(spark: SparkSession, root: str, run_ts=CATALOG_RUN_TS) -> DataFrame:
    """Returns whose order line was itself published, stamped for the valid zone."""
    x = Extracts(spark, root)
    kept = rows_with_parent(x["returned_item"], published_line_codes(x), "order_detail_code")
    return add_audit_columns(kept, "INTERNAL_DB", run_ts)


REFERENTIAL_CLOSURE_SQL = f"""
SELECT r.*, 'INTERNAL_DB' AS SOURCE_ID, TIMESTAMP '2025-01-01 06:00:00' AS DataDate, CAST(NULL AS DATE) AS UpdateDate
FROM returned_item r
WHERE EXISTS (SELECT 1 FROM {_PUBLISHED_LINE_SQL} p WHERE p.order_detail_code = r.order_detail_code)
"""


def return_quantity_exceeds_line(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose quantity exceeds the (largest) quantity of the order line they refer to."""
    x = Extracts(spark, root)
    line_qty = (
        x["order_details"].where(F.col("order_detail_code").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("order_detail_code").agg(F.max("quantity").alias("line_quantity"))
    )
    r = x["returned_item"]
    joined = r.join(line_qty, r["order_detail_code"] == line_qty["order_detail_code"])
    return joined.where(F.col("return_quantity") > F.col("line_quantity")).select(*[r[c] for c in r.columns], "line_quantity")


RETURN_QUANTITY_EXCEEDS_LINE_SQL = """
SELECT r.*, l.line_quantity FROM returned_item r
JOIN (SELECT order_detail_code, max(quantity) AS line_quantity FROM order_details
      WHERE order_detail_code IS NOT NULL AND quantity IS NOT NULL GROUP BY 1) l
  ON l.order_detail_code = r.order_detail_code
WHERE r.return_quantity > l.line_quantity
"""


def returns_before_ship(spark: SparkSession, root: str) -> DataFrame:
    """Returns dated before the first ship date of the order line they refer to."""
    x = Extracts(spark, root)
    first_ship = (
        x["order_details"].where(F.col("order_detail_code").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy("order_detail_code").agg(F.min("ship_date").alias("first_ship_date"))
    )
    r = x["returned_item"]
    joined = r.join(first_ship, r["order_detail_code"] == first_ship["order_detail_code"])
    return joined.where(F.col("return_date") < F.col("first_ship_date").cast("timestamp_ntz")).select(
        *[r[c] for c in r.columns], "first_ship_date"
    )


RETURNS_BEFORE_SHIP_SQL = """
SELECT r.*, l.first_ship_date FROM returned_item r
JOIN (SELECT order_detail_code, min(ship_date) AS first_ship_date FROM order_details
      WHERE order_detail_code IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1) l
  ON l.order_detail_code = r.order_detail_code
WHERE r.return_date < CAST(l.first_ship_date AS TIMESTAMP)
"""


def returns_unknown_reason(spark: SparkSession, root: str) -> DataFrame:
    """Returned items whose reason code is not in the return reason lookup (NULL reported)."""
    x = Extracts(spark, root)
    reasons = checked_broadcast(x["return_reason"].select("return_reason_code"))
    return orphan_rows(x["returned_item"], reasons, "return_reason_code")


RETURNS_UNKNOWN_REASON_SQL = """
SELECT * FROM returned_item r
WHERE NOT EXISTS (SELECT 1 FROM return_reason l WHERE l.return_reason_code = r.return_reason_code)
"""
