"""Quality reports on order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import normalized_name
from stagekit.operators.checks import all_null_rows, null_key_rows, orphan_rows
from stagekit.operators.keys import duplicate_keys, key_counts as _key_counts, repeat_conflicts
from stagekit.operators.lookups import checked_broadcast
from stagekit.operators.skew import HOT_KEY_BUCKETS
from stagekit.plans.extracts import Extracts


def header_null_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers without an order number."""
    return null_key_rows(Extracts(spark, root)["order_header"], "order_number")


HEADER_NULL_NUMBERS_SQL = "SELECT * FROM order_header WHERE order_number IS NULL"


def header_all_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with order number, retailer name and order date all missing."""
    return all_null_rows(Extracts(spark, root)["order_header"], ["order_number", "retailer_name", "order_date"])


HEADER_ALL_NULL_ROWS_SQL = "SELECT * FROM order_header WHERE order_number IS NULL AND retailer_name IS NULL AND order_date IS NULL"


def header_duplicate_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers (NULL as one group) in more than one header row, with their row counts."""
    return duplicate_keys(Extracts(spark, root)["order_header"], ["order_number"])


HEADER_DUPLICATE_NUMBERS_SQL = "SELECT order_number, count(*) AS count FROM order_header GROUP BY order_number HAVING count(*) > 1"


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Header rows per order number, NULL numbers as one group."""
    return _key_counts(Extracts(spark, root)["order_header"], ["order_number"])


KEY_COUNTS_SQL = "SELECT order_number, count(*) AS count FROM order_header GROUP BY order_number"


def header_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order numbers with their row count, distinct rows and whether the rows differ."""
    h = Extracts(spark, root)["order_header"].where(F.col("order_number").isNotNull())
    return repeat_conflicts(h, ["order_number"]).withColumn("conflicting", F.col("distinct_rows") > 1)


HEADER_DUPLICATE_CONFLICTS_SQL = """
SELECT order_number, sum(c) AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT order_number, retailer_name, retailer_site_code, sales_staff_code, order_date, order_method_code, count(*) AS c
      FROM order_header WHERE order_number IS NOT NULL GROUP BY ALL)
GROUP BY order_number HAVING sum(c) > 1
"""


def header_unknown_method(spark: SparkSession, root: str) -> DataFrame:
    """Order headers whose order method code is not in the order method lookup (NULL reported)."""
    x = Extracts(spark, root)
    methods = checked_broadcast(x["order_method"].select("order_method_code"))
    return orphan_rows(x["order_header"], methods, "order_method_code")


HEADER_UNKNOWN_METHOD_SQL = """
SELECT * FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_method m WHERE m.order_method_code = h.order_method_code)
"""


def header_unknown_retailer(spark: SparkSession, root: str) -> DataFrame:
    """Order headers whose retailer name matches no retailer, ignoring case and surrounding blanks.

    A few retailers place a large share of all orders, so headers are spread over salt buckets
    for the join.
    """
    x = Extracts(spark, root)
    h = x["order_header"]
    names = x["retailer"].select(normalized_name("retailer_name").alias("__name"))
    return orphan_rows(h, names, normalized_name("retailer_name"), "__name", salt_buckets=HOT_KEY_BUCKETS)


HEADER_UNKNOWN_RETAILER_SQL = r"""
SELECT * FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM retailer r
                  WHERE lower(regexp_replace(r.retailer_name, '^\s+|\s+$', '', 'g'))
                      = lower(regexp_replace(h.retailer_name, '^\s+|\s+$', '', 'g')))
"""


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with a number that no order line refers to."""
    x = Extracts(spark, root)
    h = x["order_header"].where(F.col("order_number").isNotNull())
    return orphan_rows(h, x["order_details"], "order_number")


ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM order_header h WHERE order_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_number = h.order_number)
"""
