"""Quality reports on monthly inventory levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import trim_blanks
from stagekit.operators.checks import null_key_rows, orphan_rows
from stagekit.operators.keys import repeat_conflicts
from stagekit.operators.lookups import checked_broadcast
from stagekit.plans.extracts import Extracts

GRAIN = ("inventory_year", "inventory_month", "warehouse_branch_code", "product_number")


def inventory_null_year(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows without a year."""
    return null_key_rows(Extracts(spark, root)["inventory_levels"], "inventory_year")


INVENTORY_NULL_YEAR_SQL = "SELECT * FROM inventory_levels WHERE inventory_year IS NULL"


def inventory_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows whose product number is not in the raw product extract."""
    x = Extracts(spark, root)
    return orphan_rows(x["inventory_levels"], x["product"], "product_number")


INVENTORY_ORPHAN_PRODUCTS_SQL = """
SELECT * FROM inventory_levels i
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_number = i.product_number)
"""


def inventory_duplicate_grain(spark: SparkSession, root: str) -> DataFrame:
    """Grains (year, month, warehouse, product) in several rows, with rows and distinct rows."""
    inv = Extracts(spark, root)["inventory_levels"]
    return repeat_conflicts(inv, list(GRAIN), rows_name="rows", distinct_name="distinct_rows")


INVENTORY_DUPLICATE_GRAIN_SQL = """
SELECT inventory_year, inventory_month, warehouse_branch_code, product_number, sum(c) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM inventory_levels GROUP BY ALL)
GROUP BY inventory_year, inventory_month, warehouse_branch_code, product_number HAVING sum(c) > 1
"""


def inventory_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose closing stock differs from opening - shipped + additions, with the difference.

    The arithmetic is done in 64 bits, so sums of 32-bit stock figures cannot overflow.
    """
    inv = Extracts(spark, root)["inventory_levels"]
    parts = ("opening_inventory", "quantity_shipped", "additions", "closing_inventory")
    present = None
    for c in parts:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    def b(c: str):
        return F.col(c).cast("bigint")

    diff = b("closing_inventory") - (b("opening_inventory") - b("quantity_shipped") + b("additions"))
    return inv.where(present).withColumn("difference", diff).where(F.col("difference") != 0)


INVENTORY_BALANCE_CHECK_SQL = """
SELECT *, CAST(closing_inventory AS BIGINT) - (CAST(opening_inventory AS BIGINT) - quantity_shipped + additions) AS difference
FROM inventory_levels
WHERE opening_inventory IS NOT NULL AND quantity_shipped IS NOT NULL AND additions IS NOT NULL AND closing_inventory IS NOT NULL
  AND CAST(closing_inventory AS BIGINT) <> CAST(opening_inventory AS BIGINT) - quantity_shipped + additions
"""


def warehouse_branch_ids(warehouse: DataFrame) -> DataFrame:
    """Branch codes read as integers after trimming blanks; texts that are not integers are dropped."""
    ids = warehouse.select(trim_blanks("branch_code").try_cast("int").alias("branch_id"))
    return ids.where(F.col("branch_id").isNotNull())


def inventory_unknown_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows whose warehouse branch code matches no warehouse branch."""
    x = Extracts(spark, root)
    branches = checked_broadcast(warehouse_branch_ids(x["warehouse"]))
    return orphan_rows(x["inventory_levels"], branches, "warehouse_branch_code", "branch_id")


INVENTORY_UNKNOWN_WAREHOUSE_SQL = r"""
SELECT * FROM inventory_levels i
WHERE NOT EXISTS (SELECT 1 FROM warehouse w
                  WHERE TRY_CAST(regexp_replace(w.branch_code, '^\s+|\s+$', '', 'g') AS INTEGER) = i.warehouse_branch_code)
"""


def inventory_negative_stock(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows with a negative opening, shipped, added or closing quantity."""
    inv = Extracts(spark, root)["inventory_levels"]
    cols = ("opening_inventory", "quantity_shipped", "additions", "closing_inventory")
    cond = None
    for c in cols:
        cond = (F.col(c) < 0) if cond is None else cond | (F.col(c) < 0)
    return inv.where(cond)


INVENTORY_NEGATIVE_STOCK_SQL = """
SELECT * FROM inventory_levels
WHERE opening_inventory < 0 OR quantity_shipped < 0 OR additions < 0 OR closing_inventory < 0
"""


def inventory_shipments_vs_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month: stock shipped according to inventory versus quantity on order lines.

    Inventory's ``quantity_shipped`` is summed over warehouses; order lines with a positive
    quantity are summed by the month of their ship date. Both sides are aggregated before the
    full outer join, so each meets at most one row of the other. Rows where the two disagree
    (or one side is missing) are returned with the difference. Rows with a NULL year, month,
    product or ship date are left out.
    """
    x = Extracts(spark, root)
    inv = (
        x["inventory_levels"]
        .where(F.col("inventory_year").isNotNull() & F.col("inventory_month").isNotNull() & F.col("product_number").isNotNull())
        .groupBy(F.col("inventory_year").alias("year"), F.col("inventory_month").alias("month"), "product_number")
        .agg(F.sum(F.col("quantity_shipped").cast("bigint")).alias("inventory_shipped"))
    )
    lines = (
        x["order_details"]
        .where(F.col("ship_date").isNotNull() & (F.col("quantity") > 0))
        .groupBy(F.year("ship_date").alias("year"), F.month("ship_date").alias("month"), "product_number")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("lines_shipped"))
    )
    joined = inv.join(lines, ["year", "month", "product_number"], "full")
    diff = F.coalesce(F.col("inventory_shipped"), F.lit(0)) - F.coalesce(F.col("lines_shipped"), F.lit(0))
    return joined.withColumn("difference", diff.cast("bigint")).where(
        (F.col("difference") != 0) | F.col("inventory_shipped").isNull() | F.col("lines_shipped").isNull()
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "product_number", "inventory_shipped", "lines_shipped", "difference")


INVENTORY_SHIPMENTS_VS_LINES_SQL = """
WITH inv AS (
  SELECT inventory_year AS year, inventory_month AS month, product_number, sum(CAST(quantity_shipped AS BIGINT)) AS inventory_shipped
  FROM inventory_levels
  WHERE inventory_year IS NOT NULL AND inventory_month IS NOT NULL AND product_number IS NOT NULL
  GROUP BY 1, 2, 3),
lines AS (
  SELECT CAST(year(ship_date) AS INTEGER) AS year, CAST(month(ship_date) AS INTEGER) AS month, product_number,
         sum(CAST(quantity AS BIGINT)) AS lines_shipped
  FROM order_details WHERE ship_date IS NOT NULL AND quantity > 0 GROUP BY 1, 2, 3)
SELECT CAST(coalesce(i.year, l.year) AS INTEGER) AS year, CAST(coalesce(i.month, l.month) AS INTEGER) AS month,
       coalesce(i.product_number, l.product_number) AS product_number, i.inventory_shipped, l.lines_shipped,
       CAST(coalesce(i.inventory_shipped, 0) - coalesce(l.lines_shipped, 0) AS BIGINT) AS difference
FROM inv i FULL OUTER JOIN lines l ON i.year = l.year AND i.month = l.month AND i.product_number = l.product_number
WHERE coalesce(i.inventory_shipped, 0) <> coalesce(l.lines_shipped, 0) OR i.inventory_shipped IS NULL OR l.lines_shipped IS NULL
"""
