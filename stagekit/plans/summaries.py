"""Business summaries of the valid order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import normalized_name, row_fingerprint
from stagekit.operators.checks import lookup_join
from stagekit.operators.skew import HOT_KEY_BUCKETS
from stagekit.plans.extracts import MEASURES, Extracts


def _rows_once(df: DataFrame, *columns) -> DataFrame:
    """``columns`` of the rows that differ in any column; only row fingerprints are compared."""
    return df.select(*columns, row_fingerprint(df.columns).alias("__row")).dropDuplicates(["__row"]).drop("__row")


def sales_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity, revenue, cost and returned quantity per ship month and retailer country.

    Counts order lines with four finite, positive measures and an order header. Their retailer is
    the one with the smallest code whose name equals a name on the order's headers, without regard
    to case and outer blanks; the country is NULL without one. A returned item counts once per
    group that has its order line. Exact repeats of rows change nothing.
    """
    x = Extracts(spark, root)
    finite = [F.col(m).isNotNull() & ~F.isnan(F.col(m).cast("double")) & (F.col(m) > 0) & (F.col(m) < float("inf")) for m in MEASURES]
    lines = x["order_details"].where(finite[0] & finite[1] & finite[2] & finite[3] & F.col("order_number").isNotNull())
    lines = _rows_once(lines, "order_number", "order_detail_code", "quantity", "unit_cost", "unit_sale_price", F.trunc("ship_date", "month").alias("month"))

    names = x["retailer"].groupBy(normalized_name("retailer_name").alias("name")).agg(F.min(F.struct("retailer_code", "country_code")).alias("retailer"))
    headers = x["order_header"].where("order_number is not null").select("order_number", normalized_name("retailer_name").alias("name")).distinct()
    orders = lookup_join(headers, names, "name", "name", HOT_KEY_BUCKETS).groupBy("order_number").agg(F.min("retailer")["country_code"].alias("country_code"))
    placed = lines.join(orders, "order_number")

    sold = placed.groupBy("month", "country_code").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_sale_price")).alias("revenue"), F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
    )
    returned = _rows_once(x["returned_item"].where("order_detail_code is not null"), "order_detail_code", "return_quantity")
    returned = returned.groupBy("order_detail_code").agg(F.sum("return_quantity").alias("returned_quantity"))
    back = placed.select("month", "country_code", "order_detail_code").distinct().join(returned, "order_detail_code")
    back = back.groupBy("month", "country_code").agg(F.sum("returned_quantity").alias("returned_quantity"))
    # Every group of ``back`` is one of ``sold`` too; adding rows up also matches groups with NULLs.
    both = sold.unionByName(back, allowMissingColumns=True).groupBy("month", "country_code")
    return both.agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.coalesce(F.sum("returned_quantity"), F.lit(0)).alias("returned_quantity"),
    )


SALES_BY_COUNTRY_MONTH_SQL = r"""
WITH names AS (SELECT DISTINCT retailer_code, country_code, lower(regexp_replace(retailer_name, '^\s+|\s+$', '', 'g')) AS name FROM retailer),
orders AS (
  SELECT h.order_number, min(n.retailer_code) AS code
  FROM order_header h LEFT JOIN names n ON n.name = lower(regexp_replace(h.retailer_name, '^\s+|\s+$', '', 'g'))
  WHERE h.order_number IS NOT NULL GROUP BY h.order_number),
placed AS (
  SELECT CAST(date_trunc('month', d.ship_date) AS DATE) AS month,
         (SELECT any_value(r.country_code) FROM retailer r WHERE r.retailer_code = o.code) AS country_code, d.*
  FROM (SELECT DISTINCT * FROM order_details) d JOIN orders o USING (order_number)
  WHERE quantity > 0 AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0
    AND isfinite(unit_cost) AND isfinite(unit_price) AND isfinite(unit_sale_price)),
back AS (
  SELECT p.month, p.country_code, sum(r.return_quantity) AS returned
  FROM (SELECT DISTINCT month, country_code, order_detail_code FROM placed) p JOIN (SELECT DISTINCT * FROM returned_item) r USING (order_detail_code)
  GROUP BY ALL)
SELECT p.month, p.country_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, sum(quantity * unit_sale_price) AS revenue,
       sum(quantity * unit_cost) AS cost, CAST(coalesce(any_value(b.returned), 0) AS BIGINT) AS returned_quantity
FROM placed p LEFT JOIN back b ON b.month IS NOT DISTINCT FROM p.month AND b.country_code IS NOT DISTINCT FROM p.country_code
GROUP BY p.month, p.country_code
"""
