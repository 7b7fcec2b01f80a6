"""Product families: chains of base products resolved to their roots, and sales rolled up by family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.operators.checks import rows_with_parent
from stagekit.operators.graph import resolve_roots
from stagekit.plans.extracts import Extracts
from stagekit.plans.sales import accepted_details


def base_links(product: DataFrame) -> DataFrame:
    """One link per product number: its smallest non-null base product number."""
    return product.where(F.col("product_number").isNotNull()).groupBy("product_number").agg(
        F.min("base_product_number").alias("base_product_number")
    )


def product_roots(product: DataFrame) -> DataFrame:
    """Each distinct product number with the root of its base chain, depth and broken flag."""
    roots = resolve_roots(base_links(product), "product_number", "base_product_number")
    return roots.select("product_number", F.col("root").alias("root_product_number"), "depth", "broken")


def product_base_roots(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every product to the root of its chain of base products."""
    return product_roots(Extracts(spark, root)["product"])


def product_family_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Published order lines and quantity per root product family.

    Lines are first counted per product number, so the join to the roots sees one row per
    product however many lines a hot product has; unknown products and cycles form the NULL
    family.
    """
    x = Extracts(spark, root)
    lines = rows_with_parent(accepted_details(x), x["order_header"], "order_number")
    per_product = lines.groupBy("product_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )
    roots = product_roots(x["product"]).select(F.col("product_number").alias("__p"), "root_product_number")
    joined = per_product.join(roots, per_product["product_number"] == roots["__p"], "left")
    return joined.groupBy("root_product_number").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")
    )


# The walk stated as a recursive query: follow base links while they lead to an unvisited
# product, then classify the node where the walk ends.
PRODUCT_ROOTS_CTE = """
WITH RECURSIVE links AS (
  SELECT product_number AS p, min(base_product_number) AS b FROM product
  WHERE product_number IS NOT NULL GROUP BY product_number),
walk(start, cur, depth, path) AS (
  SELECT p, p, 0, [p] FROM links
  UNION ALL
  SELECT w.start, l.b, w.depth + 1, list_append(w.path, l.b)
  FROM walk w JOIN links l ON l.p = w.cur
  WHERE l.b IS NOT NULL AND l.b <> l.p AND l.b IN (SELECT p FROM links) AND NOT list_contains(w.path, l.b)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
roots AS (
  SELECT last.start AS product_number,
         CASE WHEN l.b IS NULL OR l.b = l.p OR l.b NOT IN (SELECT p FROM links) THEN last.cur END AS root_product_number,
         CAST(CASE WHEN l.b IS NULL OR l.b = l.p OR l.b NOT IN (SELECT p FROM links) THEN last.depth END AS INTEGER) AS depth,
         NOT (l.b IS NULL OR l.b = l.p) AS broken
  FROM last JOIN links l ON l.p = last.cur)
"""

PRODUCT_BASE_ROOTS_SQL = PRODUCT_ROOTS_CTE + "SELECT product_number, root_product_number, depth, broken FROM roots"

PRODUCT_FAMILY_ROLLUP_SQL = PRODUCT_ROOTS_CTE + """,
lines AS (
  SELECT d.product_number, count(*) AS lines, sum(d.quantity) AS quantity FROM order_details d
  WHERE d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0
    AND EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
  GROUP BY d.product_number)
SELECT r.root_product_number, CAST(sum(lines.lines) AS BIGINT) AS lines, CAST(sum(lines.quantity) AS BIGINT) AS quantity
FROM lines LEFT JOIN roots r ON r.product_number = lines.product_number
GROUP BY r.root_product_number
"""


def lines_outside_product_life(spark: SparkSession, root: str) -> DataFrame:
    """Order lines shipped before their product was introduced or after it was discontinued.

    A product's life runs from the earliest introduction date to the latest discontinuation
    date among its rows (a row without discontinuation date means it is still sold). Products are reduced
    to one row each before the join, and the join is salted because a few products carry a
    large share of the lines. Columns: the line's code, order, product and ship date, the
    product's introduction and discontinuation dates, and which bound is broken.
    """
    from stagekit.operators.skew import salted_join

    x = Extracts(spark, root)
    life = x["product"].where(F.col("product_number").isNotNull()).groupBy(F.col("product_number").alias("__p")).agg(
        F.min("introduction_date").alias("introduction_date"), F.when(F.count("discontinued_date") == F.count("*"), F.max("discontinued_date")).alias("discontinued_date")
    )
    lines = x["order_details"].select("order_detail_code", "order_number", "product_number", "ship_date").where(F.col("ship_date").isNotNull())
    joined = salted_join(lines, life, lambda c, p: c["product_number"] == p["__p"], "inner", F.col("product_number"), F.col("__p")).drop("__p")
    flagged = joined.withColumns(
        {
            "before_introduction": F.coalesce(F.col("ship_date") < F.col("introduction_date"), F.lit(False)),
            "after_discontinuation": F.coalesce(F.col("ship_date") > F.col("discontinued_date"), F.lit(False)),
        }
    )
    return flagged.where(F.col("before_introduction") | F.col("after_discontinuation"))


LINES_OUTSIDE_PRODUCT_LIFE_SQL = """
SELECT d.order_detail_code, d.order_number, d.product_number, d.ship_date, p.introduction_date, p.discontinued_date,
       coalesce(d.ship_date < p.introduction_date, false) AS before_introduction,
       coalesce(d.ship_date > p.discontinued_date, false) AS after_discontinuation
FROM order_details d
JOIN (SELECT product_number, min(introduction_date) AS introduction_date, CASE WHEN count(discontinued_date) = count(*) THEN max(discontinued_date) END AS discontinued_date
      FROM product WHERE product_number IS NOT NULL GROUP BY product_number) p ON p.product_number = d.product_number
WHERE d.ship_date IS NOT NULL AND (d.ship_date < p.introduction_date OR d.ship_date > p.discontinued_date)
"""
