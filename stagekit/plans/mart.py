"""One wide sales table: the valid order lines with what the other extracts know about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import measures_pass, normalized_name, row_fingerprint, split_fields, strip_quotes
from stagekit.operators.checks import lookup_join
from stagekit.operators.skew import HOT_KEY_BUCKETS
from stagekit.plans.extracts import DETAIL_OUTPUT_COLUMNS, MEASURES, Extracts


def _least(table: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per non-null ``key`` with the smallest non-null value of each column."""
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.min(c).alias(c) for c in columns))


def _retailers_by_name(x: Extracts) -> DataFrame:
    """Per normalised retailer name the smallest retailer code, with its type and country, as ``retailer``."""
    fields = split_fields("line")
    countries = x["country_lines"].where(F.size(fields) == 3).select(fields[0].alias("country_code"), strip_quotes(fields[2]).alias("country_name"))
    known = lookup_join(_least(x["retailer"], "retailer_code", "retailer_type", "country_code"), _least(countries, "country_code", "country_name").withColumnRenamed("country_code", "code"), "country_code", "code")
    retailer = F.struct("retailer_code", "retailer_type", "country_code", "country_name")
    names = x["retailer"].where("retailer_code is not null").select(F.col("retailer_code").alias("code"), normalized_name("retailer_name").alias("name")).distinct()
    return names.join(known, names["code"] == known["retailer_code"]).groupBy("name").agg(F.min(retailer).alias("retailer"))


def _orders(x: Extracts) -> DataFrame:
    """One row per order number with its date, method and retailer.

    Lookups join here, where there is one row per order, so that the many lines join only once.
    """
    headers = x["order_header"].where("order_number is not null").select("order_number", "order_date", "order_method_code", normalized_name("retailer_name").alias("name"))
    placed = lookup_join(headers, _retailers_by_name(x), "name", "name", HOT_KEY_BUCKETS)
    orders = _least(placed, "order_number", "order_date", "order_method_code", "retailer")
    methods = _least(x["order_method"], "order_method_code", "order_method_en").withColumnRenamed("order_method_code", "method")
    return lookup_join(orders, methods, "order_method_code", "method", HOT_KEY_BUCKETS)


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order line once, with its order, retailer, country, product and returned quantity.

    A line is valid if its four measures are above zero and its order has a header. Where an
    extract repeats a key with different values, the smallest value counts, so repeats in the
    lookups never repeat a line and reruns agree. What is not known is NULL, and nothing returned is 0.
    """
    x = Extracts(spark, root)
    lines = x["order_details"].where(measures_pass(MEASURES) & F.col("order_number").isNotNull()).select(*DETAIL_OUTPUT_COLUMNS)
    english = x["product_name_lookup"].where("product_language = 'EN'")
    products = _least(x["product"], "product_number", "product_type_code").join(_least(english, "product_number", "product_name"), "product_number", "full")
    returns = x["returned_item"].where("order_detail_code is not null")
    returns = returns.select("order_detail_code", "return_quantity", row_fingerprint(returns.columns).alias("row")).dropDuplicates(["row"])
    returned = returns.groupBy("order_detail_code").agg(F.sum("return_quantity").alias("returned_quantity")).withColumnRenamed("order_detail_code", "code")

    wide = lines.join(_orders(x), "order_number")
    wide = lookup_join(wide, products.withColumnRenamed("product_number", "product"), "product_number", "product", HOT_KEY_BUCKETS)
    wide = lookup_join(wide, returned, "order_detail_code", "code")
    return wide.select(
        *DETAIL_OUTPUT_COLUMNS, "order_date", "order_method_code", "order_method_en", "retailer.retailer_code", "retailer.retailer_type",
        "retailer.country_code", "retailer.country_name", "product_type_code", "product_name", F.coalesce("returned_quantity", F.lit(0)).alias("returned_quantity"),
    )


SALES_MART_SQL = r"""
WITH headers AS (
  SELECT order_number, min(order_date) AS order_date, min(order_method_code) AS order_method_code
  FROM order_header WHERE order_number IS NOT NULL GROUP BY 1),
buyers AS (
  SELECT h.order_number, min(r.retailer_code) AS retailer_code
  FROM order_header h JOIN retailer r
    ON lower(regexp_replace(r.retailer_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(h.retailer_name, '^\s+|\s+$', '', 'g'))
  GROUP BY 1),
methods AS (SELECT order_method_code, min(order_method_en) AS order_method_en FROM order_method GROUP BY 1),
retailers AS (SELECT retailer_code, min(retailer_type) AS retailer_type, min(country_code) AS country_code FROM retailer GROUP BY 1),
countries AS (
  SELECT string_split(line, '|')[1] AS country_code, min(replace(string_split(line, '|')[3], '"', '')) AS country_name
  FROM country_lines WHERE len(string_split(line, '|')) = 3 GROUP BY 1),
products AS (SELECT product_number, min(product_type_code) AS product_type_code FROM product GROUP BY 1),
names AS (SELECT product_number, min(product_name) AS product_name FROM product_name_lookup WHERE product_language = 'EN' GROUP BY 1),
returned AS (SELECT order_detail_code, sum(return_quantity) AS quantity FROM (SELECT DISTINCT * FROM returned_item) GROUP BY 1)
SELECT d.* EXCLUDE (line_comment), order_date, order_method_code, order_method_en, retailer_code, retailer_type, country_code, country_name,
       product_type_code, product_name, CAST(coalesce(returned.quantity, 0) AS BIGINT) AS returned_quantity
FROM order_details d JOIN headers USING (order_number) LEFT JOIN buyers USING (order_number) LEFT JOIN methods USING (order_method_code)
LEFT JOIN retailers USING (retailer_code) LEFT JOIN countries USING (country_code) LEFT JOIN products USING (product_number)
LEFT JOIN names USING (product_number) LEFT JOIN returned USING (order_detail_code)
WHERE d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0
"""
