"""What the order lines say about coming demand, and about products that are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.plans.extracts import Extracts
from stagekit.session import new_work_folder

#: Weight of the latest month; older months weigh less until their weight rounds to zero.
LATEST_WEIGHT = 1 << 16

#: Order lines whose products one task combines into sets.
LINES_PER_TASK = 200_000

#: So many of the most common products are added to sets last.
COMMON_PRODUCTS = 32


def monthly_demand(lines: DataFrame) -> DataFrame:
    """The positive quantities shipped per ``product_number`` and ``month``; months without any have no row."""
    shipped = lines.where((F.col("quantity") > 0) & F.col("ship_date").isNotNull() & F.col("product_number").isNotNull())
    return shipped.groupBy("product_number", F.trunc("ship_date", "month").alias("month")).agg(F.sum("quantity").alias("demand"))


def forecast_demand(lines: DataFrame, months: int = 3, half_life: float = 10) -> DataFrame:
    """The median demand to expect of each product in each of the ``months`` after the last month with demand.

    The forecast is the median of a product's monthly demand since the first month of the table,
    in which a month weighs half as much as one ``half_life`` months later. Months without demand
    count as zero. They are not made into rows: one row per product carries their whole weight.
    No demand at all gives no rows.
    """
    demand = monthly_demand(lines)
    span = [F.months_between(demand.select(F.max("month")).scalar(), c).cast("int") for c in ("month", demand.select(F.min("month")).scalar())]

    def weight(age):
        return F.round(LATEST_WEIGHT * F.pow(F.lit(0.5), age / half_life)).cast("bigint")

    aged = demand.select("product_number", "month", F.col("demand").cast("double"), span[0].alias("age"), span[1].alias("oldest"))
    silent = aged.groupBy("product_number", "oldest").agg(F.sum(weight(F.col("age"))).alias("heard"))
    every = F.aggregate(F.sequence(F.lit(0), "oldest"), F.lit(0).cast("bigint"), lambda total, age: total + weight(age))
    silent = silent.select("product_number", F.lit(0.0).alias("demand"), (every - F.col("heard")).alias("weight"))
    # Any month of a product and its age give the last month of all.
    weighed = aged.select("product_number", "demand", weight(F.col("age")).alias("weight"), F.add_months("month", F.col("age")).alias("last"))
    expected = weighed.unionByName(silent, allowMissingColumns=True).groupBy("product_number").agg(
        F.percentile("demand", 0.5, F.col("weight")).alias("forecast"), F.max("last").alias("last")
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")
    return expected.select("*", ahead).select("product_number", F.add_months("last", F.col("ahead")).alias("month"), "forecast")


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Quantity of each product to expect in each of the next three months, so that purchasing can plan stock."""
    return forecast_demand(Extracts(spark, root)["order_details"])


def _longer(sets: DataFrame) -> DataFrame:
    """Each set of ``products`` with one more of its order's products in ``rest``, which keeps those behind it."""
    added = sets.select("products", "rest", F.posexplode("rest").alias("at", "product"))
    return added.select(F.concat("products", F.array("product")).alias("products"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))


def frequent_sets(lines: DataFrame, min_orders: int) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` orders hold in full.

    Sets grow by one product at a time, and only frequent sets grow further. Each order lists its
    products in the same succession, the most common ones last, so that a set is made once per order
    and few sets with a common product are left to grow. A task combines the products of a bounded number of lines.
    Returns ``products`` in ascending order, ``orders`` and ``lift``: how many times more orders hold the
    set than would if products were ordered independently.
    """
    spark, folder = lines.sparkSession, new_work_folder(lines.sparkSession, "frequent-sets")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    bought = lines.where("order_number is not null").select("order_number", "product_number")
    tasks = 1 + bought.count() // LINES_PER_TASK
    baskets = bought.repartition(tasks, "order_number").groupBy("order_number").agg(F.collect_set("product_number").alias("items"))
    baskets = kept(baskets.select("items"), "orders")
    orders = baskets.count()
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    single = kept(single, "products")
    common = [r["product"] for r in single.orderBy(F.desc("orders"), "product").limit(COMMON_PRODUCTS).collect()]
    last = F.array(*map(F.lit, reversed(common))).cast(baskets.schema["items"].dataType)
    items = F.concat(F.array_sort(F.array_except("items", last)), F.array_intersect(last, "items"))
    several = baskets.where(F.size("items") > 1).repartition(tasks).select(F.array().cast(baskets.schema["items"].dataType).alias("products"), items.alias("rest"))
    grown, found, size = _longer(_longer(several)), [], 2
    while True:
        counts = kept(grown.groupBy("products").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders), f"sets-{size}")
        found.append(counts)
        if counts.isEmpty():
            break
        growing = grown.where(F.size("rest") > 0).join(counts.select("products"), "products", "left_semi")
        grown, size = _longer(kept(growing, f"growing-{size}")), size + 1
    several = reduce(DataFrame.unionAll, found).select(F.array_sort("products").alias("products"), "orders")
    single = single.select("product", (F.col("orders") / F.lit(max(orders, 1))).alias("share"))
    shares = several.select("products", "orders", F.explode("products").alias("product")).join(single, "product")
    return shares.groupBy("products", "orders").agg((F.col("orders") / (F.lit(orders) * F.product("share"))).alias("lift"))


def products_ordered_together(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Products that often share an order, for offers and for placing stock."""
    return frequent_sets(Extracts(spark, root)["order_details"], min_orders)


PRODUCT_PAIRS_SQL = """
WITH lines AS (SELECT DISTINCT order_number, product_number FROM order_details WHERE order_number IS NOT NULL),
single AS (SELECT product_number, count(*) AS n FROM lines GROUP BY 1),
total AS (SELECT count(DISTINCT order_number) AS n FROM lines)
SELECT [a.product_number, b.product_number] AS products, count(*) AS orders,
       count(*) / ((SELECT n FROM total) * (any_value(s.n) / (SELECT n FROM total)) * (any_value(t.n) / (SELECT n FROM total))) AS lift
FROM lines a JOIN lines b ON a.order_number = b.order_number AND a.product_number < b.product_number
JOIN single s ON s.product_number = a.product_number JOIN single t ON t.product_number = b.product_number
GROUP BY a.product_number, b.product_number HAVING count(*) >= 20
"""
