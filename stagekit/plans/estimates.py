"""Approximate profiles of the extracts, for volumes where exact counts cost too much."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.operators.sketches import approx_distinct, approx_quantiles, bloom_orphan_estimate, heavy_hitters
from stagekit.plans.extracts import MEASURES, Extracts
from stagekit.plans.reports import NATURAL_KEYS


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null natural keys of each keyed extract (about 1% relative error)."""
    x = Extracts(spark, root)
    parts = [
        x[t].agg(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), approx_distinct(x[t], k).alias("estimated_distinct"))
        for t, k in NATURAL_KEYS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


APPROX_DISTINCT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(count(DISTINCT {k}) AS DOUBLE) AS estimated_distinct FROM {t}"
    for t, k in NATURAL_KEYS
)


def approx_heavy_keys(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Product numbers carrying at least ``threshold`` of all order lines, with their shares."""
    d = Extracts(spark, root)["order_details"]
    return heavy_hitters(d, "product_number", threshold)


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """1%, 50% and 99% quantiles of each order-line measure over its valid positive values."""
    d = Extracts(spark, root)["order_details"]
    return approx_quantiles(d, MEASURES, (0.01, 0.5, 0.99))


def approx_orphan_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated order lines without an order header, from a Bloom filter of header numbers."""
    x = Extracts(spark, root)
    return bloom_orphan_estimate(x["order_details"], x["order_header"], "order_number")
