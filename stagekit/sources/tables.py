"""Landing extracts stored as one Parquet table per extract under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven landing extracts of the retail sales staging job, by their lower-case names.
EXTRACTS = (
    "country_lines",
    "order_method",
    "return_reason",
    "warehouse",
    "retailer",
    "product",
    "product_name_lookup",
    "order_header",
    "order_details",
    "returned_item",
    "inventory_levels",
)


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the extract ``name`` from ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(extract_path(root, name))
