"""The staging checks of the sales tables, as data.

Each check names the landing table it inspects and builds its violation set from the raw
extracts. Report checks never remove rows; the order-details job also drops the lines that fail
the measure test or have no order header. The same definitions feed the staging jobs, the
reject writer, the quarantine table and the check summary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.functions.columns import all_null, measures_fail, measures_pass
from stagekit.operators.checks import all_null_rows, failing_measure_rows, flag_parent, null_key_rows, orphan_rows, passing_orphan_rows
from stagekit.operators.keys import duplicate_keys
from stagekit.plans.extracts import MEASURES, Extracts


@dataclass(frozen=True)
class Check:
    table: str
    name: str
    violations: Callable[[Extracts], DataFrame]
    counts_keys: bool = False
    description: str = ""


REPORT_CHECKS = (
    Check("inventory_levels", "inventory_year_null",
          lambda x: null_key_rows(x["inventory_levels"], "inventory_year"),
          description="inventory rows without a year"),
    Check("inventory_levels", "inventory_product_orphan",
          lambda x: orphan_rows(x["inventory_levels"], x["product"], "product_number"),
          description="inventory rows whose product is not in the product extract"),
    Check("order_details", "detail_code_null",
          lambda x: null_key_rows(x["order_details"], "order_detail_code"),
          description="order lines without an order detail code"),
    Check("order_header", "header_number_null",
          lambda x: null_key_rows(x["order_header"], "order_number"),
          description="order headers without an order number"),
    Check("order_header", "header_all_null",
          lambda x: all_null_rows(x["order_header"], ["order_number", "retailer_name", "order_date"]),
          description="order headers with order number, retailer name and order date all missing"),
    Check("order_header", "header_number_repeat",
          lambda x: duplicate_keys(x["order_header"], ["order_number"]),
          counts_keys=True,
          description="order numbers in more than one header row, with their counts"),
    Check("product", "product_number_null",
          lambda x: null_key_rows(x["product"], "product_number"),
          description="product rows without a product number"),
    Check("returned_item", "return_code_null",
          lambda x: null_key_rows(x["returned_item"], "return_code"),
          description="returns without a return code"),
    Check("returned_item", "return_detail_orphan",
          lambda x: orphan_rows(x["returned_item"], x["order_details"], "order_detail_code"),
          description="returns whose order line is not in the raw order details"),
)

# Checks of the order-details job that decide which lines are published.
DETAIL_RULES = (
    Check("order_details", "detail_header_orphan",
          lambda x: orphan_rows(x["order_details"], x["order_header"], "order_number"),
          description="order lines whose order number has no header"),
    Check("order_details", "detail_measure_fail",
          lambda x: failing_measure_rows(x["order_details"], MEASURES),
          description="order lines failing the positive-measure test"),
    Check("order_details", "detail_passing_header_orphan",
          lambda x: passing_orphan_rows(x["order_details"], x["order_header"], "order_number", MEASURES),
          description="order lines passing the measure test but without a header"),
)



def checks_for(table: str) -> tuple[Check, ...]:
    return tuple(c for c in REPORT_CHECKS if c.table == table)


def violation_counts(x: Extracts) -> DataFrame:
    """Count the violations of every check, reading each checked table once.

    Instead of one job per check, each table gets one pass: row-level conditions become boolean
    columns (reference checks through a left join to the parent's distinct keys) and are counted
    together; the repeated-number check counts keys in a two-level aggregation.
    Columns: table_name, check_name, violations.
    """
    inv = flag_parent(x["inventory_levels"], x["product"], "product_number", "__has_product")
    inv_counts = inv.agg(
        F.count_if(F.col("inventory_year").isNull()).alias("inventory_year_null"),
        F.count_if(~F.col("__has_product")).alias("inventory_product_orphan"),
    )
    det = flag_parent(x["order_details"], x["order_header"], "order_number", "__has_header")
    det_counts = det.agg(
        F.count_if(F.col("order_detail_code").isNull()).alias("detail_code_null"),
        F.count_if(~F.col("__has_header")).alias("detail_header_orphan"),
        F.count_if(measures_fail(MEASURES)).alias("detail_measure_fail"),
        F.count_if(measures_pass(MEASURES) & ~F.col("__has_header")).alias("detail_passing_header_orphan"),
    )
    per_number = x["order_header"].groupBy("order_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(all_null(["order_number", "retailer_name", "order_date"])).alias("all_null"),
    )
    head_counts = per_number.agg(
        F.coalesce(F.sum(F.when(F.col("order_number").isNull(), F.col("n"))), F.lit(0)).alias("header_number_null"),
        F.coalesce(F.sum("all_null"), F.lit(0)).alias("header_all_null"),
        F.count_if(F.col("n") > 1).alias("header_number_repeat"),
    )
    prod_counts = x["product"].agg(F.count_if(F.col("product_number").isNull()).alias("product_number_null"))
    ret = flag_parent(x["returned_item"], x["order_details"], "order_detail_code", "__has_line")
    ret_counts = ret.agg(
        F.count_if(F.col("return_code").isNull()).alias("return_code_null"),
        F.count_if(~F.col("__has_line")).alias("return_detail_orphan"),
    )
    parts = [
        ("inventory_levels", inv_counts),
        ("order_details", det_counts),
        ("order_header", head_counts),
        ("product", prod_counts),
        ("returned_item", ret_counts),
    ]
    out = None
    for table, counts in parts:
        long = counts.unpivot([], counts.columns, "check_name", "violations").select(
            F.lit(table).alias("table_name"), "check_name", F.col("violations").cast("bigint").alias("violations")
        )
        out = long if out is None else out.unionByName(long)
    return out
