"""Quality reports on the master and lookup extracts: products, names, codes and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import trim_blanks
from stagekit.operators.checks import null_key_rows, orphan_rows
from stagekit.operators.keys import repeat_conflicts
from stagekit.operators.lookups import checked_broadcast
from stagekit.plans.extracts import Extracts
from stagekit.plans.sales import country_codes

_COUNTRY_CODES_SQL = "(SELECT string_split(line, '|')[1] AS code FROM country_lines WHERE len(string_split(line, '|')) = 3)"


def product_null_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Product rows without a product number."""
    return null_key_rows(Extracts(spark, root)["product"], "product_number")


PRODUCT_NULL_NUMBERS_SQL = "SELECT * FROM product WHERE product_number IS NULL"


def product_conflicting_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers whose rows are not all equal, with their row and distinct-row counts."""
    p = Extracts(spark, root)["product"].where(F.col("product_number").isNotNull())
    return repeat_conflicts(p, ["product_number"]).where(F.col("distinct_rows") > 1)


PRODUCT_CONFLICTING_REPEATS_SQL = """
SELECT product_number, sum(c) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM product WHERE product_number IS NOT NULL GROUP BY ALL)
GROUP BY product_number HAVING count(*) > 1
"""


def products_without_name(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product numbers without a non-blank English name in the name lookup."""
    x = Extracts(spark, root)
    named = x["product_name_lookup"].where(
        (F.col("product_language") == "EN") & F.col("product_name").isNotNull() & (trim_blanks("product_name") != "")
    )
    products = x["product"].select("product_number").where(F.col("product_number").isNotNull()).distinct()
    return orphan_rows(products, named, "product_number")


PRODUCTS_WITHOUT_NAME_SQL = r"""
SELECT DISTINCT product_number FROM product p WHERE product_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_name_lookup n WHERE n.product_number = p.product_number
                  AND n.product_language = 'EN' AND n.product_name IS NOT NULL
                  AND regexp_replace(n.product_name, '^\s+|\s+$', '', 'g') <> '')
"""


def lookup_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the order method and return reason lookups with several distinct descriptions.

    Descriptions compare exactly and NULL counts as a value, so distinct (code, description)
    pairs are counted per code.
    """
    x = Extracts(spark, root)

    def conflicts(df: DataFrame, table: str, code: str, text: str) -> DataFrame:
        pairs = df.select(F.col(code).alias("code"), F.col(text).alias("text")).distinct()
        per_code = pairs.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("descriptions"))
        return per_code.where(F.col("descriptions") > 1).select(F.lit(table).alias("table_name"), F.col("code").cast("int"), "descriptions")

    return conflicts(x["order_method"], "order_method", "order_method_code", "order_method_en").unionByName(
        conflicts(x["return_reason"], "return_reason", "return_reason_code", "reason_description_en")
    )


LOOKUP_CODE_CONFLICTS_SQL = """
SELECT 'order_method' AS table_name, code, count(*) AS descriptions
FROM (SELECT DISTINCT order_method_code AS code, order_method_en AS t FROM order_method) GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'return_reason', code, count(*)
FROM (SELECT DISTINCT return_reason_code AS code, reason_description_en AS t FROM return_reason) GROUP BY code HAVING count(*) > 1
"""


def retailer_unknown_country(spark: SparkSession, root: str) -> DataFrame:
    """Retailers whose country code matches no code of the parsed country lookup."""
    x = Extracts(spark, root)
    codes = checked_broadcast(country_codes(x["country_lines"]))
    return orphan_rows(x["retailer"], codes, "country_code", "code")


RETAILER_UNKNOWN_COUNTRY_SQL = f"""
SELECT * FROM retailer r WHERE NOT EXISTS (SELECT 1 FROM {_COUNTRY_CODES_SQL} c WHERE c.code = r.country_code)
"""


def warehouse_unknown_country(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses whose country code (compared exactly) matches no parsed country code."""
    x = Extracts(spark, root)
    codes = checked_broadcast(country_codes(x["country_lines"]))
    return orphan_rows(x["warehouse"], codes, "country_code", "code").select("branch_code", "country_code")


WAREHOUSE_UNKNOWN_COUNTRY_SQL = f"""
SELECT branch_code, country_code FROM warehouse w
WHERE NOT EXISTS (SELECT 1 FROM {_COUNTRY_CODES_SQL} c WHERE c.code = w.country_code)
"""


def country_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Country lines that the country job rejects because they do not split into three fields."""
    from stagekit.plans.sales import country_rejects as rejected_lines

    return rejected_lines(Extracts(spark, root)["country_lines"])


COUNTRY_REJECTS_SQL = "SELECT * FROM country_lines WHERE len(string_split(line, '|')) <> 3"


def retailer_shared_names(spark: SparkSession, root: str) -> DataFrame:
    """Retailer names (compared without case and surrounding blanks) carried by several retailer codes.

    Order headers name their retailer by text, so a shared name makes the header's retailer
    ambiguous. Columns: name (normalised), codes (distinct codes), and the smallest and
    largest of them.
    """
    from stagekit.functions.columns import normalized_name

    r = Extracts(spark, root)["retailer"].select(normalized_name("retailer_name").alias("name"), "retailer_code").distinct()
    per_name = r.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("codes"), F.min("retailer_code").alias("min_code"), F.max("retailer_code").alias("max_code")
    )
    return per_name.where(F.col("codes") > 1)


RETAILER_SHARED_NAMES_SQL = r"""
SELECT name, count(*) AS codes, min(retailer_code) AS min_code, max(retailer_code) AS max_code
FROM (SELECT DISTINCT lower(regexp_replace(retailer_name, '^\s+|\s+$', '', 'g')) AS name, retailer_code FROM retailer)
GROUP BY name HAVING count(*) > 1
"""
