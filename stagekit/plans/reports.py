"""Reports over all checked extracts: profiles, the check summary, rejects and the quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import all_null, measures_fail
from stagekit.operators.checks import flag_parent, lookup_join
from stagekit.operators.keys import exact_duplicate_count, key_profile as _key_profile, null_profile
from stagekit.plans.extracts import EXTRACT_COLUMNS, MEASURES, Extracts
from stagekit.plans.rules import REPORT_CHECKS, violation_counts
from stagekit.session import new_work_folder
from stagekit.sinks.csv import write_rejects
from stagekit.sources.tables import EXTRACTS

# The natural key of each keyed extract.
NATURAL_KEYS = (
    ("order_header", "order_number"),
    ("order_details", "order_detail_code"),
    ("product", "product_number"),
    ("returned_item", "return_code"),
    ("retailer", "retailer_code"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL count of every column of every extract, one aggregation per extract."""
    x = Extracts(spark, root)
    return _union([null_profile(x[t], t) for t in EXTRACTS])


TABLE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM {t}"
    for t, columns in EXTRACT_COLUMNS.items()
    for c in columns
)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL keys, distinct keys and repeated keys of each keyed extract."""
    x = Extracts(spark, root)
    return _union([_key_profile(x[t], t, k) for t, k in NATURAL_KEYS])


KEY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
        CAST(coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0) AS BIGINT) AS null_keys,
        count(*) FILTER (WHERE {k} IS NOT NULL) AS distinct_keys,
        count(*) FILTER (WHERE {k} IS NOT NULL AND n > 1) AS repeated_keys
        FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})"""
    for t, k in NATURAL_KEYS
)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every extract."""
    x = Extracts(spark, root)
    return _union([exact_duplicate_count(x[t], t) for t in EXTRACTS])


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
        CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows
        FROM {t}"""
    for t in EXTRACTS
)


def check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every staging check, one row per table and check."""
    return violation_counts(Extracts(spark, root))


_PASS = "(d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0)"
CHECK_SUMMARY_SQL = f"""
SELECT 'inventory_levels' AS table_name, 'inventory_year_null' AS check_name, count(*) AS violations FROM inventory_levels WHERE inventory_year IS NULL
UNION ALL SELECT 'inventory_levels', 'inventory_product_orphan', count(*) FROM inventory_levels i
  WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_number = i.product_number)
UNION ALL SELECT 'order_details', 'detail_code_null', count(*) FROM order_details WHERE order_detail_code IS NULL
UNION ALL SELECT 'order_details', 'detail_header_orphan', count(*) FROM order_details d
  WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
UNION ALL SELECT 'order_details', 'detail_measure_fail', count(*) FROM order_details d WHERE NOT coalesce({_PASS}, false)
UNION ALL SELECT 'order_details', 'detail_passing_header_orphan', count(*) FROM order_details d WHERE {_PASS}
  AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
UNION ALL SELECT 'order_header', 'header_number_null', count(*) FROM order_header WHERE order_number IS NULL
UNION ALL SELECT 'order_header', 'header_all_null', count(*) FROM order_header
  WHERE order_number IS NULL AND retailer_name IS NULL AND order_date IS NULL
UNION ALL SELECT 'order_header', 'header_number_repeat', count(*) FROM (SELECT order_number FROM order_header GROUP BY order_number HAVING count(*) > 1)
UNION ALL SELECT 'product', 'product_number_null', count(*) FROM product WHERE product_number IS NULL
UNION ALL SELECT 'returned_item', 'return_code_null', count(*) FROM returned_item WHERE return_code IS NULL
UNION ALL SELECT 'returned_item', 'return_detail_orphan', count(*) FROM returned_item r
  WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)
"""


def write_all_rejects(spark: SparkSession, x: Extracts, rejects_root: str) -> DataFrame:
    """Write each report check's violation set to ``<rejects_root>/<check_name>`` as CSV.

    An existing target folder is an error. The nine writes are independent Spark jobs and are
    submitted together. Returns check_name and rows_written, counted while writing.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(check) -> tuple[str, int]:
        return check.name, write_rejects(check.violations(x), f"{rejects_root.rstrip('/')}/{check.name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(write, REPORT_CHECKS))
    return spark.createDataFrame(rows, "check_name string, rows_written bigint")


def rejects_write(spark: SparkSession, root: str, rejects_root: str | None = None) -> DataFrame:
    """Save every report check's violation set as its own CSV folder; return rows written per check."""
    return write_all_rejects(spark, Extracts(spark, root), rejects_root or new_work_folder(spark, "rejects"))


REJECTS_WRITE_SQL = " UNION ALL ".join(
    [
        "SELECT 'inventory_year_null' AS check_name, count(*) AS rows_written FROM inventory_levels WHERE inventory_year IS NULL",
        "SELECT 'inventory_product_orphan', count(*) FROM inventory_levels i WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_number = i.product_number)",
        "SELECT 'detail_code_null', count(*) FROM order_details WHERE order_detail_code IS NULL",
        "SELECT 'header_number_null', count(*) FROM order_header WHERE order_number IS NULL",
        "SELECT 'header_all_null', count(*) FROM order_header WHERE order_number IS NULL AND retailer_name IS NULL AND order_date IS NULL",
        "SELECT 'header_number_repeat', count(*) FROM (SELECT order_number FROM order_header GROUP BY order_number HAVING count(*) > 1)",
        "SELECT 'product_number_null', count(*) FROM product WHERE product_number IS NULL",
        "SELECT 'return_code_null', count(*) FROM returned_item WHERE return_code IS NULL",
        "SELECT 'return_detail_orphan', count(*) FROM returned_item r WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)",
    ]
)


def quarantine(x: Extracts) -> DataFrame:
    """Every row flagged by a staging check, across tables, with table and check names.

    Each table is read once; its checks become boolean columns, and a row failing several
    checks appears once per check. Order lines include the two rules that drop them.
    Columns: table_name, check_name, row_json (the whole row as JSON, NULL fields kept).
    """
    inv_cols = x["inventory_levels"].columns
    inv = flag_parent(x["inventory_levels"], x["product"], "product_number", "__hit").select(*inv_cols, "__hit")
    det_cols = x["order_details"].columns
    det = flag_parent(x["order_details"], x["order_header"], "order_number", "__hit").select(*det_cols, "__hit")
    ret_cols = x["returned_item"].columns
    ret = flag_parent(x["returned_item"], x["order_details"], "order_detail_code", "__hit").select(*ret_cols, "__hit")
    h = x["order_header"]
    per_number = h.where(F.col("order_number").isNotNull()).groupBy(F.col("order_number").alias("__k")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    null_numbers = h.where(F.col("order_number").isNull()).select(F.count(F.lit(1))).scalar()
    head = lookup_join(h, per_number, "order_number", "__k").withColumn(
        "__n", F.when(F.col("order_number").isNull(), null_numbers).otherwise(F.col("__n"))
    )
    parts = [
        _flagged_with(inv, inv_cols, "inventory_levels", [
            ("inventory_year_null", F.col("inventory_year").isNull()),
            ("inventory_product_orphan", ~F.col("__hit")),
        ]),
        _flagged_with(det, det_cols, "order_details", [
            ("detail_code_null", F.col("order_detail_code").isNull()),
            ("detail_measure_fail", measures_fail(MEASURES)),
            ("detail_header_orphan", ~F.col("__hit")),
        ]),
        _flagged_with(head, h.columns, "order_header", [
            ("header_number_null", F.col("order_number").isNull()),
            ("header_all_null", all_null(["order_number", "retailer_name", "order_date"])),
            ("header_number_repeat", F.col("__n") > 1),
        ]),
        _flagged_with(x["product"], x["product"].columns, "product", [
            ("product_number_null", F.col("product_number").isNull()),
        ]),
        _flagged_with(ret, ret_cols, "returned_item", [
            ("return_code_null", F.col("return_code").isNull()),
            ("return_detail_orphan", ~F.col("__hit")),
        ]),
    ]
    return _union(parts)


_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": _MICROSECONDS, "timestampNTZFormat": _MICROSECONDS}


def _flagged_with(df: DataFrame, columns: list[str], table: str, checks: list[tuple[str, object]]) -> DataFrame:
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda n: n.isNotNull())
    row = F.to_json(F.struct(*[F.col(c) for c in columns]), _JSON_OPTIONS)
    return df.select(names.alias("__checks"), row.alias("row_json")).select(
        F.lit(table).alias("table_name"), F.explode("__checks").alias("check_name"), "row_json"
    )


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All rows flagged by any staging check, across tables, in one quarantine table."""
    return quarantine(Extracts(spark, root))


def text_whitespace_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of every extract: values with surrounding blanks, with a tab or line break, and empty.

    These are the values a CSV round trip or a join on names silently changes. One
    aggregation per extract counts every text column at once.
    Columns: table_name, column_name, rows, padded, control_chars, empty.
    """
    from pyspark.sql import types as T

    x = Extracts(spark, root)
    parts = []
    for t in EXTRACTS:
        df = x[t]
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not texts:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(texts):
            v = F.col(c)
            aggs += [
                F.count_if(v != F.trim(v)).alias(f"p{i}"),
                F.count_if(v.rlike("[\\t\\n\\r]")).alias(f"c{i}"),
                F.count_if(v == "").alias(f"e{i}"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("padded"), F.col(f"c{i}").alias("control_chars"), F.col(f"e{i}").alias("empty"))
            for i, c in enumerate(texts)
        ])
        parts.append(wide.select(F.lit(t).alias("table_name"), "rows", F.inline(rows)).select(
            "table_name", "column_name", F.col("rows").cast("bigint"), F.col("padded").cast("bigint"),
            F.col("control_chars").cast("bigint"), F.col("empty").cast("bigint"),
        ))
    return _union(parts)


TEXT_WHITESPACE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
        count(*) FILTER (WHERE {c} <> trim({c})) AS padded,
        count(*) FILTER (WHERE regexp_matches({c}, '[\\t\\n\\r]')) AS control_chars,
        count(*) FILTER (WHERE {c} = '') AS empty FROM {t}"""
    for t, c in [
        ("country_lines", "line"), ("order_method", "order_method_en"), ("return_reason", "reason_description_en"),
        ("warehouse", "branch_code"), ("warehouse", "address1"), ("warehouse", "address2"), ("warehouse", "city"),
        ("warehouse", "prov_state"), ("warehouse", "postal_zone"), ("warehouse", "country_code"),
        ("warehouse", "warehouse_branch_code"), ("retailer", "retailer_name"), ("retailer", "retailer_type"),
        ("retailer", "country_code"), ("product", "product_image"), ("product_name_lookup", "product_language"),
        ("product_name_lookup", "product_name"), ("product_name_lookup", "product_description"),
        ("order_header", "retailer_name"), ("order_details", "line_comment"),
    ]
)
