"""Quality reports on order lines (the fact table) and the order-details job.

Each report takes ``(spark, root)``: the folder of landing extracts. The SQL constants state
the same results in plain SQL over the extracts as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagekit.functions.columns import measures_fail, measures_pass
from stagekit.operators.checks import (
    failing_measure_rows,
    flag_parent,
    lookup_join,
    null_key_rows,
    orphan_rows,
    passing_orphan_rows,
    positive_measure_rows,
    rows_with_parent,
)
from stagekit.operators.columns import preview
from stagekit.operators.skew import HOT_KEY_BUCKETS
from stagekit.plans.extracts import DETAIL_OUTPUT_COLUMNS, MEASURES, Extracts
from stagekit.plans.sales import CATALOG_RUN_TS, detail_rejects
from stagekit.plans.staging import add_audit_columns

PASS_SQL = "(quantity > 0 AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0)"
PASS_SQL_D = "(d.quantity > 0 AND d.unit_cost > 0 AND d.unit_price > 0 AND d.unit_sale_price > 0)"


def detail_null_codes(spark: SparkSession, root: str) -> DataFrame:
    """Order lines without an order detail code, all columns unchanged."""
    return null_key_rows(Extracts(spark, root)["order_details"], "order_detail_code")


DETAIL_NULL_CODES_SQL = "SELECT * FROM order_details WHERE order_detail_code IS NULL"


def detail_null_order_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Order lines without an order number."""
    return null_key_rows(Extracts(spark, root)["order_details"], "order_number")


DETAIL_NULL_ORDER_NUMBERS_SQL = "SELECT * FROM order_details WHERE order_number IS NULL"


def detail_measure_pass(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose four measures are present and strictly positive (NaN passes)."""
    return positive_measure_rows(Extracts(spark, root)["order_details"], MEASURES)


DETAIL_MEASURE_PASS_SQL = f"SELECT * FROM order_details WHERE {PASS_SQL}"


def detail_measure_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Order lines failing the positive-measure test, NULL measures included."""
    return failing_measure_rows(Extracts(spark, root)["order_details"], MEASURES)


DETAIL_MEASURE_REJECTS_SQL = f"SELECT * FROM order_details WHERE NOT coalesce({PASS_SQL}, false)"


def details_without_header(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order number has no order header; NULL numbers are reported."""
    x = Extracts(spark, root)
    return orphan_rows(x["order_details"], x["order_header"], "order_number")


DETAILS_WITHOUT_HEADER_SQL = """
SELECT * FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
"""


def detail_passing_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Order lines passing the measure test but without an order header."""
    x = Extracts(spark, root)
    return passing_orphan_rows(x["order_details"], x["order_header"], "order_number", MEASURES)


DETAIL_PASSING_ORPHANS_SQL = f"""
SELECT * FROM order_details d
WHERE {PASS_SQL_D}
  AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
"""


def details_orphan_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with ``has_header``; no line dropped or repeated."""
    x = Extracts(spark, root)
    return flag_parent(x["order_details"], x["order_header"], "order_number", "has_header")


DETAILS_ORPHAN_FLAGS_SQL = """
SELECT d.*, EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number) AS has_header
FROM order_details d
"""


def details_without_product(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product number is not in the product extract.

    Product numbers are skewed (one product can carry a large share of all lines), so the
    lines are spread over salt buckets for the join.
    """
    x = Extracts(spark, root)
    return orphan_rows(x["order_details"], x["product"], "product_number", salt_buckets=HOT_KEY_BUCKETS)


DETAILS_WITHOUT_PRODUCT_SQL = """
SELECT * FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_number = d.product_number)
"""


def detail_price_inconsistency(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose sale price exceeds the list price, or whose list price is below cost.

    Only lines with all three prices present and not NaN are considered.
    """
    d = Extracts(spark, root)["order_details"]
    prices = ("unit_cost", "unit_price", "unit_sale_price")
    valid = None
    for c in prices:
        term = F.col(c).isNotNull() & ~F.isnan(c)
        valid = term if valid is None else valid & term
    flagged = d.where(valid).withColumns(
        {
            "sale_above_price": F.col("unit_sale_price") > F.col("unit_price"),
            "price_below_cost": F.col("unit_price") < F.col("unit_cost"),
        }
    )
    return flagged.where(F.col("sale_above_price") | F.col("price_below_cost"))


DETAIL_PRICE_INCONSISTENCY_SQL = """
SELECT *, unit_sale_price > unit_price AS sale_above_price, unit_price < unit_cost AS price_below_cost
FROM order_details
WHERE unit_cost IS NOT NULL AND unit_price IS NOT NULL AND unit_sale_price IS NOT NULL
  AND NOT isnan(unit_cost) AND NOT isnan(unit_price) AND NOT isnan(unit_sale_price)
  AND (unit_sale_price > unit_price OR unit_price < unit_cost)
"""


def header_detail_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Lines shipped before the latest date of their order's headers.

    Headers are reduced to one latest date per order number first, so repeated headers never
    multiply lines and the join meets at most one row per line.
    """
    x = Extracts(spark, root)
    latest = (
        x["order_header"].where(F.col("order_number").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_number").agg(F.max("order_date").alias("latest_order_date"))
    )
    d = x["order_details"].select("order_detail_code", "order_number", "ship_date").where(F.col("ship_date").isNotNull())
    return d.join(latest, "order_number").where(F.col("ship_date") < F.col("latest_order_date")).select(
        "order_detail_code", "order_number", "ship_date", "latest_order_date"
    )


HEADER_DETAIL_DATE_ORDER_SQL = """
SELECT d.order_detail_code, d.order_number, d.ship_date, h.latest_order_date
FROM order_details d
JOIN (SELECT order_number, max(order_date) AS latest_order_date FROM order_header
      WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY order_number) h
  ON h.order_number = d.order_number
WHERE d.ship_date IS NOT NULL AND d.ship_date < h.latest_order_date
"""


def reconcile_details(x: Extracts) -> DataFrame:
    """One row reconciling the order-details job: read = bad + without header + accepted.

    Headers are counted per order number once; each line meets at most one count through a
    left join, so ``published`` (lines repeated per header) needs no second join.
    """
    per_number = x["order_header"].where(F.col("order_number").isNotNull()).groupBy(F.col("order_number").alias("__number")).agg(
        F.count(F.lit(1)).alias("__headers")
    )
    d = x["order_details"].select("order_number", *MEASURES)
    joined = lookup_join(d, per_number, "order_number", "__number").select(
        measures_pass(MEASURES).alias("passes"), F.coalesce(F.col("__headers"), F.lit(0)).alias("headers")
    )
    agg = joined.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("passes")).alias("bad_measures"),
        F.count_if(F.col("passes") & (F.col("headers") == 0)).alias("without_header"),
        F.count_if(F.col("passes") & (F.col("headers") > 0)).alias("accepted"),
        F.coalesce(F.sum(F.when(F.col("passes"), F.col("headers"))), F.lit(0)).alias("published"),
    )
    return agg.select(
        *[F.col(c).cast("bigint") for c in ("rows_read", "bad_measures", "without_header", "accepted")],
        (F.col("published") - F.col("accepted")).cast("bigint").alias("header_repeats"),
        F.col("published").cast("bigint"),
    )


def detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rejected for measures, without header, accepted, header repeats and published."""
    return reconcile_details(Extracts(spark, root))


DETAIL_RECONCILIATION_SQL = f"""
WITH h AS (SELECT order_number, count(*) AS n FROM order_header WHERE order_number IS NOT NULL GROUP BY order_number),
j AS (SELECT coalesce({PASS_SQL_D}, false) AS passes, coalesce(h.n, 0) AS headers
      FROM order_details d LEFT JOIN h ON h.order_number = d.order_number),
a AS (SELECT count(*) AS rows_read,
             count(*) FILTER (WHERE NOT passes) AS bad_measures,
             count(*) FILTER (WHERE passes AND headers = 0) AS without_header,
             count(*) FILTER (WHERE passes AND headers > 0) AS accepted,
             coalesce(sum(headers) FILTER (WHERE passes), 0) AS published FROM j)
SELECT CAST(rows_read AS BIGINT) rows_read, CAST(bad_measures AS BIGINT) bad_measures,
       CAST(without_header AS BIGINT) without_header, CAST(accepted AS BIGINT) accepted,
       CAST(published - accepted AS BIGINT) header_repeats, CAST(published AS BIGINT) published FROM a
"""


def detail_rejects_with_reasons(spark: SparkSession, root: str, rejects_root: str | None = None) -> DataFrame:
    """Every line the order-details job does not accept, with the rules it fails.

    The rejected lines are also written as CSV (rules joined by ``;``) beside the valid output. They are
    found once and kept in the working folder, from which the CSV and the returned rows are read.
    """
    from stagekit.session import new_work_folder
    from stagekit.sinks.csv import csv_ready, publish_csv

    x = Extracts(spark, root)
    found, kept = detail_rejects(x), new_work_folder(spark, "rejects")
    found.write.parquet(kept)
    rejects = spark.read.schema(found.schema).parquet(kept)
    target = f"{(rejects_root or new_work_folder(spark, 'valid')).rstrip('/')}/_rejects/ORDER_DETAILS"
    publish_csv(csv_ready(rejects), target)
    return rejects


DETAIL_REJECTS_WITH_REASONS_SQL = f"""
SELECT * FROM (
  SELECT d.*, list_filter([
      CASE WHEN NOT coalesce({PASS_SQL_D}, false) THEN 'measure' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number) THEN 'no_header' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM order_details d) WHERE len(failed_rules) > 0
"""


def published_details_semi(spark: SparkSession, root: str, run_ts=CATALOG_RUN_TS) -> DataFrame:
    """Passing lines with at least one header, once each however often the header repeats."""
    x = Extracts(spark, root)
    lines = rows_with_parent(positive_measure_rows(x["order_details"], MEASURES), x["order_header"], "order_number")
    return add_audit_columns(lines.select(*DETAIL_OUTPUT_COLUMNS), "INTERNAL_DB", run_ts)


_RUN_TS_SQL = "TIMESTAMP '2025-01-01 06:00:00'"
_DETAIL_COLS_SQL = ", ".join(f"d.{c}" for c in DETAIL_OUTPUT_COLUMNS)

PUBLISHED_DETAILS_SEMI_SQL = f"""
SELECT {_DETAIL_COLS_SQL}, 'INTERNAL_DB' AS SOURCE_ID, {_RUN_TS_SQL} AS DataDate, CAST(NULL AS DATE) AS UpdateDate
FROM order_details d
WHERE {PASS_SQL_D} AND EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)
"""

PUBLISHED_DETAILS_SQL = f"""
SELECT {_DETAIL_COLS_SQL}, 'INTERNAL_DB' AS SOURCE_ID, {_RUN_TS_SQL} AS DataDate, CAST(NULL AS DATE) AS UpdateDate
FROM order_details d JOIN order_header h ON h.order_number = d.order_number
WHERE {PASS_SQL_D}
"""


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` order lines by detail code (NULLs last), then modify date.

    ``orderBy`` followed by ``limit`` plans as a top-k: each task keeps its best ``n`` rows and
    only those are merged, so the table is never sorted as a whole.
    """
    d = Extracts(spark, root)["order_details"]
    return preview(d, n, [F.col("order_detail_code").asc_nulls_last(), F.col("modifydate").asc_nulls_last()])


PREVIEW_ROWS_SQL = "SELECT * FROM order_details ORDER BY order_detail_code ASC NULLS LAST, modifydate ASC NULLS LAST LIMIT 20"


def quality_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per ship month: lines, missing detail codes, failed measures and lines without header."""
    x = Extracts(spark, root)
    flagged = flag_parent(
        x["order_details"].select("ship_date", "order_detail_code", "order_number", *MEASURES),
        x["order_header"], "order_number", "__has_header",
    )
    return flagged.groupBy(F.trunc("ship_date", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("order_detail_code").isNull()).cast("bigint").alias("null_codes"),
        F.count_if(measures_fail(MEASURES)).cast("bigint").alias("measure_fails"),
        F.count_if(~F.col("__has_header")).cast("bigint").alias("no_header"),
    )


QUALITY_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', ship_date) AS DATE) AS ship_month,
       count(*) AS lines,
       count(*) FILTER (WHERE order_detail_code IS NULL) AS null_codes,
       count(*) FILTER (WHERE NOT coalesce({PASS_SQL_D}, false)) AS measure_fails,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)) AS no_header
FROM order_details d GROUP BY 1
"""


def hot_key_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` product numbers with most lines, with their share of all lines.

    Counting is a partial aggregation (a hot product costs one row per task); the top-k keeps
    ``top`` rows per task; the total is a scalar subquery evaluated once.
    """
    d = Extracts(spark, root)["order_details"]
    counts = d.groupBy("product_number").agg(F.count(F.lit(1)).alias("lines"))
    best = counts.orderBy(F.col("lines").desc(), F.col("product_number").asc_nulls_last()).limit(top)
    total = d.select(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_number").asc_nulls_last()))
    return best.select(
        rank.cast("int").alias("rank"),
        "product_number",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") / total).cast("double").alias("share"),
    )


HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_number ASC NULLS LAST) AS INTEGER) AS rank,
       product_number, lines, lines / (SELECT count(*) FROM order_details) AS share
FROM (SELECT product_number, count(*) AS lines FROM order_details GROUP BY product_number)
ORDER BY lines DESC, product_number ASC NULLS LAST LIMIT 10
"""


def coerced_measure_pass(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Apply the positive-measure test to measures held as text.

    Each measure is parsed with ``try_cast`` (decimal numbers and NaN parse; other tokens become
    NULL), so a bad token fails its row instead of stopping the job.
    Returns order_detail_code, order_number and the four measures as doubles.
    """
    from stagekit.functions.columns import parse_number

    parsed = df.select("order_detail_code", "order_number", *[parse_number(m).alias(m) for m in measures])
    return parsed.where(measures_pass(measures))


def csv_roundtrip_publish(spark: SparkSession, root: str, run_ts=CATALOG_RUN_TS, target: str | None = None) -> DataFrame:
    """Publish the valid order lines as CSV and return them as read back with the declared schema.

    The write runs in parallel (one part file per task). Reading back is lossless: NULLs,
    NaN, exact doubles and the microseconds of timestamps survive.
    """
    from stagekit.plans.sales import JOBS_BY_TARGET
    from stagekit.plans.staging import output_schema, published_rows
    from stagekit.session import new_work_folder
    from stagekit.sinks.csv import publish_csv, read_published

    x = Extracts(spark, root)
    job = JOBS_BY_TARGET["ORDER_DETAILS"]
    path = target or f"{new_work_folder(spark, 'valid')}/ORDER_DETAILS"
    publish_csv(published_rows(job, x, run_ts), path)
    return read_published(spark, path, output_schema(job, x))


def detail_duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Order detail codes in more than one line, with row count, distinct rows and whether they differ."""
    from stagekit.operators.keys import repeat_conflicts

    d = Extracts(spark, root)["order_details"].where(F.col("order_detail_code").isNotNull())
    return repeat_conflicts(d, ["order_detail_code"]).withColumn("conflicting", F.col("distinct_rows") > 1)


DETAIL_DUPLICATE_CODES_SQL = """
SELECT order_detail_code, sum(c) AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS c FROM order_details WHERE order_detail_code IS NOT NULL GROUP BY ALL)
GROUP BY order_detail_code HAVING sum(c) > 1
"""


def late_modified_details(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Order lines last modified more than ``days`` days after the day they shipped, with the lag in days."""
    d = Extracts(spark, root)["order_details"]
    cutoff = F.date_add("ship_date", days).cast("timestamp_ntz")
    late = d.where(F.col("ship_date").isNotNull() & (F.col("modifydate") > cutoff))
    return late.withColumn("days_after_ship", F.datediff(F.to_date("modifydate"), F.col("ship_date")))


LATE_MODIFIED_DETAILS_SQL = """
SELECT *, CAST(date_diff('day', ship_date, CAST(modifydate AS DATE)) AS INTEGER) AS days_after_ship
FROM order_details
WHERE ship_date IS NOT NULL AND modifydate > CAST(ship_date + INTERVAL 30 DAY AS TIMESTAMP)
"""
