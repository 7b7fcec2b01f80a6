"""Streaming order-line jobs: staging, running check counts, deduplication and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import measures_fail, measures_pass
from stagekit.operators.checks import flag_parent
from stagekit.plans.extracts import DETAIL_OUTPUT_COLUMNS, MEASURES, Extracts
from stagekit.plans.sales import CATALOG_RUN_TS, JOBS_BY_TARGET
from stagekit.plans.staging import add_audit_columns, output_schema
from stagekit.session import new_work_folder
from stagekit.sinks.csv import publish_csv, read_published
from stagekit.sources.tables import extract_path
from stagekit.streaming.merging import merged_table, merging_writer


def extract_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of an extract read as a stream, with the schema of the extract.

    ``<root>/<name>.parquet`` may be a folder of part files, which arrive as they are
    added, or a single file, which is picked out of ``root`` by name.
    """
    path = extract_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def order_line_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The order lines as a stream (see :func:`extract_stream`)."""
    return extract_stream(spark, root, "order_details", files_per_batch)


def _epoch_writer(path: str, fmt: str = "parquet"):
    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{path}/epoch={epoch_id}"
        if fmt == "csv":
            publish_csv(batch, target)
        else:
            batch.write.mode("overwrite").parquet(target)

    return write


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_staging(spark: SparkSession, root: str, valid_root: str, checkpoint: str, run_ts=CATALOG_RUN_TS) -> None:
    """Stage streamed order lines against the order headers, appending to the valid folder.

    Each batch's passing lines are joined to the static header keys (once per header, as in
    the batch job) and written to ``<valid>/ORDER_DETAILS/epoch=<n>``; lines without a detail
    code go to ``<valid>/_reports/ORDER_DETAILS/detail_code_null/epoch=<n>``. The files of a batch are
    read for each of the two: that costs less than to keep all its lines in memory. The stream's progress
    therefore counts them twice.
    """
    headers = Extracts(spark, root)["order_header"].select(F.col("order_number").alias("__key")).where(F.col("__key").isNotNull())
    lines = order_line_stream(spark, root)
    base = valid_root.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        passing = batch.where(measures_pass(MEASURES))
        published = passing.join(headers, passing["order_number"] == headers["__key"]).select(*DETAIL_OUTPUT_COLUMNS)
        publish_csv(add_audit_columns(published, "INTERNAL_DB", run_ts), f"{base}/ORDER_DETAILS/epoch={epoch_id}")
        publish_csv(batch.where(F.col("order_detail_code").isNull()), f"{base}/_reports/ORDER_DETAILS/detail_code_null/epoch={epoch_id}")

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def stream_stage_order_details(spark: SparkSession, root: str, run_ts=CATALOG_RUN_TS) -> DataFrame:
    """Stream the order lines through the order-details job; return the valid folder's rows."""
    work = new_work_folder(spark, "stream-stage")
    run_stream_staging(spark, root, f"{work}/valid", f"{work}/checkpoint", run_ts)
    job = JOBS_BY_TARGET["ORDER_DETAILS"]
    out = read_published(spark, f"{work}/valid/ORDER_DETAILS", output_schema(job, Extracts(spark, root)))
    return out.drop("epoch") if "epoch" in out.columns else out


def running_check_counts(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Running counts of the order-line checks: lines and each check's violations (one row)."""
    flagged = flag_parent(lines, header, "order_number", "__has_header")
    return flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_detail_code").isNull()).alias("detail_code_null"),
        F.count_if(measures_fail(MEASURES)).alias("detail_measure_fail"),
        F.count_if(~F.col("__has_header")).alias("detail_header_orphan"),
    )


def run_stream_check_counts(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Advance the running check counts kept under ``work`` and return the latest counts per check.

    The counts live in the stream's state, checkpointed under ``work``; a restart continues
    from the last committed batch, so no line is counted twice.
    """
    counts = running_check_counts(order_line_stream(spark, root, files_per_batch), Extracts(spark, root)["order_header"])
    _run(counts.writeStream.outputMode("complete").foreachBatch(_epoch_writer(f"{work}/counts")), f"{work}/checkpoint")
    latest = spark.read.parquet(f"{work}/counts")
    last = latest.where(F.col("epoch") == latest.select(F.max("epoch")).scalar())
    return last.unpivot("lines", ["detail_code_null", "detail_measure_fail", "detail_header_orphan"], "check_name", "violations").select(
        "check_name", F.col("lines").cast("bigint"), F.col("violations").cast("bigint")
    )


def stream_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the order-line checks kept over the stream; final counts per check."""
    return run_stream_check_counts(spark, root, new_work_folder(spark, "stream-checks"))


def latest_versions(lines: DataFrame) -> DataFrame:
    """Per order detail code, the line with the greatest modify date (ties: the greatest row); lines without a code are left out."""
    others = [c for c in lines.columns if c not in ("order_detail_code", "modifydate")]
    keyed = lines.where(F.col("order_detail_code").isNotNull())
    latest = keyed.groupBy("order_detail_code").agg(F.max(F.struct("modifydate", *others)).alias("__v"))
    return latest.select(*[F.col(c) if c == "order_detail_code" else F.col(f"__v.{c}") for c in lines.columns])


def run_stream_dedupe(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Advance the deduplication kept under ``work`` and return the current latest line per code.

    Each batch is reduced to the latest line per code and merged with earlier batches in files, so
    the stream itself holds no state. Lines without a code are set aside in ``<work>/null_codes``.
    """
    merge_latest, set_aside = merging_writer(f"{work}/latest", latest_versions), _epoch_writer(f"{work}/null_codes")

    def write(batch: DataFrame, epoch_id: int) -> None:
        set_aside(batch.where(F.col("order_detail_code").isNull()), epoch_id)
        merge_latest(batch, epoch_id)

    _run(order_line_stream(spark, root, files_per_batch).writeStream.foreachBatch(write), f"{work}/checkpoint")
    return merged_table(spark, f"{work}/latest", latest_versions)


def stream_dedupe_details(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate streamed order lines by detail code, keeping the most recently modified version."""
    return run_stream_dedupe(spark, root, new_work_folder(spark, "stream-dedupe"))


def lateness_counts(lines: DataFrame) -> DataFrame:
    """Per ship date, lines modified within 30 days of shipping and lines modified later."""
    cutoff = F.date_add("ship_date", 30).cast("timestamp_ntz")
    late = F.col("modifydate") > cutoff
    return lines.where(F.col("ship_date").isNotNull()).groupBy("ship_date").agg(
        F.count_if(~late | F.col("modifydate").isNull()).alias("on_time_lines"),
        F.count_if(late).alias("late_lines"),
    )


def stream_late_details(spark: SparkSession, root: str) -> DataFrame:
    """Count streamed lines per ship date, on time versus late, however late they arrive."""
    work = new_work_folder(spark, "stream-late")
    counts = lateness_counts(order_line_stream(spark, root))
    _run(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(f"{work}/counts")), f"{work}/checkpoint")
    emitted = spark.read.parquet(f"{work}/counts")
    return emitted.groupBy("ship_date").agg(
        F.max("on_time_lines").cast("bigint").alias("on_time_lines"), F.max("late_lines").cast("bigint").alias("late_lines")
    )


def product_totals(rows: DataFrame) -> DataFrame:
    """Rows with ``product_number`` and the four totals, added up per product."""
    totals = ("lines", "shipped_quantity", "returns", "returned_quantity")
    return rows.groupBy("product_number").agg(*(F.sum(c).alias(c) for c in totals))


def run_stream_product_returns(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Advance the totals per product kept under ``work`` and return the current ones.

    Lines are only added up. Returns meet the products of their order line in a join of both
    streams, whichever comes first: its state keeps each pair of detail code and product once, so
    that a return counts once per product, and each return, because its line may still arrive.
    """
    none = F.lit(0).cast("bigint")
    counted = order_line_stream(spark, root, files_per_batch).where((F.col("quantity") > 0) & F.col("product_number").isNotNull())
    shipped = counted.select("product_number", F.lit(1).cast("bigint").alias("lines"), F.col("quantity").cast("bigint").alias("shipped_quantity"), none.alias("returns"), none.alias("returned_quantity"))

    sold = counted.where("order_detail_code is not null").select("order_detail_code", "product_number").dropDuplicates()
    back = extract_stream(spark, root, "returned_item", files_per_batch).where("order_detail_code is not null").select("order_detail_code", "return_quantity")
    returned = sold.join(back, "order_detail_code").select(
        "product_number", none.alias("lines"), none.alias("shipped_quantity"), F.lit(1).cast("bigint").alias("returns"),
        F.coalesce("return_quantity", F.lit(0)).cast("bigint").alias("returned_quantity"),
    )
    for name, rows in (("shipped", shipped), ("returned", returned)):
        _run(rows.writeStream.foreachBatch(merging_writer(f"{work}/{name}", product_totals)), f"{work}/checkpoint-{name}")
    both = (merged_table(spark, f"{work}/{name}", product_totals) for name in ("shipped", "returned"))
    # The two streams advance one after the other: a product whose first line only the second has seen waits for the next run.
    return product_totals(next(both).unionByName(next(both))).where("lines > 0")


def stream_product_returns(spark: SparkSession, root: str) -> DataFrame:
    """Shipped and returned quantities per product, from order lines and returns that arrive in any order."""
    return run_stream_product_returns(spark, root, new_work_folder(spark, "stream-returns"))


STREAM_CHECK_COUNTS_SQL = """
SELECT 'detail_code_null' AS check_name, count(*) AS lines, count(*) FILTER (WHERE order_detail_code IS NULL) AS violations FROM order_details
UNION ALL SELECT 'detail_measure_fail', count(*),
  count(*) FILTER (WHERE NOT coalesce(quantity > 0 AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0, false)) FROM order_details
UNION ALL SELECT 'detail_header_orphan', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_number = d.order_number)) FROM order_details d
"""

STREAM_LATE_DETAILS_SQL = """
SELECT ship_date,
       count(*) FILTER (WHERE NOT coalesce(modifydate > CAST(ship_date + INTERVAL 30 DAY AS TIMESTAMP), false)) AS on_time_lines,
       count(*) FILTER (WHERE modifydate > CAST(ship_date + INTERVAL 30 DAY AS TIMESTAMP)) AS late_lines
FROM order_details WHERE ship_date IS NOT NULL GROUP BY ship_date
"""

STREAM_PRODUCT_RETURNS_SQL = """
WITH counted AS (SELECT * FROM order_details WHERE quantity > 0 AND product_number IS NOT NULL),
shipped AS (SELECT product_number, count(*) AS lines, sum(quantity) AS quantity FROM counted GROUP BY 1),
returned AS (
  SELECT product_number, count(*) AS returns, sum(coalesce(return_quantity, 0)) AS quantity
  FROM (SELECT DISTINCT order_detail_code, product_number FROM counted) JOIN returned_item USING (order_detail_code) GROUP BY 1)
SELECT product_number, lines, CAST(s.quantity AS BIGINT) AS shipped_quantity, coalesce(returns, 0) AS returns,
       CAST(coalesce(r.quantity, 0) AS BIGINT) AS returned_quantity
FROM shipped s LEFT JOIN returned r USING (product_number)
"""
