"""The retail sales staging job: eleven landing extracts published to the valid zone.

Each table is described once as a :class:`~stagekit.plans.staging.TableJob`. Lookups are
published unchanged with their label; the fact and master tables carry report checks, and the
order lines are filtered by the positive-measure test and matched to their order headers.
Lookups carry the label ``LKP_File``, the country lookup ``LKP File`` (with a space) and the
internal tables ``INTERNAL_DB``, as the valid zone's consumers expect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.columns import first_token, measures_fail, strip_quotes
from stagekit.operators.checks import flag_parent, matched_rows, positive_measure_rows
from stagekit.operators.columns import project_columns, replace_columns
from stagekit.operators.records import bad_records, split_record
from stagekit.plans.extracts import DETAIL_OUTPUT_COLUMNS, MEASURES, Extracts
from stagekit.plans.rules import checks_for
from stagekit.plans.staging import TableJob, job_output, read_done, record_done, run_job, run_tag
from stagekit.sinks.csv import publish_csv, qualified_path
from stagekit.session import new_work_folder

# Run timestamp used by the catalogue entry points, so that their output is reproducible.
CATALOG_RUN_TS = _dt.datetime(2025, 1, 1, 6, 0, 0)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("COUNTRY_CODE", T.StringType()),
        T.StructField("COUNTRY_ID", T.StringType()),
        T.StructField("COUNTRY_NAME", T.StringType()),
    ]
)

# Warehouse columns whose text after the first tab is a stray note.
WAREHOUSE_TOKEN_COLUMNS = ("branch_code", "address1", "city", "postal_zone", "country_code", "warehouse_branch_code")


def country_rows(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse pipe-delimited country lines into COUNTRY_CODE, COUNTRY_ID and COUNTRY_NAME.

    Lines are split on the literal ``|`` with quotes not honoured; only lines with exactly three
    fields are kept. The code stays as text; abbreviation and name lose every double quote.
    """
    fields = split_record(lines, column, "|", ["COUNTRY_CODE", "COUNTRY_ID", "COUNTRY_NAME"])
    return replace_columns(fields, {c: strip_quotes(c) for c in ("COUNTRY_ID", "COUNTRY_NAME")})


def country_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Country lines that do not split into exactly three fields."""
    return bad_records(lines, column, "|", 3)


def country_codes(lines: DataFrame, column: str = "line") -> DataFrame:
    """The distinct country codes (field 1) of the well-formed country lines, as ``code``."""
    return country_rows(lines, column).select(F.col("COUNTRY_CODE").alias("code")).distinct()


def warehouse_rows(df: DataFrame) -> DataFrame:
    """Keep the text before the first tab in the six warehouse columns, in place."""
    return replace_columns(df, {c: first_token(F.col(c), "\t") for c in WAREHOUSE_TOKEN_COLUMNS if c in df.columns})


def accepted_details(x: Extracts) -> DataFrame:
    """Order lines passing the positive-measure test."""
    return positive_measure_rows(x["order_details"], MEASURES)


def published_details(x: Extracts) -> DataFrame:
    """Passing lines once per header of equal order number, projected to the ten output columns."""
    return project_columns(matched_rows(accepted_details(x), x["order_header"], "order_number"), DETAIL_OUTPUT_COLUMNS)


def detail_rejects(x: Extracts, besides: str | None = None, read: Observation | None = None) -> DataFrame:
    """Lines the order-details job does not accept, with the names of the rules they fail.

    ``failed_rules`` holds ``measure`` and/or ``no_header`` in that order. One pass: the header
    check is a flag from a left join to the distinct header numbers, so no line is repeated.
    Lines that meet the SQL condition ``besides`` are returned too, accepted or not. ``read`` observes
    the number of all lines as ``rows``.
    """
    d = x["order_details"]
    flagged = flag_parent(d, x["order_header"], "order_number", "__has_header")
    if read is not None:
        flagged = flagged.observe(read, F.count(F.lit(1)).alias("rows"))
    wanted = measures_fail(MEASURES) | ~F.col("__has_header")
    failing = flagged.where(wanted if besides is None else wanted | F.expr(besides))
    rules = F.filter(
        F.array(
            F.when(measures_fail(MEASURES), F.lit("measure")),
            F.when(~F.col("__has_header"), F.lit("no_header")),
        ),
        lambda r: r.isNotNull(),
    )
    return failing.select(*d.columns, rules.alias("failed_rules"))


def _unchanged(name: str):
    return lambda x: x[name]


JOBS = (
    TableJob("COUNTRY", "country_lines", "LKP File", lambda x: country_rows(x["country_lines"]),
             rejects=lambda x: country_rejects(x["country_lines"]),
             description="country lookup parsed from pipe-delimited lines, quotes removed"),
    TableJob("INVENTORY_LEVELS", "inventory_levels", "INTERNAL_DB", _unchanged("inventory_levels"),
             reports=checks_for("inventory_levels"), description="inventory levels, reported not filtered"),
    TableJob("ORDER_DETAILS", "order_details", "INTERNAL_DB", published_details,
             reports=checks_for("order_details"), rejects=detail_rejects,
             reject_checks={
                 "detail_header_orphan": "array_contains(failed_rules, 'no_header')",
                 "detail_measure_fail": "array_contains(failed_rules, 'measure')",
                 "detail_passing_header_orphan": "NOT array_contains(failed_rules, 'measure')",
             },
             reported="order_detail_code IS NULL",
             description="order lines with valid measures and an order header, ten columns"),
    TableJob("ORDER_HEADER", "order_header", "INTERNAL_DB", _unchanged("order_header"),
             reports=checks_for("order_header"), description="order headers, reported not filtered"),
    TableJob("ORDER_METHOD", "order_method", "LKP_File", _unchanged("order_method"), description="order method lookup"),
    TableJob("PRODUCT", "product", "INTERNAL_DB", _unchanged("product"),
             reports=checks_for("product"), description="product master, reported not filtered"),
    TableJob("PRODUCT_NAME", "product_name_lookup", "LKP_File", _unchanged("product_name_lookup"),
             description="product names per language"),
    TableJob("RETAILER", "retailer", "LKP_File", _unchanged("retailer"), description="retailer master"),
    TableJob("RETURN_ITEM", "returned_item", "INTERNAL_DB", _unchanged("returned_item"),
             reports=checks_for("returned_item"), description="returned items, reported not filtered"),
    TableJob("RETURN_REASON", "return_reason", "LKP_File", _unchanged("return_reason"), description="return reason lookup"),
    TableJob("WAREHOUSE", "warehouse", "LKP_File", lambda x: warehouse_rows(x["warehouse"]),
             description="warehouse branches, text after a tab dropped in six columns"),
)

JOBS_BY_TARGET = {job.target: job for job in JOBS}


def check_no_overlap(spark: SparkSession, root, valid_root: str) -> None:
    """Refuse a valid zone inside the landing zone or the other way round.

    Publishing replaces folders, so an overlap could overwrite the extracts being read.
    """
    landing = getattr(root, "root", root)
    if not isinstance(landing, str):
        return
    a, b = (qualified_path(spark, p).rstrip("/") + "/" for p in (landing, valid_root))
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"valid zone {valid_root} overlaps landing zone {landing}")


def stage_table(spark: SparkSession, root: str, target: str, run_ts=None, valid_root: str | None = None, single_file: bool = True) -> DataFrame:
    """Run one table job from the landing extracts under ``root`` and return what it published."""
    job = JOBS_BY_TARGET[target]
    x = Extracts(spark, root)
    valid_root = valid_root or new_work_folder(spark, "valid")
    check_no_overlap(spark, root, valid_root)
    run_job(spark, job, x, valid_root, run_ts if run_ts is not None else CATALOG_RUN_TS, single_file=single_file)
    return job_output(spark, job, x, valid_root)


def stage_country(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Parse the country lines into the COUNTRY lookup and publish it."""
    return stage_table(spark, root, "COUNTRY", run_ts, valid_root)


def stage_inventory_levels(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish inventory levels unchanged, reporting null years and unknown products."""
    return stage_table(spark, root, "INVENTORY_LEVELS", run_ts, valid_root)


def stage_order_details(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish order lines with valid measures and an order header, with rejects beside them."""
    return stage_table(spark, root, "ORDER_DETAILS", run_ts, valid_root)


def stage_order_header(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish order headers unchanged, reporting null, all-null and repeated order numbers."""
    return stage_table(spark, root, "ORDER_HEADER", run_ts, valid_root)


def stage_order_method(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the order method lookup."""
    return stage_table(spark, root, "ORDER_METHOD", run_ts, valid_root)


def stage_product(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the product master, reporting null product numbers."""
    return stage_table(spark, root, "PRODUCT", run_ts, valid_root)


def stage_product_name(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the product name lookup as PRODUCT_NAME."""
    return stage_table(spark, root, "PRODUCT_NAME", run_ts, valid_root)


def stage_retailer(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the retailer master as RETAILER."""
    return stage_table(spark, root, "RETAILER", run_ts, valid_root)


def stage_return_item(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish returned items as RETURN_ITEM, reporting null codes and returns without a line."""
    return stage_table(spark, root, "RETURN_ITEM", run_ts, valid_root)


def stage_return_reason(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the return reason lookup."""
    return stage_table(spark, root, "RETURN_REASON", run_ts, valid_root)


def stage_warehouse(spark, root, run_ts=CATALOG_RUN_TS, valid_root=None):
    """Publish the warehouse extract with the text after a tab removed from six columns."""
    return stage_table(spark, root, "WAREHOUSE", run_ts, valid_root)


_SUMMARY_SCHEMA = "table_name string, rows_read bigint, rows_written bigint"


def run_all(
    spark: SparkSession, root: str, valid_root: str, run_ts, resume: bool = False, single_file: bool = True, parallel_tables: int = 4
) -> list[dict]:
    """Run the eleven table jobs with one run timestamp; return their counts in job order.

    The tables are independent (each reads raw extracts only), so up to ``parallel_tables``
    of them are submitted as concurrent Spark jobs, which keeps the cluster busy while small
    lookups are written. The violations of every check are counted while its report is written, and the run's check
    summary is written under ``_summary/<run>/``.
    ``single_file`` chooses the layout of the valid folders, one file or one per task. With
    ``resume`` a table already published by this run (its valid folder carries the run's marker
    and its run-log entry is written) is skipped and its logged counts reused,
    so a stopped run can be continued and a finished one re-run without changing anything.
    """
    from concurrent.futures import ThreadPoolExecutor

    check_no_overlap(spark, root, valid_root)
    x = Extracts(spark, root)

    def one(job: TableJob) -> dict:
        done = read_done(spark, valid_root, run_ts, job.target) if resume else None
        if done is None:
            done = run_job(spark, job, x, valid_root, run_ts, single_file=single_file)
            record_done(spark, valid_root, run_ts, done)
        return done

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        results = list(pool.map(one, JOBS))
    counts = [(job.source, name, rows) for job, result in zip(JOBS, results) for name, rows in result["violations"].items()]
    summary = spark.createDataFrame(counts, "table_name string, check_name string, violations bigint").coalesce(1)  # one row per check
    publish_csv(summary, summary_path(valid_root, run_ts), single_file=True)
    return results


def summary_path(valid_root: str, run_ts) -> str:
    """Where a run writes its check summary: violations per table and check."""
    return f"{valid_root.rstrip('/')}/_summary/{run_tag(run_ts)}/check_summary"


def stage_all(spark: SparkSession, root: str, run_ts=CATALOG_RUN_TS, valid_root: str | None = None) -> DataFrame:
    """Run the whole staging job and return rows read and written per published table."""
    valid_root = valid_root or new_work_folder(spark, "valid")
    rows = run_all(spark, root, valid_root, run_ts)
    return spark.createDataFrame([(r["table_name"], r["rows_read"], r["rows_written"]) for r in rows], _SUMMARY_SCHEMA)


def resume_stage_all(spark: SparkSession, root: str, valid_root: str, run_ts) -> DataFrame:
    """Continue a staging run into ``valid_root``: publish only tables the run has not committed."""
    rows = run_all(spark, root, valid_root, run_ts, resume=True)
    return spark.createDataFrame([(r["table_name"], r["rows_read"], r["rows_written"]) for r in rows], _SUMMARY_SCHEMA)
