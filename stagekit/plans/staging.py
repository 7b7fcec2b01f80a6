"""Apply a table description: build the rows, stamp them, publish them with their reports.

A :class:`TableJob` says which extract a valid table comes from, how its rows are built, which
checks report on it, which rows it rejects and which label it carries. ``reject_checks`` names checks that the
rejected rows count, each with its condition in SQL. A job with both reports and rejects can name in ``reported``
the source rows that its reports take, as a condition in SQL; one pass then finds them all (:func:`side_rows`). :func:`run_job` applies
one description; the run log written after each table lets an interrupted run resume without
publishing a table twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.columns import load_timestamp, source_tag, typed_null
from stagekit.plans.extracts import Extracts
from stagekit.plans.rules import Check
from stagekit.sinks.csv import csv_ready, file_system, publish_csv, read_published

AUDIT_FIELDS = (
    T.StructField("SOURCE_ID", T.StringType()),
    T.StructField("DataDate", T.TimestampType()),
    T.StructField("UpdateDate", T.DateType()),
)


def add_audit_columns(df: DataFrame, source_id: str, run_ts: _dt.datetime | str | None) -> DataFrame:
    """Append ``SOURCE_ID``, ``DataDate`` (the run's load time) and ``UpdateDate`` (NULL), in that order."""
    return df.withColumns(
        {
            "SOURCE_ID": source_tag(source_id),
            "DataDate": load_timestamp(run_ts),
            "UpdateDate": typed_null("date"),
        }
    )


@dataclass(frozen=True)
class TableJob:
    target: str
    source: str
    source_id: str
    build: Callable[[Extracts], DataFrame]
    reports: tuple[Check, ...] = ()
    rejects: Callable[..., DataFrame] | None = None
    reject_checks: Mapping[str, str] = field(default_factory=dict)
    reported: str | None = None
    description: str = ""


def published_rows(job: TableJob, x: Extracts, run_ts) -> DataFrame:
    """The rows the job publishes, audit columns included (lazy)."""
    return add_audit_columns(job.build(x), job.source_id, run_ts)


def output_schema(job: TableJob, x: Extracts) -> T.StructType:
    """Declared schema of the published table; it is derived from the plan without running it."""
    built = job.build(x).schema
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in built.fields] + list(AUDIT_FIELDS))


def run_tag(run_ts) -> str:
    if isinstance(run_ts, _dt.datetime):
        return run_ts.strftime("%Y%m%dT%H%M%S%f")
    return "".join(ch for ch in str(run_ts) if ch.isalnum())


def run_marker(run_ts) -> str:
    """The name of the empty file that marks a valid folder as written by this run."""
    return f"_RUN_{run_tag(run_ts)}"


def side_rows(spark: SparkSession, job: TableJob, x: Extracts, folder: str) -> tuple[int, Extracts, DataFrame | None]:
    """The row count of the job's source, the extracts that its reports read, and its rejected rows.

    If the job names the rows that its reports take (``reported``), all this comes from one pass over the source:
    ``rejects`` counts it and returns reported rows too, with no ``failed_rules`` if they are accepted. The rows
    found are kept in the new ``folder``, and reports and rejects are read from there.
    """
    if job.reported is None:
        return x[job.source].count(), x, None if job.rejects is None else job.rejects(x)
    read = Observation(f"read-{uuid4().hex[:8]}")
    found = job.rejects(x, job.reported, read)
    found.write.parquet(folder)
    kept = spark.read.schema(found.schema).parquet(folder)
    return int(read.get["rows"]), x.with_table(job.source, kept.drop("failed_rules")), kept.where(F.size("failed_rules") > 0)


def run_job(spark: SparkSession, job: TableJob, x: Extracts, valid_root: str, run_ts, single_file: bool = True) -> dict:
    """Publish one table and its reports; return ``{table_name, rows_read, rows_written, violations}``.

    The valid folder is replaced as a whole by one CSV file; with ``single_file=False`` every task
    writes its own part file instead. Report checks write their violation sets under
    ``_reports/<table>/<check>``, rejected rows go to ``_rejects/<table>``, and rows of delimited
    extracts whose values do not fit their type to ``_unreadable/<table>``, beside the output.
    The writes are independent Spark jobs and are submitted together. Rows written and violations (by check) are
    counted while writing; rows read is the source's row count.
    """
    from concurrent.futures import ThreadPoolExecutor, wait

    root = valid_root.rstrip("/")
    target, found = f"{root}/{job.target}", f"{root}/_incoming/{job.target}-found-{uuid4().hex[:12]}"
    counted = Observation(f"rejects-{uuid4().hex[:8]}")
    with ThreadPoolExecutor(max_workers=3 + len(job.reports)) as pool:
        published = pool.submit(publish_csv, published_rows(job, x, run_ts), target, single_file, run_marker(run_ts))
        try:
            rows_read, reported, rejected = side_rows(spark, job, x, found)
            side_outputs = [(check.violations(reported), f"{root}/_reports/{job.target}/{check.name}") for check in job.reports]
            if rejected is not None:
                if job.reject_checks:
                    rejected = rejected.observe(counted, *(F.count_if(F.expr(condition)).alias(name) for name, condition in job.reject_checks.items()))
                side_outputs.append((rejected, f"{root}/_rejects/{job.target}"))
            unreadable = x.landing.unreadable(spark, job.source)
            if unreadable is not None:
                side_outputs.append((unreadable, f"{root}/_unreadable/{job.target}"))
            sides = [pool.submit(publish_csv, csv_ready(rows), path) for rows, path in side_outputs]
            wait(sides)
        finally:
            made, files = file_system(spark, found)
            files.delete(made, True)
        written = [f.result() for f in sides]
        violations = {check.name: rows for check, rows in zip(job.reports, written)} | (counted.get if job.reject_checks else {})
        return {"table_name": job.target, "rows_read": rows_read, "rows_written": published.result(), "violations": violations}


def job_output(spark: SparkSession, job: TableJob, x: Extracts, valid_root: str) -> DataFrame:
    """Read a published valid folder back with the job's declared schema."""
    return read_published(spark, f"{valid_root.rstrip('/')}/{job.target}", output_schema(job, x))


# ---------------------------------------------------------------- run log for resumable runs

_LOG_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, violations map<string, bigint>"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def log_path(valid_root: str, run_ts, table: str) -> str:
    return f"{valid_root.rstrip('/')}/_runs/{run_tag(run_ts)}/{table}"


def record_done(spark: SparkSession, valid_root: str, run_ts, summary: dict) -> None:
    """Mark a table as published for this run; written only after its valid folder is complete."""
    row = [(summary["table_name"], int(summary["rows_read"]), int(summary["rows_written"]), summary["violations"])]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("overwrite").json(log_path(valid_root, run_ts, summary["table_name"]))


def read_done(spark: SparkSession, valid_root: str, run_ts, table: str) -> dict | None:
    """The logged counts of a table already published by this run, or None.

    Spark writes ``_SUCCESS`` only when a write job commits, so a log entry without it (a run
    stopped while logging) counts as not done.
    """
    path = log_path(valid_root, run_ts, table)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    if not path_exists(spark, f"{valid_root.rstrip('/')}/{table}/{run_marker(run_ts)}"):
        return None  # never published, or replaced by another run since
    rows = spark.read.schema(_LOG_SCHEMA).json(path).collect()
    return rows[0].asDict() | {"violations": rows[0]["violations"] or {}} if rows else None
