"""Command line: run the staging job or one report, for use with spark-submit.

    python -m stagekit stage-all --landing /landing --valid /valid --run-ts 2025-01-01T06:00:00
    python -m stagekit report check_summary --landing /landing --output /reports/summary

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files stagekit.zip stagekit/__main__.py stage-all ...``.

``--csv`` reads a delimited landing zone (one folder per extract) with the declared schemas;
otherwise the landing folder holds one Parquet table per extract. Reports are written as CSV.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from stagekit.session import build_session

# Report modules searched for a report name, in order.
REPORT_MODULES = (
    "stagekit.plans.details",
    "stagekit.plans.headers",
    "stagekit.plans.returns",
    "stagekit.plans.inventory",
    "stagekit.plans.lookups",
    "stagekit.plans.products",
    "stagekit.plans.reports",
    "stagekit.plans.estimates",
    "stagekit.plans.models",
    "stagekit.plans.sales",
    "stagekit.streaming.details",
)


def _landing(args):
    if not args.csv:
        return args.landing
    from stagekit.plans.extracts import EXTRACT_SCHEMAS
    from stagekit.sources.landing import CsvLanding

    return CsvLanding(args.landing, EXTRACT_SCHEMAS)


def find_report(name: str):
    for module_name in REPORT_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stagekit", description="Data-quality checks and staging of landing extracts on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("stage-all", help="publish all eleven tables to the valid zone")
    stage.add_argument("--landing", required=True)
    stage.add_argument("--valid", required=True)
    stage.add_argument("--run-ts", required=True, help="load timestamp shared by every table, ISO format")
    stage.add_argument("--resume", action="store_true", help="skip tables this run already published")
    layout = stage.add_mutually_exclusive_group()
    layout.add_argument("--parallel-files", action="store_true", help="write one part file per task instead of one file per table")
    stage.add_argument("--csv", action="store_true")
    report = sub.add_parser("report", help="compute one report and write it as CSV")
    report.add_argument("name")
    report.add_argument("--landing", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--csv", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "stage-all":
        from stagekit.plans.sales import run_all

        run_ts = dt.datetime.fromisoformat(args.run_ts)
        layout = not args.parallel_files
        rows = run_all(spark, _landing(args), args.valid, run_ts, resume=args.resume, single_file=layout)
        for r in rows:
            print(f"{r['table_name']}\t{r['rows_read']}\t{r['rows_written']}")
    else:
        from stagekit.sinks.csv import csv_ready, publish_csv

        df = find_report(args.name)(spark, _landing(args))
        print(publish_csv(csv_ready(df), args.output))
    return 0


if __name__ == "__main__":
    sys.exit(main())
