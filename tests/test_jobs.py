"""Jobs that publish files or keep state: restartable staging, streams, models and profiles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagekit.plans import models, products, reports, returns, sales, staging
from stagekit.plans.extracts import Extracts
from stagekit.plans.rules import DETAIL_RULES
from stagekit.plans.staging import job_output, published_rows, read_done, record_done, run_job
from stagekit.sinks.csv import PUBLISH_READ_OPTIONS, csv_ready, publish_csv, read_published
from stagekit.sources.landing import CsvLanding
from stagekit.streaming import details as streams
from tests.conftest import duck, extract_root, rows_of_spark


def _folder_rows(spark, valid_root):
    x = Extracts(spark, extract_root("sf0.001"))
    out = {}
    for job in sales.JOBS:
        out[job.target] = sorted(rows_of_spark(job_output(spark, job, x, valid_root)), key=repr)
    return out


def test_resume_after_a_stop_equals_one_clean_run(spark):
    root = extract_root("sf0.001")
    run_ts = sales.CATALOG_RUN_TS
    clean = tempfile.mkdtemp() + "/valid"
    expected = sorted(map(tuple, sales.stage_all(spark, root, run_ts, clean).collect()))

    stopped = tempfile.mkdtemp() + "/valid"
    x = Extracts(spark, root)
    for job in sales.JOBS[:3]:
        record_done(spark, stopped, run_ts, run_job(spark, job, x, stopped, run_ts))
    run_job(spark, sales.JOBS[3], x, stopped, run_ts)
    publish_csv(published_rows(sales.JOBS[4], x, run_ts).limit(2), f"{stopped}/{sales.JOBS[4].target}", single_file=True)

    resumed = sorted(map(tuple, sales.resume_stage_all(spark, root, stopped, run_ts).collect()))
    assert resumed == expected
    assert _folder_rows(spark, stopped) == _folder_rows(spark, clean)
    again = sorted(map(tuple, sales.resume_stage_all(spark, root, stopped, run_ts).collect()))
    assert again == expected


def test_each_valid_folder_is_one_file(spark):
    valid = tempfile.mkdtemp() + "/valid"
    sales.stage_all(spark, extract_root("sf0.001"), sales.CATALOG_RUN_TS, valid)
    for job in sales.JOBS:
        parts = [f for f in os.listdir(f"{valid}/{job.target}") if f.startswith("part-")]
        assert len(parts) == 1, job.target


def test_stream_staging_restart_adds_nothing(spark):
    root = extract_root("sf0.001")
    work = tempfile.mkdtemp()
    streams.run_stream_staging(spark, root, f"{work}/valid", f"{work}/cp")
    first = spark.read.option("header", True).csv(f"{work}/valid/ORDER_DETAILS").count()
    streams.run_stream_staging(spark, root, f"{work}/valid", f"{work}/cp")
    assert spark.read.option("header", True).csv(f"{work}/valid/ORDER_DETAILS").count() == first


def test_stream_staging_keeps_no_batch_in_memory(spark, monkeypatch, tmp_path):
    # Lines without codes or order numbers, each twice.
    lines, headers = (spark.read.parquet(f"{extract_root('odd')}/{name}.parquet") for name in ("order_details", "order_header"))
    lines.unionAll(lines).write.parquet(f"{tmp_path}/in/order_details.parquet")
    headers.write.parquet(f"{tmp_path}/in/order_header.parquet")
    publish, plans = streams.publish_csv, []

    def recording(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return publish(rows, path)

    monkeypatch.setattr(streams, "publish_csv", recording)
    streams.run_stream_staging(spark, f"{tmp_path}/in", f"{tmp_path}/valid", f"{tmp_path}/checkpoint")
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)
    reported = read_published(spark, f"{tmp_path}/valid/_reports/ORDER_DETAILS/detail_code_null", lines.schema).drop("epoch")
    without_code = lines.where("order_detail_code IS NULL")
    assert sorted(rows_of_spark(reported), key=repr) == sorted(2 * rows_of_spark(without_code), key=repr) != []


def test_stream_dedupe_matches_a_plain_reduction(spark):
    root = extract_root("odd")
    got = streams.stream_dedupe_details(spark, root)
    con = duck(root)
    best = con.execute(
        "SELECT order_detail_code, max(modifydate) AS m, count(*) FILTER (WHERE true) AS n FROM order_details "
        "WHERE order_detail_code IS NOT NULL GROUP BY 1"
    ).fetchall()
    latest = {code: m for code, m, _ in best}
    rows = got.select("order_detail_code", "modifydate").collect()
    assert len(rows) == len(latest) == len({r[0] for r in rows})
    assert all(latest[r[0]] == r[1] for r in rows)


def test_null_profile_matches_pandas(spark):
    root = extract_root("odd")
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"]) for r in reports.table_null_profile(spark, root).collect()}
    for t in ("order_details", "warehouse", "product_name_lookup"):
        table = pq.read_table(f"{root}/{t}.parquet")
        for c in table.column_names:
            assert got[(t, c)] == (table.num_rows, table.column(c).null_count), (t, c)


def test_quarantine_counts_match_the_checks(spark):
    root = extract_root("odd")
    q = reports.staging_quarantine(spark, root).groupBy("check_name").count()
    got = {r["check_name"]: r["count"] for r in q.collect()}
    summary = {r["check_name"]: r["violations"] for r in reports.check_summary(spark, root).collect()}
    for name in ("inventory_year_null", "inventory_product_orphan", "detail_code_null", "detail_measure_fail",
                 "detail_header_orphan", "header_number_null", "header_all_null", "product_number_null",
                 "return_code_null", "return_detail_orphan"):
        assert got.get(name, 0) == summary[name], name


def test_price_model_flags_an_outlier(spark):
    # Made-up order lines: one product sold at about twice its cost, one line at twenty times,
    # one line without a cost (scored on its price alone) and one without a price.
    rows = [(i, 1, 7, 10.0 + (i % 5) * 0.1, 5.0 + (i % 3) * 0.05) for i in range(40)]
    rows += [(99, 1, 7, 100.0, 5.0), (100, 1, 8, None, 5.0), (101, 1, 7, 10.2, None)]
    lines = spark.createDataFrame(rows, "order_detail_code bigint, order_number bigint, product_number bigint, unit_price double, unit_cost double")
    product = spark.createDataFrame([(7, 1), (8, 1)], "product_number bigint, product_type_code int")
    scored = {r["order_detail_code"]: r for r in models.score_prices(lines, models.price_model(lines, product)).collect()}
    assert scored[99]["is_anomaly"] is True
    assert not any(scored[i]["is_anomaly"] for i in range(40))
    assert scored[100]["score"] is None
    assert scored[101]["is_anomaly"] is False and abs(scored[101]["expected_unit_price"] - 10.2) < 0.5


def test_name_matching_finds_variants_not_strangers(spark):
    # Made-up retailer names.
    master = spark.createDataFrame(
        [("alpine outfitters", 1, "Alpine Outfitters"), ("river & trail co", 2, "River & Trail Co"), ("summit gear", 3, "Summit Gear")],
        "name string, code bigint, raw string",
    )
    queries = spark.createDataFrame([("alpine outfiters",), ("summit gear",), ("zzz qqq",)], "name string")
    got = {r["name"]: (r["code"], r["similarity"]) for r in models.match_names(queries, master).collect()}
    assert got["alpine outfiters"][0] == 1 and got["alpine outfiters"][1] > 0.6
    assert got["summit gear"] == (3, 1.0)
    assert "zzz qqq" not in got


def test_name_matching_prefix_filter_loses_nothing(spark):
    # Made-up names; the prefix-filtered join must give the same matches as joining every trigram.
    names = ["north peak", "north peaks", "norte peak", "peak north", "south peak", "nor th peak", "n peak", "northpeak"]
    master = spark.createDataFrame([(n, i, n) for i, n in enumerate(names)], "name string, code bigint, raw string")
    queries = spark.createDataFrame([(n,) for n in ["north peek", "peak", "nrth peak", "sooth peak"]], "name string")
    for cut in (0.3, 0.6):
        filtered = sorted(map(tuple, models.match_names(queries, master, cut).collect()))
        full = sorted(map(tuple, models.match_names(queries, master, cut, prefix_filter=False).collect()))
        assert filtered == full and filtered


def test_stream_counts_and_dedupe_survive_a_restart(spark):
    root = extract_root("sf0.001")
    work = tempfile.mkdtemp()
    first = sorted(map(tuple, streams.run_stream_check_counts(spark, root, f"{work}/checks").collect()))
    again = sorted(map(tuple, streams.run_stream_check_counts(spark, root, f"{work}/checks").collect()))
    assert first == again
    assert {r[0] for r in first} == {"detail_code_null", "detail_measure_fail", "detail_header_orphan"}
    d1 = streams.run_stream_dedupe(spark, root, f"{work}/dedupe")
    n1 = d1.count()
    d2 = streams.run_stream_dedupe(spark, root, f"{work}/dedupe")
    assert d2.count() == n1 == d2.select("order_detail_code").distinct().count()


def test_streams_over_several_batches_match_batch_results(spark):
    src = extract_root("odd")
    root = tempfile.mkdtemp()
    # The odd extracts split into six files, so the stream sees six micro-batches.
    spark.read.parquet(f"{src}/order_details.parquet").repartition(6).write.parquet(f"{root}/order_details.parquet")
    spark.read.parquet(f"{src}/order_header.parquet").write.parquet(f"{root}/order_header.parquet")
    work = tempfile.mkdtemp()
    counts = {r["check_name"]: (r["lines"], r["violations"]) for r in streams.run_stream_check_counts(spark, root, f"{work}/c", 1).collect()}
    summary = {r["check_name"]: r["violations"] for r in reports.check_summary(spark, src).collect()}
    total = spark.read.parquet(f"{src}/order_details.parquet").count()
    for name in ("detail_code_null", "detail_measure_fail", "detail_header_orphan"):
        assert counts[name] == (total, summary[name])
    latest = streams.run_stream_dedupe(spark, root, f"{work}/d", 1)
    latest_by_code = {
        r[0]: r[1]
        for r in spark.read.parquet(f"{src}/order_details.parquet").where(F.col("order_detail_code").isNotNull())
        .groupBy("order_detail_code").agg(F.max("modifydate")).collect()
    }
    rows = latest.select("order_detail_code", "modifydate").collect()
    assert len(rows) == len(latest_by_code) and all(latest_by_code[c] == m for c, m in rows)


def _write_csv_landing(spark, src: str, landing: str) -> None:
    from stagekit.sources.landing import LANDING_FOLDERS

    plain = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    for name, folder in LANDING_FOLDERS.items():
        df = spark.read.parquet(f"{src}/{name}.parquet")
        target = f"{landing}/{folder}"
        if name == "country_lines":
            df.write.text(target)
        elif name == "warehouse":
            df.write.options(**plain).option("sep", "\t").csv(target)
        else:
            df.write.options(**plain).csv(target)


def test_csv_landing_stages_like_parquet(spark):
    from stagekit.plans.extracts import EXTRACT_SCHEMAS
    from stagekit.plans.staging import job_output
    from stagekit.sources.landing import CsvLanding

    src = extract_root("odd")
    landing_root = tempfile.mkdtemp() + "/landing"
    _write_csv_landing(spark, src, landing_root)
    landing = CsvLanding(landing_root, EXTRACT_SCHEMAS)
    run_ts = sales.CATALOG_RUN_TS
    from_csv, from_parquet = tempfile.mkdtemp() + "/valid", tempfile.mkdtemp() + "/valid"
    a = sorted(map(tuple, sales.stage_all(spark, landing, run_ts, from_csv).collect()))
    b = sorted(map(tuple, sales.stage_all(spark, src, run_ts, from_parquet).collect()))
    assert a == b
    xa, xb = Extracts(spark, landing), Extracts(spark, src)
    for job in sales.JOBS:
        got = sorted(rows_of_spark(job_output(spark, job, xa, from_csv)), key=repr)
        want = sorted(rows_of_spark(job_output(spark, job, xb, from_parquet)), key=repr)
        assert got == want, job.target


def test_csv_landing_rejects_a_drifted_header(spark):
    from stagekit.plans.extracts import EXTRACT_SCHEMAS
    from stagekit.sources.landing import CsvLanding

    # A made-up landing file whose header lists the columns in the wrong order.
    landing_root = tempfile.mkdtemp()
    os.makedirs(f"{landing_root}/ORDER_METHOD")
    with open(f"{landing_root}/ORDER_METHOD/x.csv", "w") as f:
        f.write("ORDER_METHOD_EN,ORDER_METHOD_CODE\nFax,1\n")
    import pytest

    with pytest.raises(Exception):
        Extracts(spark, CsvLanding(landing_root, EXTRACT_SCHEMAS))["order_method"].collect()
    with open(f"{landing_root}/ORDER_METHOD/x.csv", "w") as f:
        f.write("ORDER_METHOD_CODE,ORDER_METHOD_EN\n1,Fax\n")
    assert [tuple(r) for r in Extracts(spark, CsvLanding(landing_root, EXTRACT_SCHEMAS))["order_method"].collect()] == [(1, "Fax")]


def test_command_line_runs_a_report_and_a_staging_run(capsys):
    from stagekit.__main__ import main

    out = tempfile.mkdtemp()
    root = extract_root("sf0.001")
    assert main(["report", "check_summary", "--landing", root, "--output", f"{out}/summary"]) == 0
    assert capsys.readouterr().out.strip() == "12"
    assert main(["stage-all", "--landing", root, "--valid", f"{out}/valid", "--run-ts", "2025-01-01T06:00:00"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 11 and lines[0].startswith("COUNTRY\t")


def test_only_the_caller_chooses_the_layout(spark):
    root = tempfile.mkdtemp()
    # The order headers split into three files, so a parallel write has three tasks.
    headers = spark.read.parquet(f"{extract_root('sf0.001')}/order_header.parquet")
    job = sales.JOBS_BY_TARGET["ORDER_HEADER"]
    for size, single_file, files in ((10, True, 1), (None, True, 1), (None, False, 3)):
        landing, valid = f"{root}/{size}-{files}-in", f"{root}/{size}-{files}-out"
        (headers.limit(size) if size else headers).repartition(3).write.parquet(f"{landing}/order_header.parquet")
        summary = run_job(spark, job, Extracts(spark, landing), valid, sales.CATALOG_RUN_TS, single_file)
        assert len([f for f in os.listdir(f"{valid}/ORDER_HEADER") if f.startswith("part-")]) == files
        assert summary["rows_written"] == summary["rows_read"]


def test_failed_write_leaves_the_published_folder(spark):
    path = tempfile.mkdtemp() + "/T"
    publish_csv(spark.range(3), path, marker="_RUN_1")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise("x").alias("id"))
    with pytest.raises(Exception):
        publish_csv(broken, path, marker="_RUN_2")
    assert spark.read.option("header", True).csv(path).count() == 3 and os.path.exists(f"{path}/_RUN_1")


def test_resume_republishes_a_table_that_another_run_replaced(spark):
    root, valid = extract_root("sf0.001"), tempfile.mkdtemp() + "/valid"
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    job, x = sales.JOBS_BY_TARGET["RETAILER"], Extracts(spark, root)
    record_done(spark, valid, first, run_job(spark, job, x, valid, first))
    assert read_done(spark, valid, first, "RETAILER")
    run_job(spark, job, x, valid, second)
    assert read_done(spark, valid, first, "RETAILER") is None


def test_overlapping_zones_are_refused_in_any_spelling(spark):
    for landing, valid in (("file:/data/in", "/data/in/valid"), ("/data/in", "file:///data/in")):
        with pytest.raises(ValueError):
            sales.check_no_overlap(spark, landing, valid)
    sales.check_no_overlap(spark, "/data/in", "/data/in2")


def test_unreadable_values_are_reported_beside_the_output(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/in/ORDER_METHOD")
    with open(f"{root}/in/ORDER_METHOD/a.csv", "w") as f:
        f.write('order_method_code,order_method_en\n1,"say ""hi"", ok\nnext line"\nx1,Fax\n')
    landing = CsvLanding(f"{root}/in", {"order_method": "order_method_code int, order_method_en string"})
    job, x = sales.JOBS_BY_TARGET["ORDER_METHOD"], Extracts(spark, landing)
    run_job(spark, job, x, f"{root}/out", sales.CATALOG_RUN_TS)
    assert [tuple(r)[:2] for r in job_output(spark, job, x, f"{root}/out").orderBy("order_method_en").collect()] == [(None, "Fax"), (1, 'say "hi", ok\nnext line')]
    (bad,) = spark.read.option("header", True).csv(f"{root}/out/_unreadable/ORDER_METHOD").collect()
    assert bad["unreadable"] == "order_method_code" and bad["order_method_en"] == "Fax"


@pytest.mark.parametrize("report", [reports.check_summary, returns.referential_closure, returns.returns_on_dropped_details, products.product_family_rollup, models.unit_price_anomalies], ids=lambda r: r.__name__)
def test_reference_joins_do_not_read_comments(spark, report):
    plan = report(spark, extract_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "order_detail_code" in line]
    executed = report(spark, extract_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert scans and not [line for line in executed.splitlines() if "ReadSchema" in line and "line_comment" in line]


def test_staging_run_writes_its_check_summary(spark):
    root = extract_root("sf0.001")
    valid = tempfile.mkdtemp() + "/valid"
    sales.stage_all(spark, root, sales.CATALOG_RUN_TS, valid)
    written = spark.read.option("header", True).csv(sales.summary_path(valid, sales.CATALOG_RUN_TS))
    got = {(r["table_name"], r["check_name"]): int(r["violations"]) for r in written.collect()}
    expected = {(r["table_name"], r["check_name"]): r["violations"] for r in reports.check_summary(spark, root).collect()}
    assert got == expected and len(got) == 12


@pytest.mark.parametrize("kept", ["true", "order_number IS NULL", "false"])
def test_reported_and_rejected_lines_come_from_one_pass(spark, monkeypatch, tmp_path, kept):
    # Lines and headers without numbers, repeated ones, and none at all.
    lines, headers = (spark.read.parquet(f"{extract_root('odd')}/{name}.parquet") for name in ("order_details", "order_header"))
    lines = lines.unionAll(lines).where(kept)
    lines.write.parquet(f"{tmp_path}/in/order_details.parquet")
    headers.write.parquet(f"{tmp_path}/in/order_header.parquet")
    publish, sources = staging.publish_csv, {}

    def recording(rows, path, *args):
        sources[path.removeprefix(f"{tmp_path}/out/")] = rows.inputFiles()
        return publish(rows, path, *args)

    monkeypatch.setattr(staging, "publish_csv", recording)
    job, x = sales.JOBS_BY_TARGET["ORDER_DETAILS"], Extracts(spark, f"{tmp_path}/in")
    done = run_job(spark, job, x, f"{tmp_path}/out", sales.CATALOG_RUN_TS)
    # Only the published rows are read from the extracts.
    assert [path for path, files in sources.items() if any("/in/" in file for file in files)] == ["ORDER_DETAILS"]
    assert done["rows_read"] == lines.count()

    def written(folder):
        return sorted(map(tuple, spark.read.options(**PUBLISH_READ_OPTIONS, multiLine=True).csv(f"{tmp_path}/out/{folder}").collect()), key=repr)

    for folder, expected in (("_rejects/ORDER_DETAILS", sales.detail_rejects(x)), ("_reports/ORDER_DETAILS/detail_code_null", job.reports[0].violations(x))):
        publish(csv_ready(expected), f"{tmp_path}/out/expected/{folder}")
        assert written(folder) == written(f"expected/{folder}")
    checks = {"detail_code_null": job.reports[0].violations(x).count()} | {c.name: c.violations(x).count() for c in DETAIL_RULES}
    assert done["violations"] == checks
    assert not os.listdir(f"{tmp_path}/out/_incoming")


def test_row_level_checks_agree_with_the_one_pass_summary(spark):
    from stagekit.plans.rules import DETAIL_RULES, REPORT_CHECKS

    root = extract_root("odd")
    x = Extracts(spark, root)
    summary = {(r["table_name"], r["check_name"]): r["violations"] for r in reports.check_summary(spark, root).collect()}
    for check in REPORT_CHECKS + DETAIL_RULES:
        assert check.violations(x).count() == summary[(check.table, check.name)], check.name


def test_price_model_recovers_injected_price_errors(spark):
    # Deliberately corrupted copy of the order lines: every 50th line gets a price ten times too high.
    d = spark.read.parquet(f"{extract_root('sf0.01')}/order_details.parquet")
    product = spark.read.parquet(f"{extract_root('sf0.01')}/product.parquet")
    injected = (F.col("order_detail_code") % 50 == 0) & F.col("unit_price").isNotNull() & (F.col("unit_price") > 0)
    corrupted = d.withColumn("injected", F.coalesce(injected, F.lit(False))).withColumn(
        "unit_price", F.when(F.col("injected"), F.col("unit_price") * 10).otherwise(F.col("unit_price"))
    )
    scored = models.score_prices(corrupted, models.price_model(corrupted.drop("injected"), product))
    flags = scored.join(corrupted.select("order_detail_code", "injected").dropDuplicates(["order_detail_code"]), "order_detail_code")
    counts = flags.agg(
        F.count_if(F.col("injected")).alias("positives"),
        F.count_if(F.col("injected") & F.col("is_anomaly")).alias("found"),
        F.count_if(~F.col("injected")).alias("negatives"),
        F.count_if(~F.col("injected") & F.col("is_anomaly")).alias("false_alarms"),
    ).first()
    assert counts["found"] / counts["positives"] > 0.9
    assert counts["false_alarms"] / counts["negatives"] < 0.05


def test_price_model_agrees_with_reviewed_prices(spark):
    x = Extracts(spark, extract_root("sf0.1"))
    reviews = spark.read.parquet(f"{x.root}/price_reviews.parquet").where("is_error is not null")
    lines = reviews.select(F.col("review_id").alias("order_detail_code"), F.col("is_error").cast("int").alias("order_number"), "product_number", "unit_cost", "unit_price")
    flagged = models.score_prices(lines, models.price_model(x["order_details"], x["product"])).groupBy("order_number").agg(F.avg(F.coalesce(F.col("is_anomaly"), F.lit(False)).cast("int")))
    share = dict(map(tuple, flagged.collect()))
    assert share[1] > 0.98 and share[0] < 0.01


def test_name_matching_agrees_with_reviewed_names(spark):
    retailer = spark.read.parquet(f"{extract_root('sf0.1')}/retailer.parquet").select("retailer_code", "retailer_name").distinct()
    master = retailer.select(models._canonical(F.col("retailer_name")).alias("name"), F.col("retailer_code").alias("code"), F.col("retailer_name").alias("raw"))
    reviews = spark.read.parquet(f"{extract_root('sf0.1')}/retailer_name_reviews.parquet").where("decided_on is not null")
    written = reviews.join(retailer, "retailer_code", "left").select(models._canonical(F.col("written_name")).alias("name"), F.col("retailer_name").alias("truth"))
    rows = written.join(models.match_names(written.select("name"), master), "name", "left").select("truth", "master_name").collect()
    right = sum(r["truth"] is not None and r["truth"] == r["master_name"] for r in rows)
    assert right / sum(r["truth"] is not None for r in rows) > 0.95
    assert right / sum(r["master_name"] is not None for r in rows) > 0.95


def test_name_matching_recovers_misspelt_retailers(spark):
    # Deliberately misspelt copies of the retailer names: one inner letter dropped.
    retailer = spark.read.parquet(f"{extract_root('sf0.1')}/retailer.parquet").where(F.length("retailer_name") >= 8)
    master = retailer.select(models._canonical(F.col("retailer_name")).alias("name"), F.col("retailer_code").alias("code"),
                             F.col("retailer_name").alias("raw"))
    typo = F.concat(F.substring("name", 1, 3), F.expr("substring(name, 5)"))
    queries = master.select(typo.alias("name"), F.col("name").alias("truth")).distinct()
    matched = models.match_names(queries.select("name"), master)
    result = queries.join(matched.select("name", F.col("master_name")), "name", "left")
    total = result.count()
    right = result.where(F.lower(F.trim(F.col("master_name"))) == F.col("truth")).count()
    assert right / total > 0.9


def test_unmatched_retailers_are_a_subset_of_unknown_ones(spark):
    from stagekit.plans import headers

    root = extract_root("odd")
    unmatched = models.header_unmatched_retailer(spark, root)
    unknown = headers.header_unknown_retailer(spark, root)
    assert unmatched.exceptAll(unknown).count() == 0
    assert unmatched.where(F.col("retailer_name").isNull()).count() == unknown.where(F.col("retailer_name").isNull()).count()


def test_streams_resume_when_more_files_arrive(spark):
    from stagekit.plans.published import STAGE_ORDER_DETAILS_SQL
    from tests.conftest import assert_same_bag

    src = extract_root("odd")
    root = tempfile.mkdtemp()
    lines = spark.read.parquet(f"{src}/order_details.parquet")
    spark.read.parquet(f"{src}/order_header.parquet").write.parquet(f"{root}/order_header.parquet")
    # The order lines arrive in two deliveries of three files each.
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(f"{root}/order_details.parquet")
    work = tempfile.mkdtemp()
    streams.run_stream_staging(spark, root, f"{work}/valid", f"{work}/cp")
    counts_before = streams.run_stream_check_counts(spark, root, f"{work}/checks").collect()
    assert {r["lines"] for r in counts_before} == {first.count()}
    second.repartition(3).write.mode("append").parquet(f"{root}/order_details.parquet")
    streams.run_stream_staging(spark, root, f"{work}/valid", f"{work}/cp")
    counts = {r["check_name"]: (r["lines"], r["violations"]) for r in streams.run_stream_check_counts(spark, root, f"{work}/checks").collect()}
    summary = {r["check_name"]: r["violations"] for r in reports.check_summary(spark, src).collect()}
    for name in ("detail_code_null", "detail_measure_fail", "detail_header_orphan"):
        assert counts[name] == (lines.count(), summary[name])
    job = sales.JOBS_BY_TARGET["ORDER_DETAILS"]
    from stagekit.plans.staging import output_schema

    published = read_published(spark, f"{work}/valid/ORDER_DETAILS", output_schema(job, Extracts(spark, src)))
    published = published.drop("epoch") if "epoch" in published.columns else published
    assert_same_bag(published, duck(src), STAGE_ORDER_DETAILS_SQL)
