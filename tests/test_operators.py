"""Operators on small tables built here, including odd rows: NULL keys, repeats, NaN and blanks."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.columns import first_token, measures_pass, parse_number, split_fields, strip_quotes
from stagekit.operators.checks import (
    failing_measure_rows,
    flag_parent,
    matched_rows,
    orphan_rows,
    positive_measure_rows,
    rows_with_parent,
    subtract_rejects,
)
from stagekit.operators.graph import resolve_roots
from stagekit.operators.keys import duplicate_keys, repeat_conflicts
from stagekit.operators.sketches import approx_quantiles, bloom_orphan_estimate, heavy_hitters
from stagekit.plans.sales import country_rows, warehouse_rows
from stagekit.sinks.csv import publish_csv, read_published, write_rejects
from stagekit.sources.csv import read_by_header, tsv_scan


@pytest.fixture(scope="module")
def relational(spark):
    child = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, None, 5), (4, 9, -1), (4, 9, -1)], "id int, k int, v int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "k int")
    return child, parent


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_anti_join_keeps_null_keys_and_repeats(relational):
    child, parent = relational
    assert ids(orphan_rows(child, parent, "k")) == [3, 4, 4]


def test_inner_join_repeats_per_parent(relational):
    child, parent = relational
    out = matched_rows(child, parent, "k")
    assert ids(out) == [1, 2, 2]
    assert out.columns == ["id", "k", "v"]


def test_semi_join_and_bag_difference_agree(relational):
    child, parent = relational
    assert ids(rows_with_parent(child, parent, "k")) == [1, 2]
    assert ids(subtract_rejects(child, orphan_rows(child, parent, "k"))) == [1, 2]


def test_flag_parent_never_drops_or_repeats(relational):
    child, parent = relational
    out = flag_parent(child, parent, "k", "has")
    assert sorted((r["id"], r["has"]) for r in out.collect()) == [(1, True), (2, True), (3, False), (4, False), (4, False)]


def test_duplicate_keys_null_is_a_group(relational):
    _, parent = relational
    assert sorted(map(tuple, duplicate_keys(parent, ["k"]).collect()), key=repr) == sorted([(2, 2), (None, 2)], key=repr)


def test_measure_test_nan_passes_zero_fails(spark):
    rows = [(1, float("nan")), (2, float("inf")), (3, -0.0), (4, 0.0), (5, None), (6, 0.5)]
    df = spark.createDataFrame(rows, "id int, m double")
    assert ids(positive_measure_rows(df, ["m"])) == [1, 2, 6]
    assert ids(failing_measure_rows(df, ["m"])) == [3, 4, 5]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2, 3)), st.one_of(st.none(), st.just(float("nan")), st.floats(-2, 3))), max_size=25))
def test_pass_and_fail_partition_the_input(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id int, a int, b double")
    passed = ids(positive_measure_rows(df, ["a", "b"]))
    failed = ids(failing_measure_rows(df, ["a", "b"]))
    assert sorted(passed + failed) == list(range(len(rows)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=20), st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=10))
def test_semi_and_anti_partition_the_child(spark, child_keys, parent_keys_):
    child = spark.createDataFrame([(i, k) for i, k in enumerate(child_keys)], "id int, k int")
    parent = spark.createDataFrame([(k,) for k in parent_keys_], "k int")
    semi, anti = ids(rows_with_parent(child, parent, "k")), ids(orphan_rows(child, parent, "k"))
    assert sorted(semi + anti) == list(range(len(child_keys)))
    present = {k for k in parent_keys_ if k is not None}
    assert semi == [i for i, k in enumerate(child_keys) if k in present]


def test_repeat_conflicts_tell_copies_from_variants(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (3, None), (4, "x")], "k int, v string")
    got = {r["k"]: (r["row_count"], r["distinct_rows"]) for r in repeat_conflicts(df, ["k"]).collect()}
    assert got == {1: (2, 1), 2: (2, 2), 3: (2, 1)}


def test_text_functions(spark):
    # Made-up country lines and field values.
    df = spark.createDataFrame([('9|""AB""|""Far Land',), ("a|b",), ('1|"x"|"y"|z',)], "line string")
    parsed = [tuple(r) for r in country_rows(df).collect()]
    assert parsed == [("9", "AB", "Far Land")]
    words = spark.createDataFrame([(None,), ("\tq",), ("a\tb\tc",), ("plain",)], "s string")
    once = words.select(first_token("s").alias("s"))
    assert [r["s"] for r in once.collect()] == [None, "", "a", "plain"]
    assert [r["s"] for r in once.select(first_token("s").alias("s")).collect()] == [None, "", "a", "plain"]
    assert spark.range(1).select(strip_quotes(F.lit('a"b""c')).alias("s")).first()["s"] == "abc"
    assert spark.range(1).select(F.size(split_fields(F.lit("a|b|"), "|")).alias("n")).first()["n"] == 3


def test_parse_number_keeps_bad_tokens_out(spark):
    df = spark.createDataFrame([("1.5",), ("NaN",), ("n/a",), (None,), (" 2 ",), ("0",)], "s string")
    got = [r["x"] for r in df.select(parse_number("s").alias("x")).collect()]
    assert got[0] == 1.5 and math.isnan(got[1]) and got[2] is None and got[3] is None and got[4] == 2.0 and got[5] == 0.0
    assert [r["p"] for r in df.select(measures_pass([parse_number("s")]).alias("p")).collect()] == [True, True, False, False, True, False]


def test_warehouse_tokens_only_six_columns(spark):
    df = spark.createDataFrame([("1\tx", "Main St\tDock 2", "a\tb", "City", "P", "007", "1001", " 3")],
                               "branch_code string, address1 string, address2 string, city string, prov_state string, postal_zone string, country_code string, warehouse_branch_code string")
    r = warehouse_rows(df).first()
    assert (r.branch_code, r.address1, r.address2, r.postal_zone, r.warehouse_branch_code) == ("1", "Main St", "a\tb", "007", " 3")


def test_csv_publish_round_trip_is_lossless(spark):
    # Made-up values chosen to break naive CSV: blanks, quotes, line breaks, NaN, microseconds.
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType()),
        T.StructField("ts", T.TimestampType()), T.StructField("tn", T.TimestampNTZType()), T.StructField("d", T.DateType()),
    ])
    rows = [
        (" pad ", float("nan"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.datetime(2024, 1, 2, 3, 4, 5, 654321), dt.date(2024, 1, 2)),
        ("", 0.1 + 0.2, None, None, None),
        (None, float("inf"), None, None, None),
        ('x"y,z\nline2 \\"', -1e-300, None, None, None),
        ("NULL", 12345678.5, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(), "out")
    publish_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    back = read_published(spark, path, schema).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_empty_single_file_output_has_header(spark):
    path = os.path.join(tempfile.mkdtemp(), "empty")
    publish_csv(spark.createDataFrame([], "a int, b string"), path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1 and open(os.path.join(path, parts[0])).read().strip() == "a,b"


def test_rejects_refuse_to_overwrite(spark):
    path = os.path.join(tempfile.mkdtemp(), "rejects")
    write_rejects(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(Exception):
        write_rejects(spark.createDataFrame([(2,)], "a int"), path)


def test_read_by_header_binds_by_name(spark):
    # Made-up extract files; the second lists its columns in the other order.
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("code,name\n1,Fax\n2,\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("name,code\nWeb,7\n")
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("CODE, NAME\n9,Mail\n")
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in read_by_header(spark, folder, schema).collect())
    assert got == [(1, "Fax", "a.csv", False), (2, None, "a.csv", False), (7, "Web", "b.csv", True), (9, "Mail", "c.csv", False)]


def test_tab_separated_keeps_leading_zeros(spark):
    # A made-up tab-separated extract.
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "w.tsv"), "w") as f:
        f.write('a\tb\n007\t"x\ty"\n')
    r = tsv_scan(spark, folder).first()
    assert (r.a, r.b) == ("007", "x\ty")


def _walk(links):
    out = {}
    for p in links:
        seen, q, depth = {p}, p, 0
        while True:
            b = links[q]
            if b is None or b == q:
                out[p] = (q, depth, False)
                break
            if b not in links:
                out[p] = (q, depth, True)
                break
            if b in seen:
                out[p] = (None, None, True)
                break
            seen.add(b)
            q, depth = b, depth + 1
    return out


def test_resolve_roots_matches_a_plain_walk(spark):
    # Chains, a self-loop, a dangling parent, a two-cycle and a node leading into it.
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 99, 7: 6, 8: 9, 9: 8, 10: 8, 11: 4}
    df = spark.createDataFrame(list(links.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"], r["broken"]) for r in resolve_roots(df).collect()}
    assert got == _walk(links)


def test_heavy_hitters_and_quantiles(spark):
    rows = [(1,)] * 300 + [(2,)] * 60 + [(None,)] * 100 + [(i,) for i in range(10, 650)]
    df = spark.createDataFrame(rows, "k bigint").repartition(4)
    got = {r["k"]: r["estimated_share"] for r in heavy_hitters(df, "k", 0.05).collect()}
    assert set(got) == {1, 2} and abs(got[1] - 300 / len(rows)) < 1e-12
    q = {(r["measure"], r["q"]): r["value"] for r in approx_quantiles(spark.range(1, 1001).toDF("v"), ["v"], [0.5]).collect()}
    assert abs(q[("v", 0.5)] - 500) <= 10


def test_bloom_orphan_estimate_is_close(spark):
    parent = spark.range(0, 20000, 2).toDF("k")
    child = spark.range(0, 40000).select((F.col("id") % 20000).alias("k")).union(spark.createDataFrame([(None,)] * 50, "k bigint"))
    est = bloom_orphan_estimate(child, parent, "k").first()["estimated_orphans"]
    exact = 20000 + 50
    assert abs(est - exact) / exact < 0.02


def test_split_record_rejects_or_raises(spark):
    from stagekit.operators.records import bad_records, lines_frame, split_record

    df = lines_frame(spark, ["1|a|b", "2|c", "3|d|e|f", "4||"])
    got = [tuple(r) for r in split_record(df, "line", "|", ["x", "y", "z"]).collect()]
    assert got == [("1", "a", "b"), ("4", "", "")]
    assert [r["line"] for r in bad_records(df, "line", "|", 3).collect()] == ["2|c", "3|d|e|f"]
    with pytest.raises(Exception):
        split_record(df, "line", "|", ["x", "y", "z"], on_bad="raise").collect()


def test_csv_scan_dir_infers_or_checks_the_header(spark):
    from stagekit.sources.csv import csv_scan_dir

    # A made-up extract file.
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("k,v,s\n1,1.50,a\n3000000000,,\n")
    inferred = csv_scan_dir(spark, folder)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["bigint", "double", "string"]
    assert inferred.where(F.col("v").isNull()).count() == 1
    wrong = T.StructType([T.StructField("v", T.StringType()), T.StructField("k", T.StringType()), T.StructField("s", T.StringType())])
    with pytest.raises(Exception):
        csv_scan_dir(spark, folder, wrong).collect()


def test_empty_parent_makes_every_child_an_orphan(spark):
    child = spark.createDataFrame([(1, 1), (2, None)], "id int, k int")
    empty = spark.createDataFrame([], "k int")
    assert ids(orphan_rows(child, empty, "k")) == [1, 2]
    assert ids(rows_with_parent(child, empty, "k")) == []
    assert orphan_rows(spark.createDataFrame([], "id int, k int"), child, "k").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=30), st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=8))
def test_salted_joins_equal_plain_joins(spark, child_keys, parent_keys_):
    # Mostly one hot key among few values, as skewed data would have.
    child = spark.createDataFrame([(i, k) for i, k in enumerate(child_keys)], "id int, k int")
    parent = spark.createDataFrame([(k,) for k in parent_keys_], "k int")
    for op in (orphan_rows, rows_with_parent):
        assert ids(op(child, parent, "k", salt_buckets=4)) == ids(op(child, parent, "k"))
    salted = sorted(tuple(r) for r in flag_parent(child, parent, "k", "has", salt_buckets=4).collect())
    plain = sorted(tuple(r) for r in flag_parent(child, parent, "k", "has").collect())
    assert salted == plain


def test_bloom_orphan_estimate_without_broadcast(spark):
    parent = spark.range(0, 20000, 2).toDF("k")
    child = spark.range(0, 40000).select((F.col("id") % 20000).alias("k"))
    est = bloom_orphan_estimate(child, parent, "k", broadcast_bytes=0).first()["estimated_orphans"]
    assert abs(est - 20000) / 20000 < 0.02


def test_lookup_join_keeps_every_row_once(spark):
    from stagekit.operators.checks import lookup_join

    child = spark.createDataFrame([(1, 1), (2, None), (3, 2), (4, None), (5, 7)], "id int, k int")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "key int, v string")
    got = sorted(tuple(r) for r in lookup_join(child, table, "k", "key", salt_buckets=3).collect())
    assert got == [(1, 1, "a"), (2, None, None), (3, 2, "b"), (4, None, None), (5, 7, None)]


def test_snapshot_scan_reads_only_the_named_extract(spark):
    from stagekit.sources.csv import csv_scan_snapshot

    # Made-up timestamped extracts of one table in one landing folder.
    folder = tempfile.mkdtemp()
    for stamp, rows in (("20240101000000", "1,a\n"), ("20240102000000", "2,b\n3,c\n"), ("20240103000000", "4,d\n")):
        with open(os.path.join(folder, f"T_{stamp}.csv"), "w") as f:
            f.write("k,v\n" + rows)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    got = sorted(tuple(r) for r in csv_scan_snapshot(spark, folder, "T", "20240102000000", schema).collect())
    assert got == [(2, "b"), (3, "c")]


def test_fingerprints_tell_rows_apart_like_grouping(spark):
    from stagekit.functions.columns import row_fingerprint
    from stagekit.operators.keys import exact_duplicate_count

    rows = [(None, "x"), ("x", None), ("x", None), (None, None), ("a", "b"), ("a", "b"), ("ab", ""), ("a", "b ")]
    df = spark.createDataFrame(rows, "p string, q string")
    assert df.select(row_fingerprint(df.columns).alias("f")).distinct().count() == df.distinct().count() == 6
    floats = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,)], "v double")
    got = exact_duplicate_count(floats, "t").first()
    assert (got["rows"], got["distinct_rows"]) == (5, floats.distinct().count())


def test_drifting_headers_lose_and_double_no_rows(spark, tmp_path):
    from stagekit.sources.csv import read_by_header

    files = {
        "plain": "a,b\n1,x\n2,y\n", "swapped": "b,A \nx,1\ny,2\n", "front": "n,a,b\n9,1,x\n8,2,y\n", "end": "a,b,c\n1,x,9\n2,y,9\n",
        "twice": "a,b,a\n1,x,9\n2,y,9\n", "renamed": "a,bee\n1,x\n2,y\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    found = read_by_header(spark, str(tmp_path), T._parse_datatype_string("a int, b string")).collect()
    for name in files:
        rows = sorted(tuple(r)[:2] for r in found if r["source_file"] == f"{name}.csv")
        assert rows == ([(1, None), (2, None)] if name == "renamed" else [(1, "x"), (2, "y")])
        assert {r["drifted"] for r in found if r["source_file"] == f"{name}.csv"} == {name != "plain"}


def test_only_the_parents_of_hot_keys_are_copied(spark):
    from stagekit.operators.skew import salted_join

    child = spark.range(2000).select(F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("k"))
    parent = spark.range(10_000, 20_000).toDF("p")
    # No key matches, so a right join returns every copy of every parent row.
    assert salted_join(child, parent, lambda c, p: c["k"] == p["p"], "right", F.col("k"), F.col("p"), 8).count() == 10_000


def test_parent_keys_are_dealt_to_all_partitions(spark):
    from stagekit.operators.checks import parent_keys

    keys = parent_keys(spark.range(1000).union(spark.range(1000)), "id")
    assert keys.count() == 1000
    assert keys.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
