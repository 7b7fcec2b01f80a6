"""Publications that survive a stop, their history, and reading of large and drifting files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.plans.history import extract_history
from stagekit.sinks import csv as sink
from stagekit.sinks.publications import Publications
from stagekit.sources.csv import csv_scan_dir, read_by_header


class Stopped(BaseException):
    """Stands for the end of the process: nothing handles it."""


def stop_at_move(monkeypatch, number: int, done: bool) -> None:
    """Stop before or after the ``number``-th time that a folder is moved."""
    move, calls = sink._move, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == number and not done:
            raise Stopped
        move(*args)
        if len(calls) == number:
            raise Stopped

    monkeypatch.setattr(sink, "_move", stopping)


@pytest.mark.parametrize("number, done, expected", [(1, False, 3), (1, True, 5), (2, True, 5)])
def test_readers_complete_a_stopped_publication(spark, tmp_path, monkeypatch, number, done, expected):
    path, schema = f"{tmp_path}/T", T._parse_datatype_string("id bigint")
    sink.publish_csv(spark.range(2), f"{tmp_path}/T-other")
    sink.publish_csv(spark.range(3), path)
    with monkeypatch.context() as patched:
        stop_at_move(patched, number, done)
        with pytest.raises(Stopped):
            sink.publish_csv(spark.range(5), path)
    assert sink.read_published(spark, path, schema).count() == expected
    sink.publish_csv(spark.range(7), path)
    assert sink.read_published(spark, path, schema).count() == 7
    copies = sink.replaced_copies(spark, path)
    assert len(copies) == (1 if expected == 3 else 2) and sink.replaced_copies(spark, path, keep=1) == copies[1:]


def test_a_failed_last_move_puts_the_old_folder_back(spark, tmp_path, monkeypatch):
    path, move = f"{tmp_path}/T", sink._move
    sink.publish_csv(spark.range(3), path)

    def failing(session, source, target):
        if "_incoming" in source:
            raise OSError("made to fail")
        move(session, source, target)

    monkeypatch.setattr(sink, "_move", failing)
    with pytest.raises(OSError):
        sink.publish_csv(spark.range(5), path)
    assert spark.read.csv(path, header=True).count() == 3


def test_publications_keep_whole_ones_only(spark, tmp_path):
    schema = T._parse_datatype_string("id bigint, text string")
    rows = spark.range(4).withColumn("text", F.lit(' "a",\n b '))
    ours = Publications(spark, f"{tmp_path}/T", keep=2)
    assert ours.read(schema).count() == 0 and ours.history(schema).count() == 0
    Publications(spark, f"{tmp_path}/T").publish(rows.limit(1))
    for size in (2, 3):
        ours.publish(rows.limit(size))
    with pytest.raises(Exception):
        ours.publish(rows.withColumn("text", F.raise_error(F.lit("made to fail"))))
    assert ours.read(schema).count() == 3
    reader = ours.read(schema)
    ours.publish(rows)
    assert reader.count() == 3  # one opened before goes on
    assert sorted(tuple(r) for r in ours.history(schema).groupBy("current", "text").count().collect()) == [(False, ' "a",\n b ', 3), (True, ' "a",\n b ', 4)]
    # The stopped and the outdated publication of this object are gone; that of another run is only named.
    assert len(os.listdir(f"{tmp_path}/T")) == 3 and len(ours.obsolete()) == 1


def test_files_without_text_are_read_by_many_tasks(spark, tmp_path):
    numbers = spark.range(20_000).withColumn("SOURCE_ID", F.lit("INTERNAL_DB"))
    texts = numbers.withColumn("note", F.lit("two\nlines"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        for rows, split in ((numbers, True), (texts, False)):
            path = f"{tmp_path}/{split}"
            sink.publish_csv(rows, path, single_file=True)
            back = sink.read_published(spark, path, rows.schema)
            assert back.exceptAll(rows).count() == 0 and back.count() == 20_000
            assert (back.rdd.getNumPartitions() > 1) == split
        ids = spark.range(20_000)
        sink.publish_csv(ids, f"{tmp_path}/ids", single_file=True)
        scanned = csv_scan_dir(spark, f"{tmp_path}/ids", ids.schema)
        assert scanned.rdd.getNumPartitions() > 1 and scanned.distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_the_first_record_is_a_header(spark, tmp_path):
    # Made-up extracts; one has more unexpected columns than expected ones, one is empty.
    (tmp_path / "a b.csv").write_text("code,name\n6,Fax\n7,Name\n8,Web\n")
    (tmp_path / "wide.csv").write_text(",".join(f"x{k}" for k in range(100)) + ',"name",code\n' + "0," * 100 + "Mail,9\n")
    (tmp_path / "empty.csv").write_text("")
    found = read_by_header(spark, str(tmp_path), T._parse_datatype_string("code int, name string"))
    assert sorted(tuple(r)[:2] for r in found.collect()) == [(6, "Fax"), (7, "Name"), (8, "Web"), (9, "Mail")]


def test_history_of_dated_extracts(spark, tmp_path):
    # Made-up extracts: key 1 changes and changes back, 2 pauses, 3 keeps a value through a file without its column.
    files = {
        "T_20240101000000.csv": "k,a,b\n1,x,5\n1,x,5\n2,y,\n3,z,7\n,w,1\n", "T_20240102000000.csv": "A,K\nq,1\nz,3\nnew,4\n",
        "T_20240103000000.csv": "k,a,b\n1,x,5\n2,y,\n3,z,8\n4,new,\n", "T_20240104000000.csv": "k,a,b\n", "notes.csv": "k,a,b\n9,9,9\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    day = {n: dt.datetime(2024, 1, n) for n in (1, 2, 3, 4)}
    found = extract_history(spark, str(tmp_path), T._parse_datatype_string("k int, a string, b int"), "k")
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], r[3])) == [
        (1, "x", 5, day[1], day[2]), (1, "q", 5, day[2], day[3]), (1, "x", 5, day[3], day[4]), (2, "y", None, day[1], day[2]),
        (2, "y", None, day[3], day[4]), (3, "z", 7, day[1], day[3]), (3, "z", 8, day[3], day[4]), (4, "new", None, day[2], day[4]),
    ]


@pytest.mark.parametrize("name", ["plain", "with\nbreak", "with\rreturn"])
def test_a_file_is_shared_by_tasks_unless_a_text_holds_a_line_break(spark, tmp_path, name):
    rows = spark.range(2000).select("id", F.when(F.col("id") == 7, F.lit(name)).otherwise(F.lit("other")).alias("name"))
    sink.publish_csv(rows, f"{tmp_path}/T", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = sink.read_published(spark, f"{tmp_path}/T", rows.schema)
        assert sorted(map(tuple, read.collect())) == sorted(map(tuple, rows.collect()))
        assert (read.rdd.getNumPartitions() > 1) == (name == "plain")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_tasks_write_a_single_file(spark, tmp_path, monkeypatch):
    # Made-up texts and column names with quotes, separators and line breaks; the first of the four partitions is empty.
    rows = spark.range(0, 4000, 1, 4).where("id >= 1000").select("id", F.concat(F.lit('é "a",\n'), "id").alias('na"me,\n2'))
    path, write, tasks = f"{tmp_path}/valid zone/T", sink.write_counted, []

    def counting(df, *args):
        tasks.append(df.rdd.getNumPartitions())
        return write(df, *args)

    monkeypatch.setattr(sink, "write_counted", counting)
    monkeypatch.setattr(sink, "JOIN_BYTES", 1000)  # so that several tasks share a part, and parts share a task
    assert sink.publish_csv(rows, path, single_file=True) == 3000 and tasks == [4]
    files = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
    assert len(files) == 1 and not os.path.exists(f"{path}/_header")
    with open(f"{path}/{files[0]}", encoding="utf-8", newline="") as f:
        assert f.read() == 'id,"na""me,\n2"\n' + "".join(f'{k},"é ""a"",\n{k}"\n' for k in range(1000, 4000))
    assert sink.read_published(spark, path, rows.schema).exceptAll(rows).count() == 0


def test_a_stop_before_the_parts_are_joined_leaves_the_published_folder(spark, tmp_path, monkeypatch):
    path, schema = f"{tmp_path}/T", T._parse_datatype_string("id bigint")
    sink.publish_csv(spark.range(0, 3, 1, 2), path, single_file=True)

    def stopping(*args):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(sink, "_join_parts", stopping)
        with pytest.raises(Stopped):
            sink.publish_csv(spark.range(0, 5, 1, 2), path, single_file=True)
    assert sink.read_published(spark, path, schema).count() == 3
    sink.publish_csv(spark.range(0, 7, 1, 2), path, single_file=True)
    assert sink.read_published(spark, path, schema).count() == 7
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_no_task_copies_more_than_a_bounded_range_of_the_single_file(spark, tmp_path, monkeypatch):
    path, deal, copied = f"{tmp_path}/T", SparkContext.parallelize, []

    def counting(self, ranges, *args):
        copied.extend(sum(length for _, _, length, _ in pieces) for pieces in ranges)
        return deal(self, ranges, *args)

    monkeypatch.setattr(SparkContext, "parallelize", counting)
    monkeypatch.setattr(sink, "JOIN_BYTES", 1000)
    assert sink.publish_csv(spark.range(0, 4000, 1, 3), path, single_file=True) == 4000
    [file] = [f for f in os.listdir(path) if f.startswith("part-")]
    assert sum(copied) == os.path.getsize(f"{path}/{file}") > 10_000 and max(copied) < 2000


class JoiningFiles:
    """The local file system with HDFS's way of joining files: the sources are appended to the target and go."""

    def __init__(self, files):
        self.files = files

    def __getattr__(self, name):
        return getattr(self.files, name)

    def hasPathCapability(self, path, capability):
        return capability == "fs.capability.paths.concat"

    def concat(self, target, sources):
        names = [p.toUri().getPath() for p in (target, *sources)]
        assert len({os.path.dirname(n) for n in names}) == 1 and all(map(os.path.getsize, names)) and len(names) > 1
        with open(names[0], "ab") as whole:
            for name in names[1:]:
                with open(name, "rb") as part:
                    whole.write(part.read())
                os.remove(name)
        # The local file system keeps a checksum beside each file, which HDFS does not.
        os.remove(f"{os.path.dirname(names[0])}/.{os.path.basename(names[0])}.crc")


@pytest.mark.parametrize("kept", [3000, 0])
def test_many_tasks_write_a_single_file_where_files_can_be_joined(spark, tmp_path, monkeypatch, kept):
    # Made-up texts with quotes, separators and line breaks; the first of the four partitions is empty.
    rows = spark.range(0, 4000, 1, 4).where(f"id >= {4000 - kept}").select("id", F.concat(F.lit('é "a",\n'), "id").alias('na"me,2'))
    path, find, write, tasks = f"{tmp_path}/valid zone/T", sink.file_system, sink.write_counted, []

    def joining(*args):
        hadoop, files = find(*args)
        return hadoop, JoiningFiles(files)

    def counting(df, *args, **options):
        tasks.append(df.rdd.getNumPartitions())
        return write(df, *args, **options)

    monkeypatch.setattr(sink, "file_system", joining)
    monkeypatch.setattr(sink, "qualified_path", lambda spark, path: f"hdfs://cluster{path}")
    monkeypatch.setattr(sink, "write_counted", counting)
    assert sink.publish_csv(rows, path, single_file=True) == kept and tasks == [4]
    [file] = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
    assert not os.path.exists(f"{path}/_header")
    with open(f"{path}/{file}", encoding="utf-8", newline="") as f:
        assert f.read() == 'id,"na""me,2"\n' + "".join(f'{k},"é ""a"",\n{k}"\n' for k in range(4000 - kept, 4000))
    assert sink.read_published(spark, path, rows.schema).exceptAll(rows).count() == 0
