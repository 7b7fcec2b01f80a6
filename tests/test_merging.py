"""Tables kept by streams: any order of arrival, repeated batches and restarts give the same rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stagekit.streaming import details as streams
from stagekit.streaming.merging import merged_table, merging_writer
from tests.conftest import assert_same_bag, duck, extract_root


def _add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_batches_merge_into_few_files(spark):
    path = tempfile.mkdtemp() + "/totals"
    write = merging_writer(path, _add_up)
    for epoch in range(7):
        for _ in range(2):  # a batch repeated after a stop changes nothing
            write(spark.createDataFrame([(epoch % 3, 1), (9, epoch)], "k int, n bigint"), epoch)
        expected = {k: len([e for e in range(epoch + 1) if e % 3 == k]) for k in range(min(epoch + 1, 3))} | {9: sum(range(epoch + 1))}
        assert dict(map(tuple, merged_table(spark, path, _add_up).collect())) == expected
        if epoch == 3:  # the fourth batch holds all four
            assert dict(map(tuple, spark.read.parquet(f"{path}/epoch=3").collect())) == expected


def test_a_table_without_rows_is_empty(spark):
    path = tempfile.mkdtemp() + "/totals"
    merging_writer(path, _add_up)(spark.createDataFrame([], "k int, n bigint"), 0)
    assert merged_table(spark, path, _add_up).count() == 0


@pytest.mark.parametrize("late", ["order_details", "returned_item"])
def test_returns_and_lines_arrive_in_any_order(spark, late):
    src, root, work = extract_root("odd"), tempfile.mkdtemp(), tempfile.mkdtemp()
    for name in ("order_details", "returned_item"):
        rows = spark.read.parquet(f"{src}/{name}.parquet")
        first = rows.limit(0) if name == late else rows
        first.repartition(3).write.parquet(f"{root}/{name}.parquet")
    before = streams.run_stream_product_returns(spark, root, work, 2)
    assert before.where("returns > 0").count() == 0
    spark.read.parquet(f"{src}/{late}.parquet").repartition(3).write.mode("append").parquet(f"{root}/{late}.parquet")
    for _ in range(2):
        assert_same_bag(streams.run_stream_product_returns(spark, root, work, 2), duck(src), streams.STREAM_PRODUCT_RETURNS_SQL)
