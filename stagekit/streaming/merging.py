"""Tables that a stream keeps up to date, batch by batch.

Rewriting the whole table for every batch costs too much, and so does reading every batch ever
written. Here the second of two batches takes in the first, the fourth takes in the first four, the
eighth the first eight, and so on. A table after ``n`` batches is thus read from at most ``log2(n)``
of them, and each row is rewritten at most as often. A batch only reads earlier ones, so one that
is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]


def merging_writer(path: str, merge: Merge) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds batches to the table under ``path``.

    ``merge`` brings any rows of the table down to one row per key and keeps their columns.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        parts, step = [batch], 1
        while (epoch + 1) % (2 * step) == 0:
            parts.append(batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/epoch={epoch - step}"))
            step *= 2
        merge(reduce(DataFrame.unionByName, parts)).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    return write


def merged_table(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The table under ``path`` after its latest batch."""
    written = spark.read.parquet(path)
    if "epoch" not in written.columns:
        return merge(written)
    count = (written.agg(F.max("epoch")).first()[0] or 0) + 1
    current = []
    while count:
        current.append(count - 1)
        count &= count - 1
    return merge(written.where(F.col("epoch").isin(current)).drop("epoch"))
