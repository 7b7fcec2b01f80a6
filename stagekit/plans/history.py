"""The history of a table from its dated full extracts."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.sources.csv import read_by_header, read_headers

#: The date and time at the end of an extract's file name.
STAMP = re.compile(r"_(\d{14})\.[^/]*$")


def extract_history(spark: SparkSession, folder: str, schema: T.StructType, key: str) -> DataFrame:
    """One row per ``key`` and unbroken run of extracts in which its values stayed the same.

    ``folder`` holds CSV files named ``<table>_<yyyyMMddHHmmss>.csv``, each a full extract whose columns may
    come in any order, or lack. A column that an extract lacks keeps the key's last value. Adds
    ``valid_from``, the time of the run's first extract, and ``valid_to``, that of the first extract
    after it (NULL if the run lasts). NULL equals NULL. Copies count once; of several
    different rows with one key in one extract the greatest counts. Rows without a key, and files without a time in their
    name, are left out.
    """
    stamps = {path: _dt.datetime.strptime(m[1], "%Y%m%d%H%M%S") for path in read_headers(spark, folder) if (m := STAMP.search(path))}
    times = sorted({*stamps.values()})
    extracts = spark.createDataFrame(
        [(path.rpartition("/")[2], times.index(stamp)) for path, stamp in stamps.items()], "source_file string, extract int"
    )
    values = [f.name for f in schema.fields if f.name != key]
    rows = read_by_header(spark, folder, schema, name_missing=True).where(F.col(key).isNotNull()).join(F.broadcast(extracts), "source_file")
    # A value is wrapped, so that a missing column (no wrapper) differs from an empty field.
    wrapped = [F.when(~F.array_contains("missing", c), F.struct(F.col(c).alias("value"))).alias(c) for c in values]
    rows = rows.groupBy(key, "extract").agg(F.max(F.struct(*wrapped)).alias("row"))

    order = Window.partitionBy(key).orderBy("extract")
    known = F.struct(*(F.last(F.col("row")[c], ignorenulls=True).over(order)["value"].alias(c) for c in values))
    rows = rows.select(key, "extract", known.alias("row"))
    continues = F.lag("extract").over(order).eqNullSafe(F.col("extract") - 1) & F.lag("row").over(order).eqNullSafe(F.col("row"))
    runs = rows.withColumn("starts", (~continues).cast("int")).withColumn("run", F.sum("starts").over(order))
    runs = runs.groupBy(key, "run").agg(F.first("row").alias("row"), F.min("extract").alias("first"), F.max("extract").alias("last"))
    time = F.array(*(F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in times)).cast("array<timestamp_ntz>")
    fields = [F.col(key) if f.name == key else F.col("row")[f.name].alias(f.name) for f in schema.fields]
    return runs.select(*fields, F.get(time, F.col("first")).alias("valid_from"), F.get(time, F.col("last") + 1).alias("valid_to"))
