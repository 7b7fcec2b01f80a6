"""Delimited text sources: comma- and tab-separated extracts, single snapshots and drifting headers."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields may hold separators, line breaks and doubled quotes between quotes; blanks belong to the text.
DELIMITED = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def holds_text(schema: T.StructType, besides: tuple[str, ...] = ()) -> bool:
    """Whether a column other than those in ``besides`` may hold any text, line breaks included.

    Files without such columns have one record per line, so that many tasks can share one file.
    """
    plain = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return any(not isinstance(f.dataType, plain) and f.name not in besides for f in schema.fields)


def csv_scan_dir(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every comma-separated file under ``path`` with a header line.

    Without a schema the types are inferred, which costs an extra pass over the files. With a
    declared schema nothing is inferred and a header that does not match it raises an error
    instead of silently binding columns by position. If it declares no text, large files are split
    among tasks; otherwise a field may hold line breaks and each file is read by one task.
    """
    reader = spark.read.options(**DELIMITED)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False).option("multiLine", holds_text(schema))
    return reader.csv(path)


def csv_scan_snapshot(spark: SparkSession, folder: str, table: str, stamp: str, schema: T.StructType | None = None) -> DataFrame:
    """Read exactly one timestamped extract ``<table>_<stamp>.csv`` and ignore its siblings."""
    return csv_scan_dir(spark, f"{folder.rstrip('/')}/{table}_{stamp}.csv", schema)


def tsv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated files with a header; every column stays a string, so leading zeros survive."""
    return spark.read.options(**DELIMITED).option("sep", "\t").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, separator: str = ",") -> DataFrame:
    """Read delimited files with a header, naming the values that do not fit their declared type.

    Every record gives one row and every text comes back unchanged. Adds ``source_file`` and
    ``unreadable``, the names of the columns whose text is not of the declared type; those values
    are NULL, like empty fields. A header that does not match the schema's names is an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(texts).options(**DELIMITED).option("sep", separator).option("enforceSchema", False).csv(path)
    values = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    unreadable = F.array_compact(F.array(*(F.when(F.col(n).isNotNull() & v.isNull(), F.lit(n)) for n, v in values.items())))
    return raw.select(F.col("_metadata.file_name").alias("source_file"), *(v.alias(n) for n, v in values.items()), unreadable.alias("unreadable"))


def read_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The first record of every file under ``folder``, by the file's path; files without content are left out.

    Only the beginning of each file is read, on the driver; there is one such record per extract.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_record(path) -> list[str] | None:
        stream = path.getFileSystem(conf).open(path)
        codec = codecs.getCodec(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            lines = (line.lstrip("\ufeff") + "\n" for line in iter(reader.readLine, None))
            return next((record for record in csv.reader(lines) if record), None)
        finally:
            reader.close()

    # Hadoop's paths are in plain text, while Spark lists files as encoded addresses.
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in spark.read.text(folder).inputFiles()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        return {path.toString(): names for path, names in zip(paths, pool.map(first_record, paths)) if names}


def read_by_header(spark: SparkSession, folder: str, schema: T.StructType, name_missing: bool = False) -> DataFrame:
    """Read CSV files whose columns differ in order or number, binding each column by its header name.

    Each file's first record names its columns, in any case and with any surrounding blanks; of equal names
    the first counts. All other records are data. Files with equal headers are read together. A
    column that the header lacks is NULL, and columns beyond the schema are ignored. Adds ``source_file`` and ``drifted`` (true unless the
    header is exactly the schema's names in order) and, with ``name_missing``, ``missing``: the columns that
    the file lacks. Values that do not fit a column's type become NULL rather than stopping the job.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in read_headers(spark, folder).items():
        groups.setdefault(tuple(name.strip().lower() for name in header), []).append(path)
    expected = tuple(f.name.lower() for f in schema.fields)
    flags = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("drifted", T.BooleanType()), T.StructField("missing", T.ArrayType(T.StringType()))])
    rows = spark.createDataFrame([], T.StructType(schema.fields + flags.fields))
    for header, paths in groups.items():
        raw = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(header))])
        columns = [
            (F.col(f"c{header.index(name)}").try_cast(f.dataType) if name in header else F.lit(None).cast(f.dataType)).alias(f.name)
            for name, f in zip(expected, schema.fields)
        ]
        missing = F.array(*(F.lit(f.name) for name, f in zip(expected, schema.fields) if name not in header)).cast("array<string>")
        part = spark.read.schema(raw).options(**DELIMITED).csv(paths)
        rows = rows.unionByName(part.select(*columns, F.col("_metadata.file_name").alias("source_file"), F.lit(header != expected).alias("drifted"), missing.alias("missing")))
    return rows if name_missing else rows.drop("missing")
