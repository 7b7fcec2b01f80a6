"""CSV publishing.

The valid zone is comma-separated text with a header. The options below make a write followed by
a read with the declared schema lossless: quotes are doubled, blanks are kept, timestamps keep
their microseconds, empty strings are written quoted and NULL as an empty unquoted field, and the
reader tells the two apart by using a NULL marker that never occurs in text.
"""

from __future__ import annotations

import os
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.sources.csv import holds_text

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

PUBLISH_WRITE_OPTIONS = {
    "header": "true",
    "compression": "none",
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
}

PUBLISH_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


#: The empty file that marks a folder in which every record is one line, so that many tasks can share a file.
SINGLE_LINES = "_SINGLE_LINES"

#: How many bytes of a file one task copies, about, when part files are joined.
JOIN_BYTES = 64 << 20


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, so that different spellings of one place are equal."""
    hadoop, files = file_system(spark, path)
    return files.makeQualified(hadoop).toString()


def publish_csv(df: DataFrame, path: str, single_file: bool = False, marker: str | None = None) -> int:
    """Write ``df`` as CSV with header and put it in the place of the folder ``path``.

    The new folder is written whole beside the old one, under ``_incoming``. Then the old one is moved
    to ``_replaced`` and the new one takes its place. A failed write leaves the old folder as it was,
    and a run stopped between the two moves is completed by the next :func:`read_published`,
    :func:`publication_exists` or ``publish_csv`` of the folder. ``marker`` names an empty file in the new
    folder whose presence tells which run wrote it; readers ignore it. With ``single_file`` the folder holds one
    file (:func:`write_single_file`). Without it every task writes its own part file.

    Returns the number of rows written, observed during the write itself (no second pass).
    """
    spark, name = df.sparkSession, f"{path.rstrip('/').rpartition('/')[2]}-{uuid4().hex[:12]}"
    parent = path.rstrip("/").rpartition("/")[0]
    written, replaced = f"{parent}/_incoming/{name}", f"{parent}/_replaced/{name}"
    count = write_single_file(df, written) if single_file else write_counted(df, written, "errorifexists")
    if marker:
        file, files = file_system(spark, f"{written}/{marker}")
        files.create(file).close()
    earlier = publication_exists(spark, path)
    if earlier:
        _move(spark, path, replaced)
    try:
        _move(spark, written, path)
    except OSError:
        if not publication_exists(spark, path):  # a reader may have completed the publication
            if earlier:
                _move(spark, replaced, path)
            raise
    return count


def _move(spark: SparkSession, source: str, target: str) -> None:
    old, files = file_system(spark, source)
    new = file_system(spark, target)[0]
    files.mkdirs(new.getParent())
    # Moving a folder onto an existing one would put it inside that one.
    if files.exists(new) or not files.exists(old) or not files.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def publication_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` is published, after completing a publication that was stopped half-way.

    Such a one has moved the old folder aside but not yet put the new one, which is complete, in its place.
    """
    target, files = file_system(spark, path)
    if files.exists(target):
        return True
    parent, _, folder = path.rstrip("/").rpartition("/")
    replaced = file_system(spark, f"{parent}/_replaced")[0]
    names = [s.getPath().getName() for s in files.listStatus(replaced)] if files.exists(replaced) else []
    for name in names:
        incoming = f"{parent}/_incoming/{name}"
        if name.rpartition("-")[0] == folder and files.exists(file_system(spark, incoming)[0]):
            try:
                _move(spark, incoming, path)
            except OSError:
                break  # another reader or the publisher itself was faster
    return files.exists(target)


def replaced_copies(spark: SparkSession, path: str, keep: int = 0) -> list[str]:
    """The replaced folders of ``path``, latest first, without the latest ``keep``: what may be deleted to free space.

    Nothing is deleted here, because earlier runs made these folders.
    """
    parent, _, folder = path.rstrip("/").rpartition("/")
    replaced, files = file_system(spark, f"{parent}/_replaced")
    found = [s for s in files.listStatus(replaced) if s.getPath().getName().rpartition("-")[0] == folder] if files.exists(replaced) else []
    return [s.getPath().toString() for s in sorted(found, key=lambda s: -s.getModificationTime())][keep:]


def write_counted(df: DataFrame, path: str, mode: str, header: bool = True) -> int:
    """Write ``df`` as CSV and return its row count, observed by the writing tasks.

    The observation sits directly under the write, in the job's result stage, where Spark
    applies each task's update once even when tasks are retried after a lost executor. If no
    text holds a line break, the folder is marked with ``SINGLE_LINES``.
    """
    observed = Observation(f"written-{uuid4().hex[:8]}")
    breaks = [F.col(f"`{f.name}`").contains(b) for f in df.schema.fields if isinstance(f.dataType, T.StringType) for b in "\r\n"]
    counts = F.count(F.lit(1)).alias("rows"), F.count_if(reduce(Column.__or__, breaks, F.lit(False))).alias("broken")
    df.observe(observed, *counts).write.mode(mode).options(**PUBLISH_WRITE_OPTIONS).option("header", header).csv(path)
    if not observed.get.get("broken", 0):
        marker, files = file_system(df.sparkSession, f"{path}/{SINGLE_LINES}")
        files.create(marker).close()
    return int(observed.get.get("rows", 0))


def write_single_file(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new folder with one CSV file, in the order of its partitions; return its row count.

    Every task writes a part file, and the parts then become one file without any task handling the whole table:
    on storage that is mounted as a folder (``file:``) many tasks copy them, and file systems that can join files
    (such as HDFS) do so without copying. Elsewhere one task writes all rows (``repartition(1)``, unlike
    ``coalesce(1)``, leaves the work before that parallel).
    """
    spark = df.sparkSession
    if qualified_path(spark, path).startswith("file:"):
        count = write_counted(df, path, "errorifexists")
        _join_parts(spark, path, df.schema)
    elif _can_concatenate(spark, path):
        count = write_counted(df, path, "errorifexists", header=False)
        _concatenate_parts(spark, path, df.schema)
    else:
        count = write_counted(df.repartition(1), path, "errorifexists")
    return count


def _can_concatenate(spark: SparkSession, path: str) -> bool:
    """Whether the file system can join files in the new folder ``path``; HDFS cannot where files are encrypted."""
    parent, files = file_system(spark, path.rstrip("/").rpartition("/")[0])
    if not files.hasPathCapability(parent, "fs.capability.paths.concat"):
        return False
    files.mkdirs(parent)
    return not files.getFileStatus(parent).isEncrypted()


def _part_files(spark: SparkSession, path: str) -> list:
    """The part files of a folder just written, in the order of their partitions."""
    folder, files = file_system(spark, path)
    parts = [s for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")]
    # Part numbers have five digits or more, so shorter names come first.
    return sorted(parts, key=lambda s: (len(s.getPath().getName()), s.getPath().getName()))


def _write_header(spark: SparkSession, path: str, schema: T.StructType):
    """Write a file of the header alone into the new folder ``path``; return the file's status."""
    spark.createDataFrame([], schema).write.options(**PUBLISH_WRITE_OPTIONS).csv(path)
    return _part_files(spark, path)[0]


def _concatenate_parts(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Let the file system put the part files of a folder, written without headers, behind a header in one file."""
    parts = _part_files(spark, path)
    header, files = file_system(spark, f"{path}/_header")
    whole = file_system(spark, f"{path}/part-00000.csv")[0]
    if not files.rename(_write_header(spark, f"{path}/_header", schema).getPath(), whole):
        raise OSError(f"cannot move the header to {whole}")
    # Empty files cannot be joined.
    empty, full = ([s.getPath() for s in parts if (s.getLen() > 0) == filled] for filled in (False, True))
    if full:
        sources = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(full))
        for k, part in enumerate(full):
            sources[k] = part
        files.concat(whole, sources)
    for made in (header, *empty):
        files.delete(made, True)


def _join_parts(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace the part files of a folder just written by one file with a single header.

    Every task copies ranges of about ``JOIN_BYTES`` to their places in the new file. A repeated task writes
    the same bytes to the same place.
    """
    folder, files = file_system(spark, path)
    parts = _part_files(spark, path)
    if len(parts) == 1:
        return
    # The header is left out of every part but the first.
    header = file_system(spark, f"{path}/_header")[0]
    header_bytes = _write_header(spark, f"{path}/_header", schema).getLen()

    ranges: dict[int, list[tuple[str, int, int, int]]] = {}
    end = 0
    for name, size in ((s.getPath().toUri().getPath(), s.getLen()) for s in parts):
        start = header_bytes if end else 0
        while start < size:
            length = min(size - start, JOIN_BYTES)
            ranges.setdefault(end // JOIN_BYTES, []).append((name, start, length, end))
            start, end = start + length, end + length
    whole = f"{folder.toUri().getPath()}/part-00000.csv"

    def copy(pieces: list[tuple[str, int, int, int]]) -> None:
        with os.fdopen(os.open(whole, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as target:
            for name, start, length, place in pieces:
                target.seek(place)
                with open(name, "rb") as part:
                    part.seek(start)
                    while length:
                        data = part.read(min(length, 1 << 20))
                        if not data:
                            raise EOFError(f"{name} is shorter than when it was written")
                        target.write(data)
                        length -= len(data)

    spark.sparkContext.parallelize(list(ranges.values()), len(ranges)).foreach(copy)
    for made in (header, *(s.getPath() for s in parts)):
        files.delete(made, True)


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`publish_csv` back with its declared schema.

    Many tasks share one large file if no value holds a line break: the folder is marked so, or no column
    but the source label holds text.
    """
    publication_exists(spark, path)
    marker, files = file_system(spark, f"{path.rstrip('/')}/{SINGLE_LINES}")
    lines = {"multiLine": holds_text(schema, besides=("SOURCE_ID",)) and not files.exists(marker)}
    return spark.read.schema(schema).options(**PUBLISH_READ_OPTIONS | lines).csv(path)


def csv_ready(df: DataFrame, separator: str = ";") -> DataFrame:
    """Turn array columns into delimited text, which CSV can hold; other columns are unchanged."""
    return df.select(
        *[
            F.array_join(F.col(f.name).cast("array<string>"), separator).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_rejects(df: DataFrame, path: str) -> int:
    """Save a violation set as CSV with header; an existing target is an error, never overwritten.

    Returns the number of rows written.
    """
    return write_counted(csv_ready(df), path, "errorifexists")
