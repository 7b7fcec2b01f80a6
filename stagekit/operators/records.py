"""Delimited records held in a text column, split into named columns with Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions.columns import split_fields


def lines_frame(spark: SparkSession, lines: Sequence[str], column: str = "line") -> DataFrame:
    """A one-column DataFrame of literal text records, for lookups that arrive as a list."""
    return spark.createDataFrame([(line,) for line in lines], f"{column} string")


def split_record(df: DataFrame, column: str, delimiter: str, names: Sequence[str], on_bad: str = "reject") -> DataFrame:
    """Split a text column on a literal delimiter into the named string columns.

    Quotes are not honoured. A record with a field count other than ``len(names)`` is dropped
    with ``on_bad="reject"`` (use :func:`bad_records` to keep them) or stops the job with an
    error naming the record with ``on_bad="raise"``.
    """
    fields = split_fields(F.col(column), delimiter)
    n = len(names)
    if on_bad == "raise":
        checked = F.when(F.size(fields) == n, fields).otherwise(
            F.raise_error(F.concat(F.lit(f"expected {n} fields in record: "), F.col(column)))
        )
        parts = df.select(checked.alias("__f"))
    elif on_bad == "reject":
        parts = df.select(fields.alias("__f")).where(F.size("__f") == n)
    else:
        raise ValueError("on_bad must be 'reject' or 'raise'")
    return parts.select(*[F.col("__f")[i].alias(name) for i, name in enumerate(names)])


def bad_records(df: DataFrame, column: str, delimiter: str, expected: int) -> DataFrame:
    """Records whose field count differs from ``expected``."""
    return df.where(F.size(split_fields(F.col(column), delimiter)) != expected)
