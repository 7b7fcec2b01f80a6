"""Key aggregations: counts per key, repeated keys, conflicting repeats and table profiles.

Every aggregation here is a ``groupBy`` with partial aggregation, so repeated keys and copies
are combined on the map side before the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.functions.columns import row_fingerprint


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value; all NULL keys form one group."""
    return df.groupBy(*keys).count()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values seen in more than one row, with their counts (NULL is a group). Removes nothing."""
    return key_counts(df, keys).where(F.col("count") > 1)


def repeat_conflicts(df: DataFrame, keys: Sequence[str], rows_name: str = "row_count", distinct_name: str = "distinct_rows") -> DataFrame:
    """Per key seen in several rows: its row count and the number of distinct rows among them.

    Rows are compared in every column with NULL equal to NULL, through their fingerprints.
    The first aggregation collapses exact copies, the second counts the remaining variants per
    key; only keys and fingerprints are shuffled, never whole rows.
    """
    copies = df.groupBy(*keys, row_fingerprint(df.columns).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias(rows_name),
        F.count(F.lit(1)).cast("bigint").alias(distinct_name),
    )
    return per_key.where(F.col(rows_name) > 1)


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, null keys, distinct non-null keys and non-null keys in several rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull()).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
    )


def exact_duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct rows (NULL equal to NULL, NaN equal to NaN) and their difference.

    Rows are told apart by their 128-bit fingerprints, so only fingerprints are shuffled.
    """
    copies = df.groupBy(row_fingerprint(df.columns).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's NULL count.

    A single aggregation counts every column at once; ``unpivot`` turns it into rows.
    NaN, empty and blank values are not NULL.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    long = counts.unpivot("__rows", [f"__n{i}" for i in range(len(names))], "__col", "nulls")
    mapping = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"__n{i}"), F.lit(c.lower()))])
    return long.select(
        F.lit(table_name.lower()).alias("table_name"),
        mapping[F.col("__col")].alias("column_name"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )
