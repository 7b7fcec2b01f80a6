"""Row-level checks: missing values, measure ranges and references between tables.

All checks take and return DataFrames and keep the input's columns in their order. Joins use an
explicit equality condition (never a column name, which would move the key to the front), so a
NULL key never matches. Reference checks use semi and anti joins, which neither repeat nor drop
child rows because of repeated parents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.columns import all_null, measures_fail, measures_pass
from stagekit.operators.skew import salted_join

_HIT = "__stagekit_has_parent"


def null_key_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose required column is NULL; blanks and the text ``NULL`` are values."""
    return df.where(F.col(column).isNull())


def all_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is NULL."""
    return df.where(all_null(columns))


def positive_measure_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows whose measures are all non-null and strictly above zero (NaN passes)."""
    return df.where(measures_pass(measures))


def failing_measure_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows for which the positive-measure test is not true, NULL failures included.

    Together with :func:`positive_measure_rows` it partitions the input exactly.
    """
    return df.where(measures_fail(measures))


def parent_keys(parent: DataFrame, key: str | Column) -> DataFrame:
    """The distinct non-null keys of a parent table, as one column named ``__key``.

    Only the key is read, so the scan prunes every other column. The keys are dealt to a given number of
    partitions: numbers in succession compress so well that partitions chosen by their size in bytes would
    hold many millions of keys, all in the memory of one task.
    """
    k = F.col(key) if isinstance(key, str) else key
    tasks = int(parent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parent.select(k.alias("__key")).where(F.col("__key").isNotNull()).repartition(tasks, "__key").distinct()


# Key types that can hold the stand-in value given to NULL keys (a non-negative 31-bit number).
_SPREADABLE = (T.IntegerType, T.LongType, T.StringType)


def _key_join(child: DataFrame, keys: DataFrame, child_key: str | Column, how: str, salt_buckets: int) -> DataFrame:
    """Join child rows to a parent's distinct keys (``__key``), keeping the child's side.

    A NULL child key can never match, yet a hash join would send every such row to the same
    task. Joins that keep matches only drop these rows first. The others replace the key by a
    stand-in from the row's input partition, paired with a flag that no parent key carries, so
    NULL keys scatter over all tasks and still match nothing. No column but the key is read. Hot non-null keys are spread with ``salt_buckets`` (see :func:`salted_join`).
    """
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    if how in ("inner", "left_semi"):
        return salted_join(child.where(ck.isNotNull()), keys, lambda c, k: ck == k["__key"], how, ck, F.col("__key"), salt_buckets)
    key_type = child.select(ck.alias("__probe")).schema[0].dataType
    if not isinstance(key_type, _SPREADABLE):
        return salted_join(child, keys, lambda c, k: ck == k["__key"], how, ck, F.col("__key"), salt_buckets)
    spread = F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(2**31 - 1)).cast(key_type)
    marked = child.withColumns({"__jkey": F.coalesce(ck, spread), "__jnull": ck.isNull()})
    flagged_keys = keys.withColumn("__knull", F.lit(False))
    joined = salted_join(
        marked, flagged_keys, lambda c, k: (c["__jkey"] == k["__key"]) & (c["__jnull"] == k["__knull"]), how, F.col("__jkey"), F.col("__key"), salt_buckets
    )
    return joined.drop(*[c for c in ("__jkey", "__jnull", "__knull") if c in joined.columns])


def lookup_join(child: DataFrame, table: DataFrame, child_key: str | Column, table_key: str, salt_buckets: int = 1) -> DataFrame:
    """Left-join ``child`` to a table with one row per ``table_key``; no child row is dropped or repeated.

    The table's key column is not kept. NULL child keys match nothing and are scattered over
    all tasks instead of meeting in one (see :func:`_key_join`).
    """
    renamed = table.withColumnRenamed(table_key, "__key").where(F.col("__key").isNotNull())
    return _key_join(child, renamed, child_key, "left", salt_buckets).drop("__key")


def orphan_rows(
    child: DataFrame, parent: DataFrame, child_key: str | Column, parent_key: str | Column | None = None, salt_buckets: int = 1
) -> DataFrame:
    """Child rows with no parent row of equal key; a NULL child key is an orphan.

    A left anti join: repeated child rows stay, repeated parents change nothing. With
    ``salt_buckets > 1`` a hot child key is spread over that many tasks.
    """
    parent_key = child_key if parent_key is None else parent_key
    return _key_join(child, parent_keys(parent, parent_key), child_key, "left_anti", salt_buckets)


def rows_with_parent(
    child: DataFrame, parent: DataFrame, child_key: str | Column, parent_key: str | Column | None = None, salt_buckets: int = 1
) -> DataFrame:
    """Child rows with at least one parent row of equal key, each kept once (left semi join)."""
    parent_key = child_key if parent_key is None else parent_key
    return _key_join(child, parent_keys(parent, parent_key), child_key, "left_semi", salt_buckets)


def matched_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows repeated once per parent row of equal key (inner join), with the child's columns.

    Only the parent's key column is read, so the join carries no parent payload.
    """
    parent_key = child_key if parent_key is None else parent_key
    keys = parent.select(F.col(parent_key).alias("__key")).where(F.col("__key").isNotNull())
    joined = child.join(keys, child[child_key] == keys["__key"], "inner")
    return joined.select(*[child[c] for c in child.columns])


def flag_parent(
    child: DataFrame, parent: DataFrame, child_key: str | Column, flag: str, parent_key: str | Column | None = None, salt_buckets: int = 1
) -> DataFrame:
    """Add a boolean column, true when a parent of equal key exists; no row is dropped or repeated.

    The child is left-joined to the parent's distinct keys, so each child row meets at most one
    key. A NULL child key gets false.
    """
    parent_key = child_key if parent_key is None else parent_key
    keys = parent_keys(parent, parent_key).withColumn(_HIT, F.lit(True))
    joined = _key_join(child, keys, child_key, "left", salt_buckets)
    return joined.select(*[F.col(c) for c in child.columns], F.coalesce(F.col(_HIT), F.lit(False)).alias(flag))


def passing_orphan_rows(child: DataFrame, parent: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Rows that pass the measure test but have no parent; failing rows never appear."""
    return orphan_rows(positive_measure_rows(child, measures), parent, key)


def subtract_rejects(df: DataFrame, rejects: DataFrame) -> DataFrame:
    """Bag difference: every row of ``df`` minus the rejected ones, NULL equal to NULL."""
    return df.exceptAll(rejects.select(*df.columns))
