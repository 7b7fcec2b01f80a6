"""Joins whose child side has hot keys: spread each key over several salt buckets.

When one key holds a large share of the child rows, a plain shuffle join sends all of them to
one task. Salting gives every child row of the most frequent keys a bucket number in ``[0, buckets)`` from the
input partition it was read in, and copies the parent rows of these keys once per bucket; the join then matches on
(key, bucket). Rows of all other keys are in bucket 0, and their parent rows are not copied. A task re-run after a lost executor routes every row exactly as the first attempt
did, and no column has to be read for the salt. Each child row still meets exactly the parent rows of its key, so the result is the same as the plain join, while a
hot key is processed by ``buckets`` tasks. A per-key parent table (distinct keys or per-key statistics)
grows by ``buckets`` squared rows at most, so it stays as small to sort or broadcast as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets used for keys known to be hot (for example a product carrying a tenth of all lines).
HOT_KEY_BUCKETS = 32

_CHILD_SALT = "__salt_child"
_PARENT_SALT = "__salt_parent"


def frequent_keys(df: DataFrame, key: Column, most: int) -> list:
    """The ``most`` non-null values of ``key`` that stand in most rows."""
    counts = df.select(key.alias("key")).where("key is not null").groupBy("key").count()
    return [r["key"] for r in counts.orderBy(F.desc("count")).limit(most).collect()]


def salted_join(
    child: DataFrame, parent: DataFrame, condition_of, how: str, child_key: Column, parent_key: Column, buckets: int = HOT_KEY_BUCKETS
) -> DataFrame:
    """Join ``child`` to ``parent`` with the rows of the child's most frequent keys spread over ``buckets`` salt buckets.

    ``condition_of(child_df, parent_df)`` builds the equality condition from the two (salted)
    frames; ``child_key`` and ``parent_key`` are columns that it compares. ``how`` is any join type that keeps the child's side: inner, left, left_semi or
    left_anti. With ``buckets <= 1`` this is the plain join. The salt columns are removed.
    """
    if buckets <= 1:
        return child.join(parent, condition_of(child, parent), how)
    hot = frequent_keys(child, child_key, buckets)
    salt = F.when(child_key.isin(hot), F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(buckets))).otherwise(0)
    copies = F.when(parent_key.isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_child = child.withColumn(_CHILD_SALT, salt)
    salted_parent = parent.withColumn(_PARENT_SALT, F.explode(copies))
    cond: Column = condition_of(salted_child, salted_parent) & (salted_child[_CHILD_SALT] == salted_parent[_PARENT_SALT])
    joined = salted_child.join(salted_parent, cond, how)
    return joined.drop(*[c for c in (_CHILD_SALT, _PARENT_SALT) if c in joined.columns])
