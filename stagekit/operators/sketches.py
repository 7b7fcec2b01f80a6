"""Approximate operators: distinct counts, heavy hitters, quantiles and a Bloom-filter anti join.

Each one keeps a bounded summary per task and merges summaries, so the data is never shuffled
whole; only summaries of a size fixed by the error bound reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_BYTES = 32  # of a filter word with its number in a broadcast hash table


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values of ``column`` (relative sd ``rsd``)."""
    return F.approx_count_distinct(F.col(column), rsd).cast("double")


def heavy_hitters(df: DataFrame, column: str, threshold: float, tracked: int = 10_000) -> DataFrame:
    """Keys carrying at least ``threshold`` of all rows, with their share (NULL is not a key).

    One aggregation keeps the most frequent keys in a sketch of ``tracked`` counters per task, so
    shares are off by a few ten-thousandths at most. Columns: the key column and ``estimated_share``.
    """
    most = min(tracked // 2, math.ceil(2 / threshold))
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count("*").alias("rows"))
    shares = found.select(F.explode("top").alias("t"), "rows").select(F.col("t.item").alias(column), (F.col("t.count") / F.col("rows")).alias("estimated_share"))
    return shares.where(F.col(column).isNotNull() & (F.col("estimated_share") >= threshold))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles of each column over its non-null, non-NaN values above zero.

    One aggregation computes a mergeable sketch per column (rank error about ``1/accuracy``).
    Columns: measure, q, value.
    """
    probs = [float(p) for p in probabilities]
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        valid = F.when(v.isNotNull() & ~F.isnan(v) & (v > 0), v)
        aggs.append(F.percentile_approx(valid, probs, accuracy).alias(c))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("measure"), F.lit(p).alias("q"), F.col(c)[i].cast("double").alias("value"))
            for c in columns
            for i, p in enumerate(probs)
        ]
    )
    return wide.select(F.inline(rows))


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word a key belongs to, and the key's six bits in it."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(F.xxhash64(key, F.lit("bits")), 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(6)]
    return F.pmod(F.xxhash64(key), F.lit(words)), reduce(Column.bitwiseOR, bits)


def bloom_orphan_estimate(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None, broadcast_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Estimate how many child rows have no parent of equal key, without an exact join.

    The parent's keys are summed up in a Bloom filter of 64-bit words, one for every two parent rows.
    All bits of a key lie in one word, so a key is one row when the filter is built and when it
    is asked. A key with a missing bit certainly has no parent; about 3 in 10,000 keys without a parent
    have all bits set by others and are missed. NULL child keys are orphans. A filter under
    ``broadcast_bytes`` is sent to every task; a larger one meets the child keys, counted per key first, in a join by word.
    Returns one row: ``estimated_orphans`` (double).
    """
    keys = parent.select(F.col(parent_key or child_key).alias("k")).where("k is not null")
    words = keys.count() // 2 + 1
    word, bits = _word_and_bits(F.col("k"), words)
    bloom = keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("known"))
    if words * ROW_BYTES <= broadcast_bytes:
        bloom = F.broadcast(bloom)
        asked = child.select(F.col(child_key).alias("k"), F.lit(1).cast("bigint").alias("n"))
    else:
        asked = child.groupBy(F.col(child_key).alias("k")).agg(F.count("*").alias("n"))
    probed = asked.select("n", F.when(F.col("k").isNotNull(), word).alias("word"), bits.alias("bits")).join(bloom, "word", "left")
    missing = F.col("known").isNull() | (F.col("known").bitwiseAND(F.col("bits")) != F.col("bits"))
    return probed.agg(F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("double").alias("estimated_orphans"))
