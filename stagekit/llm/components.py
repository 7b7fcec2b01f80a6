"""Connected components of a link table, and groups of any size compared in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds two bigint columns ``a`` and ``b``; the result holds ``node`` and
    ``component``, one row per node that has a link to another node. Each round points every
    node at its smallest neighbour, first from the neighbours above it and then from those below
    it, until only stars around the smallest nodes are left. Rounds grow with the logarithm of
    the longest chain. The links stay distributed; only their number and a checksum are
    compared on the driver. NULL nodes and links of a node to itself are ignored.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = materialize(pairs.distinct(), "links")
    seen = _checksum(pairs)
    while seen[0]:
        pairs = materialize(_towards_lowest(_towards_lowest(pairs, above=True), above=False), "links")
        now = _checksum(pairs)
        if now == seen:
            break
        seen = now
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(pairs.select("v", "v").distinct())


def _towards_lowest(pairs: DataFrame, above: bool) -> DataFrame:
    """Link the neighbours above (or below) each node with the lowest node next to it."""
    both = pairs.union(pairs.select("v", "u")) if above else pairs
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    near = both.where(F.col("v") > F.col("u")) if above else both
    linked = near.join(lowest, "u")
    other = F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v"))
    return linked.select((F.col("v") if above else other).alias("u"), F.col("low").alias("v")).distinct()


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def in_blocks(rows: DataFrame, keys: list[str], item: str, block: int) -> DataFrame:
    """Deal the rows of each group into blocks so that any two of them meet in one task.

    Groups of a single row are left out. A group of more than ``block`` rows is split into
    blocks by a hash of ``item`` and every pair of blocks becomes a group of its own, so no task
    ever holds more than about two blocks of a group, however large it is. Adds ``home`` (the
    row's block), ``left`` and ``right`` (the pair of blocks compared); the result is partitioned
    and sorted by ``keys, left, right``.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
    split = rows.join(sizes, keys).withColumn("blocks", F.ceil(F.col("rows") / F.lit(block)).cast("int"))
    split = split.withColumn("home", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = split.withColumns({"left": F.least("home", "other"), "right": F.greatest("home", "other")})
    # Comparing takes far more time than the rows' few bytes suggest, so a fixed number of partitions
    # keeps adaptive execution from joining them into a few tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.drop("rows", "blocks", "other").repartition(tasks, *keys, "left", "right").sortWithinPartitions(*keys, "left", "right")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield each group of consecutive rows with equal ``keys`` as one frame."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist(), len(batch)]
        if rest and (rest[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        for start, end in zip(edges[:-2], edges[1:-1]):
            part = batch.iloc[start:end]
            yield pd.concat([*rest, part]) if rest else part
            rest = []
        rest.append(batch.iloc[edges[-2] :])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def local_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The lowest position that each of ``size`` positions reaches through the links ``i, j``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
