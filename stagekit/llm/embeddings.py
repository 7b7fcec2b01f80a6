"""Near-duplicate embeddings by sorted projection passes.

Each pass sorts the vectors by the signs of their projections on random directions, read as one
number, so that similar vectors tend to stand close together. Every vector is compared with a
bounded window of neighbours; pairs that reach the similarity are linked, and the links of all
passes are united. The more vectors a label has, the more passes are made, so that the share of
pairs found stays the same. Windows bound only this search: within a group that it has connected,
all pairs are compared afterwards, in blocks, so large groups lose no links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.llm.components import connected_components, in_blocks, local_roots, whole_groups
from stagekit.llm.storage import materialize

#: Projections read as one sort key.
KEY_BITS = 60


def _units(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def passes_needed(rows: int, similarity: float, window: int, recall: float) -> int:
    """Passes after which two vectors at this similarity have met in a window with probability ``recall``.

    They agree in each sign with probability ``1 - angle / pi``, and they meet when they agree in all the
    leading signs that it takes to split ``rows`` vectors into runs of ``window``.
    """
    agree = 1 - math.acos(min(max(similarity, 0.0), 0.999999)) / math.pi
    meet = agree ** math.log2(max(rows / window, 2))
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sort_keys(dimension: int, passes: int, seed: int):
    """Scores vectors, for every pass, by the signs of their projections on its random directions."""
    places = np.left_shift(np.int64(1), np.arange(KEY_BITS)[::-1])

    def score(vectors: pd.Series) -> pd.Series:
        unit = _units(vectors)
        directions = (np.random.default_rng([seed, k, dimension]).standard_normal((dimension, KEY_BITS)) for k in range(passes))
        return pd.Series(list(np.stack([(unit @ d > 0) @ places for d in directions], axis=1)))

    return F.pandas_udf(score, "array<bigint>")


def sorted_passes(vectors: DataFrame, dimension: int, passes: int, similarity: float, window: int, seed: int) -> DataFrame:
    """Links ``a, b`` between similar vectors of one label that stand within ``window`` rows in the order of a pass."""
    order = ["one_pass", "label", "key", "node"]
    keyed = vectors.select("label", "node", "embedding", F.posexplode(_sort_keys(dimension, passes, seed)("embedding")).alias("one_pass", "key"))
    # The few bytes of a row hide the work of its comparisons, so adaptive execution must not join the partitions.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.select(*order, "embedding").repartitionByRange(tasks, *order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yields links, and at last the outermost rows of the partition, whose neighbours may be in the next one."""
        first = before = None
        for batch in batches:
            if first is None or len(first) < window:
                first = batch.iloc[:window] if first is None else pd.concat([first, batch.iloc[:window]]).iloc[:window]
            rows = batch if before is None else pd.concat([before, batch])
            if len(rows) > 1:
                unit, one_pass, label, node = _units(rows["embedding"]), *(rows[c].to_numpy() for c in ("one_pass", "label", "node"))
                found = [np.empty((2, 0), np.int64)]
                for step in range(1, min(window, len(rows) - 1) + 1):
                    near = np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= similarity
                    near &= (label[:-step] == label[step:]) & (one_pass[:-step] == one_pass[step:])
                    i = np.flatnonzero(near)
                    found.append(np.stack([i, i + step]))
                i, j = np.concatenate(found, axis=1)
                root = local_roots(len(rows), i, j)
                moved = np.flatnonzero(root != np.arange(len(rows)))
                yield pd.DataFrame({"a": node[moved], "b": node[root[moved]], "embedding": None}).reindex(columns=columns)
            before = rows.iloc[-window:]
        if before is not None:
            yield pd.concat([first, before]).drop_duplicates(["one_pass", "node"]).reindex(columns=columns)

    columns = ["a", "b", *ordered.columns]
    schema = ", ".join(["a bigint", "b bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema)])
    found = materialize(ordered.mapInPandas(compare, schema), "passes")
    edges = found.where("a is null").select(ordered.columns).repartition("one_pass").sortWithinPartitions(*order)
    return found.union(edges.mapInPandas(compare, schema)).where("a is not null").select("a", "b")


def link_counts(members: DataFrame, similarity: float, block: int = 512) -> DataFrame:
    """For each vector, how many others of its component are at least this similar.

    ``members`` holds ``component``, ``node``, ``embedding`` and ``copies``, the number of rows
    that have this vector. Returns ``node`` and ``links``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["component", "left", "right"]):
            unit, home, copies = _units(group["embedding"]), group["home"].to_numpy(), group["copies"].to_numpy()
            near = unit @ unit.T >= similarity
            np.fill_diagonal(near, False)
            if group["left"].iat[0] != group["right"].iat[0]:
                near &= home[:, None] != home[None, :]  # pairs within one block are counted in that block's own group
            yield pd.DataFrame({"node": group["node"].to_numpy(), "links": near @ copies})

    counted = in_blocks(members, ["component"], "node", block).mapInPandas(count, "node bigint, links bigint")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    embeddings: DataFrame, similarity: float = 0.93, recall: float = 0.999, window: int = 16, seed: int = 7
) -> DataFrame:
    """Link embeddings with equal labels whose cosine is at least ``similarity``.

    ``embeddings`` needs ``vec_id`` (bigint), ``embedding`` (array of float or double) and
    ``label``; other columns are not read. Returns one row per input row: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (smallest ``vec_id`` reachable, itself
    included) and ``kept`` (whether it is its group's smallest). Vectors that are missing or zero,
    hold missing or non-finite numbers, or have no label or id link with nothing; a row without
    id is never kept. Vectors of different lengths are never compared. Equal vectors are compared
    once and counted as often as they occur. ``recall`` is the expected share of links found between
    evenly spread vectors that are just similar enough and have no other link; closer pairs are found
    more surely.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")

    links = None
    sizes = distinct.groupBy("label", F.size("embedding").alias("dimension")).count().groupBy("dimension").agg(F.max("count"))
    for dimension, largest in sizes.collect():
        same = distinct.where(F.size("embedding") == dimension)
        found = sorted_passes(same, dimension, passes_needed(largest, similarity, window, recall), similarity, window, seed)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))

    members = materialize(distinct.join(connected_components(links), "node"), "members")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(lowest, "component").join(link_counts(members, similarity), "node").select("node", "component_id", "links")
    known = distinct.join(grouped, "node", "left").select(
        "label", "embedding", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = rows.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
