"""Centroid clustering of vectors in exact integer arithmetic.

Vectors are compared through their Walsh-Hadamard transform, which keeps squared distances up to a
constant factor and gathers the broad shape of a vector in its first coefficients. Each vector adds
up its squared differences to all centroids from coarse to fine, and a centroid whose sum already
exceeds a whole distance is dropped. Ties are never dropped, so the result is that of comparing
every vector with every centroid. The transform is linear: sums of coefficients give the means.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize

#: Components are multiplied by this number and rounded down.
SCALE = 1024
#: Larger scaled components count as this, so that sums of 64 stay exact in 64 bits.
LARGEST = 2.0**56
#: Coefficients below this have squared distances that fit 64 bits; larger ones take Python's integers.
EXACT = 1 << 27
LONGEST = (1 << 63) - 1


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, coefficients ordered by their number of sign changes.

    The length must be a power of two. Transforming twice gives the rows times their length.
    """
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, size // (2 * step), 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, size)
        step *= 2
    return rows[:, _sign_change_order(size)]


def _sign_change_order(size: int) -> np.ndarray:
    signs = np.array([[1 - 2 * ((i & j).bit_count() & 1) for j in range(size)] for i in range(size)])
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on ties, and the summed squared differences.

    Both sides are coefficients, coarse ones first. The centroid that looks best after the first eighth
    is measured in full; another one is dropped as soon as its partial sum is larger.
    """
    size = vectors.shape[1]
    edges = [0, *(size >> k for k in (3, 2, 1) if size >> k), size]
    best = np.zeros(len(vectors), int)
    row, other = (x.ravel() for x in np.indices((len(vectors), len(centroids))))
    total = np.zeros(len(row), vectors.dtype)
    for start, end in zip(edges, edges[1:]):
        part = vectors[row, start:end] - centroids[other, start:end]
        total = total + (part * part).sum(axis=1)
        if start == 0:
            best = total.reshape(len(vectors), -1).argmin(axis=1)
            whole = vectors - centroids[best]
            bound = (whole * whole).sum(axis=1)
        left = total <= bound[row]
        row, other, total = row[left], other[left], total[left]
    order = np.lexsort((other, total, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return other[first], total[first]


def _coefficients(column: pa.Array, size: int) -> np.ndarray:
    """The rows of an Arrow list column as integers that differences and squares of stay exact in."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return rows if len(rows) == 0 or np.abs(rows).max() < EXACT else rows.astype(object)


def _measured(rows: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid and the squared distance of each row."""
    points = np.array(centroids, object)
    exact = rows.dtype != object and np.abs(points).max() < EXACT
    own, total = nearest(rows if exact else rows.astype(object), points.astype(np.int64 if exact else object))
    return own, total // rows.shape[1]


def _transformed(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``coefficients`` of the vectors with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & finite)
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = walsh_hadamard(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            offsets = np.arange(0, rows.size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, rows.ravel())], ["vec_id", "coefficients"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return kept.select("vec_id", scaled.alias("scaled")).mapInArrow(transform, f"vec_id {id_type}, coefficients array<bigint>")


def _means(vectors: DataFrame, centroids: list[list[int]], size: int) -> list[list[int]]:
    """The coefficients of each cluster's rounded-down mean; an empty cluster keeps its centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), object)
        for batch in batches:
            rows = _coefficients(batch.column(0), size)
            own, _ = _measured(rows, centroids) if len(rows) else (np.zeros(0, int), None)
            for k in np.unique(own):
                members = rows[own == k]
                sums[k] += np.append(members.sum(axis=0).astype(object), len(members))
        cluster, position = (x.ravel() for x in np.indices(sums.shape))
        totals = pa.array([Decimal(int(v)) for v in sums.ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(position, pa.int32()), totals], ["cluster", "position", "total"])

    parts = vectors.select("coefficients").mapInArrow(add, "cluster int, position int, total decimal(38, 0)")
    sums = np.zeros((len(centroids), size + 1), object)
    for k, position, total in parts.groupBy("cluster", "position").agg(F.sum("total")).collect():  # one number per centroid and component
        sums[k, position] = int(total)
    # Transformed back, the sums are those of the components, times their number.
    means = walsh_hadamard(sums[:, :size]) // (size * np.maximum(sums[:, size:], 1))
    return [list(new) if n else old for new, n, old in zip(walsh_hadamard(means), sums[:, size], centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: str = "3") -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of a few centroids; return the assignment and the centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are NULL, of
    another length than ``size`` (a power of two), or hold NULL or non-finite components have no row in
    the result. Components are taken as ``floor(1024 * x)``; beyond 2**56 they count as that. The first
    centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256 (equal ones, from repeated
    ids, by their values; rows without an id last). Each round moves every centroid to the
    rounded-down mean of its vectors; one without vectors stays. With fewer vectors than ``clusters`` there are as
    many centroids as vectors, and an empty table gives none.

    The assignment has a row per vector: ``vec_id``, ``cluster`` and ``distance``, the squared distance
    in scaled components (one beyond 64 bits counts as the largest 64-bit number).
    """
    known = materialize(_transformed(vectors, size), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r[0] for r in known.orderBy(drawn.asc_nulls_last(), "coefficients").select("coefficients").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        centroids = _means(known, centroids, size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, distance = _measured(_coefficients(batch.column(1), size), centroids)
                within = np.minimum(distance, LONGEST).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int32()), pa.array(within)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = known.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")
    points = walsh_hadamard(np.array(centroids, object).reshape(-1, size)) // size
    return materialize(assigned, "clusters"), [[int(v) for v in row] for row in points]
