"""Grouping vectors around centroids in exact integers, with few distances computed in full.

Centroids of an early round serve as pivots, the corners of a simplex. The distances of a
vector to the pivots place it as one more corner, the apex, above that simplex. For two
vectors, the distance of their apexes on the same side is at most their own distance, and
that on opposite sides at least. In every round, a centroid whose lower bound exceeds
another's upper bound is out; the others are compared with the vector itself, in integers,
so the result is that of comparing all.

The bounds are close while the centroids lie near the pivots. In the first rounds, when
centroids move far, the pivots are therefore chosen anew; after that the apexes are stored
once for all later rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tremor.llm.common import map_batches, stored
from tremor.session import ship_package

SCALE = 256
#: Components from here on are refused: squared distances would exceed 64 bits.
LARGEST = 2 ** 19
PIVOTS = 40
#: Rounds that choose new pivots; the last of them stores the apexes.
NEW_PIVOTS = 3
#: Rounding of the bounds, as a share of the squared distances that they are made of.
ROUNDING = 1e-6
_ROWS = 4096


class Simplex:
    """Pivots and their coordinates: the first at the origin, each further one in one more dimension."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        """Choose pivots among ``points``: the first, then always the one highest above those chosen."""
        self.pivots, self._base = points[:1].astype(float), np.zeros((0, 0))
        while len(self.pivots) < min(most, len(points)):
            apexes = self.apexes(points)
            best = int(apexes[:, -2].argmax())
            if apexes[best, -2] <= 1e-2 * np.sqrt(apexes[:, -1].max()):
                break  # the others lie within the simplex's own space
            self._base = np.block([[self._base, np.zeros((len(self._base), 1))], [apexes[best, :-1][None]]])
            self.pivots = np.vstack((self.pivots, points[best]))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, from its distances to the pivots: coordinates, height and squared distance to the first pivot."""
        exact = vectors.astype(float)
        squares = (np.square(exact).sum(axis=1)[:, None] + np.square(self.pivots).sum(axis=1) - 2 * exact @ self.pivots.T)
        known = np.square(self._base).sum(axis=1)
        place = np.linalg.solve(self._base, (squares[:, :1] - squares[:, 1:] + known).T / 2).T
        height = np.sqrt(np.maximum(squares[:, 0] - np.square(place).sum(axis=1), 0))
        return np.column_stack((place, height, squares[:, 0]))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: number of the nearest centroid (ties: the smaller) and the exact squared distance."""
    level = apexes[:, -1:] + centroid_apexes[:, -1] - 2 * apexes[:, :-2] @ centroid_apexes[:, :-2].T
    heights = 2 * apexes[:, -2:-1] * centroid_apexes[:, -2]
    slack = 1 + ROUNDING * (apexes[:, -1:] + centroid_apexes[:, -1].max())
    row, number = np.nonzero(level - heights <= (level + heights).min(axis=1, keepdims=True) + slack)
    squares = np.full(level.shape, np.iinfo(np.int64).max)
    squares[row, number] = np.square(vectors[row] - centroids[number]).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(best)), best]


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _assigned(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray):
    """Pieces of the batches with their vectors, cluster numbers and squared distances.

    The apexes are read from the third column where there is one.
    """
    centroid_apexes = simplex.apexes(centroids)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            piece = batch.slice(start, _ROWS)
            vectors = _matrix(piece.column(1), np.int64)
            apexes = _matrix(piece.column(2), float) if piece.num_columns > 2 else simplex.apexes(vectors)
            yield piece, vectors, *nearest(vectors, apexes, centroids, centroid_apexes)


def _located(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """``vectors`` stored with a third column for their apexes."""
    def locate(batch: pa.RecordBatch) -> pa.RecordBatch:
        apexes = simplex.apexes(_matrix(batch.column(1), np.int64))
        ends = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
        return batch.append_column("apex", pa.ListArray.from_arrays(ends, apexes.ravel()))

    schema = StructType([*vectors.schema.fields]).add("apex", ArrayType(DoubleType()))
    return stored(map_batches(vectors, locate, schema), "apexes")


def _moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean (rounded down) of their vectors; those without vectors stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, number, _ in _assigned(batches, simplex, centroids):
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            totals[found] += np.add.reduceat(vectors[order], first, axis=0)
            counts += np.bincount(number, minlength=len(counts))
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
                ["cluster", "n", "total"])

    per_task = points.mapInArrow(sums, "cluster long, n long, total array<long>")
    total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for number, n, sum_ in per_task.groupBy("cluster").agg(F.sum("n"), total).collect():  # one row per centroid
        moved[number] = np.array(sum_) // n
    return moved


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    scale: int = SCALE, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Group ``vectors`` (``vec_id``, ``embedding``) by k-means: ``(assignment, centroids)``.

    The assignment has ``vec_id``, ``cluster`` and ``distance`` (squared, between
    components times ``scale``, rounded down), one row per vector kept. Vectors that have
    another number of components, or one that is null, not finite or at least 2**19 in
    size, are left out. The first centroids are the vectors with the smallest hash of seed
    and vec_id; with fewer vectors there are fewer centroids, and none without any. Rows
    that repeat a vec_id count as vectors of their own. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float(LARGEST), F.lit(False)))
    kept = vectors.where((F.size("embedding") == dimensions) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()  # one row per centroid
    schema = StructType([vectors.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((0, dimensions), dtype=np.int64)
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    points, simplex = kept, Simplex(centroids, pivots)
    ship_package(points.sparkSession)
    for step in range(rounds):
        if step < NEW_PIVOTS:
            simplex = Simplex(centroids, pivots)
        if step == NEW_PIVOTS - 1:
            points = _located(kept, simplex)
        centroids = _moved(points, simplex, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, number, squares in _assigned(batches, simplex, centroids):
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(number.astype(np.int32)), pa.array(squares)], schema.names)

    return points.mapInArrow(assign, schema), centroids
