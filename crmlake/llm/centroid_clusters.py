"""Exact k-means over whole-number vectors, with centroids eliminated coefficient by coefficient.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps distances (times
64) and gathers most of a difference in the coarse coefficients.  A vector compares those
first: what they add up to is never more than the whole distance, so a centroid that is
already farther than some other one in full is out.  The rest compare all 64 coefficients.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import staged

WIDTH = 64
#: Components stay within this size, so that no squared distance leaves 64 bits.
LARGEST = 1 << 24
#: How many coefficients are known after each step of a comparison.
STEPS = (4, 8, 16, 32, 64)


def transform_rows(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of whole-number rows, those with the fewest sign changes first."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < WIDTH:
        signs = np.block([[signs, signs], [signs, -signs]])
    coarse_first = np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")
    return rows @ signs[coarse_first].T


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the number of its nearest centroid (the smaller of equals) and the squared distance."""
    rows, centroids = transform_rows(rows), transform_rows(centroids)
    shape = len(rows), len(centroids)
    partial = np.zeros(shape, np.int64)
    row, centroid = (x.ravel() for x in np.indices(shape))
    known = 0
    for step in STEPS:
        gap = rows[row, known:step] - centroids[centroid, known:step]
        partial[row, centroid] += (gap * gap).sum(axis=1)
        if step < WIDTH:
            # Some centroid's whole distance bounds what the best one can have.
            open_ones = np.full(shape, np.iinfo(np.int64).max)
            open_ones[row, centroid] = partial[row, centroid]
            likely = open_ones.argmin(axis=1)
            gap = rows[:, step:] - centroids[likely, step:]
            bound = open_ones.min(axis=1) + (gap * gap).sum(axis=1)
            stays = partial[row, centroid] <= bound[row]
            row, centroid = row[stays], centroid[stays]
        known = step
    whole = np.full(shape, np.iinfo(np.int64).max)
    whole[row, centroid] = partial[row, centroid]
    return whole.argmin(axis=1), whole.min(axis=1) // WIDTH


def vector_rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, WIDTH)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` of every row of ``vectors(vec_id, vector)``."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                cluster, distance = nearest(vector_rows(part.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(cluster, place, total, n)``: componentwise sums of the vectors nearest to each centroid.

    Every task adds up its own vectors, so at most one row per cluster and component leaves it.
    """
    def run(batches):
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = vector_rows(batch.slice(at, 4096).column("vector"))
                cluster, _ = nearest(rows, centroids)
                np.add.at(totals, cluster, rows)
                counts += np.bincount(cluster, minlength=len(centroids))
        cluster, place = (x.ravel() for x in np.indices(totals.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, totals.ravel(), counts[cluster])],
                                         ["cluster", "place", "total", "n"])

    sums = vectors.mapInArrow(run, "cluster long, place long, total long, n long")
    return sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)``: rows with exactly 64 finite components, each ``floor(scale * x)``.

    Rows whose vector is null, has another length or holds a null, infinite or NaN are left out.
    Components beyond 2^24 count as 2^24.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == WIDTH) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    low, high = F.lit(float(-LARGEST)), F.lit(float(LARGEST))
    whole = F.transform(values, lambda x: F.floor(F.greatest(low, F.least(high, x * scale))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5,
                    seed_key: Callable = lambda vec_id: F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")), 256)) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(vec_id, embedding)``: ``(vec_id, cluster, distance)`` and the final centroids.

    The first centroids are the vectors with the smallest ``seed_key``; if there are fewer
    vectors than ``clusters``, each is one.  Every round moves the centroids that have vectors to
    the floor of their mean; equal distances go to the smaller number.  Only centroids
    and their sums reach the driver.  Repeated rows count each time; a null id is assigned, but
    starts no centroid while others can.  See ``whole_vectors`` for what is left out.
    """
    rows = staged(whole_vectors(vectors), "vectors")
    first = rows.orderBy(F.asc_nulls_last(seed_key(F.col("vec_id"))), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds if len(first) else 0):
        for sums in cluster_sums(rows, centroids).where("n > 0").collect():
            centroids[sums.cluster, sums.place] = sums.total // sums.n
    return staged(assign(rows, centroids), "assigned"), centroids
