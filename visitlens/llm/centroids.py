"""Exact k-means over integer vectors that looks again only at vectors whose assignment may have changed.

A vector's gap is the distance to its second nearest centroid less that to its
nearest. Centroids drift from round to round, and as long as a vector's gap is
larger than the drift since it was measured, its cluster stays. So every
cluster keeps its vectors in a heap: the key is the gap plus the drift that the
cluster had gathered when the gap was measured, and a round pops the keys that the
drift has reached by then. Only those vectors are compared with all centroids.

The heap is a stored one, of sorted runs: a round writes the vectors that it
measured, sorted by cluster and key, and popping reads a range of keys from every run,
which Parquet finds by its page statistics. Nothing is ever deleted: a key that
was popped once lies below the drift for good.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import stored
from visitlens.sources.tables import read_table

LARGEST = 1 << 26  # components beyond it would give distances that no long holds
_SAFE = 1 << 22  # up to here, products of 64 components are exact in double precision


def integer_vectors(vectors: DataFrame, size: int, scale: int, vector: str, key: str) -> DataFrame:
    """``key, v``: the vectors of exactly ``size`` finite components, each turned into ``floor(scale * x)``."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return (vectors.where(F.size(vector) == size).where(usable)
            .select(F.col(key).alias("key"), F.transform(scaled, lambda x: x.cast("int")).alias("v")))


def _measure(centroids: np.ndarray, drift: np.ndarray):
    """A function for ``mapInArrow``: nearest centroid, its squared distance and the heap key of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)
            exact = np.float64 if max(np.abs(v).max(), np.abs(centroids).max()) < _SAFE else np.int64
            x, c = v.astype(exact), centroids.astype(exact)
            squares = ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
            nearest = squares.argmin(1)  # the smaller number where two are equally near
            row = np.arange(len(v))
            distance = squares[row, nearest]
            squares[row, nearest] = np.iinfo(np.int64).max
            gap = np.sqrt(squares.min(1).astype(np.float64)) - np.sqrt(distance.astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(nearest.astype(np.int32)), pa.array(gap + drift[nearest])],
                ["key", "was", "v", "cluster", "due"])

    return run


def _between(low: np.ndarray | None, high: np.ndarray | None) -> Column:
    """Rows whose heap key lies above ``low`` and not above ``high`` for their cluster.

    The bounds over all clusters come first: Parquet skips pages by them.
    """
    def own(bounds: np.ndarray) -> Column:
        return F.get(F.array(*[F.lit(float(x)) for x in bounds]), F.col("cluster"))

    chosen = F.lit(True)
    if low is not None:
        chosen &= (F.col("due") > float(low.min())) & (F.col("due") > own(low))
    if high is not None:
        chosen &= (F.col("due") <= float(high.max())) & (F.col("due") <= own(high))
    return chosen


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cluster, change``: what vectors add to their new cluster and take from the old one; number first, then sums."""
    for batch in batches:
        if not batch.num_rows:
            continue
        v = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)
        v = np.concatenate([np.ones((len(v), 1), np.int64), v], 1)
        clusters, changes = [], []
        for side, sign in ((0, -1), (1, 1)):
            of = batch.column(side).fill_null(-1).to_numpy(zero_copy_only=False)
            clusters += (found := np.unique(of[of >= 0]).tolist())
            changes += [sign * v[of == c].sum(0) for c in found]
        yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(changes, pa.list_(pa.int64()))], ["cluster", "change"])


def _sum_changes(moved: DataFrame) -> list[tuple[int, int, int]]:
    """``cluster, component, change`` summed over all vectors; component 0 is their number. Bounded by the centroids."""
    return (moved.select("was", "cluster", "v").mapInArrow(_changes, "cluster int, change array<long>")
            .select("cluster", F.posexplode("change").alias("component", "change"))
            .groupBy("cluster", "component").agg(F.sum("change")).collect())


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector.

    Components become whole numbers and all arithmetic on them is exact, so
    the result does not depend on how the rows are spread. Centroids start as
    the ``k`` vectors with the smallest SHA-256 of ``seed:key``; each of
    ``rounds`` rounds moves them to the rounded-down mean of their vectors.
    ``distance`` is squared; inertia is its sum over a cluster and over all.

    Vectors of another size, with NULL, infinite or NaN components, or with
    components beyond 2^26 after scaling get no row. Repeated rows each get one.
    With fewer than ``k`` vectors, each is a centroid; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    kept = integer_vectors(vectors, size, scale, vector, key)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], f"{key} {vectors.schema[key].dataType.simpleString()}, cluster int, distance long, "
                                         "cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["v"] for row in first], np.int64)
    drift = np.zeros(len(centroids))
    totals = [[0] * (size + 1) for _ in centroids]
    heap: list[DataFrame] = []
    popped = kept.select("key", F.lit(None).cast("int").alias("was"), "v")
    before = drift
    kind = vectors.schema[key].dataType.simpleString()
    for turn in range(rounds + 1):
        measured = popped.mapInArrow(_measure(centroids, drift), f"key {kind}, was int, v array<int>, cluster int, due double")
        heap.append(stored(measured.sortWithinPartitions("cluster", "due"), "centroid-heap"))
        if turn == rounds:
            break
        for c, component, change in _sum_changes(heap[-1].where("was IS NULL OR was != cluster")):
            totals[c][component] += change
        new = np.array([[s // n for s in sums] if n else old for old, (n, *sums) in zip(centroids.tolist(), totals)], np.int64)
        steps = np.array([math.sqrt(sum(int(d) ** 2 for d in row)) for row in new - centroids])
        others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(len(steps))])
        # A little more than the drift itself, so that rounding never hides a tie.
        before, drift, centroids = drift, drift + (steps + others) * (1 + 1e-9) + 1e-6 * (1 + np.abs(drift)), new
        popped = reduce(DataFrame.union, [
            run.where(_between(None if run is heap[-1] else before, drift)) for run in heap
        ]).select("key", F.col("cluster").alias("was"), "v")
    settled = reduce(DataFrame.union, [run if run is heap[-1] else run.where(_between(drift, None)) for run in heap])
    return _described(settled, centroids, key)


def _described(settled: DataFrame, centroids: np.ndarray, key: str) -> DataFrame:
    """Distances and inertia; the table of centroids has one row for each cluster."""
    rows = [(c, row.tolist(), hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest())
            for c, row in enumerate(centroids)]
    table = settled.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>, centroid_sha256 string")
    square = F.aggregate(F.zip_with("v", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, x: s + x)
    near = stored(settled.join(F.broadcast(table), "cluster").select("key", "cluster", square.alias("distance")), "distances")
    inertia = dict(near.groupBy("cluster").agg(F.sum("distance")).collect())
    known = settled.sparkSession.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, _, digest in rows],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return near.join(F.broadcast(known), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the document embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
