"""Iterative graph jobs: rank propagation and connected components.

Each round is one join and one aggregate. Rounds are cached and, every few
rounds, checkpointed into the shared checkpoint folder, so lineage stays
short and a lost executor recomputes at most a few rounds. Only one small
row of round statistics comes back to the Spark driver per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.components import component_labels
from visitlens.operators.graph import nodes
from visitlens.session import materialize, session_conf, shared_root


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, computing it once (from cache)."""
    return materialize(df)


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-5, max_rounds: int = 400, rounds_per_check: int = 8,
             partitions: int | None = None) -> DataFrame:
    """Stationary PageRank; see :func:`_pagerank`. Rounds shuffle into ``partitions`` partitions."""
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(parts)}):
        ranks = _pagerank(spark, edges, damping, tol, max_rounds, rounds_per_check, parts)
        return _checkpoint(ranks)


def _pagerank(spark: SparkSession, edges: DataFrame, damping: float, tol: float, max_rounds: int,
              rounds_per_check: int, parts: int) -> DataFrame:
    """Stationary PageRank of ``edges(src, dst)`` (distinct, no self-loops).

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + dangling/N),
    where ``dangling`` is the rank held by ids without out-links. With the
    teleport and the dangling rank both spread evenly, the ranks are the
    normalised solution of x = (1-d)/N + d * M x, where M only follows
    out-links; iterating that needs no per-round total, so several rounds
    run as one job and the Spark driver sees one number per check. Iteration
    stops when no value moves by more than ``tol`` of itself in the last
    round, which keeps every rank within about 6 * tol relative of the
    fixed point.
    """
    shared_root(spark)
    ids = nodes(edges).repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    n = ids.count()
    if n == 0:
        ids.unpersist()
        return spark.createDataFrame([], "id string, rank double")
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (edges.join(outdeg, "src").select("src", "dst", (damping / F.col("outdeg")).alias("w"))
                .repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK))
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        contrib = (weighted.join(x.select(F.col("id").alias("src"), "x"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("w")).alias("c")))
        return ids.join(contrib, "id", "left").select("id", (F.lit(base) + F.coalesce("c", F.lit(0.0))).alias("x"))

    x = _checkpoint(ids.select("id", F.lit(1.0 / n).alias("x")))
    rounds = 0
    while rounds < max_rounds:
        prev = None
        for k in range(rounds_per_check):
            x = step(x)
            if k == rounds_per_check - 2:
                prev = x = x.persist(StorageLevel.MEMORY_AND_DISK)
        rounds += rounds_per_check
        x = _checkpoint(x)
        delta = (x.join(prev.withColumnRenamed("x", "p"), "id")
                 .agg(F.max(F.abs(F.col("x") - F.col("p")) / F.col("x"))).first()[0])
        prev.unpersist()
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    weighted.unpersist()
    ids.unpersist()
    return x.select("id", (F.col("x") / F.lit(total)).cast("double").alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest id: ``id, component, size``."""
    labels = materialize(component_labels(edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
