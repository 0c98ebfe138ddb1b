"""The most similar sets by shared members: an exact join whose pairs are compared in tiles and never stored."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.tiles import Met, best, through_middles


def most_similar(members: DataFrame, top: int = 5, common: int = 2, broad: int = 100_000) -> DataFrame:
    """Each set's ``top`` partners by Jaccard similarity: ``id, rank, similar_id, shared, similarity``.

    ``members`` holds distinct ``(id, member)`` rows; partners share at least
    ``common`` members, and ties go to the smaller id. The sets of a member in
    more than ``broad`` of them are spread over several tiles.
    """
    def partners(met: Met) -> dict[str, np.ndarray]:
        near = np.flatnonzero(met.shared >= common)
        bounds, shared = np.searchsorted(near, met.bounds), met.shared[near]
        similarity = shared / (np.repeat(met.source_links, np.diff(bounds)) + met.target_links[near] - shared)
        at, owner = best(similarity, bounds, top)
        return {"a": met.sources[owner], "b": met.targets[near[at]], "shared": shared[at], "similarity": similarity[at]}

    held = members.select(F.col("id").alias("a"), F.col("member").alias("b"))
    found, names = through_middles(held, held.select(F.col("b").alias("a"), F.col("a").alias("b")), partners,
                                   "a int, b int, shared long, similarity double", most_of_one=broad)
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(names.select(F.col("number").alias("a"), "id"), "a")
            .join(names.select(F.col("number").alias("b"), F.col("id").alias("similar_id")), "b")
            .select("id", "rank", "similar_id", "shared", "similarity"))
