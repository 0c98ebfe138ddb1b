"""Connected components by repeated star contraction.

Every round relinks each node to the smallest id its neighbours know of,
so paths shrink geometrically: a chain of ten thousand nodes needs about a
dozen rounds, and a star of any size one or two. Each step is an aggregate
with map-side partial minima and a join against one row per node, so a hub
with a large share of all links is never gathered in one place and adaptive
skew-join splitting applies to its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import materialize


def component_labels(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The component of every linked id: ``id, component`` (the smallest id of its component).

    ``links`` holds pairs of ids of one orderable type, in either direction,
    repeats and self-links allowed; rows with a NULL end are ignored. Ids
    that are linked only to themselves are returned as their own component.
    """
    pairs = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    stars = pairs.where("a > b")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        stars = materialize(_contract(stars))
    return (nodes.withColumnRenamed("a", "id").join(stars.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("b", "id").alias("component")))


def _contract(links: DataFrame) -> DataFrame:
    """One round over links ``a > b``: towards the smallest neighbour of ``b``, then of ``a``."""
    both = links.select(F.col("b").alias("id"), F.col("a").alias("near")).union(
        links.select(F.col("a").alias("id"), F.col("b").alias("near")))
    lowest = both.groupBy("id").agg(F.min("near").alias("low")).select(
        F.col("id").alias("b"), F.least("id", "low").alias("low"))
    large = links.join(lowest, "b").select("a", F.col("low").alias("b")).distinct()
    parent = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(parent, "a").select(
        F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
    return small.where("a > b").distinct()
