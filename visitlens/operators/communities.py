"""Communities of a graph by modularity: nodes move between neighbouring communities, which then become nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import run_folder
from visitlens.sources.tables import write_table


def communities(edges: DataFrame, rounds: int = 6, levels: int = 5, least_gain: float = 1e-3) -> tuple[DataFrame, float]:
    """``id, community`` of every linked id, and the modularity of the division.

    ``edges`` holds distinct ``(src, dst)`` rows without self-loops; direction
    is ignored, and links both ways count twice. In each round, nodes move to the
    neighbouring community that gains most modularity. Once rounds gain
    less than ``least_gain``, communities are contracted to nodes and moves go
    on between them. A community is named after one of its ids and never
    reaches beyond a connected component.
    """
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    links = _saved(both.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    total = links.agg(F.sum("w")).first()[0]
    if not total:
        return links.select(F.col("src").alias("id"), F.col("dst").alias("community")), 0.0
    members, reached = None, -1.0
    for _ in range(levels):
        labels, quality = _local_moves(links, total, rounds, least_gain)
        if quality < reached + least_gain:
            break
        reached = quality
        named = labels.select(F.col("id").alias("community"), F.col("community").alias("into"))
        members = _saved(labels.select("id", "community") if members is None else
                              members.join(named, "community").select("id", F.col("into").alias("community")))
        links = _saved(_labelled(links, labels).groupBy("of_src", "of_dst").agg(F.sum("w").alias("w"))
                            .select(F.col("of_src").alias("src"), F.col("of_dst").alias("dst"), "w"))
    return members, reached


def _saved(df: DataFrame) -> DataFrame:
    return write_table(df, run_folder(df.sparkSession, "communities"))


def _labelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` with the communities of both ends."""
    return (links.join(labels.select(F.col("id").alias("src"), F.col("community").alias("of_src")), "src")
            .join(labels.select(F.col("id").alias("dst"), F.col("community").alias("of_dst")), "dst"))


def _local_moves(links: DataFrame, total: float, rounds: int, least_gain: float) -> tuple[DataFrame, float]:
    """``id, community, strength`` after moves that raise modularity, and its value; never worse than no move."""
    labels = _saved(links.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("strength"))
                    .select("id", F.col("id").alias("community"), "strength"))
    best, quality, idle = labels, -1.0, 0
    for turn in range(rounds + 1):
        moved = _saved(_moved(links, labels, total, turn))
        shares = moved.groupBy("own").agg(F.sum("inside").alias("inside"), F.sum("strength").alias("s"))
        now = shares.agg(F.sum(F.col("inside") / total - F.pow(F.col("s") / total, F.lit(2)))).first()[0]
        idle = 0 if now > quality + least_gain else idle + 1
        if now > quality:
            best, quality = labels, now
        if idle == 2:  # both directions had their turn
            break
        labels = moved.select("id", "community", "strength")
    return best, quality


def _moved(links: DataFrame, labels: DataFrame, total: float, turn: int) -> DataFrame:
    """Next labels, with the old one in ``own`` and the weight of each node's links ``inside`` that."""
    weights = labels.groupBy("community").agg(F.sum("strength").alias("weight"))
    near = links.join(labels.select(F.col("id").alias("dst"), "community"), "dst").select(
        F.col("src").alias("id"), "community", F.when(F.col("src") != F.col("dst"), F.col("w")).otherwise(0.0).alias("w"), F.col("w").alias("all"))
    here = labels.select("id", "community", F.lit(0.0).alias("w"), F.lit(0.0).alias("all"))
    choices = near.union(here).groupBy("id", "community").agg(F.sum("w").alias("w"), F.sum("all").alias("all"))
    own = labels.select("id", F.col("community").alias("own"), "strength")
    stays = F.col("community") == F.col("own")
    others = F.col("weight") - F.when(stays, F.col("strength")).otherwise(0.0)
    gain = F.col("w") - F.col("strength") * others / total
    # Communities that want each other's members would only swap them: names fall in one turn and rise in the next.
    may_move = F.col("community") < F.col("own") if turn % 2 == 0 else F.col("community") > F.col("own")
    return (choices.join(own, "id").join(weights, "community").where(stays | may_move).groupBy("id", "own", "strength")
            .agg(F.min(F.struct((-gain).alias("loss"), (~stays).alias("moves"), "community")).alias("best"),
                 F.sum(F.when(stays, F.col("all"))).alias("inside"))
            .select("id", "best.community", "strength", "own", "inside"))
