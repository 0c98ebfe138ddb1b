"""Follow-graph operators.

A follow-export line ``id,follower,follower_id,followee,followee_id`` is a
two-hop path: ``follower`` follows ``id`` and ``id`` follows ``followee``.
Celebrity ids sit on very many paths, so joins keyed by id rely on adaptive
skew-join splitting, aggregates combine map-side, triangles enumerate only
degree-ordered wedges, and two-hop jobs go through their pairs in tiles
without storing them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.text import raw_fields
from visitlens.operators.tiles import Met, best, through_middles
from visitlens.session import materialize

PATH_HEADER = "id,follower,follower_id,followee,followee_id"
PATH_COLUMNS = ["id", "follower", "follower_id", "followee", "followee_id"]
PATH_SCHEMA = ", ".join(f"{c} string" for c in PATH_COLUMNS)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def positional_paths(lines: DataFrame) -> DataFrame:
    """Split path lines on every comma (no quoting, no trimming); drop ``id`` headers.

    Adds ``n_fields`` and the five positional fields; later fields are ignored.
    """
    f = raw_fields("value", ",")
    s = lines.select("line_id", "value", f.alias("f"))
    s = s.where(F.get("f", 0) != "id")
    return s.select("line_id", "value", F.size("f").alias("n_fields"),
                    *[F.get("f", i).alias(c) for i, c in enumerate(PATH_COLUMNS)])


# Fields that must be non-empty for a path to give graph edges, name-list
# edges, or a named path.
GRAPH_FIELDS = ("id", "follower_id", "followee_id")
NAME_LIST_FIELDS = ("id", "follower_id", "followee", "followee_id")
NAMED_PATH_FIELDS = ("id",)


def _path_ok(required: tuple[str, ...]) -> Column:
    ok = F.col("n_fields") >= 5
    for c in required:
        ok = ok & _nonempty(F.col(c))
    return ok


def valid_paths(paths: DataFrame, required: tuple[str, ...] = GRAPH_FIELDS) -> DataFrame:
    """Positional paths with at least five fields and the ``required`` fields non-empty."""
    return paths.where(_path_ok(required))


def path_rejects(paths: DataFrame, required: tuple[str, ...] = GRAPH_FIELDS) -> DataFrame:
    """Positional path lines that :func:`valid_paths` refuses, with line id and raw text."""
    return paths.where(~_path_ok(required)).select("line_id", "value")


def positional_users(lines: DataFrame) -> DataFrame:
    """Split user lines on every comma; field 1 id, field 2 name; drop ``id`` headers."""
    f = raw_fields("value", ",")
    s = lines.select("line_id", "value", f.alias("f")).where(F.get("f", 0) != "id")
    return s.select("line_id", "value", F.size("f").alias("n_fields"),
                    F.get("f", 0).alias("id"), F.get("f", 1).alias("name"))


def valid_users(users: DataFrame) -> DataFrame:
    """Users with at least two fields, a non-empty id and a non-empty name."""
    return users.where((F.col("n_fields") >= 2) & _nonempty(F.col("id")) & _nonempty(F.col("name")))


def user_rejects(users: DataFrame) -> DataFrame:
    """User lines that :func:`valid_users` refuses."""
    ok = (F.col("n_fields") >= 2) & _nonempty(F.col("id")) & _nonempty(F.col("name"))
    return users.where(~ok).select("line_id", "value")


def csv_paths(lines: DataFrame) -> DataFrame:
    """Parse path lines as CSV records (double quotes may enclose commas).

    Header lines (equal to the export header) are dropped. A doubled quote
    stands for a quote; backslashes are ordinary characters. ``broken`` holds
    the line if it hasn't exactly five fields, else NULL. Empty fields read
    as NULL.
    """
    body = lines.where(F.col("value") != PATH_HEADER)
    rec = F.from_csv("value", f"{PATH_SCHEMA}, broken string",
                     {"escape": '"', "columnNameOfCorruptRecord": "broken"})
    return body.select("line_id", "value", rec.alias("r")).select("line_id", "value", "r.*")


def with_user_names(paths: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join on the middle id: unknown ids drop the path, repeated users repeat it."""
    return paths.join(users.select("id", "name"), "id", "inner")


def name_edges(joined: DataFrame) -> DataFrame:
    """Each joined path gives ``(id, followee)`` and ``(follower_id, name)``."""
    return joined.select(F.inline(F.array(
        F.struct(F.col("id").alias("id"), F.col("followee").alias("dst")),
        F.struct(F.col("follower_id").alias("id"), F.col("name").alias("dst")))))


def id_edges(paths: DataFrame) -> DataFrame:
    """Each path gives ``(id, followee_id)`` and ``(follower_id, id)``."""
    return paths.select(F.inline(F.array(
        F.struct(F.col("id").alias("id"), F.col("followee_id").alias("dst")),
        F.struct(F.col("follower_id").alias("id"), F.col("id").alias("dst")))))


def adjacency(edges: DataFrame, sep: str) -> DataFrame:
    """Per key, all targets sorted by code point, duplicates kept, joined with ``sep``.

    Repeated (key, target) edges are counted map-side first, so the
    per-key step gathers each distinct target once with its count and
    only the final string holds the repeats.
    """
    counted = edges.groupBy("id", "dst").agg(F.count(F.lit(1)).cast("int").alias("n"))
    lists = counted.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("dst", "n"))).alias("l"))
    expanded = F.flatten(F.transform("l", lambda p: F.array_repeat(p["dst"], p["n"])))
    return lists.select("id", F.array_join(expanded, sep).alias("followees"))


# ------------------------------------------------------------ the graph G

def follow_graph(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` without self-loops.

    Each valid path line gives follower_id -> id and id -> followee_id.
    """
    p = valid_paths(positional_paths(lines))
    e = p.select(F.inline(F.array(
        F.struct(F.col("follower_id").alias("src"), F.col("id").alias("dst")),
        F.struct(F.col("id").alias("src"), F.col("followee_id").alias("dst")))))
    return e.where(F.col("src") != F.col("dst")).distinct()


def nodes(edges: DataFrame) -> DataFrame:
    """Distinct ids that are the source or target of an edge (one pass over the edges)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """``id, followers, following`` for every node (distinct edges in and out).

    Both ends of each edge come from one pass over the edges.
    """
    both = edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))))
    return both.groupBy("id").agg(F.sum("i").cast("bigint").alias("followers"),
                                  F.sum("o").cast("bigint").alias("following"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` with edges both ways."""
    a = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return a.join(back, ["a", "b"], "inner")


def two_hop(edges: DataFrame) -> DataFrame:
    """Paths ``u -> w -> v`` as ``(u, w, v)``, keyed by the middle node."""
    a = edges.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    b = edges.select(F.col("src").alias("w"), F.col("dst").alias("v"))
    return a.join(b, "w", "inner")


def reach_within_two(edges: DataFrame, hub_out_degree: int = 100_000) -> DataFrame:
    """``id, direct, reach``: distinct out-neighbours and ids reachable in one or two hops.

    Every id counts as its own middle account, so that direct targets are
    met like all others. The reached ids are counted in tiles and never
    listed; ``hub_out_degree`` out-links of one account may be in a tile.
    """
    followed = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    selves = edges.select(F.col("src").alias("a"), F.col("src").alias("b")).distinct()
    counts, names = through_middles(followed.union(selves), followed, lambda met: {"number": met.sources, "reach": np.diff(met.bounds)},
                                    "number int, reach long", most_of_one=hub_out_degree)
    reach = counts.groupBy("number").agg(F.sum("reach").alias("reach")).join(names, "number")
    direct = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(reach, "id").select("id", "direct", "reach")


def best_two_hop(edges: DataFrame, top: int, weights: DataFrame | None = None,
                 allowed: DataFrame | None = None, hub_out_degree: int = 100_000) -> DataFrame:
    """Per id u, the ``top`` best ids v reached by u -> w -> v that u does not follow yet.

    ``common`` = number of middle ids w; ``score`` = sum of their weights
    (``weights(w, weight)``; 1 when not given). ``allowed(v)`` restricts the
    candidates. Ties go to the smaller id by code point.

    Candidates are scored in tiles, and each tile returns the ``top`` best
    of its own for an id; ``hub_out_degree`` out-links of one account may be
    in a tile.
    """
    followed = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    offered = followed
    if allowed is not None:
        offered = offered.join(allowed.select(F.col(allowed.columns[0]).alias("b")), "b", "left_semi").select("a", "b")
    if weights is not None:
        followed = followed.join(weights.select(F.col("w").alias("b"), F.col("weight").cast("double")), "b", "left").select("a", "b", "weight")

    def candidates(met: Met) -> dict[str, np.ndarray]:
        score = met.shared if met.weight is None else met.weight
        at, owner = best(score, met.bounds, top)
        return {"u": met.sources[owner], "v": met.targets[at], "common": met.shared[at], "score": score[at].astype(float)}

    found, names = through_middles(followed, offered, candidates, "u int, v int, common long, score double", apart=True,
                                   most_of_one=hub_out_degree)
    order = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("v"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(names.select(F.col("number").alias("u"), "id"), "u")
            .join(names.select(F.col("number").alias("v"), F.col("id").alias("candidate")), "v")
            .select("id", "rank", "candidate", "common", "score"))


def friend_of_friend(edges: DataFrame, top: int, hub_out_degree: int = 100_000) -> DataFrame:
    """Per id, the ``top`` candidates by number of shared middle accounts (see :func:`best_two_hop`)."""
    best = best_two_hop(edges, top, hub_out_degree=hub_out_degree)
    return best.select("id", "rank", "candidate", F.col("common").alias("score"))


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected links as ``(a, b)`` with ``a < b``."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def triangles(edges: DataFrame) -> DataFrame:
    """Closed triangles per node of the undirected graph (0 included).

    Each link is oriented from the endpoint with the smaller (degree, id)
    to the larger, so every node has at most about sqrt(2m) out-links and
    the wedge enumeration is O(m^1.5) even around celebrity hubs. Each
    triangle is found once, at its lowest-ordered corner.
    """
    u = materialize(undirected(edges))
    deg = (u.select(F.explode(F.array("a", "b")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    ua = u.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a") \
          .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    # Read three times below (two wedge sides and the closing links): saved once.
    oriented = materialize(ua.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                                     F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
                                     F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dy")))
    o1 = oriented.select("x", F.col("y").alias("p"), F.col("dy").alias("dp"))
    o2 = oriented.select("x", F.col("y").alias("q"), F.col("dy").alias("dq"))
    wedges = o1.join(o2, "x").where(F.struct("dp", "p") < F.struct("dq", "q"))
    closing = oriented.select(F.col("x").alias("p"), F.col("y").alias("q"))
    tri = wedges.join(closing, ["p", "q"], "inner").select("x", "p", "q")
    corners = tri.select(F.explode(F.array("x", "p", "q")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return (nodes(edges).join(counts, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
