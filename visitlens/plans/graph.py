"""Follow-graph jobs over the follow-path export and the user export.

``follow_lines`` holds ``id,follower,follower_id,followee,followee_id`` text
lines (one header per export file); ``user_lines`` holds
``id,name,city,gender,reg_time`` lines. The name and id lists rebuild the
original follow-list job; the rest are graph analytics on the distinct,
loop-free graph G with edges follower_id -> id and id -> followee_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.operators import graph as g
from visitlens.operators import iterative
from visitlens.operators.communities import communities
from visitlens.operators.similarity import most_similar
from visitlens.session import run_folder
from visitlens.sources.tables import read_table, write_table, write_text_lines


def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.positional_paths(read_table(spark, data_dir, "follow_lines"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.positional_users(read_table(spark, data_dir, "user_lines"))


def _graph(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """The distinct, loop-free follow graph G.

    Jobs that read G more than once set ``reused``: G is then written once
    to the shared folder and read back, so the export is parsed and
    deduplicated once and later stages survive executor loss.
    """
    edges = g.follow_graph(read_table(spark, data_dir, "follow_lines"))
    if reused:
        return write_table(edges, run_folder(spark, "follow_graph"))
    return edges


# Expected results in SQL, building blocks (DuckDB): positional paths and users, and G.
PATHS_SQL = """
ps AS (SELECT line_id, value, string_split(value, ',') AS f FROM follow_lines),
p AS (SELECT line_id, f[1] AS id, f[2] AS follower, f[3] AS follower_id, f[4] AS followee,
             f[5] AS followee_id, len(f) AS n FROM ps WHERE f[1] <> 'id'),
us AS (SELECT line_id, value, string_split(value, ',') AS f FROM user_lines),
u AS (SELECT line_id, value, f[1] AS id, f[2] AS name, len(f) AS n FROM us WHERE f[1] <> 'id'),
vu AS (SELECT * FROM u WHERE n >= 2 AND id <> '' AND name <> ''),
gp AS (SELECT * FROM p WHERE n >= 5 AND id <> '' AND follower_id <> '' AND followee_id <> ''),
np AS (SELECT * FROM gp WHERE followee <> ''),
g AS (SELECT DISTINCT src, dst FROM (SELECT follower_id AS src, id AS dst FROM gp
                                     UNION ALL SELECT id, followee_id FROM gp) WHERE src <> dst)
"""

# Expected result in SQL: name edges behind the name lists.
FOLLOW_EDGES_BY_NAME_SQL = f"""
WITH {PATHS_SQL}
SELECT id, followee AS dst FROM np JOIN vu USING (id)
UNION ALL SELECT follower_id, name FROM np JOIN vu USING (id)
"""


def _name_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = g.valid_paths(_paths(spark, data_dir), g.NAME_LIST_FIELDS)
    users = g.valid_users(_users(spark, data_dir))
    return g.name_edges(g.with_user_names(paths, users))


def follow_edges_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user id, followed name) edge, duplicates kept."""
    return _name_edges(spark, data_dir)


# Expected result in SQL: name lists.
FOLLOW_LISTS_BY_NAME_SQL = f"""
SELECT id, string_agg(dst, '+' ORDER BY dst) AS followees FROM ({FOLLOW_EDGES_BY_NAME_SQL}) GROUP BY id
"""


def follow_lists_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted names of the accounts each user id follows, joined with ``+``.

    Malformed path and user lines are written to quarantine tables, the
    lists are exported as ``id-->names`` text lines, and the list table is
    returned.
    """
    out = run_folder(spark, "follow_lists_by_name")
    paths = _paths(spark, data_dir)
    users = _users(spark, data_dir)
    write_table(g.path_rejects(paths, g.NAME_LIST_FIELDS), out + "/path_rejects")
    write_table(g.user_rejects(users), out + "/user_rejects")
    edges = g.name_edges(g.with_user_names(g.valid_paths(paths, g.NAME_LIST_FIELDS), g.valid_users(users)))
    lists = write_table(g.adjacency(edges, "+"), out + "/lists")
    write_text_lines(lists.select(F.concat("id", F.lit("-->"), "followees").alias("value")), out + "/lines")
    return lists


# Expected result in SQL: the lists as text lines.
FOLLOW_LIST_LINES_SQL = f"""
SELECT id || '-->' || followees AS value FROM ({FOLLOW_LISTS_BY_NAME_SQL})
"""


def follow_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's name list as an ``id-->names`` text line and read it back."""
    lists = g.adjacency(_name_edges(spark, data_dir), "+")
    lines = lists.select(F.concat("id", F.lit("-->"), "followees").alias("value"))
    return write_text_lines(lines, run_folder(spark, "follow_list_lines"))


# Expected result in SQL: id edges and id lists.
FOLLOW_EDGES_BY_ID_SQL = f"""
WITH {PATHS_SQL}
SELECT id, followee_id AS dst FROM gp UNION ALL SELECT follower_id, id FROM gp
"""
FOLLOW_LISTS_BY_ID_SQL = f"""
SELECT id, string_agg(dst, '::' ORDER BY dst) AS followees FROM ({FOLLOW_EDGES_BY_ID_SQL}) GROUP BY id
"""


def follow_edges_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id edges behind the id lists, two per accepted path line."""
    return g.id_edges(g.valid_paths(_paths(spark, data_dir)))


def follow_lists_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted ids each user id follows, joined with ``::``, from the paths alone."""
    return g.adjacency(follow_edges_by_id(spark, data_dir), "::")


def follow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three id columns of the path export read as CSV with its header lines dropped."""
    return g.csv_paths(read_table(spark, data_dir, "follow_lines")).select("id", "follower_id", "followee_id")


def follow_paths_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the path export as CSV into a clean path table; quarantine the rest.

    Valid: exactly five CSV fields with non-empty id, follower_id and
    followee_id; empty names stay empty strings.
    """
    out = run_folder(spark, "follow_paths_load")
    rec = g.csv_paths(read_table(spark, data_dir, "follow_lines"))
    ok = F.col("broken").isNull()
    for c in ("id", "follower_id", "followee_id"):
        ok = ok & F.col(c).isNotNull() & (F.length(c) > 0)
    rec = rec.withColumn("ok", ok)
    write_table(rec.where(~F.col("ok")).select("line_id", "value"), out + "/rejects")
    clean = rec.where("ok").select("line_id", "id", F.coalesce("follower", F.lit("")).alias("follower"),
                                   "follower_id", F.coalesce("followee", F.lit("")).alias("followee"),
                                   "followee_id")
    return write_table(clean, out + "/paths")


# Expected result in SQL: users as (line_id, id, name).
USERS_LOAD_SQL = f"""
WITH {PATHS_SQL}
SELECT line_id, id, name FROM vu
"""


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user export into ``(line_id, id, name)``; rejected lines kept apart."""
    out = run_folder(spark, "users_load")
    users = _users(spark, data_dir)
    write_table(g.user_rejects(users), out + "/rejects")
    return write_table(g.valid_users(users).select("line_id", "id", "name"), out + "/users")


# Expected result in SQL: paths with the middle user's name.
PATHS_WITH_USER_NAMES_SQL = f"""
WITH {PATHS_SQL}
SELECT id, follower, follower_id, followee, followee_id, name
FROM (SELECT * FROM p WHERE n >= 5 AND id <> '') JOIN vu USING (id)
"""


def paths_with_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow paths joined to every user line with the same id, name attached."""
    paths = g.valid_paths(_paths(spark, data_dir), g.NAMED_PATH_FIELDS)
    users = g.valid_users(_users(spark, data_dir))
    return g.with_user_names(paths, users).select(*g.PATH_COLUMNS, "name")


# Expected result in SQL: the header line of the export.
FOLLOW_FILE_HEADER_SQL = """
WITH h AS (SELECT value FROM follow_lines ORDER BY line_id LIMIT 1)
SELECT h.value AS header, h.value = 'id,follower,follower_id,followee,followee_id' AS matches,
       (SELECT count(*) FROM follow_lines f WHERE f.value = h.value) AS n_headers
FROM h
"""


def follow_file_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of the export, whether it is the expected header, and its count.

    The first line is one row; every line is matched against it through a
    broadcast of that row and counted map-side, so no line is shuffled.
    """
    lines = read_table(spark, data_dir, "follow_lines")
    first = lines.agg(F.min_by("value", "line_id").alias("header"))
    hits = lines.join(F.broadcast(first), lines["value"] == first["header"])
    counts = hits.groupBy("header").agg(F.count(F.lit(1)).alias("n_headers"))
    return counts.select("header", (F.col("header") == g.PATH_HEADER).alias("matches"), "n_headers")


# ------------------------------------------------------------ graph analytics

# Expected result in SQL: distinct followers and followees per id.
FOLLOWER_COUNTS_SQL = f"""
WITH {PATHS_SQL}, n AS (SELECT src AS id FROM g UNION SELECT dst FROM g)
SELECT n.id, (SELECT count(*) FROM g WHERE g.dst = n.id) AS followers,
       (SELECT count(*) FROM g WHERE g.src = n.id) AS following FROM n
"""


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers and followees of every id in the graph."""
    return g.degrees(_graph(spark, data_dir))


# Expected result in SQL: the 20 most followed accounts with names.
TOP_FOLLOWED_ACCOUNTS_SQL = f"""
WITH {PATHS_SQL},
fc AS (SELECT dst AS id, count(*) AS followers FROM g GROUP BY dst),
top AS (SELECT CAST(row_number() OVER (ORDER BY followers DESC, id) AS INTEGER) AS rank, id, followers FROM fc),
nm AS (SELECT id, arg_min(name, line_id) AS name FROM u WHERE name <> '' GROUP BY id)
SELECT rank, top.id, followers, nm.name FROM top LEFT JOIN nm USING (id) WHERE rank <= 20
"""


def top_followed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ids with most distinct followers, with the first known name.

    The top 20 is taken before the name lookup, so the user export is only
    aggregated for those 20 ids (a broadcast of at most 20 rows).
    """
    deg = _graph(spark, data_dir).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    top = deg.orderBy(F.desc("followers"), F.asc("id")).limit(20)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("followers"), F.asc("id"))).cast("int"))
    users = _users(spark, data_dir).where(F.length("name") > 0)
    names = (users.join(F.broadcast(top.select("id")), "id")
             .groupBy("id").agg(F.min_by("name", "line_id").alias("name")))
    return top.join(names, "id", "left").select("rank", "id", "followers", "name")


# Expected result in SQL: mutual follows.
MUTUAL_FOLLOWS_SQL = f"""
WITH {PATHS_SQL}
SELECT a.src AS a, a.dst AS b FROM g a JOIN g b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of accounts that follow each other, written ``a < b``."""
    return g.mutual_pairs(_graph(spark, data_dir, reused=True))


# Expected result in SQL: ids on paths that the user list does not know.
UNKNOWN_PATH_USERS_SQL = f"""
WITH {PATHS_SQL},
pp AS (SELECT * FROM p WHERE n >= 5),
r AS (SELECT id, 1 AS m, 0 AS f, 0 AS e FROM pp UNION ALL SELECT follower_id, 0, 1, 0 FROM pp
      UNION ALL SELECT followee_id, 0, 0, 1 FROM pp)
SELECT id, CAST(sum(m) AS BIGINT) AS role_middle, CAST(sum(f) AS BIGINT) AS role_follower,
       CAST(sum(e) AS BIGINT) AS role_followee
FROM r WHERE id NOT IN (SELECT id FROM u) GROUP BY id
"""


def unknown_path_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used on paths but absent from the user export, with use counts per role.

    Uses are pre-aggregated per id before the anti-join with known ids.
    """
    p = _paths(spark, data_dir).where(F.col("n_fields") >= 5)
    roles = p.select(F.inline(F.array(
        F.struct(F.col("id").alias("id"), F.lit(1).alias("m"), F.lit(0).alias("f"), F.lit(0).alias("e")),
        F.struct(F.col("follower_id").alias("id"), F.lit(0).alias("m"), F.lit(1).alias("f"), F.lit(0).alias("e")),
        F.struct(F.col("followee_id").alias("id"), F.lit(0).alias("m"), F.lit(0).alias("f"), F.lit(1).alias("e")))))
    used = roles.groupBy("id").agg(F.sum("m").cast("bigint").alias("role_middle"),
                                   F.sum("f").cast("bigint").alias("role_follower"),
                                   F.sum("e").cast("bigint").alias("role_followee"))
    known = _users(spark, data_dir).select("id")
    return used.join(known, "id", "left_anti")


# Expected result in SQL: ids listed more than once in the user export.
DUPLICATE_USERS_SQL = f"""
WITH {PATHS_SQL}
SELECT id, count(*) AS copies, count(DISTINCT coalesce(name, '')) AS names,
       count(DISTINCT value) = 1 AS same_line
FROM u GROUP BY id HAVING count(*) >= 2
"""


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids on two or more lines: copies, distinct names, all lines identical."""
    users = _users(spark, data_dir)
    return (users.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.coalesce("name", F.lit(""))).alias("names"),
                 (F.count_distinct("value") == 1).alias("same_line"))
            .where("copies >= 2"))


# Expected result in SQL: users outside the graph.
USERS_WITHOUT_EDGES_SQL = f"""
WITH {PATHS_SQL}
SELECT DISTINCT id FROM u WHERE id NOT IN (SELECT src FROM g) AND id NOT IN (SELECT dst FROM g)
"""


def users_without_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids that are neither source nor target of any edge."""
    users = _users(spark, data_dir).select("id").distinct()
    return users.join(g.nodes(_graph(spark, data_dir)), "id", "left_anti")


# Expected result in SQL: accounts per follower count.
FOLLOW_DEGREE_DISTRIBUTION_SQL = f"""
WITH {PATHS_SQL}, n AS (SELECT src AS id FROM g UNION SELECT dst FROM g),
d AS (SELECT n.id, count(g.src) AS followers FROM n LEFT JOIN g ON g.dst = n.id GROUP BY n.id)
SELECT followers, count(*) AS accounts FROM d GROUP BY followers
"""


def follow_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids have each number of followers (zero included)."""
    return g.degrees(_graph(spark, data_dir)).groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


# Expected result in SQL: one- and two-hop reach.
TWO_HOP_REACH_SQL = f"""
WITH {PATHS_SQL},
r AS (SELECT src AS u, dst AS v FROM g UNION SELECT a.src, b.dst FROM g a JOIN g b ON a.dst = b.src)
SELECT u AS id, (SELECT count(*) FROM g WHERE g.src = u) AS direct, count(*) AS reach
FROM r WHERE u <> v GROUP BY u
"""


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct direct targets and ids reachable in one or two hops, per id with out-links."""
    return g.reach_within_two(_graph(spark, data_dir, reused=True))


# Expected result in SQL: friend-of-friend recommendations.
FOLLOW_RECOMMENDATIONS_SQL = f"""
WITH {PATHS_SQL},
c AS (SELECT a.src AS u, b.dst AS v, count(*) AS score FROM g a JOIN g b ON a.dst = b.src
      WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM g x WHERE x.src = a.src AND x.dst = b.dst)
      GROUP BY 1, 2),
r AS (SELECT u, v, score, row_number() OVER (PARTITION BY u ORDER BY score DESC, v) AS rank FROM c)
SELECT u AS id, CAST(rank AS INTEGER) AS rank, v AS candidate, score FROM r WHERE rank <= 5
"""


def follow_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five friend-of-friend candidates per id, by shared middle accounts."""
    return g.friend_of_friend(_graph(spark, data_dir, reused=True), top=5)


# Expected result in SQL: triangles per id, direction ignored.
TRIANGLE_COUNT_SQL = f"""
WITH {PATHS_SQL},
l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM g),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM l x JOIN l y ON x.a = y.a AND x.b < y.b
      JOIN l z ON z.a = x.b AND z.b = y.b),
c AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t),
n AS (SELECT src AS id FROM g UNION SELECT dst FROM g)
SELECT n.id, count(c.id) AS triangles FROM n LEFT JOIN c USING (id) GROUP BY n.id
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed undirected triangles through every id of the graph."""
    return g.triangles(_graph(spark, data_dir, reused=True))


RANKED_LINKS = 100_000  # links in one partition: a task sorts them for several joins at once


def follow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85, dangling rank spread evenly) of every id in the graph."""
    edges = _graph(spark, data_dir, reused=True)
    return iterative.pagerank(spark, edges, partitions=max(1, -(-edges.count() // RANKED_LINKS)))


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, labelled by the smallest id, with their sizes."""
    edges = _graph(spark, data_dir, reused=True)
    return iterative.connected_components(edges)


def follow_link_prediction(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Score unseen (id, candidate) pairs by the likelihood that id will follow candidate.

    Candidates are ids reached through a followee (id -> w -> candidate)
    that id does not follow yet and that the user export knows. The score
    is Adamic-Adar over those middle accounts: each w adds 1/ln(degree(w)),
    degree counting distinct neighbours in either direction, so paths
    through celebrities count for little. ``common`` is the number of
    middle accounts. Keeps the ``top`` best candidates per id.
    """
    edges = _graph(spark, data_dir, reused=True)
    links = g.undirected(edges)
    weights = (links.select(F.col("a").alias("w")).union(links.select(F.col("b").alias("w")))
               .groupBy("w").agg(F.count(F.lit(1)).alias("dw"))
               .select("w", (1.0 / F.log(F.greatest(F.col("dw"), F.lit(2)))).alias("weight")))
    known = _users(spark, data_dir).select("id")
    return g.best_two_hop(edges, top, weights=weights, allowed=known)


# Expected result in SQL: followers followed back, per account.
FOLLOW_BACK_RATES_SQL = f"""
WITH {PATHS_SQL},
fin AS (SELECT dst AS id, count(*) AS followers FROM g GROUP BY dst),
back AS (SELECT a.dst AS id, count(*) AS followed_back FROM g a JOIN g b ON a.src = b.dst AND a.dst = b.src
         GROUP BY a.dst)
SELECT id, followers, coalesce(followed_back, 0) AS followed_back,
       coalesce(followed_back, 0) / followers AS back_rate
FROM fin LEFT JOIN back USING (id)
"""


def follow_back_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed account: followers, how many of them it follows back, and the share.

    Reciprocal edges are found by joining G with itself on the reversed
    pair (a pair key, so celebrity ids do not concentrate in one task).
    """
    edges = _graph(spark, data_dir, reused=True)
    back = g.mutual_pairs(edges)
    per_id = (back.select(F.col("a").alias("id")).union(back.select(F.col("b").alias("id")))
              .groupBy("id").agg(F.count(F.lit(1)).alias("followed_back")))
    followers = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    fb = F.coalesce("followed_back", F.lit(0)).cast("bigint")
    return followers.join(per_id, "id", "left").select(
        "id", "followers", fb.alias("followed_back"), (fb / F.col("followers")).cast("double").alias("back_rate"))


SIMILAR_ACCOUNTS_SQL = f"""
WITH {PATHS_SQL},
n AS (SELECT dst AS id, count(*) AS n FROM g GROUP BY dst),
pairs AS (SELECT a.dst AS id, b.dst AS similar_id, count(*) AS shared FROM g a JOIN g b ON a.src = b.src AND a.dst <> b.dst
      GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT q.*, q.shared / (x.n + y.n - q.shared) AS similarity
      FROM pairs q JOIN n x ON x.id = q.id JOIN n y ON y.id = q.similar_id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id) AS INT) AS rank,
       similar_id, shared, similarity
FROM s QUALIFY rank <= 5
"""


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts whose followers overlap most with those of each account."""
    edges = _graph(spark, data_dir, reused=True)
    return most_similar(edges.select(F.col("dst").alias("id"), F.col("src").alias("member")))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tightly knit communities of the follow graph: ``id, community, size``, and the ``modularity`` of the division."""
    found, modularity = communities(_graph(spark, data_dir, reused=True))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "community").select("id", "community", "size", F.lit(modularity).alias("modularity"))
