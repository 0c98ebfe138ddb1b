"""Follow-graph jobs on hand-built exports, and iterative jobs against brute force."""

from __future__ import annotations

import csv
import io
import os
from collections import defaultdict

import numpy as np

from visitlens.plans import graph
from visitlens.sources.tables import read_table

LINES = "line_id bigint, value string"

# Invented exports: the first line of each file is a header.
PATHS = ["id,follower,follower_id,followee,followee_id", "1,Bo,2,Cy,3", "1,Bo,2,Di,4", "2,Ed,5,Al,1",
         "9,Al,1,Cy,3", "id,follower,follower_id,followee,followee_id", "1,,6,Cy,3", "1,Bo",
         '7,"Lamo,ka",8,Al,1']
USERS = ["id,name,city", "1,Al,x", "2,Bo,y", "3,Cy,z", "2,Bo,y", "4,", "7,\"Lamo,ka\",q"]


def _dir(table_dir, paths=PATHS, users=USERS):
    return table_dir(follow_lines=(list(enumerate(paths)), LINES), user_lines=(list(enumerate(users)), LINES))


def _lists(df):
    return {r.id: r.followees for r in df.collect()}


def test_name_and_id_lists(spark, table_dir):
    d = _dir(table_dir)
    by_name = _lists(graph.follow_lists_by_name(spark, d))
    # User 2 is listed twice, so paths through 2 double; user 9 is unknown.
    # Without quote handling '7,"Lamo,ka",8,Al,1' shifts: follower_id 'ka"', followee '8'.
    assert by_name == {"1": "Cy+Cy+Di", "2": "Al+Al+Al+Al", "5": "Bo+Bo", "6": "Al", "7": "8",
                       'ka"': '"Lamo'}
    by_id = _lists(graph.follow_lists_by_id(spark, d))
    assert by_id["1"] == "3::3::4::9" and by_id["2"] == "1::1::1" and by_id["9"] == "3"
    assert by_id["6"] == "1" and by_id["7"] == "Al" and by_id['ka"'] == "7"


def test_csv_reads_match_python_csv(spark, table_dir):
    d = _dir(table_dir)
    want_ids, want_paths = [], []
    for i, line in enumerate(PATHS):
        if line == graph.g.PATH_HEADER:
            continue
        rec = next(csv.reader(io.StringIO(line)))
        full = rec + [None] * (5 - len(rec))
        want_ids.append(tuple((x if x != "" else None) for x in (full[0], full[2], full[4])))
        if len(rec) == 5 and all(rec[k] for k in (0, 2, 4)):
            want_paths.append((i, *rec))
    got_ids = sorted((tuple(r) for r in graph.follow_ids(spark, d).collect()), key=repr)
    assert got_ids == sorted(want_ids, key=repr)
    got_paths = sorted(tuple(r) for r in graph.follow_paths_load(spark, d).collect())
    assert got_paths == sorted(want_paths)


def _edges(spark, data_dir):
    lines = read_table(spark, data_dir, "follow_lines").orderBy("line_id").collect()
    edges = set()
    for r in lines:
        f = r.value.split(",")
        if f[0] == "id" or len(f) < 5 or not f[0] or not f[2] or not f[4]:
            continue
        for s, t in ((f[2], f[0]), (f[0], f[4])):
            if s != t:
                edges.add((s, t))
    return edges


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = _edges(spark, small_dir)
    ids = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = defaultdict(list)
    for s, t in edges:
        out[ix[s]].append(ix[t])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if not out[i])
        nr += 0.85 * dangling / n
        for s, ts in out.items():
            for t in ts:
                nr[t] += 0.85 * r[s] / len(ts)
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    got = {row.id: row.rank for row in graph.follow_pagerank(spark, small_dir).collect()}
    assert set(got) == set(ids)
    for v, i in ix.items():
        assert abs(got[v] - r[i]) <= 1e-4 * r[i]


def test_components_match_union_find(spark, small_dir):
    edges = _edges(spark, small_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.id: (r.component, r.size) for r in graph.follow_components(spark, small_dir).collect()}
    assert got == want


def test_odd_tables_iterative_jobs(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        return
    ids = {x for e in _edges(spark, odd) for x in e}
    ranks = graph.follow_pagerank(spark, odd).collect()
    assert {r.id for r in ranks} == ids
    assert abs(sum(r.rank for r in ranks) - 1.0) < 1e-6
    comps = graph.follow_components(spark, odd).collect()
    assert {r.id for r in comps} == ids and all(r.component <= r.id for r in comps)


def test_link_prediction_excludes_followed(spark, small_dir):
    edges = _edges(spark, small_dir)
    rows = graph.follow_link_prediction(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert (r.id, r.candidate) not in edges and r.id != r.candidate and 1 <= r.rank <= 10


def test_hub_aware_reach_matches_expected_sql(spark, data_root):
    from oracle import assert_same
    from visitlens.operators import graph as ops
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        if not os.path.isdir(d):
            continue
        edges = ops.follow_graph(read_table(spark, d, "follow_lines"))
        for threshold in (1, 3, 20, 10**9):
            assert_same(ops.reach_within_two(edges, hub_out_degree=threshold), d, graph.TWO_HOP_REACH_SQL)


def test_hub_aware_recommendations_match_expected_sql(spark, data_root):
    from oracle import assert_same
    from visitlens.operators import graph as ops
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        if not os.path.isdir(d):
            continue
        edges = ops.follow_graph(read_table(spark, d, "follow_lines"))
        for threshold in (1, 3, 20, 10**9):
            assert_same(ops.friend_of_friend(edges, top=5, hub_out_degree=threshold), d,
                        graph.FOLLOW_RECOMMENDATIONS_SQL)


def test_link_prediction_matches_brute_force(spark, small_dir):
    import math
    edges = _edges(spark, small_dir)
    users = {r.value.split(",")[0] for r in read_table(spark, small_dir, "user_lines").collect()
             if r.value.split(",")[0] != "id"}
    nbrs = defaultdict(set)
    out = defaultdict(set)
    for s_, t in edges:
        nbrs[s_].add(t)
        nbrs[t].add(s_)
        out[s_].add(t)
    scores = defaultdict(lambda: [0, 0.0])
    for u, ws in out.items():
        for w in ws:
            for v in out.get(w, ()):
                if v != u and v not in out[u] and v in users:
                    sc = scores[(u, v)]
                    sc[0] += 1
                    sc[1] += 1.0 / math.log(max(len(nbrs[w]), 2))
    per_u = defaultdict(list)
    for (u, v), (c, sc) in scores.items():
        per_u[u].append((-sc, v, c))
    got = {(r.id, r.rank): (r.candidate, r.common, r.score)
           for r in graph.follow_link_prediction(spark, small_dir).collect()}
    want = {}
    for u, lst in per_u.items():
        for i, (neg, v, c) in enumerate(sorted(lst)[:10]):
            want[(u, i + 1)] = (v, c, -neg)
    assert set(got) == set(want)
    for (u, rank), (v, c, sc) in want.items():
        gv, gc, gs = got[(u, rank)]
        assert abs(gs - sc) < 1e-9
        if gv != v:
            # Only a tie in floating-point sums may swap candidates.
            assert abs(scores[(u, gv)][1] - sc) < 1e-9
        else:
            assert gc == c


def test_weighted_hub_split_is_exact(spark, small_dir):
    from pyspark.sql import functions as F
    from visitlens.operators import graph as ops
    edges = ops.follow_graph(read_table(spark, small_dir, "follow_lines"))
    weights = ops.nodes(edges).select(F.col("id").alias("w"), (F.length("id") / 7.0).alias("weight"))
    runs = []
    for threshold in (1, 4, 10**9):
        rows = ops.best_two_hop(edges, 3, weights=weights, hub_out_degree=threshold).collect()
        runs.append(sorted((r.id, r.rank, r.candidate, r.common, round(r.score, 9)) for r in rows))
    assert runs[0] == runs[1] == runs[2]
