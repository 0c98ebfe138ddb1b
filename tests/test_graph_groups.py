"""Similar sets against all pairs, and communities against planted ones, on graphs made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from visitlens.operators.communities import communities
from visitlens.operators.components import component_labels
from visitlens.operators.similarity import most_similar


def _all_pairs(rows, top):
    sets = defaultdict(set)
    for key, member in rows:
        sets[key].add(member)
    result = []
    for a in sets:
        near = [(-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if b != a and len(sets[a] & sets[b]) >= 2]
        result += [(a, k + 1, b, len(sets[a] & sets[b]), -s) for k, (s, b) in enumerate(sorted(near)[:top])]
    return sorted(result)


@pytest.mark.parametrize("broad", [0, 4, 12, 1000])
def test_similar_sets_equal_all_pairs(spark, broad):
    rng = random.Random(8)
    members = [f"m{k}" for k in range(40)]
    rows = {(f"s{k}", m) for k in range(60) for m in rng.choices(members, [1 / (i + 1) for i in range(40)], k=rng.randint(1, 9))}
    rows |= {(f"t{k}", m) for k in range(20) for m in ("m0", "m1")}  # many equal sets
    got = most_similar(spark.createDataFrame(sorted(rows), "id string, member string"), top=3, broad=broad)
    assert sorted(map(tuple, got.collect())) == _all_pairs(rows, 3)


def test_communities_are_found_again(spark):
    rng = random.Random(2)
    rows = set()
    for k in range(6):
        names = [f"{k}-{i}" for i in range(15)]
        rows |= {(a, b) for a in names for b in names if a != b and rng.random() < 0.5}
        rows |= {(rng.choice(names), f"{(k + 1) % 5}-{rng.randrange(15)}") for _ in range(4) if k < 5}
    edges = spark.createDataFrame(sorted(r for r in rows if r[0] != r[1]), "src string, dst string")
    found, modularity = communities(edges)
    groups = defaultdict(Counter)
    for r in found.collect():
        groups[r.community][r.id.split("-")[0]] += 1
    assert sorted(tuple(g.items()) for g in groups.values()) == [((str(k), 15),) for k in range(6)]
    assert 0.6 < modularity < 1
    assert found.join(component_labels(edges), "id").select("community", "component").distinct().count() == len(groups)


def test_no_links_no_communities(spark):
    found, modularity = communities(spark.createDataFrame([], "src string, dst string"))
    assert found.count() == 0 and modularity == 0
