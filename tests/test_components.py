"""Connected components: long chains, hubs, and random graphs against union-find."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visitlens.operators import components


def _expected(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


@pytest.fixture
def rounds(monkeypatch):
    """Counts the contraction rounds of a run."""
    calls = []
    contract = components._contract
    monkeypatch.setattr(components, "_contract", lambda links: calls.append(1) or contract(links))
    return calls


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (900, 900)]
    rows = components.component_labels(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r.id: r.component for r in rows} == _expected(pairs)
    assert len(rows) == len(_expected(pairs))


def test_long_chain_needs_few_rounds(spark, rounds):
    order = list(range(10_000))
    random.Random(3).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = components.component_labels(chain)
    assert labels.agg(F.count("*"), F.max("component")).first() == (10_000, 0)
    assert len(rounds) <= 15


def test_large_star_and_empty_input(spark, rounds):
    star = spark.range(1, 50_001).select(F.lit(50_001).cast("long").alias("src"), F.col("id").alias("dst"))
    assert components.component_labels(star).agg(F.count("*"), F.max("component")).first() == (50_001, 1)
    assert len(rounds) <= 3
    assert components.component_labels(star.where("dst < 0")).count() == 0
