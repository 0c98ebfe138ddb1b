"""SimHash groups against an all-pairs version, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from visitlens.llm import hamming
from visitlens.llm.near_duplicates import close_links, keep_one_of_each_group, near_duplicate_groups, simhash


def _slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(items, radius=3):
    """{position: smallest connected key} by comparing all pairs of (key, print)."""
    root = list(range(len(items)))
    for i, (_, a) in enumerate(items):
        for j in range(i):
            if bin(a ^ items[j][1]).count("1") <= radius:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    keys = {r: min(k for (k, _), s in zip(items, root) if s == r) for r in root}
    return [keys[r] for r in root]


TEXTS = ["", None, "one", "One  two", "a b c", "A B\tC", "\x0b \n", "É é É", "x\x1cy \x85 z", "word " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_of_odd_texts(text):
    assert simhash(text, 3) == _slow_simhash(text)


def test_fingerprint_of_pieces(monkeypatch):
    text = " ".join(str(k * k) for k in range(50))
    whole = simhash(text, 3)
    monkeypatch.setattr("visitlens.llm.near_duplicates.PIECE", 7)
    assert simhash(text, 3) == whole == _slow_simhash(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.concatenate([base ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, k))) for k in range(7)])
    found = set(zip(*(x.tolist() for x in hamming.close_pairs(prints, radius))))
    assert found == {(i, j) for j in range(len(prints)) for i in range(j)
                     if bin(int(prints[i]) ^ int(prints[j])).count("1") <= radius}


def test_links_connect_a_crowded_value_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(hamming.cells, "__defaults__", (5,))
    rng = random.Random(1)
    prints = sorted({0xABCDEF0000000000 ^ sum(1 << rng.randrange(64) for _ in range(k % 9)) for k in range(150)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3).collect()
    root = {p: p for p in signed}
    for a, b in sorted(tuple(r) for r in links):
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    expected = _groups(list(zip(signed, prints)))
    assert len(set(root.values())) == len(set(expected))
    for name in set(expected):
        assert len({root[p] for p, g in zip(signed, expected) if g == name}) == 1


def _docs(spark):
    rng = random.Random(2)
    words = ["w%d" % k for k in range(300)]
    rows, texts = [], []
    for k in range(60):
        texts.append(" ".join(rng.choices(words, k=200)) if k % 3 else texts[-1] + " end" if texts else "first text")
        rows.append((k, texts[-1], "x"))
    rows += [(90, None, "x"), (91, "", "x"), (None, rows[4][1], "x"), (5, rows[5][1], "x"), (5, rows[5][1], "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, print string")


def test_groups_match_all_pairs(spark):
    rows, docs = _docs(spark)
    got = {(r.doc_id, r.group) for r in near_duplicate_groups(docs).collect()}
    expected = _groups([(k if k is not None else 1 << 40, _slow_simhash(t)) for k, t, _ in rows])
    assert got == {(k, g) for (k, _, _), g in zip(rows, expected)}
    assert near_duplicate_groups(docs).count() == len(rows)
    assert near_duplicate_groups(docs.where("doc_id < 0")).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows, docs = _docs(spark)
    kept = keep_one_of_each_group(docs)
    expected = _groups([(k if k is not None else 1 << 40, _slow_simhash(t)) for k, t, _ in rows])
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select(F.coalesce("doc_id", F.lit(1 << 40)).alias("doc_id")).collect()) == \
        sorted(set(expected))
