"""Removed passages against a list of all windows seen, and suffix order against plain sorting; all text is made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from visitlens.llm import repeated_passages as module
from visitlens.llm.suffix_order import deep_shallow_sort


def _expected(rows):
    seen, result = set(), []
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = sum(gone[k] > (gone[k - 1] if k else 0) for k in range(len(gone)))
        result.append((key, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return result


def _rows():
    rng = random.Random(3)
    passages = ["".join(rng.choice("ab é") for _ in range(rng.randint(90, 260))) for _ in range(12)]

    def part():
        if rng.random() < 0.7:
            return rng.choice(passages)[rng.choice([0, 0, 20, 50]):rng.choice([None, None, 150])]
        return "".join(rng.choice("abcd") for _ in range(50))

    rows = [(k, " ".join(part() for _ in range(rng.randint(0, 6)))) for k in range(-20, 100)]
    return rows + [(200 + k, rows[5][1]) for k in range(30)] + [
        (300, None), (301, ""), (302, "x" * 5000), (303, "xy" * 900), (304, "x" * 99), (305, "x" * 100)]


@pytest.mark.parametrize("crowded", [20_000, 3])  # few segments to an anchor, and more than one task compares
def test_equals_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(module, "CROWDED", crowded)
    rows = _rows()
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, row int, place int").repartition(4)
    got = module.without_repeated_passages(docs).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == _expected(rows)
    assert module.without_repeated_passages(docs.where("row > 1")).count() == 0


def test_repeated_and_missing_keys(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(300))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string")
    got = module.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in got) == [(4, 0), (4, 300), (9, 300)]


def test_deep_shallow_order():
    rng = np.random.default_rng(1)
    for _ in range(100):
        n, width = rng.integers(1, 60), 8 * int(rng.integers(1, 5))
        strings = rng.integers(97, 99, (n, width)).astype(np.uint8)
        strings[:, :rng.integers(0, width)] = 97
        strings[rng.integers(0, n, n // 2)] = strings[rng.integers(0, n)]
        groups = rng.integers(0, 4, n)
        order, common = deep_shallow_sort(strings, groups, 8 * int(rng.integers(0, width // 8 + 1)))
        keys = [(groups[k], strings[k].tobytes()) for k in order]
        assert keys == sorted(keys)
        for k in range(1, n):
            same = [a == b for a, b in zip(keys[k - 1][1], keys[k][1])] + [False]
            assert common[k] == (same.index(False) if keys[k - 1][0] == keys[k][0] else 0)
