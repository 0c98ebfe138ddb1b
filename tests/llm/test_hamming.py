"""Close fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from visitlens.llm import hamming


def test_fingerprints_without_partner_are_left_out_first(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in rng.sample(sorted(prints), 60):
        prints.add(p ^ sum(1 << k for k in rng.sample(range(64), rng.choice([1, 3, 4]))))
    prints |= {(0xABCDEF << 40) + (k << 3) for k in range(30)}  # one crowded value
    close = {p for p in prints if any(p != q and (p ^ q).bit_count() <= 3 for q in prints)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in sorted(prints)]
    items = spark.createDataFrame(signed, "print long")
    found = lambda: {r.print % (1 << 64) for r in hamming.accompanied(items, 3, 5).collect()}
    assert found() == close
    met = hamming.cells(items, 3, 5).agg(F.collect_set("print")).first()[0]
    assert {p % (1 << 64) for p in met} == close
    assert len(close) < len(prints) / 2
