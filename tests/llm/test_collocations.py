"""Collocations against plain counts of all phrases, over text made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from visitlens.llm import collocations as module
from visitlens.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(found[k:k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {tuple(p.split(" ")): a for p, a in f.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in frequent.items():
            if any(len(p) > len(phrase) and 100 * b >= 80 * a and f" {' '.join(phrase)} " in f" {' '.join(p)} "
                   for p, b in frequent.items()):
                continue
            cuts = [(f[" ".join(phrase[:k])], f[" ".join(phrase[k:])]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, k + 1, p.decode(), -a, x, y, words[lang], -s) for k, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def _text(rng):
    fixed = ["in no way liable for any loss of data", "New York", "é à É", "ha ha ha ha ha ha"]
    words = ["the", "of", "New", "York", "ha", "a", "b c", "loss", "data", "ÉCOLE", "x\x1cy"]
    return "".join(rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"]) for _ in range(60))


def test_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(_text(rng), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", "en"), ("  .. ", "xx"), ("word " * 30_000, "long"), *rows[:20]]
    docs = spark.createDataFrame([(t, lang, 1, "r") for t, lang in rows], "text string, lang string, n long, phrase string").repartition(3)
    for bits in (module.PAIR_BITS, module._BITMAP):  # a table of pairs so small that most rare ones pass as well
        monkeypatch.setattr(module, "PAIR_BITS", bits)
        got = collocations(docs, min_count=12, top=60)
        assert sorted(tuple(r)[:8] for r in got.collect()) == _expected(rows, 12, 60)
    assert collocations(docs.where("n > 1")).count() == 0


def test_expressions_show_the_whole_fixed_run(spark):
    sentence = "we accept no liability whatsoever for lost or damaged goods"
    rows = [(f"number{k} {sentence} number{k}", "en") for k in range(40)]
    got = collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert len(got) == 7 and {r.expression for r in got} == {sentence}
