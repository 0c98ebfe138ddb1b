"""Benchmark overlap against a search through every position, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from visitlens.llm.benchmark_overlap import contaminated_documents, overlaps, split_into_words, without_contaminated
from visitlens.session import shared_root


def _words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _expected(text, items):
    own, hit, found = _words(text), set(), set()
    for key, passage in items:
        w = _words(passage)
        for k in range(max(1, len(w) - 9) if w else 0):
            run = w[k:k + 10]
            for at in range(len(own) - len(run) + 1):
                if own[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(str(key))
    return len(own), len(hit), sorted(found)


def _tables(spark):
    rng = random.Random(6)
    vocabulary = ["t%d" % k for k in range(40)] + ["É", "straße", "x_y"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 14, 30])))) for k in range(25)]
    items += [(100, None), (101, ""), (102, "--- !"), (7, items[8][1]), (9, items[9][1]), (9, items[9][1])]
    docs = [(1, None), (2, ""), (3, " ... "), (4, "one")]
    for k in range(5, 80):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        if k % 3 == 0:
            passage = rng.choice(items[:25])[1].upper().replace(" ", ", ")
            at = rng.randrange(len(words) + 1)
            words[at:at] = [passage] * rng.choice([1, 2])
        docs.append((k, " ".join(words)))
    docs += [docs[9], docs[9], (None, docs[10][1])]
    return items, docs, spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, phrase string"), \
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int")


def test_every_word_inside_a_phrase_is_found(spark):
    items, docs, benchmark, documents = _tables(spark)
    index = split_into_words(documents)
    got = index.join(overlaps(index, benchmark), "row", "left").select(
        "doc.doc_id", F.size("words"), F.coalesce("n_hit", F.lit(0)), F.coalesce("found", F.array())).collect()
    order = lambda r: str(r)
    assert sorted((tuple(r) for r in got), key=order) == sorted(((k, *_expected(t, items)) for k, t in docs), key=order)
    clean = without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(k) for k, t in docs if not _expected(t, items)[1])
    assert without_contaminated(documents, benchmark.where("item_id < 0")).count() == len(docs)
    assert without_contaminated(documents.where("doc_id < 0"), benchmark).count() == 0


def test_near_matches(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    benchmark = spark.createDataFrame([("p", passage)], "item_id string, text string")
    texts = [passage, passage.replace("gamma", "gamma and so"), "kappa " + " filler" * 30 + " alpha", "none of it"]
    index = split_into_words(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    rows = {r.doc.doc_id: r for r in index.join(overlaps(index, benchmark), "row").collect()}
    assert rows[0].found == ["p"] and rows[0].near == [] and rows[0].n_hit == 10
    assert rows[1].found == [] and rows[1].near == ["p"] and rows[1].n_hit == 0
    assert set(rows) == {0, 1}


def test_planted_passages_in_the_tables(spark, small_dir):
    found = contaminated_documents(spark, small_dir)
    assert found.where("contaminated != (n_items > 0)").count() == 0
    assert 0 < found.where("contaminated").count() < found.count() / 2


def test_words_of_documents_are_not_kept(spark):
    documents = spark.createDataFrame([(k, "some words %d" % k) for k in range(9)], "doc_id int, text string")
    benchmark = spark.createDataFrame([("p", "words 3")], "item_id string, text string")
    folder = Path(urlparse(shared_root(spark)).path, "visitlens", "document-words")
    before = set(folder.glob("*"))
    clean = without_contaminated(documents, benchmark)
    assert set(folder.glob("*")) == before
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 4, 5, 6, 7, 8]
