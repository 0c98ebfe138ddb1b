"""Winnowing against a plain version, and the order of documents, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from visitlens.llm.winnowing import edited_documents, hashes, likeness, marks, positions, with_next


def _pieces(text):
    """Words in parts of eight characters, and single characters from Thai on."""
    found = []
    for word in (text or "").split():
        part = ""
        for c in word:
            if part and (len(part) == 8 or c >= "\u0e00"):
                found.append(part)
                part = ""
            if c >= "\u0e00":
                found.append(c)
            else:
                part += c
        found += [part] if part else []
    return found


def test_windows_keep_their_rightmost_minimum(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "two words", "a b c d e", "語" * 7, "𝒜b語\n" * 5, "extraordinarily" * 9, "ไทย text 7",
             *(" ".join(rng.choices("ab", k=n)) for n in (*range(2, 12), 60, 200, 4000))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    pieces = [_pieces(t) for t in texts]
    grams = [(k, at, (own[at:at + 3] + [None] * 3)[:3]) for k, own in enumerate(pieces) if own for at in range(max(1, len(own) - 2))]
    one = lambda n: F.when(F.get("run", F.lit(n)).isNotNull(), F.xxhash64(F.get("run", F.lit(n))))
    runs = spark.createDataFrame(grams, "id int, pos int, run array<string>").select(
        "id", "pos", F.shiftrightunsigned(F.xxhash64(one(0), one(1), one(2)), 33).alias("col")).collect()
    got = docs.select("id", marks(F.col("text")).alias("m")).select("id", hashes(F.col("m")), positions(F.col("m"))).collect()
    for k in range(len(texts)):
        own = [r.col for r in sorted((r for r in runs if r.id == k), key=lambda r: r.pos)]
        kept = []
        for at in range(max(1, len(own) - 2) if own else 0):
            window = own[at:at + 3]
            last = max(i for i, h in enumerate(window) if h == min(window))
            if at + last not in kept:
                kept.append(at + last)
        assert (got[k][1], got[k][2]) == ([own[i] for i in kept], kept)


def test_shared_passage_shares_a_mark(spark):
    words = [f"w{k}" for k in range(200)]
    a, b = " ".join(words[:120]), " ".join(["x"] * 33 + words[60:80] + ["y"] * 50)
    row = spark.createDataFrame([(a, b)], "a string, b string").select(likeness(hashes(marks(F.col("a"))), hashes(marks(F.col("b"))))).first()
    assert 0 < row[0] < 1


def test_short_texts_and_texts_without_spaces_stay_alike_after_an_edit(spark):
    rng = random.Random(7)
    texts = ["".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=n))) for n in (24, 60, 900)]
    texts += [" ".join(rng.choices(["some", "short", "words", "of", "a", "page"], k=n)) for n in (8, 12, 19)]
    pairs = [(t, t[:len(t) - len(t) // 3] + "#" * (len(t) // 3)) for t in texts]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert all(0 < r[0] < 1 for r in rows.select(likeness(hashes(marks(F.col("a"))), hashes(marks(F.col("b"))))).collect())


def test_every_row_has_its_next(spark):
    keys = [*range(50), 7, 7, 49, 0, None, None]
    docs = spark.createDataFrame([(k, str(n)) for n, k in enumerate(keys)], "doc_id long, text string")
    order = sorted(docs.collect(), key=lambda r: (-(r.doc_id if r.doc_id is not None else -1), r.text))
    expected = sorted(str((a, b)) for a, b in zip(order, order[1:] + order[:1]))
    for parts in (1, 2, 7, 40):
        assert sorted(str((r.own, r.next)) for r in with_next(docs, "doc_id", parts).collect()) == expected
    assert with_next(docs.where("doc_id < 0"), "doc_id", 3).count() == 0


def test_edited_documents(spark, table_dir):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choices(["é", "word", "other", "more"], k=k * 9))) for k in range(12)] + [(40, None), (41, "")]
    found = {r.doc_id: r for r in edited_documents(spark, table_dir(documents=(rows, "doc_id long, text string"))).collect()}
    order = sorted(((k, t or "") for k, t in rows), reverse=True)
    for (k, text), (_, following) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[k].near_next <= 1 and (found[k].near_edited == 1) >= (edited == text)
