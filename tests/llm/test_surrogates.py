"""Surrogates for personal data; all persons, numbers and secrets here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from visitlens.llm import surrogates
from visitlens.llm.surrogates import GIVEN, distinct_surrogates, with_surrogates

TEXTS = [
    None, "", "Nothing private in 2024, version 3.0.1, page 12.",
    "Write to ann.lee7@mail.example.com, or ANN.LEE7@MAIL.EXAMPLE.COM!",
    "Call +1 (017) 555-7713 or +1 017 555 7713; card 4929348385146306, again 4929 3483 8514 6306.",
    'From 10.20.30.40: token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde".',
    "Mr John Smith met Mrs Mary Smith. Mr. Smith left; Госпожа Анна Петрова stayed.",
]


def _replace(spark, texts, secret="k"):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, row string")
    return {r.doc.doc_id: (r.doc.text, r.replaced) for r in with_surrogates(docs, secret).collect()}


def test_kinds_keep_their_format_and_identity(spark):
    got = _replace(spark, TEXTS)
    assert [got[k] for k in range(3)] == [(t, 0) for t in TEXTS[:3]]
    a, b = re.fullmatch(r"Write to (\w+\.\w+\d@\w+\.\w+\.example), or (\w+\.\w+\d@\w+\.\w+\.EXAMPLE)!", got[3][0]).groups()
    assert a.upper() == b and "ann" not in a
    phone, same, card, again = re.fullmatch(
        r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4}); card (\d{16}), again (\d{4} \d{4} \d{4} \d{4})\.", got[4][0]).groups()
    digits = lambda x: re.sub(r"\D", "", x)
    assert digits(phone) == digits(same) != "10175557713" and card == digits(again) != "4929348385146306"
    assert re.fullmatch(r'From \d+\.\d+\.\d+\.\d+: token = "[0-9a-f]{40}"\.', got[5][0]) and "2abc3ff" not in got[5][0]
    him, family, her, wife, alone, russian = re.fullmatch(
        r"Mr (\w+) (\w+) met Mrs (\w+) (\w+)\. Mr\. (\w+) left; Госпожа ([А-Яа-яё-]+) [А-Яа-яё]+ stayed\.", got[6][0]).groups()
    assert family == wife == alone != "Smith"
    assert him.lower() in GIVEN["man", "latin"] and her.lower() in GIVEN["woman", "latin"] and russian.lower() in GIVEN["woman", "cyrillic"]
    assert _replace(spark, TEXTS[3:5])[0] == got[3] and _replace(spark, TEXTS[3:5], "other")[0] != got[3]
    assert with_surrogates(spark.createDataFrame([], "doc_id int, text string"), "k").count() == 0


def test_each_kind_is_found_in_a_text_of_its_own(spark):
    secret = "ab1cd2ef" * 4  # made up, without three digits in a row
    texts = ["ann@mail.example", secret, "10.2.3.4", "+33 1 23 45 67 89", "+49 30 12 34 56 78", "123-45-6789",
             "49 29 34 83 85 14 63 06", "4-9-2-9-3-4-8-3-8-5-1-4-6", "Frau Smith"]
    got = _replace(spark, texts)
    assert [got[k][1] for k in range(len(texts))] == [1] * len(texts)
    assert all(got[k][0] != t for k, t in enumerate(texts))


def test_names_are_replaced_without_their_title_too(spark):
    got = _replace(spark, ["Smith's friend Mr John Smith called. Smith left, John Smith stayed: SMITH!", "John Smith, blacksmith"])
    first, given, *others = re.fullmatch(
        r"(\w+)'s friend Mr (\w+) (\w+) called\. (\w+) left, (\w+) (\w+) stayed: (\w+)!", got[0][0]).groups()
    assert [first] * 3 + [given] + [first.upper()] == [others[0], others[1], others[3], others[2], others[4]] and first != "Smith"
    assert given != "John" and got[0][1] == 6 and got[1] == ("John Smith, blacksmith", 0)


def test_national_phone_numbers(spark):
    texts = ["Call (017) 555-7713.", "0171 5557713", "01 23 45 67 89", "212-555-0187", "On 01-02-2024 12:30, 3.0171555771 of 2024 2025"]
    got = _replace(spark, texts)
    assert [got[k][1] for k in range(5)] == [1, 1, 1, 1, 0]
    assert re.fullmatch(r"Call \(\d{3}\) \d{3}-\d{4}\.", got[0][0]) and "555-7713" not in got[0][0]


def test_all_surrogates_are_distinct(spark):
    units = spark.range(60).select(F.lit("woman").alias("kind"), F.concat(F.lit("name"), "id").alias("id")).union(
        spark.range(10).select(F.lit("number"), F.col("id").cast("string")))
    found = distinct_surrogates(units, "k").collect()
    assert len(found) == 70 == len({(r.kind, r.surrogate) for r in found})
    assert not {(r.kind, r.surrogate) for r in found} & {(r.kind, r.id) for r in found}


def test_tables_hold_no_private_data_afterwards(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.col("text").alias("old"))
    after = surrogates.private_documents(spark, small_dir).join(before, "doc_id")
    found = lambda c: F.regexp_extract_all(F.col(c), F.lit(surrogates.ANY), 0)
    assert after.count() == before.count()
    assert after.where(F.arrays_overlap(found("old"), found("text"))).count() == 0
    assert after.where("replaced = 0 AND NOT text <=> old").count() == 0 < after.where("replaced > 0").count()
