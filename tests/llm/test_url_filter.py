"""URL rules and aliases, on pages made up for the tests."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from visitlens.llm.url_filter import RULES, judge, page_links, resolved


def test_verdicts(spark):
    canonical = '<html><LINK href="{}" rel="canonical"></html>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = [  # page_id, url, html, expected host, path, rule, verdict
        (1, "HTTPS://WWW.Example.com/en/A?x#y", None, "www.example.com", "/en/A", "www.example.com/en/", "allow"),
        (2, "http://m.example.com/en/", "", "m.example.com", "/en/", "example.com/en/", "block"),
        (3, "http://example.com/de/", "", "example.com", "/de/", "com/", "allow"),
        (4, "http://a.net/es/1", "", "a.net", "/es/1", "net/es/", "block"),
        (5, "http://one.org/", canonical.format("https://a.net/es/1"), "one.org", "/", None, "block"),
        (6, "http://two.org/x", refresh.format("http://one.org"), "two.org", "/x", None, "block"),
        (7, "http://three.org/x", refresh.format("http://a.net/fr/9"), "three.org", "/x", None, "allow"),
        (8, "http://ok.com/", canonical.format("http://three.org/x"), "ok.com", "/", "com/", "allow"),
        (9, "http://net/es", "", "net", "/es", None, "allow"),
        (10, None, "", "", "", None, "allow"), (11, "no url", "", "", "", None, "allow"),
        (12, "http://dotnet/es/", "", "dotnet", "/es/", None, "allow"), (None, "a://b.com", "", "b.com", "", None, "allow"),
        (5, "http://one.org/", "", "one.org", "/", None, "block"),
    ]
    table = spark.createDataFrame([(*p[:3], "z") for p in pages], "page_id long, url string, html string, component string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = judge(table, rules, page_links(table)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((p[0], *p[3:])) for p in pages)
    assert judge(table.where("page_id < 0"), rules, page_links(table)).count() == 0


def test_relative_targets(spark):
    bases = ["http://a.org", "http://a.org/", "http://a.org/x/y?q=/z/#f", "http://a.org/x/y/"]
    targets = ["/en/page", "//b.org/page", "page", "../up/./page?a=../b", "?p=2", "https://c.org/d", "/in?to=http://d.org/"]
    rows = spark.createDataFrame([(b, t) for b in bases for t in targets], "base string, target string")
    for r in rows.select("*", resolved(F.col("target"), F.col("base")).alias("got")).collect():
        assert r.got == urljoin(r.base, r.target), r


def test_relative_links_of_pages(spark):
    pages = [(1, "http://one.org/x", '<link rel="canonical" href="//a.net/es/1">'), (2, "http://one.org/y/z", '<link rel=canonical href="/x">'),
             (3, "http://two.org/", '<base href="http://one.org/y/"><meta http-equiv="refresh" content="0; url=z">'),
             (4, "http://three.org/", '<meta http-equiv="refresh" content="5">')]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {tuple(r) for r in page_links(table).collect()} == {
        ("one.org/x", "a.net/es/1"), ("one.org/y/z", "one.org/x"), ("two.org", "one.org/y/z")}


def test_the_plan_of_links_stays_small(spark):
    pages = spark.createDataFrame([("http://a.org/x", "<p>")], "url string, html string")
    assert len(page_links(pages)._jdf.queryExecution().toString()) < 50_000
