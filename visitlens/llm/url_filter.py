"""Allow and block rules for URLs that also reach their aliases.

A rule names a host and the beginning of a path. A page that redirects
elsewhere, or names another address as its canonical one, is an alias of it;
aliases form groups, and a page without a rule of its own is blocked if its
group holds a blocked address and no explicitly allowed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import given, plain_lower, stored
from visitlens.operators.components import component_labels
from visitlens.sources.tables import read_table

# The rules of the registered job: (host and path, verdict).
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=[^>]*>"
_TARGET = r"(?is)\b(?:href\s*=|url\s*=)\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _URL, k), F.lit(""))
    return plain_lower(part(1)), part(2)


def address(url: Column) -> Column:
    """What a URL has in common with its spellings: no scheme, fragment or final slash; the host in lower case."""
    def spelled(url: Column) -> Column:
        host, path = host_and_path(url)
        query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
        return given(host, lambda host: F.when(host != "", F.concat(host, F.rtrim(path, F.lit("/")), query)))

    return given(url, spelled)


def resolved(target: Column, base: Column) -> Column:
    """The URL that a link's ``target`` means on a page at ``base``; NULL if there is no target."""
    return given(target, lambda target: given(base, lambda base: given(_joined(target, base), _without_dots)))


def _joined(target: Column, base: Column) -> Column:
    start = lambda pattern: F.regexp_extract(base, pattern, 0)
    origin = start(r"(?s)^[^/?#]*://[^/?#]*")
    folder = F.coalesce(F.nullif(start(r"(?s)^[^/?#]*://[^/?#]*/(?:[^?#]*/)?"), F.lit("")), F.concat(origin, F.lit("/")))
    return (F.when(target == "", None).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.startswith("/"), F.concat(origin, target))
            .when(target.startswith("?"), F.concat(start(r"(?s)^[^?#]*"), target))
            .when(target.startswith("#"), F.concat(start(r"(?s)^[^#]*"), target)).otherwise(F.concat(folder, target)))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    part = lambda k: F.regexp_extract(url, r"(?s)^([^/?#]*://[^/?#]*)(/[^?#]*)(.*)$", k)
    up = lambda done, name: F.when(name == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(
        name == ".", done).otherwise(F.concat(done, F.array(name)))
    names = F.aggregate(F.split(F.substr(part(2), F.lit(2)), "/"), F.array().cast("array<string>"), up)
    return F.when(part(2).rlike(r"/\.\.?(?:/|$)"), F.concat(part(1), F.lit("/"), F.array_join(names, "/"), part(3))).otherwise(url)


def page_links(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``src, dst``: addresses of pages and of where they redirect to or say that they canonically are."""
    content = F.col(html)
    tags = F.concat(F.regexp_extract_all(content, F.lit(_CANONICAL), 0), F.regexp_extract_all(content, F.lit(_REFRESH), 0))
    found = pages.select(F.col(url).alias("url"), content.alias("html"), tags.alias("tags")).where(F.size("tags") > 0)
    own = resolved(F.regexp_extract(F.regexp_extract("html", _BASE, 0), _TARGET, 1), F.col("url"))
    found = found.select("url", F.coalesce(own, "url").alias("base"), F.explode("tags").alias("tag"))
    target = resolved(F.regexp_extract("tag", _TARGET, 1), F.col("base"))
    return found.select(address(F.col("url")).alias("src"), address(target).alias("dst")).where("src != dst")


def matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of each distinct place that a rule fits; the longest rule wins.

    ``rules(rule, verdict)`` are joined on the host's parent domains, so their
    number may be large. Of equally long rules an allowing one wins.
    """
    wanted = rules.select(F.substring_index("rule", "/", 1).alias("domain"), "rule", "verdict",
                          F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = places.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(wanted, "domain")
    best = F.max(F.struct(F.length("rule"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return (places.select("host", "path").distinct().join(hosts, "host").where(F.col("path").startswith(F.col("start")))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """A verdict for each row of ``pages``: ``key, host, path, rule, verdict``.

    ``links(src, dst)`` holds addresses that lead to each other. A page's own
    rule decides; without one, what its aliases' rules say; else it is allowed.
    Pages without a URL are allowed, and belong to no group.
    """
    host, path = host_and_path(F.col(url))
    places = pages.select(F.col(key), address(F.col(url)).alias("address"), host.alias("host"), path.alias("path"))
    groups = stored(component_labels(links).withColumnRenamed("id", "address"), "aliases")
    ends = groups.select("address", *(c.alias(n) for c, n in zip(host_and_path(F.concat(F.lit("//://"), "address")), ("host", "path"))))
    ruled = stored(matching_rules(places.select("host", "path").union(ends.select("host", "path")), rules), "ruled-places")
    known = places.select("address", "host", "path").union(ends).join(ruled, ["host", "path"]).select("address", "verdict").distinct()
    passed_on = (known.join(groups, "address", "left").groupBy(F.coalesce("component", "address").alias("component"))
                 .agg(F.min("verdict").alias("inherited")))  # "allow" comes before "block"
    judged = places.join(ruled, ["host", "path"], "left").join(groups, "address", "left").withColumn(
        "component", F.coalesce("component", "address")).join(passed_on, "component", "left")
    return judged.select(key, "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict of every page's URL: ``page_id, host, path, rule, verdict``."""
    pages = read_table(spark, data_dir, "pages")
    return judge(pages, spark.createDataFrame(RULES, "rule string, verdict string"), page_links(pages))
