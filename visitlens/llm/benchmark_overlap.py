"""Passages of benchmark items inside training documents.

Every run of ten words of an item is a phrase. The corpus is indexed by term
and position, but only for the terms that decide: the few of each phrase that
are rarest in the whole corpus. Their position lists, shifted by where the
term stands in its phrase, are intersected from the rarest on. What is left
is compared word by word. Lists that meet a few words apart are near matches:
the phrase with words added, dropped or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import briefly_in_buckets, briefly_stored, given, in_buckets, plain_lower, stored, with_numbers
from visitlens.sources.tables import read_table

PHRASE = 10  # words
LISTS = 3  # terms of each phrase whose position lists are intersected
SLOP = 3  # words by which the lists of a near match may be apart
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of ASCII letters and digits and of all other characters."""
    return F.coalesce(F.array_remove(F.split(plain_lower(text), _BETWEEN), ""), F.array().cast("array<string>"))


def phrases_of(items: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """``phrase, words`` of each distinct phrase, and ``phrase, item`` where it stands."""
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - PHRASE, F.lit(0)))
    runs = given(words_of(F.col(text)), lambda w: F.transform(starts(w), lambda k: F.slice(w, k + 1, PHRASE)))
    found = items.select(F.col(key).cast("string").alias("item"), F.explode(F.array_distinct(runs)).alias("words"))
    found = stored(found.where(F.size("words") > 0), "item-phrases")
    phrases = stored(found.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words"),
                     "phrases")
    return phrases, found.join(phrases, "words").select("phrase", "item").distinct()


def rarest_terms(phrases: DataFrame, documents: DataFrame) -> DataFrame:
    """``phrase, rank, term, shift``: the terms of each phrase that are rarest in ``documents(words)``.

    Ranks run from 1, the rarest, to ``LISTS``; a shorter phrase repeats its
    last one. Phrases with a term that no document has are left out.
    """
    terms = phrases.select("phrase", F.posexplode("words").alias("shift", "term"))
    counts = (documents.select(F.explode("words").alias("term")).join(terms.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    ranked = (terms.join(counts, "term", "left").groupBy("phrase")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shift", "term"))).alias("by_count"))
              .where(F.get("by_count", F.lit(0))["n"].isNotNull()))
    ranks = F.sequence(F.lit(1), F.lit(LISTS))
    return ranked.select("phrase", "by_count", F.explode(ranks).alias("rank")).select(
        "phrase", "rank", F.element_at("by_count", F.least("rank", F.size("by_count"))).alias("t")).select(
        "phrase", "rank", "t.term", "t.shift")


def intersected(postings: DataFrame, rarest: DataFrame, slop: int = SLOP) -> DataFrame:
    """``row, phrase, start, apart``: where the lists of a phrase meet, and by how many words they are apart.

    ``postings(term, row, at)`` is the index. A list's positions are shifted
    by the term's place in the phrase, so equal ones mean the exact phrase.
    Only the rarest term's list is read as a whole; in the longer lists only
    the places where the phrase can still be are looked up.
    """
    chosen = lambda rank: rarest.where(F.col("rank") == rank).select("phrase", "term", "shift")
    met = postings.join(chosen(1), "term").select("row", "phrase", (F.col("at") - F.col("shift")).alias("start"),
                                                  F.lit(0).alias("apart"))
    listed = postings.withColumn("part", F.floor(F.col("at") / (slop + 1)))
    for rank in range(2, LISTS + 1):
        due = F.col("start") + F.col("shift")
        near = F.floor(due / (slop + 1))
        sought = met.join(chosen(rank), "phrase").select("row", "phrase", "start", "apart", "term", due.alias("due"),
                                                         F.explode(F.array(near - 1, near, near + 1)).alias("part"))
        gap = F.abs(F.col("at") - F.col("due"))
        met = (sought.join(listed, ["row", "term", "part"]).where(gap <= slop)
               .groupBy("row", "phrase", "start").agg(F.min(F.greatest("apart", gap)).alias("apart")))
    return met


def overlaps(documents: DataFrame, items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """What each row of ``documents(row, words)`` shares with the items; rows that share nothing are left out.

    Columns: ``row``, ``n_hit`` (words inside an occurrence of a phrase),
    ``found`` (ids of the items with such phrases, as sorted strings) and
    ``near`` (ids of those that are only nearly there). Items with a NULL id
    count for ``n_hit`` alone; those without words never occur. A phrase of
    several items counts for each.
    """
    phrases, owners = phrases_of(items, text, key)
    rarest = stored(rarest_terms(phrases, documents), "rarest-terms")
    tokens = documents.select("row", F.posexplode("words").alias("at", "term"))
    with briefly_stored(tokens.join(rarest.select("term").distinct(), "term", "left_semi"), "postings") as postings:
        met = stored(intersected(postings, rarest), "phrase-candidates")

    exact = met.where("apart = 0 AND start >= 0").join(phrases, "phrase").groupBy("row").agg(
        F.collect_list(F.struct("phrase", "start", "words")).alias("maybe"))
    same = lambda own: lambda m: F.slice(own, m["start"] + 1, F.size(m["words"])) == m["words"]
    proven = documents.join(exact.hint("shuffle_hash"), "row").select(
        "row", given(F.col("words"), lambda own: F.filter("maybe", same(own))).alias("hits")).where(F.size("hits") > 0)
    proven = stored(proven.select("row", F.transform("hits", lambda h: F.struct(
        h["phrase"].alias("phrase"), h["start"].alias("start"), F.size(h["words"]).alias("size"))).alias("hits")), "phrase-hits")
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))
    words = proven.select("row", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    hit = proven.select("row", F.explode("hits.phrase").alias("phrase"), F.lit(True).alias("exact"))
    both = hit.union(met.select("row", "phrase", F.lit(False))).distinct().join(owners, "phrase")
    named = both.groupBy("row", "item").agg(F.max("exact").alias("exact")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("found"),
        F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("item")))).alias("near"))
    return named.join(words, "row", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))


def split_into_words(docs: DataFrame, text: str = "text", *carried: str) -> DataFrame:
    """``row, doc, words`` of each row of ``docs``, stored; ``doc`` has the ``carried`` columns, or all."""
    needed = docs.select(*dict.fromkeys([*carried, text])) if carried else docs
    doc = F.struct(*(F.col(f"doc.{c}") for c in carried)).alias("doc") if carried else "doc"
    return in_buckets(with_numbers(needed), "document-words", "row", doc, words_of(F.col(f"doc.{text}")).alias("words"))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no phrase of any item, as they are."""
    words = words_of(F.col(f"doc.{text}")).alias("words")
    with briefly_in_buckets(with_numbers(docs), "document-words", "row", "doc", words) as documents:
        hit = stored(overlaps(documents, items).where("n_hit > 0").select("row"), "contaminated")
        clean = documents.join(hit.hint("shuffle_hash"), "row", "left_anti").select("doc.*")
        return stored(clean, "clean-documents")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document.

    Columns: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near``;
    ``items_sha256`` is of the found items' ids, comma-joined.
    """
    documents = split_into_words(read_table(spark, data_dir, "documents"), "text", "doc_id")
    found = overlaps(documents, read_table(spark, data_dir, "benchmark"))
    count = lambda ids: F.coalesce(F.size(ids), F.lit(0)).cast("long")
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    sizes = documents.select("row", "doc.doc_id", F.size("words").cast("long").alias("n_words"))
    return sizes.join(found, "row", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), count(F.col("found")).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("found", ","), F.lit("")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), count(F.col("near")).alias("n_near"))
