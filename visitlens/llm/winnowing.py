"""Document fingerprints by winnowing.

Every run of three pieces of a text is hashed from the hashes of its pieces,
and of every three hashes in a row the smallest is kept with its position, the
rightmost if several are equal. A piece is a word, or up to eight characters of
a longer one; in scripts that put no spaces between words it is a character.
Two texts that share five pieces in a row therefore share a mark, wherever the
passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import given
from visitlens.session import partitions_for
from visitlens.sources.tables import read_table

GRAM = 3  # pieces in a hashed run
SPAN = 3  # consecutive runs of which one is kept
# From Thai on, the scripts of Unicode mostly write words without spaces.
PIECE = r"[^\s\u0e00-\x{10ffff}]{1,8}|[\u0e00-\x{10ffff}&&\S]"
_PLACES = (1 << 31) - 1


def marks(text: Column) -> Column:
    """The marks of a text, in the order of their windows: 31 bits of a run's hash, then its position from the end of the scale.

    A larger position makes a smaller number, so that the minimum of a window
    is the rightmost of equal hashes. A text of fewer pieces than a run is one
    run; one of white space only, or NULL, has no marks.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), 0), lambda piece: F.xxhash64(piece))
    whole = lambda found, width: F.slice(found, 1, F.greatest(F.size(found) - (width - 1), F.least(F.size(found), F.lit(1))))
    run = lambda own, k: F.shiftrightunsigned(F.xxhash64(*(F.get(own, k + n) for n in range(GRAM))), 33)
    runs = given(pieces, lambda own: F.transform(whole(own, GRAM), lambda _, k: run(own, k) * F.lit(1 << 31) + (F.lit(_PLACES) - k)))
    least = given(runs, lambda own: F.transform(whole(own, SPAN), lambda first, k: F.least(first, *(F.get(own, k + n) for n in range(1, SPAN)))))
    return F.coalesce(F.array_distinct(least), F.array().cast("array<bigint>"))


def hashes(found: Column) -> Column:
    """The hashes of marks, without their positions."""
    return F.transform(found, lambda m: F.shiftright(m, 31).cast("int"))


def positions(found: Column) -> Column:
    """Where the runs behind the marks begin, in pieces."""
    return F.transform(found, lambda m: F.lit(_PLACES) - m.bitwiseAND(F.lit(_PLACES)))


def written(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each of the hashes ``found``."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common, from 0 to 1; 1 if neither has any."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / both)


def with_next(docs: DataFrame, key: str, parts: int) -> DataFrame:
    """``own, next``: each row of ``docs`` as a struct beside the one that follows it by falling ``key``.

    After the last row comes the first. NULL keys come last, and rows with
    equal keys follow each other in the order of their other columns. The keys
    are cut into ``parts`` ranges at keys that exist; the row at a cut is also
    sent to the range above it, so ranges are sorted apart from each other.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    shares = [k / parts for k in range(1, parts)]
    cuts = docs.agg(F.max(place), F.min(place), F.percentile_approx(place, shares or [0.5], 10_000)).first()
    if cuts[0] is None:
        return docs.select(F.struct("*").alias("own"), F.struct("*").alias("next"))
    tops = sorted({cuts[0], *(c for c in cuts[2] if c != cuts[1])} if shares else {cuts[0]})
    known = F.array(*map(F.lit, tops))
    own = F.size(F.filter(known, lambda top: top < F.col("place")))
    above = F.pmod(F.array_position(known, F.col("place")), F.lit(len(tops))).cast("int")
    copies = F.when(F.array_contains(known, F.col("place")), F.array(
        F.struct(own.alias("part"), F.lit(0).alias("guard")), F.struct(above.alias("part"), F.lit(1).alias("guard"))
    )).otherwise(F.array(F.struct(own.alias("part"), F.lit(0).alias("guard"))))
    dealt = docs.select(place.alias("place"), F.struct("*").alias("own")).select("*", F.explode(copies).alias("at"))
    order = Window.partitionBy("at.part").orderBy("at.guard", F.desc("place"), "own")
    return dealt.withColumn("next", F.lead("own").over(order)).where("at.guard = 0").select("own", "next")


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are after an edit and to the next document.

    The edit replaces the last third of a text by the beginning of the next
    document's. Columns: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(partitions_for(docs, 8 << 20), int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = with_next(docs.withColumn("marks", hashes(marks(F.col("text")))), "doc_id", parts)
    size = F.char_length("own.text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("own.text", size - third), F.left("next.text", third))
    both = pairs.select("own.doc_id", size.cast("long").alias("n_chars"), F.col("own.marks").alias("marks"),
                        F.col("next.marks").alias("next_marks"), edited.alias("edited"))
    both = both.select("*", F.explode(F.array(hashes(marks(F.col("edited"))))).alias("edited_marks"))  # computed once
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(F.col("marks")).alias("fingerprint"),
                       written(F.col("edited_marks")).alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
