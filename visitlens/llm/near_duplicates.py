"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint in which a bit is set if it is set in
over half of the hashes of its word shingles. Texts whose fingerprints differ
in few bits are linked, and linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.hamming import cells, close_pairs, merged, roots
from visitlens.llm.tables import numbered, stored
from visitlens.operators.components import component_labels
from visitlens.sources.tables import read_table

PIECE = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned number.

    Words are what white space (space and U+0009 to U+000D) separates, with
    A-Z lower-cased. A text of fewer words than a shingle is one shingle; a
    text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, count, PIECE):
        part = words[at:at + PIECE + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if count > 1 or len(words) == shingle else [part]
        values = np.array([hashed(b" ".join(g), 42) for g in grams], ">u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprints(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """``docs`` with a column ``print``, the fingerprint of ``text`` as a signed number."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("*", fingerprint(F.col(text)).alias("print"))


def close_links(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """``src, dst``: links that connect all distinct ``print`` within ``radius`` bits of each other.

    A cell returns one link for each fingerprint that has a smaller partner,
    not every pair, so a large group of near copies stays as small as its
    members are many.
    """
    met = cells(prints, radius, blocks or radius + 2).groupBy("cell").agg(F.collect_list("print").alias("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(values: np.ndarray) -> pa.RecordBatch:
            root = roots(len(values), *close_pairs(values.view(np.uint64), radius))
            child = np.flatnonzero(root != np.arange(len(values)))
            return pa.RecordBatch.from_arrays([pa.array(values[child]), pa.array(values[root[child]])], ["src", "dst"])

        for batch in batches:
            for values, _ in merged(batch.column(0)):  # small cells are compared together
                yield linked(np.unique(values.to_numpy()))

    return met.select("prints").mapInArrow(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                          radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``print`` and ``group``, the smallest key it is connected to.

    Texts are linked when their fingerprints differ in at most ``radius``
    bits. NULL and wordless texts share the fingerprint zero and are linked
    like any others. NULL keys never name a group unless it has no other.
    An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle)
                    .select("key", "print"), "simhash")
    firsts = stored(prints.groupBy("print").agg(F.min("key").alias("first")), "simhash-distinct")
    labels = component_labels(close_links(firsts.select("print"), radius))
    placed = firsts.join(labels.withColumnRenamed("id", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    placed = stored(placed, "simhash-groups")
    groups = placed.groupBy("component").agg(F.min("first").alias("group"))
    return (prints.join(placed.join(groups, "component").select("print", "group"), "print")
            .select(F.col("key").alias(key), "print", "group"))


def keep_one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                           radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest ``key`` stays.

    Of repeated rows one stays. Columns are those of ``docs``.
    """
    rows = numbered(docs, "near-duplicates")
    ranked = rows.select(F.struct(F.col(f"doc.{key}").isNull().alias("last"), F.col(f"doc.{key}").alias("key"), "row")
                         .alias("place"), F.col(f"doc.{text}").alias("text"))
    kept = near_duplicate_groups(ranked, "text", "place", shingle, radius).select(
        F.col("group.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint`` (hexadecimal) ``, component_id``."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("group").alias("component_id"))
