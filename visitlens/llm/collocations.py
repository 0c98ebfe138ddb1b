"""Phrases whose words occur together far more often than apart, by a weighted de Bruijn graph.

The words of a text are walked once. Every position gives the longest run of
up to four words that starts there: an edge from its first three words to its
last three. The edges are counted; a shorter phrase is never counted on its own,
its count is the flow out of its node plus the runs that end early. Runs end
early at the end of a piece of text, and at pairs of words that are too rare to
lie in any phrase asked for. Nodes with one way in and one way out are then
joined to paths, which show the whole fixed expression around a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import stored
from visitlens.sources.tables import read_table

PORTION_BYTES = 4 << 20  # text whose words are numbered at once
PAIR_BITS = 1 << 27  # size of the table of frequent pairs that every executor gets: 16 MB, whatever the input
_BITMAP = 1 << 15  # bits of one of Spark's bitmaps
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
_END = b"."  # stands between pieces; no word holds it


def _numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """``lang, words, names`` for portions of text in one language; ``words`` index ``names``, and 0 ends a piece."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting.setdefault(lang, []).append(text.as_buffer().to_pybytes())
            sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
            if sizes[lang] >= PORTION_BYTES:
                yield lang, *_split(waiting.pop(lang))
                del sizes[lang]
        for lang, texts in waiting.items():
            yield lang, *_split(texts)


def _split(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    words = b".".join([b"", *texts, b""]).translate(_PLAIN).replace(_END, b" . ").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()


def _pair_keys(lang: str, words: np.ndarray, names: list[bytes]) -> np.ndarray:
    """A 64-bit key for the pair of words that starts at each position but the last."""
    seed = xxhash.xxh3_64_intdigest(lang)
    keys = np.fromiter((xxhash.xxh3_64_intdigest(name, seed) for name in names), np.uint64, len(names))[words]
    mixed = (keys[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ keys[1:]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, names in _numbered_words(batches):
        pairs, n = np.unique(_pair_keys(lang, words, names)[(words[:-1] > 0) & (words[1:] > 0)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each pair key; set for every pair that occurs ``min_count`` times, and for few others.

    The table has a fixed size. Where pairs share a bit, some rare ones pass
    as well; they cost time only, since phrases are counted exactly later.
    """
    counts = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.col("pair").bitwiseAND(F.lit(PAIR_BITS - 1))
    maps = (counts.where(F.col("n") >= min_count).groupBy(F.floor(bit / _BITMAP).alias("part"))
            .agg(F.bitmap_construct_agg(bit % _BITMAP).alias("bits")))
    table = np.zeros(PAIR_BITS // 8, np.uint8)
    for part, bits in maps.collect():
        table[part * _BITMAP // 8:(part + 1) * _BITMAP // 8] = np.frombuffer(bits, np.uint8)
    return table


def longest_runs(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang, run, words, n``: the runs of up to ``longest`` words that start at each position, counted.

    ``texts`` holds a language and a text, neither NULL. Every position gives one run.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, names in _numbered_words(batches):
            bit = _pair_keys(lang, words, names) & (PAIR_BITS - 1)
            goes_on = np.append((words[:-1] > 0) & (words[1:] > 0) & (shared.value[bit >> 3] >> (bit & 7) & 1 > 0), False)
            at, name = np.flatnonzero(words), names
            run = words[at]
            for size in range(1, longest + 1):
                more = goes_on[at + size - 1] if size < longest else np.zeros(len(at), bool)
                n = np.bincount(run[~more], minlength=len(name))
                ended = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(ended), pa.string()), pa.array([name[k] for k in ended], pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(ended), size, np.int32)), pa.array(n[ended])], ["lang", "run", "words", "n"])
                at = at[more]
                if not len(at):
                    break
                longer, run = np.unique(run[more] * len(names) + words[at + size], return_inverse=True)
                name = [name[k // len(names)] + b" " + names[k % len(names)] for k in longer.tolist()]

    found = texts.mapInArrow(runs, "lang string, run string, words int, n long")
    return found.groupBy("lang", "run", "words").agg(F.sum("n").alias("n"))


def _part(phrase: str, start: str, size: str) -> Column:
    return F.expr(f"array_join(slice(split({phrase}, ' '), {start}, {size}), ' ')")


def phrase_counts(runs: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, words, n`` of every phrase that occurs ``min_count`` times, from the counted runs.

    A phrase occurs wherever a run begins with it: the runs that go on are
    the flow out of its node, those that end with it the correction for ends.
    """
    starts = runs.select("lang", "n", F.posexplode(F.expr(
        "transform(sequence(1, words), k -> substring_index(run, ' ', k))")).alias("k", "phrase"))
    return (starts.groupBy("lang", "phrase", (F.col("k") + 1).alias("words")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def fixed_expressions(phrases: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, expression``: for each phrase of ``longest`` words the unary path it lies on, as text.

    Two phrases follow each other on a path where the words that they share
    have no other phrase before or after them. Each round doubles the
    distance that a phrase looks back, so long paths take few rounds. Phrases
    on a path that runs in a circle have no first one and stay alone.
    """
    edges = phrases.where(F.col("words") == longest).select(
        "lang", "phrase", _part("phrase", "1", str(longest - 1)).alias("tail"), _part("phrase", "2", str(longest - 1)).alias("head"))
    into = edges.groupBy("lang", F.col("head").alias("node")).agg(F.min("phrase").alias("before"), F.count("*").alias("ways_in"))
    out = edges.groupBy("lang", F.col("tail").alias("node")).agg(F.min("phrase").alias("phrase"), F.count("*").alias("ways_out"))
    follows = (into.join(out, ["lang", "node"]).where("ways_in = 1 AND ways_out = 1 AND before != phrase")
               .select("lang", "phrase", "before"))
    state = stored(edges.select("lang", "phrase").join(follows, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("first"), F.col("before").isNotNull().cast("long").alias("steps"),
        F.col("before").isNull().alias("done")), "expressions")
    left = None
    while (now := state.where("NOT done").count()) not in (0, left):
        left = now
        back = state.select("lang", F.col("phrase").alias("first"), F.col("first").alias("next"),
                            F.col("steps").alias("more"), F.col("done").alias("ended"))
        state = stored(state.join(back, ["lang", "first"]).select(
            "lang", "phrase", F.when(F.col("done"), F.col("first")).otherwise(F.col("next")).alias("first"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("more")).alias("steps"),
            (F.col("done") | F.col("ended")).alias("done")), "expressions")
    last_word = F.substring_index("phrase", " ", -1)
    paths = (state.where("done").groupBy("lang", "first")
             .agg(F.sort_array(F.collect_list(F.struct("steps", last_word.alias("word")))).alias("path"))
             .select("lang", "first", F.concat_ws(" ", F.substring_index("first", " ", longest - 1), "path.word").alias("expression")))
    return (state.withColumn("first", F.when(F.col("done"), F.col("first"))).join(paths, ["lang", "first"], "left")
            .select("lang", "phrase", F.coalesce("expression", "phrase").alias("expression")))


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The strongest collocations of each language: ``lang, rank, phrase, a, l, r, n, score, expression``.

    Text is cut into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs, with A-Z lower-cased. A phrase of two to ``longest``
    words counts if it occurs ``a >= min_count`` times. Cut in two where that
    scores lowest, its parts occur ``l`` and ``r`` times, and its score is
    ``2,000,000 a / (l + r)``, rounded down. Phrases inside a longer one
    that has at least ``covered`` percent of their occurrences are left out. ``n`` is the
    number of all words of the language, and ``expression`` the fixed run of
    words around a phrase of ``longest`` words, else the phrase itself.

    A NULL text has no words; a NULL language is ``und``. Repeated rows count
    again. An empty table gives no rows.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")), F.col(text))
    runs = stored(longest_runs(texts, min_count, longest), "word-runs")
    phrases = stored(phrase_counts(runs, min_count), "phrases")
    totals = runs.groupBy("lang").agg(F.sum("n").alias("all_words"))
    candidates = phrases.where("words > 1")

    cuts = candidates.select("lang", "phrase", "words", "n", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "words", "n", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(n AS DECIMAL(19,0)) div (CAST(l AS DECIMAL(19,0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "words", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
                      start -> array_join(slice(split(phrase, ' '), start, m), ' '))))""")
    around = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    whole = scored.join(around, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR CAST(longer AS DECIMAL(19,0)) * 100 < CAST(a AS DECIMAL(19,0)) * {int(covered)}")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (best.join(totals, "lang").join(fixed_expressions(phrases, longest), ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("all_words").alias("n"), "score", F.coalesce("expression", "phrase").alias("expression")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
