"""Repeated lines across documents, exact and nearly so.

Lines are compared in a normal form: lower case, words only. Equal forms are
the same line. For longer lines a SimHash over the words proposes pairs, an
edit distance confirms them, and of every connected group one occurrence in
the whole corpus stays.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.hamming import cells, close_pairs, first_choice, merged
from visitlens.llm.tables import briefly_stored, given, in_buckets, stored, with_numbers
from visitlens.operators.components import component_labels
from visitlens.sources.tables import read_table

CELL = 256  # lines of one cell chunk; their texts are in memory together
PORTION = 1 << 18  # characters whose words are hashed at once
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be taken back modulo 2 ** 64

_words = re.compile(r"[^\W_]+").findall


def normal_form(line: str) -> str:
    """The words of a line in lower case, joined by single spaces."""
    return " ".join(_words(line.lower()))


@cache
def _in_words() -> np.ndarray:
    """For each code point whether it can be part of a word."""
    table = np.zeros(sys.maxunicode + 1, bool)
    table[_codes("".join(_words("".join(map(chr, range(len(table)))))))] = True
    return table


@cache
def _in_lower_case() -> np.ndarray:
    """Each code point in lower case, where neither its neighbours matter nor it becomes two: all but ``İ`` and ``Σ``."""
    return _codes("".join(map(chr, range(sys.maxunicode + 1))).replace("İ", "i").replace("Σ", "σ").lower())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of ``BASE`` and of its inverse."""
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))


def _word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word: its part of one running sum over all characters, moved back to position 0 and mixed."""
    powers, inverse = _powers(len(codes).bit_length())
    sums = np.cumsum(codes * powers[:len(codes)])
    values = (sums[ends] - codes[ends] * powers[ends] - sums[starts] + codes[starts] * powers[starts]) * inverse[starts]
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


def line_prints(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line that has words: its number, hash of the normal form, SimHash of its words, and number of words."""
    if "İ" in text or "Σ" in text:
        codes = _codes(text.lower() + "\n")
    else:
        codes = _in_lower_case()[_codes(text + "\n")]
    inside = _in_words()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    line = np.searchsorted(np.flatnonzero(codes == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(line))

    bits = np.unpackbits(_word_hashes(codes, starts, ends).view(np.uint8).reshape(-1, 8), axis=1)
    runs = np.union1d(first, np.arange(0, len(line), 255))  # a byte can count the bits of 255 words
    counts = np.add.reduceat(bits.view(np.uint64), runs, axis=0).view(np.uint8)
    ones = np.add.reduceat(counts, np.searchsorted(runs, first), axis=0, dtype=np.int64)
    prints = np.packbits(2 * ones > sizes[:, None], axis=1).view(np.int64).ravel()

    inside[ends] = True  # one character between words, whatever it was
    spaced = codes.copy()
    spaced[ends] = 32
    forms = memoryview(spaced[inside].tobytes())
    cuts = 4 * np.append(0, np.cumsum(ends - starts + 1))[np.append(first, len(line))]
    keys = [xxhash.xxh64_intdigest(forms[a:b]) for a, b in pairwise(cuts.tolist())]
    return line[first], np.array(keys, np.uint64).view(np.int64), prints, sizes


def portions(texts: list[str | None], size: int = PORTION) -> Iterator[list[tuple[int, int, str]]]:
    """``(number of the text, number of the first line, lines)``: whole lines of some texts, about ``size`` characters at a time."""
    held, length = [], 0
    for n, text in enumerate(texts):
        at = line = 0
        while text and at <= len(text):
            end = text.find("\n", at + size)
            part = text[at:end] if end >= 0 else text[at:]
            held.append((n, line, part))
            at, line, length = at + len(part) + 1, line + part.count("\n") + 1, length + len(part)
            if length >= size:
                yield held
                held, length = [], 0
    if held:
        yield held


def _lowest(plus: int, minus: int, size: int) -> int:
    """The smallest sum of the first bits of ``plus`` less those of ``minus``, over all numbers of bits."""
    up, down = (np.unpackbits(np.frombuffer(x.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little").view(np.int8)
                for x in (plus, minus))
    return min(0, int(np.cumsum(up - down, dtype=np.int64).min()))


def edit_distance(a: Sequence[str], b: Sequence[str], most: float = float("inf")) -> float:
    """Levenshtein distance of two texts or lists of words, a whole column of the table at a time in the bits of one number.

    Infinite as soon as a column shows that it is more than ``most``.
    """
    if not a or not b:
        return len(a) + len(b)
    at: dict[str, int] = {}
    for k, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << k
    full, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    plus, minus = full, 0
    for n, c in enumerate(b):
        if n > most and n % 64 == 0 and n + _lowest(plus, minus, len(a)) > most:
            return float("inf")
        equal = at.get(c, 0)
        level = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(level | plus) & full, plus & level
        distance += bool(up & last) - bool(down & last)
        up = up << 1 | 1
        plus, minus = (down << 1 | ~(level | up)) & full, up & level & full
    return distance


def _shared_start(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _apart_at_most(one: list[str], other: list[str]) -> int:
    """An upper bound of the edit distance of two texts, given as words: only in one place are words added or removed."""
    if len(one) > len(other):
        one, other = other, one
    edits = lambda pairs: list(accumulate((0 if x == y else max(len(x), len(y)) for x, y in pairs), initial=0))
    head = edits(zip(one, other))
    more = len(other) - len(one)
    if not more:
        return head[-1]
    tail, ends = edits(zip(reversed(one), reversed(other)))[::-1], list(accumulate((len(x) + 1 for x in other), initial=0))
    return min(h + t + end - start for h, t, start, end in zip(head, tail, ends, ends[more:]))


def _similar(a: str, b: str, least: float) -> bool:
    most = (1 - least) * max(len(a), len(b)) + 1e-9
    if abs(len(a) - len(b)) > most:
        return False
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if max(len(a), len(b)) <= most:
        return True
    one, other = a.split(" "), b.split(" ")
    return _apart_at_most(one, other) <= most or edit_distance(a, b, most) <= most


def close_lines(lines: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``cell, choice, key, print``: the ``lines(key, print)`` within ``radius`` bits of another.

    Each close pair is in the cells of one choice of blocks only.
    """
    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, owner in merged(batch.column(2)):
                keys, prints = members.field("key"), members.field("print").to_numpy().view(np.uint64)
                i, j = close_pairs(prints, radius)
                choice = batch.column(1).to_numpy()[owner]
                own = (owner[i] == owner[j]) & (choice[i] == first_choice(prints[i], prints[j], radius, blocks))
                near = pa.array(np.unique(np.concatenate([i[own], j[own]])))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner).take(near)), pa.array(choice).take(near),
                                                  keys.take(near), members.field("print").take(near)],
                                                 ["cell", "choice", "key", "print"])

    met = cells(lines.select("key", "print"), radius, blocks, CELL)
    listed = met.groupBy("choice", "cell").agg(F.collect_list(F.struct("key", "print")).alias("members"))
    return listed.select(F.xxhash64("cell").alias("cell"), "choice", "members").mapInArrow(
        partners, "cell long, choice int, key long, print long")


def similar_links(close: DataFrame, texts: DataFrame, radius: int, blocks: int, similarity: float) -> DataFrame:
    """``src, dst``: links that connect all ``close`` lines whose ``texts(key, text)`` are similar.

    A pair is confirmed by edit distance only while its lines aren't connected
    yet, so a large group of variants needs about one comparison for each
    member.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, owner in merged(batch.column(1)):
                keys, texts, prints = (members.field(k) for k in ("key", "text", "print"))
                keys, prints = keys.to_pylist(), prints.to_numpy().view(np.uint64)
                i, j = close_pairs(prints, radius)
                choice = batch.column(0).to_numpy()[owner]
                own = (owner[i] == owner[j]) & (choice[i] == first_choice(prints[i], prints[j], radius, blocks))
                root = {k: k for k in keys}

                def top(k: int) -> int:
                    while root[k] != k:
                        root[k] = k = root[root[k]]
                    return k

                links = []
                for x, y in zip(i[own].tolist(), j[own].tolist()):
                    a, b = top(keys[x]), top(keys[y])
                    if a != b and _similar(texts[x].as_py(), texts[y].as_py(), similarity):
                        root[max(a, b)] = min(a, b)
                        links.append((keys[x], keys[y]))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["src", "dst"])

    return (close.join(texts, "key").groupBy("choice", "cell")
            .agg(F.collect_list(F.struct("key", "print", "text")).alias("members")).select("choice", "members")
            .mapInArrow(confirm, "src long, dst long"))


def repeated_lines(rows: DataFrame, text: str, key: str, radius: int = 3, blocks: int = 5, similarity: float = 0.8,
                   least_words: int = 5) -> DataFrame:
    """``row, repeats``: the numbers of the lines in each row that occur elsewhere and don't stay there.

    ``rows`` has the columns of :func:`~visitlens.llm.tables.numbered`. Of each group
    the occurrence in the row with the smallest ``key`` stays, the topmost in
    a row. Lines of fewer than ``least_words`` words need an equal normal form.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "place", "line", "key", "print", "words"]
        for batch in batches:
            for held in portions(batch.column(2).to_pylist()):
                owner, begin, parts = zip(*held)
                ends = np.cumsum([part.count("\n") + 1 for part in parts])
                line, *rest = line_prints("\n".join(parts))
                part = np.searchsorted(ends, line, side="right")
                taken = [batch.column(k).take(pa.array(np.array(owner)[part])) for k in (0, 1)]
                line = line - np.append(0, ends)[part] + np.array(begin)[part]
                yield pa.RecordBatch.from_arrays([*taken, pa.array(line, pa.int32()), *map(pa.array, rest[:2]),
                                                  pa.array(rest[2], pa.int32())], names)

    source = rows.select("row", F.col(f"doc.{key}").alias("place"), F.col(f"doc.{text}").alias("text"))
    kind = source.schema["place"].dataType.simpleString()
    lines = source.mapInArrow(split, f"row long, place {kind}, line int, key long, print long, words int")
    place = F.struct(F.col("place").isNull().alias("last"), "place", "row", "line")
    with briefly_stored(lines, "lines") as lines, briefly_stored(
            lines.groupBy("key", "print").agg(F.min(place).alias("first"), F.max("words").alias("words"),
                                              F.count(F.lit(1)).alias("times")), "distinct-lines") as distinct:
        long_lines = distinct.where(F.col("words") >= least_words)
        close = stored(close_lines(long_lines, radius, blocks), "close-lines")
        wanted = stored(long_lines.join(close, "key", "left_semi").select("key", "first.row", "first.line"), "wanted-lines")
        form = F.udf(normal_form, "string", useArrow=True)
        texts = source.select("row", "text").join(wanted.hint("shuffle_hash"), "row").select(
            "key", form(F.get(F.split("text", "\n", -1), F.col("line"))).alias("text"))
        links = stored(similar_links(close, texts, radius, blocks, similarity), "similar-lines")
        groups = component_labels(links).withColumnRenamed("id", "key")
        grouped = stored(distinct.join(groups, "key"), "grouped-lines")
        stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
        moved = grouped.join(stays, "component").select("key", "print", "stays")
        known = distinct.join(moved, ["key", "print"], "left").select(
            "key", "print", F.coalesce("stays", "first").alias("stays")).where("stays != first OR times > 1")
        repeats = lines.join(known, ["key", "print"]).where("row != stays.row OR line != stays.line")
        return stored(repeats.groupBy("row").agg(F.collect_list("line").alias("repeats")), "repeated-lines")


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``doc, removed``: each row of ``docs`` as a struct, its repeated lines taken out of ``text``, and their number.

    Lines without words, NULL and empty texts stay as they are. A text all of
    whose lines stay elsewhere becomes empty; its row remains. ``options`` are
    those of :func:`repeated_lines`.
    """
    rows = in_buckets(with_numbers(docs), "lines-of-documents")
    repeats = repeated_lines(rows, text, key, **options)
    lines = F.split(F.col(f"doc.{text}"), "\n", -1)
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeats"))
    rest = F.array_join(given(lines, lambda own: F.transform(staying, lambda k: F.get(own, k))), "\n")
    return rows.join(repeats.hint("shuffle_hash"), "row", "left").select(
        F.col("doc").withField(text, F.when(F.col("repeats").isNull(), F.col(f"doc.{text}")).otherwise(rest)).alias("doc"),
        F.coalesce(F.size("repeats"), F.lit(0)).alias("removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with one occurrence of every repeated line: ``doc_id, text, lines_removed``."""
    cleaned = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "doc.text", F.col("removed").alias("lines_removed"))
