"""Long passages that occur more than once are removed from all places but the first, by sparse suffix arrays.

A text is looked at through windows of 100 bytes. Each window is anchored at
one 40-byte run inside it, chosen by the window's own content, so equal windows
have equal anchors at equal places, wherever they lie. Windows in a row that
share an anchor form one segment. Only segments whose anchor occurs twice can
hold a repeated window. Of segments with equal bytes all but the first are
repeated as a whole; the bytes of the others travel to the task that owns their
anchor.

There, two suffix arrays are sorted deep-shallow: the bytes after the anchors,
and the bytes before them read backwards. Two windows with the same distance to
their anchor are equal exactly where both arrays keep them together for long
enough, so each distance gives classes of equal windows, and the earliest window
of a class stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.suffix_order import deep_shallow_sort
from visitlens.llm.tables import briefly_stored, numbered, stored
from visitlens.sources.tables import read_table

WINDOW = 100  # bytes that must be equal
ANCHOR = 40  # bytes of the run that anchors a window
CHOICES = WINDOW - ANCHOR + 1
PORTION = 1 << 20  # bytes that are hashed at once
CROWDED = 20_000  # segments of one anchor that a task compares; windows of more are grouped by Spark
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(PORTION - 1)


@cache
def _powers(base: int) -> np.ndarray:
    factors = np.full(PORTION + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _anchored(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``data``: the hash of its anchor and where that starts (the first of equal ones)."""
    code = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(code * _powers(_BASE)[:len(code)], dtype=np.uint64))
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * _powers(pow(_BASE, -1, 1 << 64))[:len(code) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < CHOICES:  # minima over windows that grow to CHOICES places
        step = min(width, CHOICES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE).astype(np.int64)
    return hashes[place].view(np.int64), place


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, row, start, windows, anchor`` of every segment of ``row, text``."""
    for batch in batches:
        waiting, size = [], 0
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer().to_pybytes()
            for start in range(0, len(text) - WINDOW + 1, PORTION - WINDOW + 1):
                piece = text[start:start + PORTION]
                if size + len(piece) > PORTION:
                    yield _segment_rows(waiting)
                    waiting, size = [], 0
                waiting.append((row, start, piece))
                size += len(piece)
        if waiting:
            yield _segment_rows(waiting)


def _segment_rows(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, place = _anchored(b"".join(piece for _, _, piece in pieces))
    ends = np.cumsum([len(piece) for _, _, piece in pieces])
    begins = ends - [len(piece) for _, _, piece in pieces]
    inside = np.ones(len(place) + WINDOW, bool)
    for end in ends[:-1]:
        inside[end - WINDOW + 1:end] = False
    at = np.flatnonzero(inside[:len(place)])
    first = np.flatnonzero(np.append(True, place[at][1:] != place[at][:-1]))
    start = at[first]
    of = np.searchsorted(ends, start, "right")
    rows, offsets = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[start]), pa.array(rows[of]), pa.array((start - begins[of] + offsets[of]).astype(np.int32)),
         pa.array(np.diff(np.append(first, len(at))).astype(np.int32)), pa.array((place[start] - start).astype(np.int32))],
        ["key", "row", "start", "windows", "anchor"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in blocks that never part a key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < CROWDED:
            continue
        block = pa.Table.from_batches(waiting)
        keys = block.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield block.slice(0, cut)
        waiting = block.slice(cut).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _around_anchors(contexts: pa.Array, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from each anchor on, and those before it read backwards; zeros where the context ends."""
    offsets = np.frombuffer(contexts.buffers()[1], np.int32)[contexts.offset:contexts.offset + len(contexts) + 1].astype(np.int64)
    data = np.frombuffer(contexts.buffers()[2], np.uint8)
    at = (offsets[:-1] + anchor)[:, None]
    after, before = at + np.arange(-(-WINDOW // 8) * 8), at - 1 - np.arange(-(-CHOICES // 8) * 8)
    return (np.where(after < offsets[1:, None], data[np.minimum(after, len(data) - 1)], 0).astype(np.uint8),
            np.where(before >= offsets[:-1, None], data[np.maximum(before, 0)], 0).astype(np.uint8))


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, begin, end`` of the bytes under windows that an earlier segment of the same anchor holds too."""
    for block in _blocks(batches):
        columns = {name: block.column(name).to_numpy() for name in ("key", "place", "row", "start", "anchor")}
        earliest = np.lexsort((columns["start"] + columns["anchor"], columns["row"], columns["place"]))
        key, row, start, anchor = (columns[name][earliest].astype(np.int64) for name in ("key", "row", "start", "anchor"))
        contexts = block.column("context").combine_chunks().take(pa.array(earliest))
        contexts = contexts.combine_chunks() if isinstance(contexts, pa.ChunkedArray) else contexts
        windows = np.diff(np.frombuffer(contexts.buffers()[1], np.int32)[contexts.offset:contexts.offset + len(key) + 1]) - WINDOW + 1
        after, before = _around_anchors(contexts, anchor)
        group = np.unique(key, return_inverse=True)[1]
        ranks = [deep_shallow_sort(after, group, 48), deep_shallow_sort(before, group, 16)]
        later = np.zeros((len(key), CHOICES + 1), bool)
        for distance in range(CHOICES):  # from the start of a window to its anchor
            at = anchor - distance
            active = np.flatnonzero((at >= 0) & (at < windows))
            equal = np.zeros(len(active), np.int64)
            for (order, common), length in zip(ranks, (WINDOW - distance, distance)):
                part = np.empty(len(key), np.int64)
                part[order] = np.cumsum(common < length)
                equal = equal * (len(key) + 1) + part[active]
            again = np.ones(len(active), bool)
            again[np.unique(equal, return_index=True)[1]] = False
            later[active[again], at[active[again]]] = True
        edges = np.diff(later.astype(np.int8), axis=1, prepend=0)
        of, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[of]), pa.array((start[of] + begin).astype(np.int32)), pa.array((start[of] + end + WINDOW - 1).astype(np.int32))],
            ["row", "begin", "end"])


def _grouped_windows(contexts: DataFrame) -> DataFrame:
    """The same as :func:`_later_windows` for anchors of any number of segments: one group for each distinct window."""
    windows = contexts.select("place", "row", "start", F.posexplode(F.expr(
        f"transform(sequence(1, octet_length(context) - {WINDOW - 1}), k -> unhex(md5(substring(context, k, {WINDOW}))))"))
        .alias("k", "digest")).select("digest", F.struct("place", "row", (F.col("start") + F.col("k")).alias("begin")).alias("at"))
    first = windows.groupBy("digest").agg(F.min("at").alias("first"))
    return windows.join(first, "digest").where("at > first").select(
        "at.row", "at.begin", (F.col("at.begin") + WINDOW).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``row, begin, end``: bytes of ``place, row, text`` under windows that also start earlier; spans may overlap.

    Earlier means a smaller ``place``, then ``row``, then start. ``text`` is binary and not NULL.
    """
    spark = texts.sparkSession
    long_enough = texts.where(F.octet_length("text") >= WINDOW)
    found = long_enough.select("row", "text").mapInArrow(_segments, "key long, row long, start int, windows int, anchor int")
    with briefly_stored(found, "segments") as segments:
        with briefly_stored(segments.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys") as twice:
            candidates = stored(segments.join(twice, "key", "left_semi"), "candidates")

    # Segments with equal bytes: all but the first are repeated as a whole.
    with briefly_stored(_with_bytes(candidates, long_enough, "xxhash64({0}) AS digest"), "digests") as digests:
        distinct = stored(digests.groupBy("key", "digest").agg(
            F.min(F.struct("place", "row", "start")).alias("first"), F.min("windows").alias("windows"), F.min("anchor").alias("anchor")
        ).select("key", "first.*", "windows", "anchor"), "distinct-segments")
    copies = candidates.join(distinct.select("row", "start"), ["row", "start"], "left_anti").select(
        "row", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    # Different segments around equal anchors may still share some windows.
    sizes = distinct.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = distinct.join(sizes, "key").select("key", "row", "start", "windows", "anchor", "n")
    contexts = stored(_with_bytes(shared, long_enough, "s.n, {0} AS context"), "contexts")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    compared = (contexts.where(F.col("n") <= CROWDED).drop("n").repartition(tasks, "key").sortWithinPartitions("key")
                .mapInArrow(_later_windows, "row long, begin int, end int"))
    return copies.union(compared).union(_grouped_windows(contexts.where(F.col("n") > CROWDED)))


def _with_bytes(segments: DataFrame, texts: DataFrame, more: str) -> DataFrame:
    """Each segment with what ``more`` makes of its bytes, which stand for ``{0}`` there."""
    own = segments.groupBy("row").agg(F.collect_list(F.struct(*[c for c in segments.columns if c != "row"])).alias("found"))
    cut = f"substring(text, s.start + 1, s.windows + {WINDOW - 1})"
    each = F.expr(f"transform(found, s -> struct(s.key, s.start, s.windows, s.anchor, {more.format(cut)}))")
    return texts.join(own, "row").select("place", "row", F.explode(each).alias("s")).select("place", "row", "s.*")


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text: ``key, n_bytes, n_removed, n_spans, kept``."""
    for batch in batches:
        counts, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text = text.as_buffer().to_pybytes()
            parts, done, runs, removed = [], 0, 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > done or not runs:
                    parts.append(text[done:span[0]])
                    runs += 1
                    done = span[0]
                removed += max(0, span[1] - done)
                done = max(done, span[1])
            kept.append(b"".join([*parts, text[done:]]))
            counts.append((len(text), removed, runs))
        columns = np.array(counts, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in columns.T], pa.array(kept, pa.binary())],
                                         ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` of each row: its UTF-8 bytes without passages seen before.

    A byte is removed if it lies in any 100 bytes that also start earlier: in a
    row with a smaller key, or further up in the same text. Passages are
    judged on the texts as they came, and never run across two of them.
    ``kept`` may cut a character in two, so it is binary.

    A NULL text counts as empty. Rows with a NULL key come last; rows that
    repeat a key are taken one after the other. An empty table gives no rows.
    """
    rows = numbered(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text")), "passages")
    place = F.coalesce(F.col("doc.key").cast("long"), F.lit((1 << 63) - 1))
    spans = repeated_spans(rows.select(place.alias("place"), "row", "doc.text"))
    gathered = stored(spans.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "spans")
    kind = docs.schema[key].dataType.simpleString()
    return (rows.join(gathered, "row", "left").select("doc.key", "doc.text", "spans")
            .mapInArrow(_keep_rest, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one holds: its sizes and the digest of what is left."""
    rest = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
