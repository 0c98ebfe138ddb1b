"""Packing documents into training sequences, related documents together.

Documents are ordered so that those with many tokens in common lie close to
each other, and the order is cut into shards. In each shard a BM25 inverted
index returns the unused neighbours of the document that begins a sequence,
and they fill it. Statistics of terms cover the whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import stored
from visitlens.llm.tokens import byte_encoder, portions, tokenizer_file
from visitlens.sources.tables import read_table

WINDOW = 1024
SHARD_DOCS, SHARD_TOKENS = 2048, 4 << 20  # a shard ends at either
QUERY_TERMS = 32  # terms of a seed with the highest weights, by which neighbours are ranked
K1, B = 1.2, 0.75


def encoded(docs: DataFrame, definition: str, text: str, key: str, end: int) -> DataFrame:
    """``key, place, ids``: the ids of each text and then ``end``, as bytes of 16-bit numbers if they fit.

    ``place`` holds four small MinHashes of the ids, so that texts with many
    ids in common are near each other in its order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()
    size = _id_limit(definition)
    width = _width(size)

    def all_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(shared.value)
        ranks = np.stack([np.random.default_rng(k).permutation(max(size, end + 1)) for k in range(4)])
        for batch in batches:
            places, ids = [], []
            for t in batch.column(1):
                values = np.concatenate([*map(encode, portions(t.as_py() or "")), [end]]).astype(width)
                low = ranks[:, values].min(axis=1)
                places.append(int(sum(int(min(v, 0x7FFF)) << 48 - 16 * k for k, v in enumerate(low))))
                ids.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(ids, pa.binary())],
                                             ["key", "place", "ids"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(all_ids, f"key {kind}, place long, ids binary")


def _id_limit(definition: str) -> int:
    """One more than the largest id of a tokenizer."""
    parts = json.loads(definition)
    return 1 + max([*parts["model"]["vocab"].values(), *(t["id"] for t in parts.get("added_tokens") or [])])


def _width(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def term_weights(ids: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """The inverse document frequency of each term, and the mean length of all documents.

    Each task counts its documents into one row for each term; what reaches
    the driver is one row for each entry of the vocabulary.
    """
    width = _width(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, tokens = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for x in batch.column(0):
                values = np.frombuffer(x.as_buffer(), width)
                found[np.unique(values)] += 1
                tokens += len(values)
            docs += batch.num_rows
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *terms.tolist()], pa.int32()),
                                          pa.array([tokens, docs, *found[terms].tolist()], pa.int64())], ["term", "n"])

    totals = ids.select("ids").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(totals["term"].tolist(), totals["n"].tolist()))
    tokens, docs = counts.pop(-2, 0), counts.pop(-1, 0)
    n = np.zeros(size)
    n[list(counts)] = list(counts.values())
    return np.log1p((docs - n + 0.5) / (n + 0.5)).astype(np.float32), tokens / max(docs, 1)


class Shard:
    """A BM25 inverted index over some documents, each of which is handed out once."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        self.unused = np.ones(len(docs), bool)
        self.next = 0
        found = [np.unique(d, return_counts=True) for d in docs]
        sizes = np.array([len(t) for t, _ in found])
        terms = np.concatenate([t for t, _ in found]).astype(np.int64)
        times = np.concatenate([c for _, c in found]).astype(np.float32)
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        length = np.repeat(np.array([len(d) for d in docs], np.float32), sizes)
        weight = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        ends = np.cumsum(sizes)
        self.terms = [terms[e - s:e][np.argsort(-weight[e - s:e], kind="stable")[:QUERY_TERMS]] for s, e in zip(sizes, ends)]

    def take(self, doc: int) -> int:
        self.unused[doc] = False
        return doc

    def following(self) -> int | None:
        """The first unused document in the shard's order."""
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.take(self.next) if self.next < len(self.unused) else None

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents by falling BM25 score for the seed's terms, then the rest in the shard's order."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.terms[seed]]
        scores = np.bincount(np.concatenate([self.owner[s] for s in spans]),
                             np.concatenate([self.weight[s] for s in spans]), len(self.unused))
        scores[~self.unused] = 0
        found = np.flatnonzero(scores)
        best = found[np.argpartition(-scores[found], 8)[:8]] if len(found) > 8 else found
        for some in (best, found):  # all are ranked only if the first few don't fill the sequence
            for doc in some[np.argsort(-scores[some], kind="stable")]:
                if self.unused[doc]:
                    yield self.take(int(doc))
        while (doc := self.following()) is not None:
            yield doc


def packed_order(docs: list[np.ndarray], idf: np.ndarray, mean: float, window: int = WINDOW) -> list[int]:
    """The order in which documents fill sequences of ``window`` tokens, one after another.

    The document that begins a sequence, or continues in it, is the seed that
    the rest of the sequence is filled for.
    """
    shard = Shard(docs, idf, mean)
    order, filled = [], 0
    while (seed := order[-1] if filled % window else shard.following()) is not None:
        if not filled % window:
            order.append(seed)
            filled += len(docs[seed])
        end = -(-filled // window) * window
        for doc in shard.neighbours(seed) if filled < end else ():
            order.append(doc)
            filled += len(docs[doc])
            if filled >= end:
                break
        else:
            if filled < end:
                return order
    return order


def sequence_ends(total: int, window: int = WINDOW) -> list[int]:
    """Where sequences end in ``total`` tokens: full windows, then powers of two, which need no padding."""
    ends = list(range(window, total + 1, window))
    at, rest = total - total % window, total % window
    for k in reversed(range(window.bit_length())):
        if rest >> k & 1:
            at += 1 << k
            ends.append(at)
    return ends


def pack(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id", end: int = 0,
         with_ids: bool = False) -> DataFrame:
    """The pieces of all texts, packed into sequences of at most 1024 tokens without padding.

    Columns: ``key``, ``start`` and ``length`` of the piece in its text's ids,
    their ``ids_crc32``, ``doc_tokens``, and ``sequence_id`` and ``offset``
    where it lies; with ``with_ids`` also ``ids``. Each text's ids are
    followed by ``end``; a NULL or empty text is only that. Repeated rows are
    packed each on its own.
    """
    kind = docs.schema[key].dataType.simpleString()
    size = max(_id_limit(definition), end + 1)
    ids = stored(encoded(docs, definition, text, key, end), "token-ids")
    weights = docs.sparkSession.sparkContext.broadcast(term_weights(ids, size))
    width = _width(size)
    schema = (f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        keys, held, tokens = [], [], 0
        for batch in batches:
            start = 0
            for k, x in enumerate(batch.column(1)):
                held.append(np.frombuffer(x.as_py(), width))
                tokens += len(held[-1])
                if len(held) >= SHARD_DOCS or tokens >= SHARD_TOKENS:
                    yield pa.concat_arrays([*keys, batch.column(0).slice(start, k + 1 - start)]), held
                    keys, held, tokens, start = [], [], 0, k + 1
            keys.append(batch.column(0).slice(start))
        if held:
            yield pa.concat_arrays(keys), held

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for keys, held in shards(batches):
            order = packed_order(held, *weights.value)
            ends = iter(sequence_ends(sum(map(len, held))))
            rows, owners, at, began, until = [], [], 0, 0, next(ends)
            for doc in order:
                own = held[doc].astype("<u4")
                start = 0
                while start < len(own):
                    length = min(len(own) - start, until - at)
                    part = own[start:start + length]
                    rows.append((start, length, crc32(part.tobytes()), len(own), sequence, at - began,
                                 *([part.astype(np.int32)] if with_ids else [])))
                    owners.append(doc)
                    start, at = start + length, at + length
                    if at == until:
                        sequence, began, until = sequence + 1, at, next(ends, None)
            columns = [pa.array(c, pa.list_(pa.int32()) if k == 6 else pa.int64()) for k, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(owners)), *columns],
                                             [x.split()[0] for x in schema.split(", ")])

    near = ids.repartitionByRange("place", "key").sortWithinPartitions("place", "key")
    return near.select("key", "ids").mapInArrow(fill, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """All documents packed: one row for each piece; see :func:`pack`."""
    return stored(pack(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer)), "packed-documents")
