"""Pairs of 64-bit fingerprints that differ in few bits.

The bits are cut into blocks. Fingerprints within the radius agree on at
least ``blocks - radius`` whole blocks, so each is listed once for every such
choice of blocks, and only those listed under the same value are compared.
Most have no partner: a first pass over bare fingerprints leaves them out.
A crowded value is cut into chunks, and every two chunks meet in a cell of
their own: no task compares more than two chunks at once, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import stored

CHUNK = 1024  # fingerprints of one value that are compared at once with as many others


def _masks(radius: int, blocks: int) -> list[int]:
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def first_choice(a: np.ndarray, b: np.ndarray, radius: int, blocks: int) -> np.ndarray:
    """The first choice of blocks on which each two fingerprints agree: the one under which to treat the pair."""
    masks = np.array(_masks(radius, blocks), np.int64).view(np.uint64)
    return ((a ^ b)[:, None] & masks == 0).argmax(axis=1)


def merged(lists: pa.ListArray, size: int = CHUNK) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The values of some lists at a time, about ``size`` of them, and the number of the list that each is from."""
    flat, ends, first = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)), 0
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    for k, end in enumerate(ends):
        if end - first >= size or k == len(ends) - 1:
            yield flat.slice(first, end - first), owner[first:end]
            first = end


def _accompanied(prints: np.ndarray, mask: np.uint64, radius: int) -> np.ndarray:
    """Those of ``prints`` that have another within ``radius`` bits and the same bits under ``mask``.

    Where more than ``CHUNK`` share these bits, all of them are returned.
    """
    values = prints & mask
    order = np.argsort(values)
    prints, values = prints[order], values[order]
    found, at = np.zeros(len(prints), bool), np.arange(len(prints))
    for step in range(1, CHUNK + 1):
        at = at[:np.searchsorted(at, len(prints) - step)]
        at = at[values[at] == values[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        found[near] = found[near + step] = True
    return prints[found | np.isin(values, values[at])] if len(at) else prints[found]


def accompanied(items: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``print``, with repeats: the fingerprints of ``items`` that another item's is within ``radius`` bits of.

    Some of crowded values may be among them that have no such partner.
    """
    masks = _masks(radius, blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in masks]
        for batch in batches:
            choice, prints = (column.to_numpy() for column in batch.columns)
            for k, own in enumerate(held):
                own.append(prints[choice == k])
        for mask, own in zip(np.array(masks, np.int64).view(np.uint64), held):
            if own:
                found = np.unique(_accompanied(np.concatenate(own).view(np.uint64), mask, radius))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["print"])

    listed = items.select(F.explode(F.lit(list(range(len(masks)))).cast("array<tinyint>")).alias("choice"), "print")
    value = F.col("print").bitwiseAND(F.get(F.array(*map(F.lit, masks)), F.col("choice")))
    return listed.repartition("choice", value).mapInArrow(search, "print long")


def cells(items: DataFrame, radius: int, blocks: int, chunk: int = CHUNK) -> DataFrame:
    """``items`` (with a column ``print``) dealt out to cells: their columns, ``choice`` (of blocks) and ``cell``.

    Every two items within ``radius`` bits share at least one cell. Items
    that agree with no other on enough blocks are in none. ``items`` should
    hold each fingerprint, or each text, once.
    """
    names = items.columns
    items = stored(items.join(accompanied(items, radius, blocks), "print", "left_semi").select(names), "close-fingerprints")
    value = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m)))
                      for k, m in enumerate(_masks(radius, blocks))])
    listed = items.select("*", F.posexplode(value).alias("choice", "value"))
    crowds = listed.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    dealt = listed.join(crowds, "value").select(
        *names, "choice", "value", F.pmod(F.xxhash64(F.lit("chunk"), *names), chunks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    return dealt.select(*names, "choice", F.struct("value", F.least("own", "other").alias("low"),
                                         F.greatest("own", "other").alias("high")).alias("cell"))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i < j`` of the fingerprints within ``radius`` bits of each other.

    The fingerprints stand vertically: one row of packed bits for each of the
    64 bit positions, so one word operation updates the distances to 64 of
    them. Distances are kept in carry-save counters that start so that they
    overflow just beyond the radius; rows whose distances have all overflowed
    are dropped between the bytes.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1).T
    words = -(-n // 64)
    padded = np.zeros((64, words * 64), np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1).view(np.uint64)
    query = np.negative(bits.astype(np.uint64))
    done = np.ones((n, words * 64), np.uint8)
    done[:, :n] = np.tri(n, dtype=np.uint8)  # each pair once, and none with itself
    over = np.packbits(done, axis=1).view(np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.arange(n)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full((n, words), full if start >> k & 1 else 0, np.uint64) for k in range(width)]
    for byte in range(8):
        for plane in range(8 * byte, 8 * byte + 8):
            carry = planes[plane] ^ query[plane, rows, None]
            for counter in counters:
                carried = counter & carry
                counter ^= carry
                carry = carried
            over |= carry
        alive = (over != full).any(axis=1)
        if not alive.all():
            rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
        if not len(rows):
            break
    i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1)[:, :n]) if len(rows) else (rows, rows)
    return rows[i], j


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one it is connected to by the pairs."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        moved = root.copy()
        np.minimum.at(moved, root[i], low)
        np.minimum.at(moved, root[j], low)
        moved = moved[moved]
        if (moved == root).all():
            break
        root = moved
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    while (root[root] != root).any():
        root = root[root]
    return root
