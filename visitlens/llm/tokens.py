"""Encoding with a public tokenizer inside Spark tasks.

No token crosses from text into white space that follows it, so a text can be
cut there and its pieces encoded on their own. Pieces repeat a lot; each
Python worker encodes a piece once and remembers the result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.tables import read_table

_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
_pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
_cut = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])").search
# How byte-level vocabularies of this kind split a text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 20  # text that is encoded or looked up at once
CACHED = 1_000_000  # pieces that a Python worker remembers


def portions(text: str, size: int = BATCH_BYTES) -> Iterator[str]:
    """``text`` in portions of about ``size`` characters, cut only where no token can lie across."""
    at = 0
    while len(text) - at > size:
        found = _cut(text, at + size)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


class PieceLengths:
    """How many tokens a tokenizer makes of each piece of a text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.encode = Tokenizer.from_str(definition).encode_batch_fast
        self.known: dict[str, int] = {}

    def __call__(self, portion: str) -> Iterator[int]:
        pieces = _pieces(portion)
        missing = list(set(pieces).difference(self.known))
        if len(self.known) + len(missing) > CACHED:
            self.known.clear()
            missing = list(set(pieces))
        start = size = 0
        for k, piece in enumerate(missing):
            size += len(piece)
            if size >= BATCH_BYTES or k == len(missing) - 1:  # batches of equal bytes, however long their pieces
                batch = missing[start:k + 1]
                self.known.update(zip(batch, map(len, self.encode(batch, add_special_tokens=False))))
                start, size = k + 1, 0
        return map(self.known.__getitem__, pieces)


_loaded: dict[int, PieceLengths] = {}


def piece_lengths(definition: str) -> PieceLengths:
    """The worker's own :class:`PieceLengths` for a tokenizer, kept from task to task."""
    if hash(definition) not in _loaded:
        _loaded.clear()
        _loaded[hash(definition)] = PieceLengths(definition)
    return _loaded[hash(definition)]


def _byte_of_character() -> dict[str, int]:
    """The alphabet of byte-level vocabularies: printable Latin-1 bytes are themselves, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


_byte_encoders: dict[int, object] = {}


def byte_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """The ids of a text under a byte-level vocabulary that is numbered in the order of its merges.

    They are those of the tokenizers library, strings of special tokens
    included, found in a fraction of its time.
    """
    import tiktoken

    if hash(definition) not in _byte_encoders:
        parts, byte = json.loads(definition), _byte_of_character()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): n for token, n in parts["model"]["vocab"].items() if token not in special}
        _byte_encoders[hash(definition)] = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
    encoding = _byte_encoders[hash(definition)]
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, n_tokens`` of each row of ``docs``; a NULL text counts as empty.

    Counts equal those of encoding the whole text without added special
    tokens; strings of special tokens inside a text are handled as the
    tokenizer does by default. The definition is sent to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = piece_lengths(shared.value)
        for batch in batches:
            totals = [sum(sum(lengths(p)) for p in portions(t.as_py() or "")) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(totals, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = docs.select(F.col(key), size, F.col(text)).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json",
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
