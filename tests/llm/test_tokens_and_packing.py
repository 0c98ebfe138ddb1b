"""Token counts and packed sequences against the tokenizers library on whole texts made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitlens.llm import tokens
from visitlens.llm.packing import pack, sequence_ends
from visitlens.llm.tokens import count_tokens, tokenizer_file

ODD = [None, "", " ", "a  b", "Don't  stop!\n\n  now ", "x\n y\n  z\t\t\tw \n", "ÉCOLE école ́x", "ΟΔΟΣ ΟΔΟΣ.", "日本語のテキスト 漢字",
       "<|endoftext|>", "a<|endoftext|> b <|startoftext|>c", "  lead <|endoftext|>  tail  ", "a\x1cb!\x1c ?\x85!\xa0　x​ y", "1234 56.78",
       "\r\n\r\nline\r\n", "w" * 3000, "👍🏽 ok ﻿", "ab " * 4000, "tab\x0bfeed\x0c!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_texts(spark, name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file(name)).collect()}
    for k, t in enumerate(ODD):
        assert got[k] == (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)), repr(t)
        pieces = tokens.piece_lengths(tokenizer_file(name))
        assert sum(sum(pieces(p)) for p in tokens.portions(t or "", 7)) == got[k][1]
    assert count_tokens(docs.where("doc_id < 0"), tokenizer_file(name)).count() == 0


def test_byte_encoder_equals_the_library():
    name = "byte_bpe_50k.json"
    library, encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), tokens.byte_encoder(tokenizer_file(name))
    for t in filter(None, ODD):
        assert encode(t).tolist() == library.encode(t, add_special_tokens=False).ids, repr(t)


def test_sequence_ends():
    assert sequence_ends(0) == []
    assert sequence_ends(1024) == [1024]
    assert sequence_ends(2048 + 300) == [1024, 2048, 2304, 2336, 2344, 2348]


def test_packed_pieces_give_back_every_text(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, *(" ".join(f"topic{k % 5} item{k * j}" for j in range(k * 4)) for k in range(60))]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (3, "this id is here twice, with another text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    packed = pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True).collect()
    for r in packed:
        assert r.length == len(r.ids) > 0 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    sequences, found = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
        found[r.doc_id].append(r)
    for members in sequences.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [sum(m.length for m in members[:k]) for k in range(len(members))]
        total = sum(r.length for r in members)
        assert total <= 1024 and total & total - 1 == 0
    for k, t, _ in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in found[k] if r.doc_tokens == len(ids)), key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == ids
    assert pack(docs.where("doc_id < 0"), tokenizer_file("byte_bpe_50k.json")).count() == 0
