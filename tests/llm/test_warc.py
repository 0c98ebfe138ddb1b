"""Archives: round trips, damage, and revisits, on pages made up for the tests."""

from __future__ import annotations

import gzip
import io

import pytest

from visitlens.llm.warc import CHUNK, digest, members, parse, read_archives, record, write_archives

DATE = "2020-01-01T00:00:00Z"


def test_members_follow_each_other_and_damage_is_found():
    payloads = [b"", b"\r\n\r\n", b"<p>" * CHUNK, "é".encode() * 50]
    packed = [record(f"urn:page:{k}", "http://a/é b", p, None, DATE) for k, p in enumerate(payloads)]
    found = [parse(m) for m in members(io.BytesIO(b"".join(packed)))]
    assert [p for _, p, _ in found] == payloads and found[0][0]["warc-target-uri"] == "http://a/%C3%A9%20b"
    assert gzip.decompress(packed[3]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError, match="ends within"):
        list(members(io.BytesIO(packed[2][:-9])))
    with pytest.raises(ValueError, match="digest"):
        parse(gzip.decompress(packed[2]).replace(b"<p><p>", b"<q><p>", 1))
    with pytest.raises(ValueError, match="framed"):
        parse(gzip.decompress(packed[2])[:-7])


def test_pages_come_back(spark, tmp_path):
    rows = [(5, "http://a", "same"), (3, "http://b", "same"), (9, None, "same"), (1, "x", None), (2, "x", ""), (4, "é", "é" * 9),
            (None, "x", "same"), (3, "http://b", "same"), (None, "x", "alone")]
    pages = spark.createDataFrame([(*r, "y") for r in rows], "page_id long, url string, html string, row string")
    got = read_archives(write_archives(pages, str(tmp_path)), with_payload=True).collect()
    assert len(got) == len(rows)
    responses = {r.payload_digest: r for r in got if r.record_type == "response"}
    assert len(responses) == 4 and responses[digest(b"same")].key == "3" and responses[digest(b"")].key == "1"
    expected = sorted((str(k), len((t or "").encode()), digest((t or "").encode())) for k, _, t in rows)
    assert sorted((str(r.key), r.payload_bytes, r.payload_digest) for r in got) == expected
    for r in got:
        assert r.refers_to == (None if r.record_type == "response" else responses[r.payload_digest].key)
        assert (r.payload is None) == (r.record_type == "revisit")
    all_responses = read_archives(write_archives(pages, str(tmp_path), least=5)).where("record_type = 'response'")
    assert all_responses.count() == len(rows)
    assert read_archives(write_archives(pages.where("page_id < 0"), str(tmp_path))).count() == 0
