"""Web archives (WARC): one compressed member for each record, written and read by Spark tasks.

Pages with equal payloads are stored once; the others are revisits that name
the record which holds the payload.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import numbered, stored
from visitlens.session import run_folder
from visitlens.sources.tables import read_table

CHUNK = 1 << 16  # bytes that the reader decompresses at once
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return b32encode(sha1(data).digest()).decode()


def record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the record ``refers_to``, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Profile": refers_to and _SAME_PAYLOAD, "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of ``stream``, one after another; only one is in memory."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(CHUNK)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data or stream.read(CHUNK)
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields in lower case, payload, and the payload's full length, of one record.

    Raises ValueError if the framing or a digest is wrong.
    """
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    block = rest[:length]
    if not version.startswith("WARC/") or not found or len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a record is not framed as its length says: {fields.get('warc-record-id')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] == "response")
    for name, data in checks:
        if fields[name] != f"sha1:{digest(data)}":
            raise ValueError(f"{name} doesn't match in {fields.get('warc-record-id')}")
    return fields, payload, whole


def _name(row: int, key: object) -> str:
    return f"urn:page:{row}" + ("" if key is None else f":{quote(str(key), safe='')}")


def _key(name: str | None) -> str | None:
    parts = (name or "").strip("<>").split(":")
    return unquote(parts[3]) if len(parts) > 3 else None


def write_archives(pages: DataFrame, folder: str, payload: str = "html", key: str = "page_id", url: str = "url",
                   date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` into archives under ``folder``; ``path, records`` of each archive.

    Of rows whose payloads are equal and have at least ``least`` bytes, the
    one with the smallest ``key`` holds the payload and the others revisit it.
    A NULL payload is empty. Archives have names of their own for every
    attempt, and only those in the result count: what a lost executor left
    behind is never read. ``folder`` is a path or URI that every executor
    reaches, such as one of HDFS or an object store that Arrow supports.
    """
    rows = numbered(pages, "pages")
    content = F.coalesce(F.col(f"doc.{payload}").cast("string"), F.lit(""))
    place = F.struct(F.col(f"doc.{key}").isNull().alias("last"), F.col(f"doc.{key}").alias("key"), "row")
    same = rows.select(F.sha1(content).alias("sha"), F.octet_length(content).alias("size"), place.alias("place"))
    firsts = stored(same.where(F.col("size") >= least).groupBy("sha").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("sha", "first"), "repeated-payloads")
    columns = rows.select("row", F.col(f"doc.{key}").alias("key"), F.col(f"doc.{url}").cast("string").alias("url"),
                          content.alias("payload"), F.sha1(content).alias("sha"))
    ready = columns.join(firsts, "sha", "left").select(
        "row", "key", "url", "payload", F.when(F.col("first.row") != F.col("row"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, out, count = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row, own, address, text, first in zip(*batch.columns):
                first = first.as_py()
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(_name(row.as_py(), own.as_py()), address.as_py(), text.as_py().encode("utf-8", "surrogatepass"),
                                 first and _name(first["row"], first["key"]), date))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(ready.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all archives in ``archives(path)``, each read from front to back and verified.

    Columns: ``key`` (as text), ``url, payload_bytes, payload_digest,
    record_type, refers_to`` (key of the record that holds the payload), and
    on request ``payload``, which revisits don't have.
    """
    schema = ("key string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
              + ", payload binary" * with_payload)
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for fields, payload, whole in map(parse, members(stream)):
                    rows.append((_key(fields["warc-record-id"]), fields.get("warc-target-uri"), whole,
                                 fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                                 _key(fields.get("warc-refers-to")), payload if fields["warc-type"] == "response" else None))
                    size += len(payload) * with_payload + 200
                    if size > 16 << 20:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)  # as many tasks as archives


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    pages = read_table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, run_folder(spark, "warc")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))
