"""Web pages in WARC archives: a writer, and a reader that goes through a file from front to back.

Every record is a gzip member of its own. A page whose payload another page holds too becomes a revisit
record, which keeps the length and the digest of the payload but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import IO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.files import read_files, write_files
from feedlang.llm.words import pieces

REVISIT_BYTES = 1000
"""Payloads of fewer bytes are always stored."""

_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record: its WARC headers and HTTP headers by lower-case name, and its payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(fields: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode() + b"\r\n"


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str, level: int = 6) -> bytes:
    """One gzip member with the page as a response, or as a revisit of the record ``refers_to``.

    Characters that a header can't hold are percent-encoded in the URL; a null URL is left out.
    """
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (b"" if refers_to else payload)
    fields: dict[str, object] = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE}
    fields |= {
        "WARC-Date": date,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + _lines(fields) + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _members(stream: IO[bytes]) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``stream``, each as its decompressed chunks; read one to its end before the next."""
    left = stream.read(_CHUNK)
    while left:
        unpacker = zlib.decompressobj(wbits=31)

        def chunks(data: bytes = left, unpacker=unpacker) -> Iterator[bytes]:
            while not unpacker.eof:
                if not data:
                    raise ValueError("the archive ends within a record")
                yield unpacker.decompress(data, _CHUNK)
                data = unpacker.unconsumed_tail or (b"" if unpacker.eof else stream.read(_CHUNK))

        yield chunks()
        left = unpacker.unused_data or stream.read(_CHUNK)


def read_records(stream: IO[bytes]) -> Iterator[Record]:
    """Records of an archive in order; a wrong length or digest raises ValueError."""
    for chunks in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (chunk := next(chunks, None)) is None:
                raise ValueError("a record has no end of headers")
            data += chunk
        headers = _fields(bytes(data[:end]))
        block = data[end + 4 :]
        length = int(headers["content-length"])
        for chunk in chunks:
            block += chunk
            if len(block) > length + 4:
                break
        if len(block) != length + 4 or block[length:] != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')}: its length isn't the declared {length} bytes")
        block = bytes(block[:length])
        if _digest(block) != headers["warc-block-digest"]:
            raise ValueError(f"{headers.get('warc-record-id')}: its block doesn't match its digest")
        head, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and _digest(payload) != headers["warc-payload-digest"]:
            raise ValueError(f"{headers.get('warc-record-id')}: its payload doesn't match its digest")
        yield Record(headers, _fields(head), payload)


def write_archives(records: DataFrame, date: str | None = None) -> DataFrame:
    """Write ``records`` (record_id, url, payload, refers_to) to archives and return the list of files."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for piece in pieces(batches, "payload"):
            for row in piece.to_pylist():
                payload = (row["payload"] or "").encode()
                yield format_record(row["record_id"], row["url"], payload, row["refers_to"], date), 1

    return write_files(records.select("record_id", "url", "payload", "refers_to"), "archives", ".warc.gz", encode)


def read_archives(files: DataFrame) -> DataFrame:
    """Records of the listed archives. ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are those of
    the full payload; ``payload`` is null in revisits."""

    def decode(stream: IO[bytes], _: dict) -> Iterator[pa.RecordBatch]:
        for record in read_records(stream):
            revisit = record.headers["warc-type"] == "revisit"
            row = {
                "record_id": record.headers["warc-record-id"].strip("<>"),
                "record_type": record.headers["warc-type"],
                "refers_to": record.headers["warc-refers-to"].strip("<>") if revisit else None,
                "url": record.headers.get("warc-target-uri"),
                "payload_bytes": int(record.http["content-length"]),
                "payload_digest": base64.b32decode(record.headers["warc-payload-digest"].removeprefix("sha1:")).hex(),
                "payload": None if revisit else record.payload.decode(),
            }
            yield pa.RecordBatch.from_pylist([row], _RECORD_SCHEMA)

    return read_files(files, decode, ", ".join(f"{name} {kind}" for name, kind in _RECORD.items()))


_RECORD = {
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "url": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "string",
}
_RECORD_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _RECORD.items()])


def link_revisits(pages: DataFrame) -> DataFrame:
    """Records of ``pages`` (page_id, url, html), with ``refers_to`` where a page repeats another's payload.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest id keeps the payload.
    A null html is an empty payload.
    """
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    keepers = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "keeper")
    )
    refers_to = F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.concat(F.lit("urn:page:"), F.col("keeper").cast("string")))
    return rows.join(keepers, "digest", "left").select(record_id.alias("record_id"), "url", "payload", refers_to.alias("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold of each page but its payload."""

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len('urn:page:') + 1}) as bigint)")

    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(link_revisits(pages))).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
