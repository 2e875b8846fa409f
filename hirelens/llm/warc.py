"""Write web pages as WARC archives and read archives back, one record at a time.

Each record is a gzip member of its own. The reader inflates archives piece by
piece, frames each record by its content length and checks its digests, so the
largest record, not the archive, sets the memory it needs.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import saved
from hirelens.sources.workspace import new_run_dir

ARCHIVE_BYTES = 1 << 30
PIECE_BYTES = 1 << 16
READ_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(pairs: dict[str, str | None]) -> bytes:
    clean = {name: " ".join(value.split()) for name, value in pairs.items() if value}
    return "".join(f"{name}: {value}\r\n" for name, value in clean.items()).encode() + b"\r\n"


def record_bytes(
    record_id: str, date: str, uri: str | None, payload: bytes, refers_to: str | None
) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}
    )
    block = http if refers_to else http + payload
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = b"WARC/1.1\r\n" + _lines(
        {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri or "about:blank",
            "WARC-Refers-To": refers_to and f"<{refers_to}>",
            "WARC-Profile": refers_to and profile,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
    )
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, inflated piece by piece."""
    piece = stream.read(PIECE_BYTES)
    while piece:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(piece))
            piece = member.unused_data if member.eof else stream.read(PIECE_BYTES)
        piece = piece or stream.read(PIECE_BYTES)
        yield b"".join(parts)


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes


def matches_digest(data: bytes, stated: str) -> bool:
    """Whether data has a stated digest such as sha1:... or sha256:..., in base32 or hexadecimal.

    Algorithms that Python lacks are taken on trust.
    """
    name, _, value = stated.partition(":")
    name = name.lower().replace("-", "")
    if name not in hashlib.algorithms_guaranteed or name.startswith("shake"):
        return True
    digest = hashlib.new(name, data).digest()
    return value.lower().rstrip("=") in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order; a wrong length or block digest is an error."""
    for content in _members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = head.decode(errors="replace").split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        length = int(headers["content-length"])
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is not framed by its length")
        block = rest[:length]
        stated = headers.get("warc-block-digest")
        if stated and not matches_digest(block, stated):
            raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
        yield Record(headers, block)


def _page(record: Record) -> dict | None:
    """The fields of a response or revisit; None for records of other kinds.

    A revisit's payload is with the record it refers to. A response that is not
    HTTP is its own payload. Without a stated payload digest, or with a payload
    that was cut off when it was archived, nothing is checked.
    """
    headers = record.headers
    revisit = headers["warc-type"] == "revisit"
    if not revisit and headers["warc-type"] != "response":
        return None
    http, _, payload = record.block.partition(b"\r\n\r\n")
    if not http.startswith(b"HTTP/"):
        http, payload = b"", record.block
    told = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in http.decode("latin-1").split("\r\n"))}
    stated = headers.get("warc-payload-digest")
    if not revisit and stated and "warc-truncated" not in headers and not matches_digest(payload, stated):
        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    size = told.get("content-length", "") if revisit else str(len(payload))
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "refers_to": headers["warc-refers-to"].strip("<>") if revisit and "warc-refers-to" in headers else None,
        "target_uri": headers.get("warc-target-uri"),
        "payload_bytes": int(size) if size.isdigit() else None,
        "payload_digest": (stated or "").rpartition(":")[2] or None if revisit else sha1_base32(payload),
        "payload": None if revisit else payload,
    }


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write records and return the archives written: columns path, records, bytes.

    records: record_id, uri, payload (text; null is empty) and refers_to (null
    for responses). Each task writes archives of about ARCHIVE_BYTES under names
    of its own; only those of tasks that succeeded are listed, so a repeated
    task adds no record twice. An empty table gives no archive.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        store.create_dir(root)
        out, written = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                    written.append([path, 0, 0])
                data = record_bytes(row.record_id, date, row.uri, (row.payload or "").encode(), row.refers_to)
                out.write(data)
                written[-1][1:] = written[-1][1] + 1, written[-1][2] + len(data)
                if written[-1][2] >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame(written, columns=["path", "records", "bytes"])

    fields = records.select("record_id", "uri", "payload", "refers_to")
    return saved(fields.mapInPandas(write, "path string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every response and revisit of the archives whose path is listed, with its payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(path, compression=None) as stream:
                    pages, size = [], 0
                    for record in read_records(stream):
                        if page := _page(record):
                            pages.append(page)
                            size += len(record.block)
                        if size > 1 << 24 or len(pages) == 10_000:
                            yield pd.DataFrame(pages)
                            pages, size = [], 0
                    if pages:
                        yield pd.DataFrame(pages)

    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInPandas(read, READ_SCHEMA)


def archive_pages(
    pages: DataFrame, id_column: str, uri_column: str, payload_column: str, date: str
) -> DataFrame:
    """Archive pages, each distinct payload once, and read all records back.

    Of pages with equal payloads that with the largest id is the response and
    the others revisit it. Returns the columns of read_archives, with page_id and
    refers_to as page ids. A null payload is empty and a null address about:blank. Rows
    that repeat the largest id are all responses; a null id comes back null.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(uri_column).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    repeated = saved(
        rows.groupBy("content").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"),
        "repeated_payloads",
    )
    name = "urn:page:"
    marked = rows.join(repeated, "content", "left").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "uri",
        "payload",
        F.when(
            F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")),
            F.concat(F.lit(name), F.col("first")),
        ).alias("refers_to"),
    )
    folder = new_run_dir(pages.sparkSession, "warc")
    read = read_archives(write_archives(marked, folder, date), folder)
    number = F.substring_index("record_id", ":", -1)
    return read.select(
        F.when(number != "", number.cast("long")).alias("page_id"),
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
        *[name for name in read.columns if name not in ("record_id", "refers_to")],
    )
