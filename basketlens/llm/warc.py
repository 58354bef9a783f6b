"""Write web pages as WARC archives and read them back.

Every record is a gzip member of its own, so a reader can work through an
archive in one pass with little memory: it inflates member by member, takes
as many bytes as the record's content length says, and checks the digests.
Pages whose content another page already has become revisit records, which
name that page and hold no content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import shared_folder, stored

#: Bytes read from an archive at once.
CHUNK = 1 << 16
#: Records handed to Spark at once.
BATCH = 256
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One page as a gzip member that holds a whole WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Payload-Digest: {_digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%:/?#[]@!$&()*+,;=~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to is not None else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Block-Digest: {_digest(block)}", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Inflate an archive one gzip member at a time."""
    data = stream.read(CHUNK)
    while data:
        unzip, out = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not data:
                raise EOFError("the archive ends inside a record")
            out.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else stream.read(CHUNK)
        yield b"".join(out)
        data = data or stream.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    return int(m[1]) if urn and (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn)) else None


def parse(data: bytes) -> dict:
    """Take a record apart and check its length and digests; a damaged one raises ValueError."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = _fields(head)
    length = int(named["content-length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n" or _digest(block) != named["warc-block-digest"]:
        raise ValueError(f"record {named.get('warc-record-id')} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    response = named["warc-type"] == "response"
    if response and _digest(payload) != named["warc-payload-digest"]:
        raise ValueError(f"the payload of record {named.get('warc-record-id')} is damaged")
    return {"page_id": _page(named["warc-record-id"]), "url": named.get("warc-target-uri"), "record_type": named["warc-type"], "refers_to": _page(named.get("warc-refers-to")),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": base64.b32decode(named["warc-payload-digest"][5:]).hex(), "payload": payload if response else None}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _writer(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own for every attempt: archives of lost attempts are in no manifest.
        store, top = _open(folder)
        store.create_dir(top)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                    out.write(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["path", "records"])
    return run


def write_archives(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns their manifest (path, records).

    Of pages with equal content of at least ``least_bytes`` bytes, the one with
    the largest page_id is written in full and the others refer to it. Null
    html is empty content. A null page_id or url is left out of the record.
    Rows that repeat a page_id with equal content are each written in full if
    it is the largest. Each partition becomes one archive in the checkpoint
    directory.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    first = pages.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("digest is not null and n > 1").drop("n")
    pages = pages.join(first, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> first, null, first)"))
    folder = shared_folder(pages.sparkSession, "warc")
    return stored(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(_writer(folder), "path string, records long"), "warc-manifest")


def _reader(content: bool) -> Callable:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = _open(path)
                with store.open_input_stream(at, compression=None) as stream:
                    for data in members(stream):
                        rows.append(parse(data) | ({} if content else {"payload": None}))
                        if len(rows) == BATCH:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)
    return run


def read_archives(manifest: DataFrame, content: bool = True) -> DataFrame:
    """All records of the archives in ``manifest`` (path): ids, type, size, SHA-1 in hex and, if asked for, the content.

    Size and digest are those of the full content, also for revisits, whose
    ``payload`` is null and whose ``refers_to`` names the page that has it.
    """
    spark = manifest.sparkSession
    paths = manifest.select("path").repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    return paths.mapInArrow(_reader(content), RECORDS)
