"""WARC records in ZIP packages: written in parallel, read back by byte ranges.

A package is a ZIP archive whose members are stored as they are:
``archive/data.warc.gz`` has a gzip member per record, and ``indexes/index.jsonl``
tells where each record lies.  So a record can be read with one range request
and nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import shuffle_partitions, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
WIDE = 0xFFFFFFFF


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@dataclass
class Member:
    """A member of a ZIP archive: its header's offset, its stored size and how it is compressed (0: not)."""

    header: int
    size: int
    method: int


def _read(source, at: int, size: int) -> bytes:
    source.seek(at)
    return source.read(size)


def zip_members(source) -> dict[str, Member]:
    """All members by name, from the central directory alone, in its plain or its ZIP64 form."""
    total = source.size()
    tail = _read(source, max(0, total - 65557), 65557)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    count, size, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == count or WIDE in (size, at):
        where = max(0, total - 65557) + end - 20
        mark, _, place, _ = struct.unpack("<4sIQI", _read(source, where, 20))
        if mark == b"PK\x06\x07":
            count, size, at = struct.unpack("<QQQ", _read(source, place + 32, 24))
    found, entries = {}, _read(source, at, size)
    place = 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", entries, place + 8)
        packed, full, name, extra, note = struct.unpack_from("<IIHHH", entries, place + 20)
        header, = struct.unpack_from("<I", entries, place + 42)
        text = entries[place + 46:place + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        field, place = place + 46 + name, place + 46 + name + extra + note
        while field < place - note:
            kind, length = struct.unpack_from("<HH", entries, field)
            if kind == 1:
                # Only the numbers that don't fit their own place are here, in this order.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", entries, field + 4))
                full = next(wide) if full == WIDE else full
                packed = next(wide) if packed == WIDE else packed
                header = next(wide) if header == WIDE else header
            field += 4 + length
        found[text] = Member(header, packed, method)
    return found


def member_start(source, member: Member) -> int:
    """Where a stored member's own bytes begin."""
    if member.method:
        raise ValueError("only members that are stored uncompressed can be read by range")
    name, extra = struct.unpack("<HH", _read(source, member.header + 26, 4))
    return member.header + 30 + name + extra


def record(kind: str, own: str, refers_to: str | None, url: str | None, date: str, digest: str, payload: bytes,
           size: int) -> bytes:
    """One WARC record; ``size`` is the full payload's, which a revisit leaves out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{own}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's fields; the payload is None for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its size and digest")
    name = lambda x: x and x.removeprefix("<urn:page:").removesuffix(">")
    return {"own": name(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": name(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


def write_packages(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, a package per task.

    Of pages with the same payload of at least ``least`` bytes, that with the
    largest ``page_id`` is a response and the others revisit it; all others are
    responses.  Null html is an empty payload.  Returns the packages' ``path``;
    a task that is run again writes another file, which only counts if the
    table has it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns({
        "digest": F.sha1("payload"), "size": F.octet_length("payload")})
    # Only ids and digests are grouped, so a page that is everywhere doesn't bring its payloads together.
    brief = pages.where(F.col("size") >= least).select("page_id", "digest").distinct()
    latest = brief.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    brief = brief.join(latest, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    same = pages["page_id"].eqNullSafe(brief["page_id"]) & (pages["digest"] == brief["digest"])
    rows = pages.join(brief, same, "left").select(pages["*"], "refers_to").withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(f"{folder}/{uuid.uuid4().hex}.wacz")
        store.create_dir(place.rpartition("/")[0])
        index, at = [], 0
        with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for x in batch.to_pylist():
                        kind = "response" if x["refers_to"] is None else "revisit"
                        body = gzip.compress(record(kind, x["page_id"], x["refers_to"], x["url"], date, x["digest"],
                                                    x["payload"] or b"", x["size"]), mtime=0)
                        data.write(body)
                        index.append(json.dumps({"id": x["page_id"], "offset": at, "length": len(body)}))
                        at += len(body)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{place.rpartition('/')[2]}"]})

    return stored(rows.mapInArrow(write, "path string"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``, with their payloads.

    A first step reads directories and indexes only; the records it finds are
    then dealt out and read by range, so a large package is read by many tasks.
    """

    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = file_system(path)
                with store.open_input_file(place) as source:
                    members = zip_members(source)
                    begin = member_start(source, members[DATA])
                    index = _read(source, member_start(source, members[INDEX]), members[INDEX].size)
                found = [json.loads(x) for x in index.decode().splitlines()]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(found), pa.string()), "at": pa.array([begin + x["offset"] for x in found], pa.int64()),
                    "size": pa.array([x["length"] for x in found], pa.int64())})

    names = ("own", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())

    def read(batches):
        path, source = None, None
        for batch in batches:
            for begin in range(0, len(batch), 512):
                rows = []
                for x in batch.slice(begin, 512).to_pylist():
                    if x["path"] != path:
                        path = x["path"]
                        store, place = file_system(path)
                        source = store.open_input_file(place)
                    rows.append(parse_record(gzip.decompress(_read(source, x["at"], x["size"]))))
                yield pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)})

    parts = shuffle_partitions(packages.sparkSession)
    return packages.mapInArrow(locate, "path string, at long, size long").repartitionByRange(
        parts, "path", "at").sortWithinPartitions("path", "at").mapInArrow(
        read, "own string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
