"""Web archives: WARC records packed in ZIP files that are read by ranges.

An archive is a ZIP file whose members are stored, not deflated: the WARC file
``archive/data.warc.gz``, each record a gzip member of its own, and the index
``indexes/index.jsonl`` with every record's place.  A reader parses the ZIP
directory at the end of the file (in its ZIP64 form where sizes or counts need
it), finds the members, and reads just the bytes of the records it wants;
nothing is extracted.

A page whose payload another page already holds is stored as a revisit record:
headers and the payload's digest, without the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import shared_folder, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of records after which a writer starts another archive, and bytes a reader fetches at a time.
ARCHIVE_BYTES, RANGE_BYTES = 64 << 20, 4 << 20
#: Shorter payloads are always stored in full.
SHORTEST_REVISITED = 100
_DATE = "2000-01-01T00:00:00Z"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI; a plain path is local."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """(first byte, length) of every stored member of a ZIP file, from its central directory."""
    tail = min(size, 22 + 65535 + 20)
    file.seek(size - tail)
    end = file.read(tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", end, at + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        if at < 20 or end[at - 20 : at - 16] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator where one is needed")
        file.seek(struct.unpack_from("<Q", end, at - 12)[0])
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("no ZIP64 end of central directory")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    file.seek(start)
    directory = file.read(length)
    members, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the 64-bit values of those fields that are full, in this order
                long = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(long) if full == 0xFFFFFFFF else full
                packed = next(long) if packed == 0xFFFFFFFF else packed
                header = next(long) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        if method == 0 and not name.endswith("/"):
            file.seek(header + 26)
            n_name_here, n_extra_here = struct.unpack("<HH", file.read(4))
            members[name] = header + 30 + n_name_here + n_extra_here, packed
        at += 46 + n_name + n_extra + n_comment
    return members


def _record(page: dict) -> bytes:
    """One WARC record; a revisit carries the HTTP header with the payload's length, but no payload."""
    payload = page["html"] or b""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    block = http if revisit else http + payload
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(data: bytes) -> dict:
    """page_id, record_type, refers_to, payload digest and length, and the payload itself (None in a revisit)."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))

    def page(name: str) -> int | None:
        number = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload of record {headers['WARC-Record-ID']}")
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": headers["WARC-Target-URI"],
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns path, size and records of each.

    Of pages with equal payloads of at least 100 bytes the one with the
    smallest page_id holds the payload and the others revisit it.  A NULL html
    is an empty payload.  A page without page_id never holds a payload for
    others; rows repeating that smallest page_id are stored in full.  Only
    archives named in the result are complete: a task that was repeated may
    leave others behind.
    """
    own = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    own = own.withColumn("digest", F.sha2("html", 256))
    long = own.select("page_id", "digest").where(F.octet_length("html") >= SHORTEST_REVISITED)
    shared = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    placed = own.join(shared.select("digest", "first"), "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    placed = placed.select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                for member, content in ((DATA, data.getvalue()), (INDEX, "\n".join(map(json.dumps, index)).encode())):
                    archive.writestr(member, content)
            size = system.get_file_info(f"{root}/{name}").size
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size], "records": [len(index)]})

        for batch in batches:
            for i in range(batch.num_rows):
                record = _record({c: batch.column(c)[i].as_py() for c in batch.schema.names})
                index.append([data.tell(), len(record)])
                data.write(record)
                if data.tell() >= ARCHIVE_BYTES:
                    yield close()
                    data, index = io.BytesIO(), []
        if index:
            yield close()

    return stored(placed.mapInArrow(run, "path string, size bigint, records bigint"), "archives")


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
)
_DDL = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives (path, size): page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    Payloads are checked against their digests; a revisit's is NULL.  With
    ``payloads=False`` the payload column is left out.
    """
    schema = _RECORD if payloads else _RECORD.remove(len(_RECORD) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("size").to_pylist()):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    members = zip_members(file, size)
                    start, length = members[INDEX]
                    places = [json.loads(line) for line in file.read_at(length, start).decode().split("\n") if line]
                    first = members[DATA][0]
                    while places:
                        n = 1
                        while n < len(places) and places[n][0] + places[n][1] - places[0][0] <= RANGE_BYTES:
                            n += 1
                        near, places = places[:n], places[n:]
                        begin = near[0][0]
                        data = file.read_at(near[-1][0] + near[-1][1] - begin, first + begin)
                        rows = [parse_record(data[a - begin : a - begin + size_]) for a, size_ in near]
                        yield pa.RecordBatch.from_pylist([{f: r[f] for f in schema.names} for r in rows], schema=schema)

    spread = archives.select("path", "size").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, _DDL if payloads else _DDL.removesuffix(", payload binary"))


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and list the records read back from it."""
    return read_archives(write_archives(pages, shared_folder(pages, "web-archives")), payloads=False)
