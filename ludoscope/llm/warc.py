"""Web archives: write crawled pages as WARC files and make them seekable.

A crawler often leaves a WARC file as one gzip stream, which can only be read
from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own and leaves an index of member offsets beside
the archive, so that later readers can seek.  While it rewrites, pages whose
payload another page already holds become ``revisit`` records.

Tasks write through the file system that the folder's address names, to file
names no other attempt uses.  What a task wrote is only known through the rows
it returns, which are checkpointed: files of lost or repeated attempts are
never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.llm.files import open_file
from ludoscope.session import ensure_checkpoint_dir, ship_package

_CHUNK = 1 << 20
_INFLATED = 4 << 20  # most bytes to inflate at a time
_LEVEL = 3
_GZIP = 31  # zlib's window setting for gzip headers


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(lines: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines), "", ""]).encode()


def build_record(kind: str, record_id: str, url: str | None, date: str, digest: str,
                 payload_bytes: int, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the length of the full payload."""
    http = _head([("Content-Type", "text/html; charset=utf-8"),
                  ("Content-Length", str(payload_bytes))], "HTTP/1.1 200 OK")
    block = http + (payload if kind == "response" else b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{record_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if kind == "revisit":
        fields += [("WARC-Profile",
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return _head(fields, "WARC/1.1") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (HTTP fields under ``http:``) and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    pairs = [line.partition(": ") for line in head.decode().split("\r\n")[1:]]
    fields = {k.lower(): v for k, _, v in pairs}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    for line in http.decode("latin-1").split("\r\n")[1:]:
        name, _, value = line.partition(": ")
        fields["http:" + name.lower()] = value
    return fields, payload


def inflate_records(stream) -> Iterator[bytes]:
    """Records of a gzip file, whole-file stream or member by member, inflated once in order.

    Holds one record and ``_INFLATED`` bytes at most.  A file that ends within a gzip member or
    a record is an error.
    """
    inflater, held, need, begun = zlib.decompressobj(_GZIP), bytearray(), None, False
    while raw := stream.read(_CHUNK):
        piece = b""
        while raw or len(piece) == _INFLATED:
            piece = inflater.decompress(raw, _INFLATED)
            held += piece
            begun = not inflater.eof and (begun or bool(raw))
            raw = inflater.unconsumed_tail
            if inflater.eof:
                raw = inflater.unused_data
                inflater = zlib.decompressobj(_GZIP)
            while True:
                if need is None:
                    end = held.find(b"\r\n\r\n")
                    if end < 0:
                        break
                    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", held[:end])
                    need = end + 4 + int(length[1]) + 4
                if len(held) < need:
                    break
                yield bytes(held[:need])
                del held[:need]
                need = None
    if begun or held:
        raise EOFError("the archive ends within a record")


def write_monolithic(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
                     key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Write each partition of ``pages`` as one gzip stream of response records.

    Returns ``file, record, page_id, payload_bytes, payload_digest`` for every
    page, checkpointed.  A null body is an empty payload; a null url leaves the
    address out.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)

    def write(batches):
        out, path, n = None, f"{folder}/crawl-{uuid.uuid4().hex}.warc.gz", 0
        pack = zlib.compressobj(_LEVEL, wbits=_GZIP)
        for batch in batches:
            out = out or open_file(path, "w")
            rows = []
            for page, address, html in zip(batch["page"], batch["url"], batch["html"]):
                payload = (html or "").encode()
                page = None if page is None else int(page)
                digest = payload_digest(payload)
                out.write(pack.compress(build_record(
                    "response", str(page), address, date, digest, len(payload), payload)))
                rows.append((path, n, page, len(payload), digest))
                n += 1
            yield pd.DataFrame(rows, columns=["file", "record", "page_id", "payload_bytes",
                                              "payload_digest"]).astype({"page_id": "Int64"})
        if out:
            out.write(pack.flush())
            out.close()

    return (pages.select(F.col(key).cast("string").alias("page"), F.col(url).alias("url"),
                         F.col(body).alias("html"))
            .mapInPandas(write, "file string, record long, page_id long, payload_bytes long, "
                                "payload_digest string").checkpoint())


def find_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``file, revisits``: which records of a file repeat a payload, and which page keeps it.

    Of equal payloads of at least ``least_bytes`` the page with the largest id
    keeps the content.  A page with a null id never keeps it unless all are null.
    """
    long_enough = records.where(F.col("payload_bytes") >= least_bytes)
    kept = (long_enough.groupBy("payload_digest")
            .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
            .where("copies > 1 and keeper is not null"))
    return (long_enough.join(kept, "payload_digest")
            .where(~F.col("page_id").eqNullSafe(F.col("keeper")))
            .groupBy("file").agg(F.collect_list(F.struct("record", "keeper")).alias("revisits")))


def normalise(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Rewrite the archives named in ``records`` with one gzip member for each record.

    Each new archive gets a sidecar ``.idx`` of JSON lines with the offset and
    length of every member.  Returns ``file, index, records``, checkpointed.
    """
    def rewrite(batches):
        for batch in batches:
            rows = []
            for path, again in zip(batch["file"], batch["revisits"]):
                keepers = {} if again is None else {r["record"]: r["keeper"] for r in again}
                target = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.warc.gz"
                offset, n = 0, 0
                with open_file(path, "r") as source, open_file(target, "w") as out, \
                        open_file(f"{target}.idx", "w") as index:
                    for n, record in enumerate(inflate_records(source), 1):
                        if n - 1 in keepers:
                            fields, payload = parse_record(record)
                            record = build_record(
                                "revisit", fields["warc-record-id"][10:-1],
                                fields.get("warc-target-uri"), fields["warc-date"],
                                fields["warc-payload-digest"].removeprefix("sha1:"),
                                len(payload), b"", str(keepers[n - 1]))
                        pack = zlib.compressobj(_LEVEL, wbits=_GZIP)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member)})
                                    .encode() + b"\n")
                        offset += len(member)
                rows.append((target, f"{target}.idx", n))
            yield pd.DataFrame(rows, columns=["file", "index", "records"])

    files = records.select("file").distinct().join(revisits, "file", "left").checkpoint()
    files = files.repartition(max(1, files.count()), "file")  # a task for each archive
    return files.mapInPandas(rewrite, "file string, index string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their offset index.

    ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``; the
    digest of a response is taken from its payload again, and a wrong one is an error.
    """
    def read(batches):
        for batch in batches:
            for path, index in zip(batch["file"], batch["index"]):
                with open_file(index, "r") as lines:
                    members = [json.loads(x) for x in lines.read().splitlines()]
                with open_file(path, "r") as source:
                    for start in range(0, len(members), 256):
                        rows = []
                        for m in members[start:start + 256]:
                            source.seek(m["offset"])
                            fields, payload = parse_record(
                                zlib.decompress(source.read(m["length"]), wbits=_GZIP))
                            kind = fields["warc-type"]
                            digest = fields["warc-payload-digest"].removeprefix("sha1:")
                            if kind == "response" and payload_digest(payload) != digest:
                                raise ValueError(f"damaged record at {m['offset']} of {path}")
                            page, keeper = (None if x in (None, "None") else int(x) for x in (
                                fields["warc-record-id"][10:-1],
                                fields.get("warc-refers-to", "")[10:-1] or None))
                            rows.append((page, fields.get("warc-target-uri"), kind,
                                         int(fields["http:content-length"]), digest, keeper,
                                         payload if kind == "response" else None))
                        yield pd.DataFrame(rows, columns=[
                            "page_id", "url", "record_type", "payload_bytes", "payload_digest",
                            "refers_to", "payload"]).astype(
                                {"page_id": "Int64", "refers_to": "Int64"})

    ship_package(archives.sparkSession)
    return archives.repartition(max(1, archives.count()), "file").mapInPandas(
        read, "page_id long, url string, record_type string, payload_bytes long, "
              "payload_digest string, refers_to long, payload binary")
