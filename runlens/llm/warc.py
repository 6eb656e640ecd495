"""Pages as WARC archives: a writer that stores repeated payloads once, and a sequential reader.

Each record is a gzip member of its own. The reader goes through an archive in
one pass: it decompresses piece by piece, frames records by their content
length, hashes payloads as they stream by and compares them with the recorded
digest, so its memory does not depend on the size of a record or archive.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import written
from runlens.plans.workspace import fresh_workspace

REVISIT_BYTES = 100
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def open_file(uri: str, mode: str) -> BinaryIO:
    """A file of any store that Arrow knows, for reading ("r") or writing ("w")."""
    fs, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))
    if mode == "r":
        return fs.open_input_stream(path, buffer_size=READ_BYTES)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    return fs.open_output_stream(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit of another page's response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("Refers-To-Page-ID", str(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream in order, each as an iterator of decompressed pieces."""
    data = stream.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal data
        unzip = zlib.decompressobj(wbits=31)
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            yield unzip.decompress(data, READ_BYTES)
            data = unzip.unconsumed_tail or unzip.unused_data or stream.read(READ_BYTES)

    while data:
        member = pieces()
        yield member
        for _ in member:  # what the caller left unread
            pass


def _head(pieces: Iterator[bytes], rest: bytes) -> tuple[str, dict[str, str], int, bytes]:
    """First line, fields in lower case, length with the blank line, and the bytes after it."""
    while b"\r\n\r\n" not in rest:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record ends within its header")
        rest += piece
    head, _, rest = rest.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    return first, {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, len(head) + 4, rest


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[tuple]:
    """Rows of RECORDS, in the order of the archive. Damaged records raise ValueError."""
    for member in members(stream):
        version, fields, _, rest = _head(member, b"")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        _, http, http_bytes, body = _head(member, rest)
        left = int(fields["content-length"]) - http_bytes
        sha, kept = hashlib.sha256(), []
        while left:
            if not body:
                body = next(member, None)
                if body is None:
                    raise ValueError("a record is shorter than its content length")
            part, body = body[:left], body[left:]
            left -= len(part)
            sha.update(part)
            if with_payload:
                kept.append(part)
        if body + b"".join(member) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
        if not revisit and sha.hexdigest() != digest:
            raise ValueError(f"payload digest {sha.hexdigest()} differs from the recorded {digest}")
        number = lambda name: int(fields[name]) if name in fields else None
        yield (number("page-id"), fields.get("warc-target-uri"), fields["warc-type"], number("refers-to-page-id"),
               int(http["content-length"]), digest, b"".join(kept) if with_payload and not revisit else None)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one record per page; returns the archives as ``path, records``.

    ``pages`` has ``page_id, url, html``; other columns are ignored, and a null
    html is an empty payload. Among equal payloads of at least REVISIT_BYTES the
    page with the smallest id is the response and the others revisit it; pages
    without an id are never revisited, so they are responses if no page with an
    id shares their payload. Of rows that repeat an id and its payload, one is
    the response. Every attempt of a task writes a file of its own, and only
    those of successful attempts are listed.
    """
    folder = folder or fresh_workspace(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html, 256)
    same_page = F.concat_ws(":", digest, F.col("page_id").cast("string"))
    keyed = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"), same_page.alias("page"))
    sums = keyed.filter(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest", "page")
    shared = sums.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")) \
        .filter("n > 1 AND first_id IS NOT NULL").drop("n")
    repeats = sums.join(shared, "digest").select("page", "first_id").distinct()
    # Rows that repeat a page meet in one task, and the join needs no other exchange of the pages.
    rows = keyed.repartition("page").join(repeats, "page", "left").select("page_id", "url", "html", "digest", "first_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, count, responses = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, set()
        whole = lambda x: None if pd.isna(x) else int(x)
        out = None
        for batch in batches:
            for page_id, url, text, digest, first_id in batch.itertuples(index=False):
                out = out or open_file(path, "w")
                page_id, first_id = whole(page_id), whole(first_id)
                if first_id is not None and first_id == page_id and (page_id, digest) not in responses:
                    responses.add((page_id, digest))
                    first_id = None
                out.write(record(page_id, url, text.encode(), digest, first_id))
                count += 1
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return written(rows.mapInPandas(write, "path string, records long"), "warc-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the column ``path`` lists, with the columns of RECORDS.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose own payload is null.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            with open_file(path, "r") as stream:
                rows, held = [], 0
                for row in read_records(stream, with_payload):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held > 16 * READ_BYTES:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)
