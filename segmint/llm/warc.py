"""WARC archives: writing, normalising to one gzip member per record, reading back.

Archives are rows of ``path`` and ``content``, the shape in which Spark's
``binaryFile`` source reads files.  Crawlers often gzip a whole file as one
stream, which can only be read from its start.  The normaliser inflates such a
stream once, piece by piece, compresses every record as a member of its own and
writes an index of the members' offsets beside it, so that any record can be read
alone.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import slices
from segmint.session import ship_package

GZIP = 31
LEVEL = 3
PIECE = 1 << 20
ARCHIVE_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = pa.struct([("record_id", pa.string()), ("type", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def mark_revisits(pages: DataFrame, smallest_payload: int = 100) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``: among equal payloads
    of at least ``smallest_payload`` bytes, the smallest page id, null for that page itself."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    first = (pages.select("page_id", html.alias("payload")).filter(F.octet_length("payload") >= smallest_payload)
             .groupBy(F.sha2("payload", 256).alias("digest")).agg(F.min("page_id").alias("first")))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the response's HTTP head but not its payload."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is None:
        body += payload
    else:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields.append(("Content-Length", str(len(body))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives (``path``, ``content``) with a record for every row of ``mark_revisits``,
    each archive gzipped as one stream."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, parts, size, named = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), [], 0, hashlib.sha256()

        def archive() -> pa.RecordBatch:
            parts.append(packer.flush())
            return pa.record_batch({"path": [f"pages-{named.hexdigest()[:24]}.warc.gz"], "content": [b"".join(parts)]})

        for part in slices(batches, "payload"):
            for row in zip(*(part.column(name).to_pylist() for name in ("page_id", "url", "payload", "digest", "refers_to")),
                           strict=True):
                record = _record(*row, date)
                named.update(f"{row[0]} {row[3]}\n".encode())
                parts.append(packer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    packer, parts, size, named = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), [], 0, hashlib.sha256()
        if size:
            yield archive()

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "path string, content binary")


def inflate(content: bytes) -> Iterator[bytes]:
    """The inflated bytes of a gzip file of one or more members, in pieces."""
    while content:
        stream = zlib.decompressobj(GZIP)
        piece = stream.decompress(content, PIECE)
        while piece or stream.unconsumed_tail:
            yield piece
            piece = stream.decompress(stream.unconsumed_tail, PIECE)
        if not stream.eof:
            raise ValueError("the archive ends inside a gzip stream")
        content = stream.unused_data


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's fields and its bytes, from a stream of inflated pieces."""
    held = bytearray()
    head_end, size, fields = -1, 0, {}
    for piece in pieces:
        seen = max(0, len(held) - 3)
        held += piece
        while True:
            if head_end < 0:
                head_end = held.find(b"\r\n\r\n", seen)
                if head_end < 0:
                    break
                if not held.startswith(b"WARC/"):
                    raise ValueError("a record does not begin with its version")
                fields = fields_of(bytes(held[:head_end]))
                size = head_end + 4 + int(fields["content-length"]) + 4
            if len(held) < size:
                break
            yield fields, bytes(held[:size])
            del held[:size]
            head_end, seen = -1, 0
    if held:
        raise ValueError("the archive ends inside a record")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """``path``, ``content`` (one gzip member per record), ``index`` (``record_id``,
    ``type``, ``offset`` and ``length`` of each member) and ``error``.

    A damaged archive keeps the records before the damage and says what is wrong in
    ``error``, which is null otherwise.  Null or empty content has no records.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                out, index, error = bytearray(), [], None
                try:
                    for fields, record in split_records(inflate(content.as_py() or b"")):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        index.append({"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
                                      "offset": len(out), "length": len(member)})
                        out += member
                except (ValueError, KeyError, zlib.error) as problem:
                    error = str(problem)
                yield pa.record_batch({"path": [path.as_py()], "content": [bytes(out)],
                                       "index": pa.array([index], pa.list_(_ENTRY)), "error": pa.array([error], pa.string())})

    return archives.select("path", "content").mapInArrow(
        run, "path string, content binary, index array<struct<record_id:string,type:string,offset:bigint,length:bigint>>, "
             "error string")


def read_pages(archives: DataFrame) -> DataFrame:
    """One row per page record of normalised archives, each read by its index entry:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    A response's length and digest are taken from the payload itself, a revisit's from
    its header and the HTTP head that it keeps.
    """
    ship_package(archives.sparkSession)

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, index in zip(batch.column("content"), batch.column("index").to_pylist(), strict=True):
                members, rows = memoryview(content.as_buffer()), []
                for entry in index:
                    record = zlib.decompress(members[entry["offset"]:entry["offset"] + entry["length"]], GZIP)
                    head, _, body = record.partition(b"\r\n\r\n")
                    fields = fields_of(head)
                    http, _, payload = body[:-4].partition(b"\r\n\r\n")
                    if fields["warc-type"] == "response":
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    else:
                        size = int(fields_of(http)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    rows.append((page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                 page(fields.get("warc-refers-to"))))
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)],
                                          ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("content", "index").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
