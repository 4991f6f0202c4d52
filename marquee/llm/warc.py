"""Web archives (WARC 1.1) of pages, written and read in chunks.

A payload larger than a chunk is written as a segmented record: its first
chunk, then ``continuation`` records.  The reader streams an archive file and
yields a row for each chunk, with the length and SHA-1 of the payload up to
there; so neither side holds a whole payload besides the input row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, shared_path

#: Ends a header block, and every record: Spark's text files use it as their line separator.
BREAK = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1) and ``refers_to``: the largest ``page_id`` with the same payload, if that is another page.

    Payloads of fewer than ``least_bytes`` bytes refer to none; a null payload is
    empty.  Repeated rows of the largest id all stay whole.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.withColumn("html", payload).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (
        marked.where(F.octet_length("html") >= least_bytes)
        .groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("_first"), F.min("page_id").alias("_last"))
        .where("_first <> _last").drop("_last")
    )
    refers_to = F.when(F.col("_first") != F.col("page_id"), F.col("_first"))
    return marked.join(shared, marked["digest"] == shared["_digest"], "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to")
    )


def _record(kind: str, fields: list[tuple[str, object]], block: bytes) -> str:
    head = [("WARC-Type", kind), *((k, v) for k, v in fields if v is not None), ("Content-Length", len(block))]
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head)])
    return (lines.encode() + BREAK + block).decode()


def _urn(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def page_records(page_id: object, url: str | None, html: str, digest: str, refers_to: object, chunk: int) -> Iterator[str]:
    """The records of one page; chunks end between characters."""
    address = None if url is None else "".join(url.split())
    fields = [
        ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", [*fields, ("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", profile)], HTTP_HEAD + BREAK)
        return
    payload = memoryview(html.encode())
    start, number = 0, 1
    while True:
        end = min(start + chunk, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        split = end < len(payload) or number > 1
        if number == 1:
            segment = [("WARC-Segment-Number", 1)] if split else []
            yield _record("response", fields + segment, HTTP_HEAD + BREAK + bytes(payload[:end]))
        else:
            last = [("WARC-Segment-Total-Length", len(HTTP_HEAD + BREAK) + len(payload))] if end == len(payload) else []
            own = [("WARC-Record-ID", f"<urn:page:{page_id}:{number}>"), ("WARC-Date", fields[1][1])]
            segment = [("WARC-Segment-Origin-ID", _urn(page_id)), ("WARC-Segment-Number", number), *last]
            yield _record("continuation", own + segment, bytes(payload[start:end]))
        start, number = end, number + 1
        if start == len(payload):
            return


def write_archives(pages: DataFrame, path: str, chunk: int = 1_000_000) -> None:
    """Write pages marked by :func:`mark_revisits` to compressed archive files in the folder ``path``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                for record in page_records(*(c[i].as_py() for c in batch.columns), chunk):
                    held.append(record)
                    size += len(record)
                    if size >= 4 * chunk:
                        yield pa.record_batch([pa.array(held, pa.string())], names=["value"])
                        held, size = [], 0
            yield pa.record_batch([pa.array(held, pa.string())], names=["value"])

    pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(rows, "value string").write.text(
        path, compression="gzip", lineSep=BREAK.decode()
    )


class _Reader:
    """Puts the pieces of an archive, cut at every ``BREAK``, together into the chunks of its records."""

    def __init__(self, most: int = 1_000_000) -> None:
        self.most = most
        self.left: int | None = None  # bytes of the present block still to come; None between records
        self.held: list[bytes] = []
        self.size = 0  # bytes held
        self.origin: str | None = None

    def _begin(self, head: bytes) -> None:
        self.fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        self.left = int(self.fields["Content-Length"])
        own = self.fields.get("WARC-Segment-Origin-ID") or self.fields.get("WARC-Record-ID")
        if self.fields.get("WARC-Type") != "continuation" or own != self.origin:
            self.origin, self.first = own, self.fields
            self.digest, self.length, self.number = hashlib.sha1(), 0, 0

    def _chunk(self, chunk: bytes, whole: bool) -> dict:
        if self.number == 0 and "application/http" in self.fields.get("Content-Type", ""):
            chunk = chunk.partition(BREAK)[2]
        self.digest.update(chunk)
        self.length += len(chunk)
        self.number += 1
        more = "WARC-Segment-Number" in self.fields and "WARC-Segment-Total-Length" not in self.fields
        return {
            "record_id": self.origin, "record_type": self.first["WARC-Type"], "url": self.first.get("WARC-Target-URI"),
            "refers_to": self.first.get("WARC-Refers-To"), "stated_digest": self.first.get("WARC-Payload-Digest"),
            "chunk_number": self.number, "chunk": chunk, "bytes_so_far": self.length,
            "digest_so_far": self.digest.hexdigest(), "last": whole and not more,
        }

    def read(self, piece: bytes) -> dict | None:
        """Take the next piece; give a chunk when a record is complete or much of it has gathered."""
        data, chunk = piece + BREAK, None
        if self.left is not None:
            self.held.append(data)
            self.size += len(data)
            whole = self.size >= self.left + len(BREAK)
            if not whole and self.size < self.most:
                return None
            data = b"".join(self.held)
            end = min(self.left, self.size)
            chunk = self._chunk(data[:end], whole)
            self.held, self.size, self.left = [data[end:]], self.size - end, self.left - end
            if not whole:
                return chunk
            data = data[end + len(BREAK) :]
            self.held, self.size, self.left = [], 0, None
        if data.startswith(b"WARC/"):
            self._begin(data.removesuffix(BREAK))
        return chunk


CHUNK_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, stated_digest string, chunk_number long, "
    "chunk binary, bytes_so_far long, digest_so_far string, last boolean"
)
_ARROW_SCHEMA = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t])
     for n, t in (x.split() for x in CHUNK_SCHEMA.split(", "))]
)


def read_chunks(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each chunk of each record in the compressed archives at ``path``.

    Segments of a record are expected one after another in a file, as
    :func:`write_archives` leaves them.  Without ``with_payload`` chunks are null.
    """
    pieces = spark.read.text(path, lineSep=BREAK.decode()).select(F.col("value").cast("binary"), "_metadata.file_path")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, reader = None, _Reader()
        for batch in batches:
            held, size = [], 0
            for piece, path in zip(batch.column(0), batch.column(1)):
                if path != file:
                    file, reader = path, _Reader()
                chunk = reader.read(piece.as_py())
                if chunk:
                    size += len(chunk["chunk"])
                    held.append(chunk if with_payload else chunk | {"chunk": None})
                if with_payload and size >= 4_000_000:
                    yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)

    return pieces.mapInArrow(rows, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and list the records with their payloads' lengths and digests."""
    path = shared_path(spark, "warc")
    write_archives(mark_revisits(load(spark, data_dir, "pages")), path)
    records = read_chunks(spark, path, with_payload=False).where("last")
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    read = records.select(
        number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"),
        "bytes_so_far", "digest_so_far", "stated_digest",
    )
    whole = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("_id")).agg(
        F.max("bytes_so_far").alias("_bytes"), F.max("digest_so_far").alias("_digest")
    )
    revisit = F.col("record_type") == "revisit"
    return read.join(whole, F.col("refers_to") == F.col("_id"), "left").select(
        "page_id",
        F.when(revisit, F.col("_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type",
        "refers_to",
        (F.col("stated_digest") == F.concat(F.lit("sha1:"), F.when(revisit, F.col("_digest")).otherwise(F.col("digest_so_far")))).alias("intact"),
    )
