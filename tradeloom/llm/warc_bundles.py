"""WARC archives in seekable Zstandard bundles.

Tasks group records into frames that decompress on their own, and close every bundle with a seek table in a
skippable frame (the layout of the Zstandard seekable format), so plain Zstandard tools still read the file from
start to end.  An index maps record ids to bundle, frame and the offset within the frame; one record is read
by fetching one frame.

Records with equal payloads are stored once: one is a ``response``, the others are ``revisit`` records that refer to it.

Bundles get a new name in every task attempt and the index lists only those of attempts that were committed, so
lost executors and repeated tasks leave at most unlisted files.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Constants of the Zstandard seekable format: skippable frame, seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame int, frame_offset long, length long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def plan_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` (hex SHA-1) and ``refers_to`` for every page.

    Of pages with equal payloads of at least ``min_bytes`` the one with the largest id is the response.  A null ``html``
    is an empty payload.  Rows repeated with that largest id are all responses."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    copied = (pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(copied, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    named = lambda i: f"<urn:page:{'none' if i is None else i}>"
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", named(page_id)), ("WARC-Date", date),
            ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", "sha1:" + digest),
            ("X-Payload-Length", len(payload)), ("Content-Length", len(block))]
    if url is not None:
        head.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        head += [("WARC-Refers-To", named(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written: frames, then the seek table."""

    def __init__(self, store: pafs.FileSystem, path: str):
        self.path, self.out, self.sizes, self.frame, self.written = path, store.open_output_stream(path, compression=None), [], bytearray(), 0
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, record: bytes) -> tuple[int, int]:
        place = len(self.sizes), len(self.frame)
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into bundles below ``folder`` (any store that pyarrow can write) and return the index.

    ``date`` is the capture time that the records state."""
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        bundle = None
        for part in A.slices(batches, "html"):
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if bundle is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
                    bundle = _Bundle(store, posixpath.join(path, name))
                record = _record(page_id, url, html.encode(), base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, date)
                rows.append((page_id, name, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _INDEX_TYPES, strict=True)], _INDEX_NAMES)
        if bundle:
            bundle.close()

    plan_revisits(pages, min_bytes).mapInArrow(write, INDEX).write.parquet(posixpath.join(folder, "index"))
    return spark.read.schema(INDEX).parquet(posixpath.join(folder, "index"))


_INDEX_NAMES = ["page_id", "bundle", "frame", "frame_offset", "length"]
_INDEX_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Byte offset and size of every frame, from the end of a bundle."""
    size = file.size()
    n, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    width = 12 if flags & 0x80 else 8
    table = file.read_at(n * width, size - 9 - n * width)
    frames, at = [], 0
    for i in range(n):
        packed = struct.unpack_from("<I", table, i * width)[0]
        frames.append((at, packed))
        at += packed
    return frames


def read_record(folder: str, bundle: str, frame: int, frame_offset: int, length: int) -> dict:
    """One record by its index entry; only its frame is fetched."""
    store, path = pafs.FileSystem.from_uri(folder)
    with store.open_input_file(posixpath.join(path, bundle)) as file:
        at, size = seek_table(file)[frame]
        data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
    return next(_records(data[frame_offset:frame_offset + length]))


def _records(data: bytes) -> Iterator[dict]:
    """Parse the records of a frame; a payload that does not match its digest raises ``ValueError``."""
    at = 0
    number = lambda x: None if x in (None, "<urn:page:none>") else int(x[len("<urn:page:"):-1])
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        at = body + int(head["Content-Length"])
        digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
        payload = None if revisit else data[data.index(b"\r\n\r\n", body) + 4:at]
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        at += 4
        yield {"page_id": number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
               "payload_bytes": int(head["X-Payload-Length"]) if revisit else len(payload), "payload_digest": digest,
               "refers_to": number(head.get("WARC-Refers-To")), "payload": payload}


def read_bundles(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the bundles that the index of ``folder`` lists (columns of ``RECORDS``).

    Frames are spread over all tasks, so a large bundle is read by many of them.  Without ``payloads`` that
    column is left out; payloads are checked all the same."""
    fields = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [x.split()[0] for x in fields.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]] for x in fields.split(", ")]

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with store.open_input_file(posixpath.join(path, name)) as file:
                    at, size = zip(*seek_table(file), strict=True)
                yield pa.RecordBatch.from_pydict({"bundle": pa.array([name] * len(at)), "at": pa.array(at, pa.int64()), "size": pa.array(size, pa.int64())})

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(posixpath.join(path, row["bundle"])) as file:
                    found = list(_records(unpacker.decompress(file.read_at(row["size"], row["at"]))))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types, strict=True)], names)

    index = spark.read.schema(INDEX).parquet(posixpath.join(folder, "index"))
    listed = index.select("bundle").distinct().mapInArrow(tables, "bundle string, at long, size long")
    return listed.repartition("bundle", "at").mapInArrow(frames, fields)
