"""Write web pages to WARC archives in seekable Zstandard bundles, and read them back.

A bundle is a sequence of independent Zstandard frames, each holding a run of whole records,
followed by a seek table in a skippable frame (the public "seekable format").  An index row
per record says which frame holds it and where it starts in the frame's text, so one record
is read by decompressing one frame.

Pages with equal payloads are stored once: the one with the largest id is the response, the
others are revisit records that name it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

MIN_SHARED_BYTES = 1000      # shorter payloads are always stored in full
FRAME_BYTES = 1 << 20        # record text gathered into one frame
BUNDLE_FRAMES = 256          # frames in one file
LEVEL = 3
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_DATE = "1970-01-01T00:00:00Z"   # pages carry no capture time

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
FRAMES_PER_TASK = 8          # frames that one task reads back

INDEX = "page_id bigint, bundle string, frame int, frame_offset int, record_bytes int"
RECORDS = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint")


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, size: int,
            refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    address = "".join(c for c in url or "" if c not in "\r\n")
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Target-URI: {address or f'urn:page:{name}'}", f"WARC-Date: {RECORD_DATE}",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        block = b""
    else:
        lines.append("Content-Type: application/http; msgtype=response")
        block = HTTP_HEAD % len(html) + html
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and plain size of every frame, in a frame decoders skip."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class BundleReader:
    """Random access to the frames of one bundle."""

    def __init__(self, path: str):
        from pyarrow import fs

        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        import zstandard

        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), plain)

    def close(self) -> None:
        self.file.close()


def parse_record(text: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload (the page, without its HTTP head) and end position of the record at ``at``."""
    head = text.index(b"\r\n\r\n", at)
    lines = text[at:head].decode("utf-8").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = head + 4 + int(headers["Content-Length"])
    start = head + 4 if headers["WARC-Type"] == "revisit" else text.index(b"\r\n\r\n", head + 4) + 4
    return headers, text[start:end], end + 4


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``, a URI every executor can write to.

    Returns the record index.  A NULL html is an empty payload; a NULL page_id is kept as
    such; rows repeating both id and payload of a response are responses too.  An empty
    table writes nothing.  A task that runs again writes new files, and only those of the
    attempt that succeeded are in the index.
    """
    body = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"digest": F.sha1("body"), "size": F.octet_length("body").cast("long")})
    # a few bytes a page decide what is stored; only payloads that repeat are in this table
    shared = (keyed.where(F.col("size") >= MIN_SHARED_BYTES)
              .groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "kept_id"))
    planned = keyed.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=LEVEL)
        name, out, frames = "", None, []
        text, rows, index = [], [], []
        filled = 0

        def end_frame() -> None:
            nonlocal name, out, filled
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.zst"
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            packed = packer.compress(b"".join(text))
            out.write(packed)
            index.extend((page, f"{folder}/{name}", len(frames), at, size) for page, at, size in rows)
            frames.append((len(packed), filled))
            text.clear()
            rows.clear()
            filled = 0

        def end_bundle() -> None:
            nonlocal out
            out.write(seek_table(frames))
            out.close()
            frames.clear()
            out = None

        def indexed() -> pa.RecordBatch:
            columns = list(zip(*index, strict=True)) or [[]] * 5
            index.clear()
            types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["page_id", "bundle", "frame", "frame_offset", "record_bytes"])

        for batch in batches:
            for page, url, html, digest, size, refers in zip(
                    *(batch.column(c).to_pylist() for c in
                      ("page_id", "url", "body", "digest", "size", "refers_to")), strict=True):
                record = _record(page, url, html, digest, size, refers)
                rows.append((page, filled, len(record)))
                text.append(record)
                filled += len(record)
                if filled >= FRAME_BYTES:
                    end_frame()
                if len(frames) == BUNDLE_FRAMES:
                    end_bundle()
                    yield indexed()
        if text:
            end_frame()
        if frames:
            end_bundle()
        yield indexed()

    columns = planned.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("body"))
                             .otherwise(F.lit(b"")).alias("body"), "digest", "size", "refers_to")
    return staged(columns.mapInArrow(run, INDEX), f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of ``index`` back from its bundle, decompressing each frame once.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  Digest and
    length of responses are taken from the stored payload, those of revisits from the
    record they name by their headers.
    """
    frames = index.select("bundle", "frame").distinct()
    frames = frames.repartition(1 + frames.count() // FRAMES_PER_TASK, "bundle", "frame")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        path, reader = None, None
        for batch in batches:
            for bundle, frame in sorted(zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame")), strict=True)):
                if bundle != path:
                    if reader:
                        reader.close()
                    path, reader = bundle, BundleReader(bundle)
                text, at, rows = reader.frame(frame), 0, []
                while at < len(text):
                    headers, body, at = parse_record(text, at)
                    page = headers["WARC-Record-ID"][10:-1]
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        size, digest, refers = len(body), hashlib.sha1(body).hexdigest(), None
                    else:
                        size = int(headers["X-Payload-Length"])
                        digest = headers["WARC-Payload-Digest"][5:]
                        refers = int(headers["WARC-Refers-To"][10:-1])
                    rows.append((int(page) if page else None, size, digest, kind, refers))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if reader:
            reader.close()

    return frames.mapInArrow(run, RECORDS)


def read_page(index: DataFrame, page_id: int) -> bytes | None:
    """The stored payload of one page, found through the index; None if there is no such record."""
    row = index.where(F.col("page_id") == page_id).first()
    if row is None:
        return None
    reader = BundleReader(row["bundle"])
    headers, body, _ = parse_record(reader.frame(row["frame"]), row["frame_offset"])
    reader.close()
    if headers["WARC-Type"] == "revisit":
        return read_page(index, int(headers["WARC-Refers-To"][10:-1]))
    return body


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold."""
    folder = new_run_dir(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(index)
