"""Web archives in WARC format, compressed record by record with Zstandard.

An archive begins with a skippable frame that holds a dictionary; every record is
a frame of its own, compressed with it. Archives are written with Spark's text
writer, so that they reach any store and survive failed attempts: its record
separator is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50  # to 0x184D2A5F
FRAME_MAGIC = 0xFD2FB528
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
VERSION = b"WARC/1.1"
REQUIRED = ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_TYPE = "application/http;msgtype=response"
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 200, 20_000, 64 * 1024

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def train_dictionary(texts: Iterable[str]) -> bytes:
    """Train a compression dictionary; where samples are too few, they serve as one themselves."""
    samples = [t.encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def frames(archive: bytes) -> Iterator[tuple[int, memoryview]]:
    """Every frame of an archive with its magic number; a skippable frame comes without its header."""
    data, at = memoryview(archive), 0
    while at < len(data):
        if len(data) - at < 8:
            raise ArchiveError(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            start, end = at + 8, at + 8 + size
            if end > len(data):
                raise ArchiveError(f"skippable frame at byte {at} is cut off")
            yield magic, data[start:end]
        elif magic == FRAME_MAGIC:
            end = _frame_end(data, at)
            yield magic, data[at:end]
        else:
            raise ArchiveError(f"no frame at byte {at}")
        at = end


def _frame_end(data: memoryview, start: int) -> int:
    """A frame is a header, blocks that each state their size, and possibly a checksum."""
    try:
        header = data[start:start + 18]
        at = start + zstandard.frame_header_size(header)
        last = False
        while not last:
            block = int.from_bytes(data[at:at + 3], "little")
            last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
            at += 3 + (1 if kind == 1 else size)  # kind 1 repeats one byte
            if at > len(data):
                raise ArchiveError(f"frame at byte {start} is cut off")
        at += 4 * zstandard.get_frame_parameters(header).has_checksum
    except zstandard.ZstdError as error:
        raise ArchiveError(f"frame at byte {start}: {error}") from error
    if at > len(data):
        raise ArchiveError(f"frame at byte {start} is cut off")
    return at


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (by lower-case name) and block of one uncompressed record, checked for form and length."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not re.fullmatch(rb"WARC/[0-9]+\.[0-9]+", lines[0]):
        raise ArchiveError("a record must begin with a version line and end its headers with an empty line")
    headers: dict[str, str] = {}
    for line in lines[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon or not re.fullmatch(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+", name):
            raise ArchiveError(f"malformed header line {line[:80]!r}")
        headers[name.lower()] = value.strip()
    if missing := [n for n in REQUIRED if n.lower() not in headers]:
        raise ArchiveError(f"headers missing: {', '.join(missing)}")
    if not re.fullmatch("[0-9]+", headers["content-length"]):
        raise ArchiveError("Content-Length must be a number")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"the block has {len(rest) - 4} bytes; Content-Length says {length}")
    return headers, rest[:length]


def _written(row, date: str) -> bytes:
    """One record: the response with its payload, or a revisit that keeps only the response's own headers."""
    body = bytes(row.payload) if row.record_type == "response" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    block = http.encode("ascii") + body
    digest = base64.b32encode(bytes.fromhex(row.payload_digest)).decode("ascii")
    headers = {
        "WARC-Record-ID": f"<{row.record_id}>", "WARC-Type": row.record_type, "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.target_uri or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": HTTP_TYPE, "Content-Length": len(block),
    }
    if row.record_type == "revisit":
        headers |= {"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, dictionary: bytes, date: str) -> None:
    """Write ``records`` (columns as in ``RECORD``) to the new folder ``path``, an archive for each partition.

    ``payload`` may be null for revisits.
    """
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary)
        writer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        yield pd.DataFrame({"frame": [head]})
        for batch in batches:
            yield pd.DataFrame({"frame": [writer.compress(_written(row, date)) for row in batch.itertuples()]})

    (records.mapInPandas(compress, "frame binary")
     .select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives in ``path``, with columns as in ``RECORD``.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` describe the
    full payload all the same. Raises ``ArchiveError`` where a frame, a header, a
    length or a payload's digest is wrong. An archive has to fit into a task's memory.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                held = 0
                for row in _records(content, name):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split(" ")[0] for c in RECORD.split(", ")]
    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(decode, RECORD))


def _records(content: bytes, name: str) -> Iterator[tuple]:
    decoder = zstandard.ZstdDecompressor()
    for number, (magic, frame) in enumerate(frames(content)):
        if magic == DICTIONARY_MAGIC and number == 0:
            known = bytes(frame)
            if known[:4] == struct.pack("<I", FRAME_MAGIC):  # a dictionary may be compressed itself
                known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
        elif magic == FRAME_MAGIC:
            try:
                headers, block = parse_record(decoder.decompressobj().decompress(frame))
                yield _read(headers, block)
            except (ArchiveError, zstandard.ZstdError) as error:
                raise ArchiveError(f"{name}, frame {number}: {error}") from error


def _read(headers: dict[str, str], block: bytes) -> tuple:
    kind, payload, length = headers["warc-type"], block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, found, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", http)
        if not found:
            raise ArchiveError("the HTTP headers have no end")
        length = int(stated[1]) if stated else len(payload)
        if kind != "revisit" and length != len(payload):
            raise ArchiveError(f"the payload has {len(payload)} bytes; its headers say {length}")
    digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    if kind == "revisit":
        payload = None
    elif digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ArchiveError("the payload does not match its digest")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return (bare("warc-record-id"), kind, headers.get("warc-target-uri"), bare("warc-refers-to"), digest, length, payload)


def archive_pages(pages: DataFrame, path: str, date: str, least_revisit_bytes: int = 1000,
                  pages_per_archive: int = 4000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``; null html: empty).

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest ``page_id`` is stored and the others revisit it. Record ids are
    ``urn:page:<page_id>``, without a number for a page that has no id; such a page is stored
    whole. A repeated row is written again. Other columns are ignored.
    """
    sample = pages.select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).where("html is not null").limit(SAMPLE_PAGES)
    dictionary = train_dictionary(r["html"] for r in sample.collect())
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = (pages.select("page_id", "url", payload.alias("payload"))
               .withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}))
    marks = records.where(F.col("payload_bytes") >= least_revisit_bytes).select("page_id", "payload_digest").checkpoint()
    stored = (marks.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = (marks.join(stored, "payload_digest").where("page_id != stored")
                .select(F.col("page_id").alias("again"), "stored").distinct())
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisit = F.col("stored").isNotNull()
    archives = max(1, -(-pages.count() // pages_per_archive))
    # Payloads move once: to their archive, where the marks of revisits join them.
    records = records.repartition(archives, "page_id").join(revisits, F.col("page_id") == F.col("again"), "left").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name("stored")).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))
    write_archives(records, path, dictionary, date)
