"""Write pages as dictionary-compressed WARC archives and read them back.

An archive file is a sequence of Zstandard frames: first a skippable frame
with the dictionary that the records need, then one frame per record, so each can be
read alone.  Short skippable frames, which readers pass over, stand between
them.  They let Spark's text source write and split the files on any storage: to it a
frame is a line and the short frame the line break.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.text import stored

DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
BREAK = struct.pack("<II", 0x184D2A50, 8) + b"--warc--"
DICTIONARY_BYTES = 112 * 1024
# Pages whose records make the dictionary (about; at most twice as many), and how much of each is used.
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 16_000
# Records held in memory at a time, so that a task needs little beyond its longest pages.
ROWS_AT_ONCE = 256
FRAME = pa.schema([("frame", pa.binary())])
RECORD = pa.schema(
    [(c, pa.string()) for c in ("page_id", "refers_to", "url", "date", "record_type", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("html", pa.string())]
)
DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict[str, object]]]:
    """The rows of ``batches``, a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE).to_pylist()


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: object) -> str:
    return f"<urn:page:{quote(str(page_id), safe='')}>"


def record(page_id: object, url: str | None, html: str | None, date: str, refers_to: object = None) -> bytes:
    """One WARC record: a response with its page, or a revisit that names the response with the same payload.

    Every record needs a target, so a page without a url names itself.
    """
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": page_urn(page_id)[1:-1] if url is None else quote(url, safe=";/?:@&=+$,#%[]!'()*~"),
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else page_urn(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict[str, object]:
    """The header fields of a record with ``payload_bytes`` and, for a response, its ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields: dict[str, object] = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        fields["payload"] = payload
        if fields["WARC-Payload-Digest"] != f"sha1:{base32_digest(payload)}":
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return fields


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def compressed(data: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """``data`` as one frame that does not hold the bytes of :data:`BREAK`.

    Text that holds them itself may be stored as it is; then a new block begins inside each place.
    """
    frame = compressor.compress(data)
    if BREAK not in frame:
        return frame
    parts, writer = re.split(b"(?<=%b)(?=%b)" % (re.escape(BREAK[:8]), re.escape(BREAK[8:])), data), compressor.compressobj()
    frame = b"".join(writer.compress(p) + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for p in parts) + writer.flush()
    if BREAK in frame:
        raise ValueError("a record cannot be told from a frame break")
    return frame


def record_dictionary(pages: DataFrame) -> bytes:
    """A dictionary made from the records of about 1,000 ``pages``; empty if they are too few."""
    place = F.pmod(F.xxhash64(F.lit("sample"), "page_id"), F.lit(1_000_003)) / 1_000_003
    sample = pages.where(place < SAMPLE_PAGES / max(1, pages.count())).limit(2 * SAMPLE_PAGES)
    drawn = sample.select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS)).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [record(*r, "2000-01-01T00:00:00Z") for r in sorted(drawn, key=str)]).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest page id with the same payload, null for that page itself.

    Payloads under ``min_bytes`` are never shared.  Only ids and digests are
    compared; pages meet the result by their own id, so a payload with very many
    copies does not gather them in one task.
    """
    ids = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), F.octet_length(F.coalesce("html", F.lit(""))).alias("n"))
    shared = ids.where(F.col("n") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    # Stored, so that Spark can split the tasks of a payload with very many copies.
    shared = stored(pages.sparkSession, shared.where("copies > 1").drop("copies"), "shared_payloads")
    revisits = ids.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, captured: str | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    ``captured`` names a column with the time (a timestamp) at which a page was fetched; without it, and where it is
    null, records carry the time of this call.
    Every task writes one file.  A null html is an empty payload.  Page ids are unique; a row
    without one is always a response.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc).strftime(DATE_FORMAT))
    fetched = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured else now
    pages = pages.select("page_id", "url", "html", F.coalesce(fetched, now).alias("date"))
    dictionary = record_dictionary(pages)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(dictionary)
        if dictionary:
            yield pa.record_batch([[DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]], schema=FRAME)
        for rows in in_parts(batches):
            yield pa.record_batch([[compressed(record(**row), compressor) for row in rows]], schema=FRAME)

    texts = with_revisits(pages, min_bytes).select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", "date", F.col("refers_to").cast("string").alias("refers_to")
    )
    texts.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.text(path, lineSep=BREAK.decode("latin-1"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that one call of :func:`write_archives` left in ``path``.

    One row per record: ``page_id`` and ``refers_to`` (as text), ``url``, ``date``, ``record_type``,
    ``payload_digest``, ``payload_bytes`` and ``html`` (null for revisits).
    """
    frames = spark.read.text(path, lineSep=BREAK.decode("latin-1")).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(is_dictionary).first()
    dictionary = bytes(first["frame"][8:]) if first else b""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for rows in in_parts(batches):
            found = []
            for row in rows:
                r = parsed(reader.decompressobj().decompress(row["frame"]))
                ids = [None if r.get(k) in (None, page_urn(None)) else unquote(r[k][10:-1]) for k in ("WARC-Record-ID", "WARC-Refers-To")]
                html = r["payload"].decode() if "payload" in r else None
                url = None if r["WARC-Target-URI"] == r["WARC-Record-ID"][1:-1] else r["WARC-Target-URI"]
                found.append((*ids, url, r["WARC-Date"], r["WARC-Type"], r["WARC-Payload-Digest"][5:], r["payload_bytes"], html))
            yield pa.record_batch([list(column) for column in zip(*found, strict=True)], schema=RECORD)

    schema = "page_id string, refers_to string, url string, date string, record_type string, payload_digest string, payload_bytes long, html string"
    return frames.where(~is_dictionary).mapInArrow(records, schema)
