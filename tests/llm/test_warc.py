"""Archives give back every page, and other readers of the format can decompress them."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re

import zstandard
from pyspark.sql import functions as F

from agora.llm import warc

PAGES = "page_id long, url string, html string, record_type string"


def test_round_trip(spark, scratch):
    texts = [None, "", "a", "a", "<p>é🙂\r\n\r\n</p>", warc.BREAK.decode() * 3, "x" * 300_000, "a"]
    texts += [f"<html><body>{i} {i * i} shared words of a page</body></html>" * 3 for i in range(400)]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://e.x/{i}?q=é b", t, "extra") for i, t in enumerate(texts)], PAGES)
    warc.write_archives(pages, scratch + "/warc")
    rows = {int(r.page_id): r for r in warc.read_archives(spark, scratch + "/warc").collect()}
    assert len(rows) == len(texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        r, data = rows[i], (text or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if last[text or ""] == i:
            assert (r.record_type, r.refers_to, r.html) == ("response", None, text or "")
        else:
            assert (r.record_type, r.refers_to, r.html) == ("revisit", str(last[text or ""]), None)


def test_files_start_with_their_dictionary(spark, scratch):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<p>page number "), "id", F.lit("</p>")).alias("html"))
    warc.write_archives(pages.coalesce(1), scratch + "/one")
    data = spark.read.format("binaryFile").load(scratch + "/one/part-*").first()["content"]
    assert data[:4] == warc.DICTIONARY_MAGIC
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8 : 8 + size])))
    first_record = bytes(data[8 + size :]).removeprefix(warc.BREAK)
    assert reader.decompressobj().decompress(first_record).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), scratch + "/none")
    assert warc.read_archives(spark, scratch + "/none").count() == 0


def test_records_have_all_fields_that_the_format_requires(spark, scratch):
    fetched = dt.datetime(2024, 2, 29, 23, 59, 58)
    rows = [(1, "http://e.x/", "same page", fetched), (2, None, "same page", None), (None, None, None, fetched)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at timestamp")
    start = dt.datetime.now(dt.timezone.utc).strftime(warc.DATE_FORMAT)
    warc.write_archives(pages.coalesce(1), scratch + "/warc", captured="at")
    data = b"".join(r.content for r in spark.read.format("binaryFile").load(scratch + "/warc/part-*").collect())
    found = []
    for frame in data.split(warc.BREAK)[:-1]:
        if frame[:4] == warc.DICTIONARY_MAGIC:
            continue
        head, _, block = zstandard.ZstdDecompressor().decompressobj().decompress(frame).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(block) == int(fields["Content-Length"]) + 4
        assert re.fullmatch(r"<urn:[^<> ]+>", fields["WARC-Record-ID"]) and re.fullmatch(r"[a-z]+:[^<> ]+", fields["WARC-Target-URI"])
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        if fields["WARC-Type"] == "revisit":
            assert fields["WARC-Profile"] == warc.REVISIT
        found.append((fields["WARC-Type"], fields["WARC-Date"]))
    assert sorted(t for t, _ in found) == ["response", "response", "revisit"]
    dates = {r.page_id: (r.date, r.url) for r in warc.read_archives(spark, scratch + "/warc").collect()}
    assert dates["1"] == ("2024-02-29T23:59:58Z", "http://e.x/") and dates["2"][0] >= start and dates["2"][1] is None
    assert dates[None] == ("2024-02-29T23:59:58Z", None)
