"""Archives against what was written, and as other readers see them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from forumlake.llm import warc
from forumlake.llm.tables import new_work_dir, stored


def made_up_pages():
    pages = [(k, f"http://a.example/{k} x", f"<p>page {k % 7} é\r\n\r\n</p>" * (k % 5)) for k in range(60)]
    big = "long line without end " * 150_000
    return pages + [(100, None, big), (101, "u", big), (102, "", "x" * warc.CHUNK_BYTES), (103, "v", None), (None, "w", "alone"),
                    (104, "twice", "same row"), (104, "twice", "same row"), (-5, "neg", "low"), (105, "n", "WARC/1.1\r\n\r\n")]


def test_round_trip(spark):
    pages = made_up_pages()
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    folder = new_work_dir(spark, "warc-test")
    chunks = warc.payload_chunks(df.repartition(4), "page_id", "url", "html")
    manifest = stored(warc.write_archives(chunks, folder), "manifest-test")
    got = warc.read_archives(manifest, folder).collect()
    assert manifest.agg(F.sum("records")).head()[0] == len(pages)
    assert max(len(row.data) for row in got) <= warc.CHUNK_BYTES
    payloads = {}
    for row in sorted(got, key=lambda row: row.chunk):
        if row.record_type == "response":
            payloads.setdefault(row.record_id, []).append(bytes(row.data))
    holders = {}
    for k, _, html in pages:
        key = html or ""
        holders[key] = max((x for x in (holders.get(key), k) if x is not None), default=None)
    last = {row.record_id: row for row in got if row.last}
    for k, url, html in pages:
        row, data = last[k], (html or "").encode()
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        holder = holders[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if holder == k else ("revisit", holder))
        if holder == k and k != 104:
            assert b"".join(payloads[k]) == data
    paths = [row.archive for row in manifest.collect()]
    text = b"".join(gzip.open(path).read() for path in paths)
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages) and all(os.path.exists(p) for p in paths)


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_work_dir(spark, "warc-test")
    manifest = stored(warc.write_archives(warc.payload_chunks(df, "page_id", "url", "html"), folder), "manifest-test")
    assert warc.read_archives(manifest, folder).collect() == []
