"""Archives are read back and held against the pages, all made up for the tests."""

import base64
import gzip
import hashlib
import os

import pytest

from cohortlens.llm import warc
from cohortlens.sources.tables import new_location

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "http://a.example/1\r\nX: y", None),
    (2, "http://a.example/2", ""),
    (4, "http://a.example/4", "WARC/1.1\r\n\r\n" * 40 + "é🙂"),
    (6, "http://a.example/6", "x" * 300_000),
    (7, "http://a.example/7", "twice"),
    (7, "http://a.example/7", "twice"),
    (None, "http://a.example/", "<p>same</p>"),
]


@pytest.mark.parametrize("file_bytes", [100, 1 << 20])
def test_round_trip(spark, file_bytes):
    pages = spark.createDataFrame([(*p, "clash", 0) for p in PAGES], "page_id long, url string, html string, digest string, first int")
    folder = new_location(spark, "warc-test")
    warc.write_warc(pages.repartition(3), folder, file_bytes=file_bytes)
    refers = {(5, "<p>same</p>"): 3, (9, "<p>same</p>"): 3, (2, ""): 1}
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = refers.get((page, html))
        kind = "response" if first is None else "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, kind, first, digest, len(payload), None if first else payload))
    found = [
        (r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload))
        for r in warc.read_warc(spark, folder).collect()
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_same_bytes_again_and_small_payloads_stored(spark):
    pages = spark.createDataFrame([p for p in PAGES if p[0]], "page_id long, url string, html string").dropDuplicates()
    contents = []
    for _ in range(2):
        folder = new_location(spark, "warc-test")
        warc.write_warc(pages, folder, min_revisit_bytes=12)
        local = folder.removeprefix("file://")
        contents.append([gzip.open(f"{local}/{f}").read() for f in sorted(os.listdir(local)) if f.endswith(".gz")])
    assert contents[0] == contents[1] and b"revisit" not in b"".join(contents[0])


def test_empty_table(spark):
    folder = new_location(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).count() == 0
