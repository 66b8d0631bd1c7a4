"""WARC archives: round trip, revisits, odd pages."""

import hashlib
from base64 import b32encode
from datetime import datetime

from sparktab.llm import warc

DATE = datetime(2024, 1, 1)
# Made-up pages: a repeated payload, nulls, an address with a line break, a repeated id.
PAGES = [(i, f"http://a.example/{i}", f"<html>page {i} " + "common text " * 40) for i in range(50)] + [
    (60, "http://b.example/\r\nX: 1", "same"), (55, None, "same"), (70, "http://c.example/", None), (71, "http://c.example/", ""),
    (55, None, "same"), (None, "http://d.example/", "ä" * 200_000)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archives, size = warc.write_archives(pages, str(tmp_path / "a"), DATE, archive_bytes=9000)
    assert archives > 3 and size == sum(p.stat().st_size for p in (tmp_path / "a").glob("*.zst"))
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        body = (html or "").encode()
        found = [r for r in rows if r["id"] == (None if key is None else str(key))]
        assert all(r["payload_bytes"] == len(body) and r["payload_digest"] == b32encode(hashlib.sha1(body).digest()).decode() for r in found)
        assert all(bytes(r["payload"]) == body for r in found if r["record_type"] == "response")
    kinds = sorted((r["id"], r["record_type"], r["refers_to"]) for r in rows if r["id"] in ("55", "60", "70", "71"))
    assert kinds == [("55", "response", None), ("55", "revisit", "55"), ("60", "revisit", "55"), ("70", "response", None), ("71", "revisit", "70")]


def test_small_payloads_stay_responses_and_no_pages_make_no_archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "b"), DATE, revisit_bytes=5)
    assert {r["record_type"] for r in warc.read_archives(spark, str(tmp_path / "b"), with_payload=False).collect()} == {"response"}
    assert warc.write_archives(pages.limit(0), str(tmp_path / "c"), DATE) == (0, 0)
    assert warc.read_archives(spark, str(tmp_path / "c")).count() == 0
