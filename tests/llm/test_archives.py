"""Archives of pages against digests taken directly, and damaged archives. All pages are made up."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from fleetpulse.llm import warc
from fleetpulse.llm.storage import work_folder

PAGES = "page_id long, url string, html string"


def test_pages_equal_digests_taken_directly(spark):
    texts = [None, "", "a", "é\r\n\r\nWARC/1.1\r\n", "\x1f\x8b\x08", "long " * 600_000, "a", "", "a", None]
    urls = [None, "", "http://h/a b\r\nX: 1", "http://h/ü"]
    rows = [(3 * i, urls[i % 4], text) for i, text in enumerate(texts)]
    expected = {}
    for page_id, _, text in rows:
        payload = (text or "").encode()
        latest = max(p for p, _, t in rows if (t or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        older = page_id != latest
        expected[page_id] = (len(payload), digest, "revisit" if older else "response", latest if older else None)
    found = warc.archived_pages(spark.createDataFrame(rows, PAGES).repartition(3)).collect()
    assert len(found) == len(rows) and {r[0]: tuple(r[1:]) for r in found} == expected
    assert warc.archived_pages(spark.createDataFrame([], PAGES)).collect() == []


def test_damage_is_reported_and_never_passed_over(spark):
    folder = work_folder(spark, "damaged")
    pages = spark.range(9).selectExpr("concat('urn:page:', id) AS record_id", "'http://h/' AS uri", "repeat(id, 900) AS text", "CAST(NULL AS STRING) AS refers_to")
    archives = warc.write_archives(pages.coalesce(1), folder, "2026-03-02T00:00:00Z")
    path = archives.first().archive
    first = warc.read_archives(archives, folder).orderBy("offset").first()
    with open(path, "r+b") as file:  # deliberately corrupted for the test
        file.seek(first.length + 30)
        file.write(os.urandom(8))
    found = warc.read_archives(archives, folder).orderBy("offset").collect()
    assert [r.record_id for r in found if not r.gap] == [f"urn:page:{i}" for i in range(9) if i != 1]
    assert [r.offset for r in found if r.gap] == [first.length]
    with pytest.raises(Exception, match=f"damaged archive .* at byte {first.length} for"):
        warc.whole_records(warc.read_archives(archives, folder)).select("record_id").collect()
