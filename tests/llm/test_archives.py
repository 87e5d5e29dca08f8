import base64
import gzip
import hashlib
import os

import pytest

from nightwatch.llm.archives import read_records, write_archives

PAGES = [(1, "http://a.example/1", "same"), (2, "http://a.example/2 x\n", "same"), (3, None, None), (4, "u", ""),
         (5, "u", "é\r\n\r\nslow " * 2000), (9, "u", "same"), (7, "u", "only"), (None, "u", "no id")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, size int").repartition(3)


def test_archives_round_trip(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_records(index).collect()}
    assert set(got) == {p[0] for p in PAGES}
    for page_id, _, html in PAGES:
        raw, row = (html or "").encode(), got[page_id]
        last = max((p[0] for p in PAGES if (p[2] or "") == (html or "") and p[0]), default=None)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row.payload_bytes, row.refers_to) == (len(raw), last if page_id and last != page_id else None)
        assert row.payload == (raw if row.record_type == "response" else None)
    records = b"".join(gzip.open(tmp_path / "warc" / f).read() for f in os.listdir(tmp_path / "warc"))
    assert records.count(b"WARC/1.1\r\n") == len(PAGES)


def test_selection_threshold_and_empty_table(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "all"), min_bytes=5)
    assert index.where("record_type = 'revisit'").isEmpty()
    assert [r.payload for r in read_records(index.where("page_id = 7")).collect()] == [b"only"]
    assert read_records(write_archives(pages.limit(0), str(tmp_path / "none"))).collect() == []
