"""Pages survive the way into the archives and back, and equal payloads are kept once."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa

from entitykit.llm import web_archive as W
from entitykit.session import fresh_dir

PAGES = [
    (1, "http://a", "<p>one</p>"), (2, None, None), (3, "http://c\r\nX: y", ""), (4, "http://d", "<p>one</p>"),
    (5, "http://ü", "é" * 5000), (6, "http://f", "a\r\n\r\nb"), (4, "http://d", "<p>one</p>"), (None, "http://g", "x"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    written = W.write_packages(W.with_revisits(pages), fresh_dir(spark, "t"))
    found = W.read_packages(spark.createDataFrame(written.collect())).collect()
    assert len(found) == len(PAGES)
    html = {(i, u): (h or "").encode() for i, u, h in PAGES}
    for r in found:
        payload = html[r.page_id, r.url]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload in (None, payload)
    assert {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"} == {(1, 4), (2, 3)}


def test_small_payloads_may_be_left_alone(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    rows = W.with_revisits(pages, least_bytes=1).where("refers_to is not null").collect()
    assert [(r.page_id, r.refers_to) for r in rows] == [(1, 4)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert W.write_packages(W.with_revisits(pages), fresh_dir(spark, "t")).count() == 0


def test_directory_with_64_bit_fields_and_packed_members():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        with z.open("archive/data.warc", "w", force_zip64=True) as f:
            f.write(b"hello")
        z.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        z.comment = b"a note"
    data = raw.getvalue()
    members = W.stored_members(pa.BufferReader(data))
    assert list(members) == ["archive/data.warc"]
    at, size = members["archive/data.warc"]
    assert data[at : at + size] == b"hello"


def test_zip64_end_record(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        for i in range(4):
            z.writestr(f"m{i}", str(i) * 50)
    data = raw.getvalue()
    assert b"PK\x06\x06" in data
    found = W.stored_members(pa.BufferReader(data))
    assert [data[a : a + n] for a, n in found.values()] == [str(i).encode() * 50 for i in range(4)]


def test_pages_larger_than_a_batch_and_no_python_for_digests(spark):
    sizes = [18 << 20, 5, 18 << 20, 3]
    pages = spark.range(len(sizes)).selectExpr(
        "id as page_id", "'http://p' as url", f"concat(cast(id as string), repeat('y', element_at(array({', '.join(map(str, sizes))}), cast(id as int) + 1))) as html"
    ).coalesce(1)
    rows = W.with_revisits(pages)
    assert "Python" not in rows._jdf.queryExecution().toString()
    written = W.write_packages(rows, fresh_dir(spark, "t"))
    found = W.read_packages(spark.createDataFrame(written.collect())).select("page_id", "payload_bytes").collect()
    assert sorted(tuple(r) for r in found) == [(i, n + 1) for i, n in enumerate(sizes)]
