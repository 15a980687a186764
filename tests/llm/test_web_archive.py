"""Archives written and read back, with payloads that look like archives themselves."""

import hashlib

import pytest

from valuelens.llm import web_archive

RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def made_up_pages():
    """Invented pages: empty, null, copied, repeated, and some that quote archive records."""
    bodies = [None, "", "short", "short", "é" * 500, "é" * 500, "x" * 999, "x" * 999, RECORD, RECORD * 40, RECORD * 40,
              "a\r\n\r\n", "WARC/1.1\r\n\r\n", "\r\n\r\nWARC/1.", "\n" * 3000] + [f"page {i} " * (i * 7) for i in range(60)] * 2
    rows = [(i, None if i % 5 == 0 else f"http://example.com/{i} a\r\nb", b, "x") for i, b in enumerate(bodies)]
    return rows + rows[9:11]


def expected(rows):
    payloads = [(i, (b or "").encode()) for i, _, b, _ in rows]
    stored = {}
    for i, b in payloads:
        if len(b) >= 1000:
            stored[b] = max(i, stored.get(b, i))
    for i, b in payloads:
        other = stored.get(b, i)
        yield i, len(b), hashlib.sha1(b).hexdigest(), "response" if other == i else "revisit", None if other == i else other, b if other == i else b""


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_round_trip(spark, tmp_path, split):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, content string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    web_archive.write(pages.coalesce(2), f"{tmp_path}/archives")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = web_archive.read(spark, f"{tmp_path}/archives").select(
            web_archive.page_id("record_id"), "payload_bytes", "payload_digest", "record_type", web_archive.page_id("refers_to"), "payload").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted([(*r[:2], r[2].removeprefix("sha1:"), *r[3:5], bytes(r[5])) for r in found], key=str) == sorted(expected(rows), key=str)


def test_other_records_and_broken_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 3\r\n\r\n\xff\r\n\r\n\r\n" + RECORD[4:].encode())
    rows = web_archive.read(spark, f"{tmp_path}/a.warc").collect()
    assert sorted((r.record_type, r.record_id, bytes(r.payload)) for r in rows if r.record_id) == [("response", "<urn:page:1>", b"hello")]
    assert [bytes(r.payload) for r in rows if r.record_type == "warcinfo"] == [b"\xff\r\n"]
    (tmp_path / "b.warc").write_bytes(RECORD[4:].encode() + RECORD[4:-8].encode())
    with pytest.raises(ValueError, match=f"b.warc: the record at byte {len(RECORD) - 4} "):
        web_archive.read(spark, f"{tmp_path}/b.warc")


def test_empty_table(spark, tmp_path):
    web_archive.write(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert web_archive.read(spark, f"{tmp_path}/none").count() == 0
