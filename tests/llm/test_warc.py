import gzip
import hashlib

from batterbox.llm import warc
from batterbox.llm.warc import archived_pages, find_captures, read_captures, url_key, write_archives, write_index

BIG, SMALL = "é<p>\r\n\r\nWARC/1.1\r\n" * 80, "x" * 999
ROWS = [(i, f"http://h{i % 7}.Example.com/p{i % 3}?a b", f"page {i} " * 200) for i in range(60)] + [
    (100, "http://a.org/", BIG), (101, None, BIG), (102, "no address\n\t", BIG), (103, "http://a.org/", SMALL), (104, "", SMALL), (105, "http://b.org", None),
    (105, "http://b.org", None), (None, "http://c.org", BIG), (106, "http://é.org/\t", ""), (107, "http://b.org", "y" * 1000), (107, "http://b.org", "y" * 1000)]


def _expected():
    for page_id, _, html in ROWS:
        data = (html or "").encode()
        first = max((r[0] for r in ROWS if r[2] == html and r[0] is not None), default=None) if len(data) >= 1000 else page_id
        revisit = first != page_id
        yield page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None


def test_every_page_comes_back_from_the_archives(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 4)
    spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert sorted(map(str, map(tuple, archived_pages(spark, scratch_dir).collect()))) == sorted(map(str, _expected()))


def test_all_captures_of_an_address_are_found_with_their_payload(spark, scratch_dir):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    captures = write_archives(spark, pages, scratch_dir)
    parts = write_index(spark, captures, scratch_dir)
    found = read_captures(find_captures(spark.createDataFrame([(ROWS[1][1],), ("http://nowhere.org",)], "url string"), parts)).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == {i: h for i, u, h in ROWS if u == ROWS[1][1]}
    for row in captures.select("file").distinct().collect():
        with open(row.file.removeprefix("file:"), "rb") as file:
            assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert write_index(spark, captures.limit(0), scratch_dir) == []
    assert url_key("http://b.Example.com/A?q") == "com,example,b)/A?q"
