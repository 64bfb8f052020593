"""Archives: exact round trips, segments, framing and damaged records."""

import hashlib

from pyspark.sql import functions as F

from keyflow.llm import warc


def test_pages_come_back_as_written(spark, tables_root):
    pages = spark.read.parquet(f"{tables_root}/odd/pages.parquet").select("page_id", "url", "html")
    # Made-up payloads, also with text that looks like a record.
    same = "x" * 100
    odd = [same, same, "y" * 99, "y" * 99, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, "", None, "é\0" * 900_000]
    pages = pages.union(spark.createDataFrame([(i, "u\r\nvWARC/1.1", h) for i, h in enumerate(odd, 9000)], "page_id long, url string, html string"))
    rows = pages.collect()
    smallest = {}
    for r in rows:
        smallest[r.html or ""] = min(r.page_id, smallest.get(r.html or "", r.page_id))
    want = []
    for r in rows:
        data = (r.html or "").encode()
        first = smallest[r.html or ""]
        again = len(data) >= 100 and first != r.page_id
        want.append((r.page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None, True))
    got = warc.archive_round_trip(pages).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_small_segments_are_reassembled_and_verified(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc" * 500), (2, "u", "WARC/1.1\r\n" * 300), (2, "u", "WARC/1.1\r\n" * 300)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), longest=97)
    back = warc.read_pages(spark, str(tmp_path / "a"))
    got = sorted((r.record_id, bytes(r.payload).decode(), r.complete) for r in back.collect())
    assert got == [("<urn:page:1>", "abc" * 500, True)] + [("<urn:page:2>", "WARC/1.1\r\n" * 300, True)] * 2
    records = warc.read_records(spark, str(tmp_path / "a"))
    lost = records.where("coalesce(headers['warc-segment-number'], '') != '3'")
    assert not any(r.complete for r in warc.whole_records(lost).collect())


def test_files_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "<p>")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), compression="none")
    data = b"".join(p.read_bytes() for p in (tmp_path / "a").glob("part-*"))
    head, block = data.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response")
    length = int(head.rsplit(b"Content-Length: ", 1)[1])
    assert block[length:] == b"\r\n\r\n"


def test_framing():
    assert warc.unchunked(b"3;x=1\r\nabc\r\n2\r\nde\r\n0\r\n\r\n") == (b"abcde", True)
    assert warc.unchunked(b"5\r\nabc") == (b"abc", False)
    assert warc.unchunked(warc.chunked(b"")) == (b"", True)
    assert warc.parse_record(b"no headers") is None


def test_empty_table(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
