import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from basketry.llm.archives import read_records, write_archives
from basketry.llm.queries import page_archive

LONG = "<p>ä page\r\n\r\nWARC/1.1</p>" * 50


def expected(pages):
    last = {}
    for key, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 1000:
            last[data] = max(key, last.get(data, key))
    out = {}
    for key, _, html in pages:
        data = (html or "").encode()
        kept = last.get(data, key) == key
        out[key] = (len(data), hashlib.sha1(data).hexdigest(), "response" if kept else "revisit", None if kept else last[data])
    return out


def pages_frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, key int")


ROWS = [(1, "http://a", LONG), (2, "http://b c\n", LONG), (7, None, LONG), (3, "http://d", None), (4, "http://e", ""),
        (5, "http://f", "short"), (6, "http://g", "short"), (8, "http://h", "x" * 999), (9, "http://i", "x" * 999),
        (10, "http://j", "y" * 1000), (11, "http://k", "y" * 1000), (12, "http://l", "z" * 3_000_000)]


def test_pages_come_back_as_written(spark, workdir):
    pages_frame(spark, ROWS).write.parquet(f"{workdir}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in page_archive(spark, str(workdir)).collect()}
    assert found == expected(ROWS)


def test_selected_records_are_read_by_their_place(spark):
    index = write_archives(pages_frame(spark, ROWS).coalesce(1), archive_bytes=2000)
    assert index.select("path").distinct().count() > 1
    chosen = read_records(index.filter(F.col("url").isin("http://a", "http://j", "http://l"))).collect()
    assert {r.page_id: r.payload for r in chosen} == {1: None, 10: None, 12: b"z" * 3_000_000}
    assert {r.page_id: bytes(r.payload).decode() for r in read_records(index.filter("page_id in (5, 7)")).collect()} == {5: "short", 7: LONG}


def test_archives_are_plain_warc_files(spark):
    index = write_archives(pages_frame(spark, ROWS[:3]).coalesce(1)).orderBy("offset").collect()
    data = gzip.decompress(Path(index[0].path.removeprefix("file:")).read_bytes())
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:1>") and data.endswith(b"\r\n\r\n")
    assert data.count(b"WARC-Record-ID") == 3 and data.count(LONG.encode()) == 1


def test_no_pages_and_repeated_keys(spark):
    assert read_records(write_archives(pages_frame(spark, []))).count() == 0
    rows = [(1, "a", LONG), (1, "a", LONG), (None, "b", LONG), (0, "c", LONG)]
    found = sorted((str(r.page_id), r.record_type) for r in read_records(write_archives(pages_frame(spark, rows))).collect())
    assert found == [("0", "revisit"), ("1", "response"), ("1", "response"), ("None", "response")]
