"""Web archives: what was written is read back whole. All pages are made up for the tests."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from creaseline.llm.warc import archived_pages, captures, read_records, write_archives
from creaseline.session import fresh_folder

SCHEMA = "page_id long, url string, html string, record_id string, path string, digest int"
PAGES = [
    (4, "http://a.example/x?y=1#z", "<p>one</p>"), (2, "https://b.example", "<p>one</p>"), (9, None, "<p>one</p>"), (7, "no url\r\nX: y", None),
    (3, "http://é.example/", ""), (5, "http://c.example/\r\n\r\n", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (6, "", "é \0" * 500_000),
    (None, "http://d.example/", "<p>one</p>"), (8, "http://a.example/", "last"), (8, "http://a.example/", "last"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)


def read_back(spark, table, **options):
    folder = fresh_folder(spark, "warc-test")
    return captures(read_records(write_archives(table, folder, **options))), folder.removeprefix("file:")


def test_round_trip(spark):
    got = read_back(spark, pages(spark))[0].collect()
    ids = {r.record_id: r.metadata.fields.get("page-id") for r in got}
    assert len(got) == len(ids) == len(set(PAGES))
    first = {"<p>one</p>": 2, "": 3}
    by_id = {r.metadata.fields.get("page-id"): r for r in got}
    for page_id, _, html in set(PAGES):
        row, payload = by_id[None if page_id is None else str(page_id)], (html or "").encode()
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.response.http_length == len(payload)
        original = first.get(html or "", page_id)
        if original == page_id:
            assert (row.response.record_type, bytes(row.response.payload), row.response.refers_to) == ("response", payload, None)
        else:
            assert (row.response.record_type, row.response.payload, ids[row.response.refers_to]) == ("revisit", None, str(original))
        assert row.request.target == row.response.target
    assert by_id["4"].response.target == "http://a.example/x?y=1#z" and by_id["7"].response.target == "no%20url%0D%0AX:%20y"


def test_small_payloads_are_kept_in_full(spark):
    got = read_back(spark, pages(spark), least_bytes=11)[0]
    assert got.where("response.record_type = 'revisit'").isEmpty()


def test_files_are_plain_gzip(spark):
    import glob
    folder = read_back(spark, pages(spark))[1]
    records = b"".join(gzip.open(p).read() for p in glob.glob(f"{folder}/*.warc.gz"))
    assert records.count(b"WARC-Type: request") == len(PAGES)


def test_missing_and_repeated_records(spark):
    records = read_records(write_archives(pages(spark), fresh_folder(spark, "warc-test")))
    got = captures(records.where("record_type != 'request'").union(records.where("record_type != 'request'")))
    assert got.count() == len(set(PAGES)) and got.where("request is not null").isEmpty()


def test_query_and_empty_table(spark, tmp_path):
    pages(spark).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archived_pages(spark, str(tmp_path)).collect()}
    assert got[4] == ("revisit", 2, 10) and got[2] == ("response", None, 10) and got[7] == ("revisit", 3, 0) and len(got) == 9
    assert captures(read_records(write_archives(pages(spark).where(F.lit(False)), fresh_folder(spark, "warc-test")))).isEmpty()
