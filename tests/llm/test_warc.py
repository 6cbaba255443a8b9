import gzip
import hashlib

from lessonscope.llm.warc import archive_pages, open_store, read_archives


def test_round_trip_with_odd_rows(spark):
    long = "é" * 60
    rows = [(5, "http://x/a b", long), (3, "http://x/é\r\nWARC-Type: fake", long), (9, None, long), (4, "u", "short"),
            (6, "u", "short"), (7, "u", None), (8, "u", "\r\n\r\nWARC/1.1\r\n" * 5_000), (None, "u", "x" * 200)]
    pages = spark.createDataFrame([(*r, "response") for r in rows],
                                  "page_id bigint, url string, html string, record_type string")
    folder = archive_pages(pages)
    found = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, url, html in rows:
        body = (html or "").encode()
        revisit = html == long and i != 3
        row = found[i]
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.payload is None if revisit else bytes(row.payload) == body
        assert row.url == url


def test_filters_reach_the_reader(spark):
    pages = spark.range(50).selectExpr("id as page_id", "'u' as url", "repeat('x', 200) as html")
    records = read_archives(spark, archive_pages(pages), "page_id bigint, record_type string")
    wanted = records.where("record_type = 'revisit' and page_id >= 40 and page_id in (41, 45, 3)")
    assert sorted(r.page_id for r in wanted.collect()) == [41, 45]
    assert "Filter" not in wanted._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert read_archives(spark, archive_pages(pages.where("false"))).count() == 0


def test_appending_keeps_earlier_records(spark, tmp_path):
    pages = spark.range(9).selectExpr("id as page_id", "'u' as url", "repeat('x', 20) as html")
    for part in ("page_id < 5", "page_id >= 5"):
        archive_pages(pages.where(part), str(tmp_path))
    assert sorted(r.page_id for r in read_archives(spark, str(tmp_path)).collect()) == list(range(9))


def test_compressed_archives_of_others(spark, tmp_path):
    """Made-up records in the usual form: one gzip member each, identified by UUIDs."""
    def member(kind, content, block):
        return gzip.compress((f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}-1>\r\n"
                              f"WARC-Target-URI: http://x/\r\nContent-Type: {content}\r\n"
                              f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n")
    page = b"<p>One\r\n\r\ntwo</p>" * 3000
    (tmp_path / "a.warc.gz").write_bytes(
        member("warcinfo", "application/warc-fields", b"software: x\r\n\r\n") + member(
            "request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n") + member(
            "response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + page))
    found = {r.record_id: r for r in read_archives(spark, str(tmp_path)).collect()}
    assert set(found) == {"urn:uuid:warcinfo-1", "urn:uuid:request-1", "urn:uuid:response-1"}
    row = found["urn:uuid:response-1"]
    assert (bytes(row.payload), row.url, row.page_id) == (page, "http://x/", None)
    assert read_archives(spark, str(tmp_path), "record_type string").where("record_type = 'response'").count() == 1


def test_hadoop_names_of_stores():
    assert open_store("s3a://bucket/pages?region=eu-west-1")[1] == "bucket/pages"
