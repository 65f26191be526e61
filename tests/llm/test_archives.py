"""ARC archives converted to WARC and read back. All pages are made up."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from claimrecon.llm.archives import payload_digest, read_arc, read_warc, with_originals, write_warc

V1 = b"1 0 example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def archive(version, block, contents):
    more = b"200 - - 0 x.arc " if version == 2 else b""
    out = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain " + more + b"%d\n" % len(block) + block + b"\n"]
    for url, content in contents:
        out.append(url.encode() + b" 192.0.2.7 20010203040506 text/html " + more + b"%d\n" % len(content) + content + b"\n")
    return b"".join(out)


def test_both_versions_round_trip(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    bodies = [b"", b"a\r\n\r\nb\n\nWARC/1.1\r\n\r\n", "é\U0001f600".encode(), bytes(range(256)), b"same", b"x" * 100_000]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc.gz").write_bytes(gzip.compress(archive(1, V1, [(f"http://a.example/{k} b", http + x) for k, x in enumerate(bodies)])))
    (tmp_path / "arc" / "two.arc").write_bytes(archive(2, V2, [("http://b.example/same", http + b"same"), ("dns:b.example", b"192.0.2.7"), ("http://b.example/", http)]))
    captures = read_arc(spark, str(tmp_path / "arc"))
    write_warc(captures, str(tmp_path / "warc"), F.col("url"))
    rows = {r["url"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == 9
    for k, body in enumerate(bodies):
        row = rows[f"http://a.example/{k} b"]
        assert (row["payload_bytes"], row["payload_digest"], row["date"]) == (len(body), payload_digest(body), "2001-02-03T04:05:06Z")
        assert row["record_type"] == ("revisit" if body in (b"", b"same") else "response")
        assert row["payload"] == (None if row["record_type"] == "revisit" else body)
    assert rows["http://a.example/4 b"]["refers_to_id"] == rows["http://b.example/same"]["record_id"]
    named = {r["url"]: r["refers_to"] for r in with_originals(read_warc(spark, str(tmp_path / "warc")), "url").collect()}
    assert len(named) == 9 and named["http://a.example/4 b"] == "http://b.example/same" and named["http://b.example/same"] is None
    assert rows["dns:b.example"]["record_type"] == "resource" and rows["http://b.example/"]["record_type"] == "response"


def test_no_captures_give_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(archive(1, V1, []))
    captures = read_arc(spark, str(tmp_path / "arc")).withColumn("record_type", F.lit("clash"))
    write_warc(captures, str(tmp_path / "warc"), F.col("url"))
    assert with_originals(read_warc(spark, str(tmp_path / "warc")), "url").count() == 0


def test_damaged_archive_fails(spark, tmp_path):
    (tmp_path / "bad.arc").write_bytes(archive(1, V1, []) + b"no header\n")
    with pytest.raises(Exception, match="not an ARC header line"):
        read_arc(spark, str(tmp_path)).count()
