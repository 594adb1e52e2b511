"""Legacy archives read and converted to WARC. All archives and pages here are made up for the tests."""

from __future__ import annotations

import gzip
import re

import pytest

from kelvin.llm import archives

HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\nX-Page-Id: %d\r\n\r\n"
VERSION_1 = b"1 0 example\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION_2 = b"2 0 example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: int, blocks: list[tuple[bytes, bytes]]) -> bytes:
    """An ARC file of blocks with their addresses."""
    extra, about = (b"", VERSION_1) if version == 1 else (b" 200 - - 0 x.arc", VERSION_2)
    out = b"filedesc://x.arc 0.0.0.0 19961104142103 text/plain%s %d\n%s\n" % (extra, len(about), about)
    for url, block in blocks:
        out += b"\n%s 192.0.2.7 19961104142103 text/html%s %d\n%s" % (url, extra, len(block), block)
    return out + b"\n"


def page(number: int, payload: bytes) -> tuple[bytes, bytes]:
    return b"http://example.org/a b/%d" % number, HEAD % number + payload


PAYLOADS = {
    1: b"same", 2: b"same", 3: b"", 4: b"", 5: b"\n\nlines\r\n\r\nof text\n", 6: b"http://x 1.2.3.4 19990101 text/html 5\nWARC/1.0\r\n\r\n",
    7: "Zoë 漢".encode(), 8: b"\xff\xfe\x00 no text", 9: b"same", 10: b"long " * 400_000,
}


@pytest.fixture
def folder(tmp_path):
    numbers = list(PAYLOADS)
    for version, part in ((1, numbers[::2]), (2, numbers[1::2])):
        (tmp_path / f"{version}.arc.gz").write_bytes(gzip.compress(arc(version, [page(n, PAYLOADS[n]) for n in part])))
    (tmp_path / "empty.arc.gz").write_bytes(gzip.compress(b""))
    return str(tmp_path)


def with_number(records):
    return records.withColumn("page_id", archives.http_field("x-page-id").cast("long"))


def test_reads_both_versions(spark, folder):
    got = {r["page_id"]: r for r in with_number(archives.read_arc(spark, folder)).collect()}
    assert {n: bytes(r["payload"]) for n, r in got.items()} == PAYLOADS
    assert len({r["record"] for r in got.values()}) == len(PAYLOADS)
    assert got[7]["url"] == "http://example.org/a b/7" and got[7]["ip"] == "192.0.2.7" and not got[7]["truncated"]


def test_warc_round_trip(spark, folder, tmp_path):
    records = with_number(archives.read_arc(spark, folder))
    converted = archives.as_warc(records, key="page_id", least_bytes=1)
    archives.write_warc(converted.repartition(3), f"{tmp_path}/warc")
    got = {int(re.search(r"-?\d+", r["record_id"]).group()): r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert got.keys() == PAYLOADS.keys()
    for number, row in got.items():
        same = PAYLOADS[number] == b"same" and number != 9
        assert row["record_type"] == ("revisit" if same else "response")
        assert row["refers_to"] == ("<urn:arc-record:9>" if same else None)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(PAYLOADS[number]), archives.payload_digest(PAYLOADS[number]))
        assert row["date"] == "1996-11-04T14:21:03Z" and row["intact"]


def test_odd_archives(spark, tmp_path):
    blocks = [(b"dns:example.org", b"192.0.2.7"), page(1, b"first"), page(2, b"cut off here")]
    data = arc(1, blocks).replace(b"\n\ndns:", b"\nno header at all\n\ndns:")[:-6]
    (tmp_path / "a.arc.gz").write_bytes(gzip.compress(data))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(arc(2, [page(3, b"next file")])))
    records = archives.read_arc(spark, f"{tmp_path}/*.gz")
    got = {r["url"]: (bytes(r["payload"]), r["truncated"]) for r in records.collect()}
    assert got["dns:example.org"] == (b"192.0.2.7", False)
    assert got["http://example.org/a b/1"] == (b"first", False)
    assert got["http://example.org/a b/2"] == (b"cut off", True)
    assert got["http://example.org/a b/3"] == (b"next file", False)
    kinds = {r["record_type"] for r in archives.as_warc(records).where("text LIKE '%dns:%'").collect()}
    assert kinds == {"resource"}


def test_archives_that_spark_would_cut_are_refused(spark, tmp_path):
    (tmp_path / "plain.arc").write_bytes(arc(1, [page(1, b"text " * 1000)]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        with pytest.raises(Exception, match="gzip"):
            archives.read_arc(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_no_records(spark):
    assert archives.as_warc(spark.createDataFrame([], archives.ARC_RECORD)).collect() == []
