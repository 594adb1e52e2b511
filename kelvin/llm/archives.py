"""Web archives: reads legacy ARC files and turns their records into WARC.

An ARC file opens with a version block; the version decides which fields the header line
of every following record has. The line ends with the length of the block below it. The
WARC record made of it gets an identifier, a timestamp, a type and a digest from what the
ARC record tells. Of records with equal payloads one stays a response, the others become
revisits that refer to it and leave the payload out.

Archives are gzip files. Spark can't cut those, so each is read from its first line to its
last by one task, which holds one record at a time; write many files rather than long ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version; the address may itself hold spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_RECORD = (
    "record long, url string, ip string, date string, content_type string, http_head binary, payload binary, "
    "payload_digest string, truncated boolean"
)
WARC_RECORD = (
    "record_id string, record_type string, refers_to string, url string, date string, payload_bytes long, "
    "payload_digest string, intact boolean"
)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Bytes of payload that a task collects before it hands records on.
SLICE_BYTES = 4 << 20


class ArchiveLines:
    """The lines of the archives that a task reads, one archive after the other."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        self._lines = (
            pair for batch in batches for pair in zip(batch.column("file").to_pylist(), batch.column("line").to_pylist(), strict=True)
        )
        self._next = next(self._lines, None)
        self._rest: bytes | None = None
        self.file: int | None = None

    def next_file(self) -> bool:
        """Go on to the next archive, once ``line`` has found no more in this one."""
        self.file = self._next[0] if self._next else None
        return self._next is not None

    def line(self) -> bytes | None:
        if self._rest is not None:
            line, self._rest = self._rest, None
            return line
        if self._next is None or self._next[0] != self.file:
            return None
        line, self._next = self._next[1], next(self._lines, None)
        return line

    def block(self, length: int) -> bytes:
        """The next ``length`` bytes, or what the archive still has."""
        parts, size = [], 0
        while size < length and (line := self.line()) is not None:
            parts += [line, b"\n"]
            size += len(line) + 1
        data = b"".join(parts)
        if size > length:
            self._rest = data[length:-1]
        # An archive that ends too early needn't have had the last line's end.
        return data[:length] if size >= length else data[:-1]


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head, with the empty line that ends it, and payload; a block that isn't an HTTP response is all payload."""
    if block.startswith(b"HTTP/"):
        ends = [(at, mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
        if not ends:
            return block, b""
        at, mark = min(ends)
        return block[: at + len(mark)], block[at + len(mark) :]
    return b"", block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(lines: ArchiveLines) -> Iterator[tuple]:
    """The records of one archive. Lines that are no header are passed over, as after a wrong length."""
    fields, number = ARC_FIELDS[b"1"], 0
    while (line := lines.line()) is not None:
        line = line.rstrip(b"\r")
        if line.startswith(b"filedesc://"):
            length = line.rsplit(b" ", 1)[-1]
            version = lines.block(int(length)) if length.isdigit() else b""
            fields = ARC_FIELDS.get(version[:1], fields)
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if len(values) != len(fields) or not (values[2].isdigit() and values[-1].isdigit()):
            continue
        header = dict(zip(fields, (v.decode("utf-8", "replace") for v in values), strict=True))
        length, number = int(header["length"]), number + 1
        block = lines.block(length)
        head, payload = split_http(block)
        own = xxhash.xxh3_64_intdigest(f"{lines.file} {number}") >> 1
        yield (
            own, header["url"], header["ip"], header["date"], header["content_type"], head, payload,
            payload_digest(payload), len(block) < length,
        )


def warc_records(lines: ArchiveLines) -> Iterator[tuple]:
    """What the records of one archive tell, and whether a response still has the digest of its payload."""
    while (line := lines.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header: dict[str, str] = {}
        while (line := lines.line()) not in (None, b"\r", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        _, payload = split_http(lines.block(int(header.get("content-length", 0))))
        kind, digest = header.get("warc-type"), header.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            header.get("warc-record-id"), kind, header.get("warc-refers-to"), header.get("warc-target-uri"),
            header.get("warc-date"), int(header.get("warc-payload-length", len(payload))), digest,
            kind == "revisit" or digest == payload_digest(payload),
        )


def _parsed(records: Callable[[ArchiveLines], Iterator[tuple]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, rows, size = ArchiveLines(batches), [], 0
        while lines.next_file():
            for record in records(lines):
                rows.append(record)
                size += 200 + sum(len(v) for v in record if isinstance(v, bytes))
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return run


def _read(spark: SparkSession, path: str, records, schema: str) -> DataFrame:
    whole = F.col("_metadata.file_block_length") == F.col("_metadata.file_size")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.when(whole, F.xxhash64("_metadata.file_path"))
        .otherwise(F.raise_error(F.lit("archives must be gzip files: others are cut inside records")))
        .alias("file"),
        F.col("value").cast("binary").alias("line"),
    )
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    return lines.mapInArrow(_parsed(records, fields), schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files below ``path``, one row each, without the version blocks.

    ``record`` is a number of the record's own. An archive that ends within a record gives
    what it has of it, marked as truncated; empty archives give no rows.
    """
    return _read(spark, path, arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files below ``path`` tell of their records, one row each.

    payload_bytes and payload_digest are those of the full payload, also for a revisit.
    ``intact`` is false where a payload no longer has its digest.
    """
    return _read(spark, path, warc_records, WARC_RECORD)


def http_field(name: str) -> Column:
    """A field of a record's HTTP head; empty if it has none."""
    return F.regexp_extract(F.col("http_head").cast("string"), f"(?im)^{name}:[ \\t]*([^\\r\\n]*)", 1)


def as_warc(records: DataFrame, key: str = "record", least_bytes: int = 0, namespace: str = "arc-record") -> DataFrame:
    """ARC records as WARC records: record_id, record_type, refers_to and the record's whole text.

    ``key`` names a column of whole numbers that tells records apart; identifiers are made
    of it. Of records with equal payloads of at least ``least_bytes`` bytes the one with
    the largest key is the response, the others revisit it. Records that share key and
    payload are alike; rows without a key never take a response's place. Null payloads
    count as empty.
    """
    payload, head = (F.coalesce(F.col(c), F.lit(b"")) for c in ("payload", "http_head"))
    long_enough = F.octet_length(payload) >= least_bytes
    # One small row for every payload that repeats. A payload that many records share is cut
    # into several tasks by Spark, which splits skewed partitions of the larger side.
    kept = (
        records.where(long_enough).groupBy("payload_digest")
        .agg(F.max(key).alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    def record_id(number):
        return F.concat(F.lit(f"<urn:{namespace}:"), number.cast("string"), F.lit(">"))

    joined = records.join(kept, "payload_digest", "left").withColumn("kept", F.when(long_enough, F.col("kept")))
    revisit = F.coalesce(F.col("kept") != F.col(key), F.lit(False))
    http = F.octet_length(head) > 0
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    refers_to = F.when(revisit, record_id(F.col("kept")))
    # Some archives leave the time out.
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(revisit, head).otherwise(F.concat(head, payload))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(F.coalesce(F.col(key), F.lit(-1))),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        # Not a standard field: a revisit doesn't tell the length of its payload otherwise.
        "WARC-Payload-Length": F.octet_length(payload).cast("string"),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    text = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, F.lit("\r\n")).cast("binary"), block)
    return joined.select(record_id(F.col(key)).alias("record_id"), kind.alias("record_type"), refers_to.alias("refers_to"), text.alias("text"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the text of ``as_warc`` as gzipped WARC files, one per task, each record with the two empty lines that end it."""
    records.select(F.col("text").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
