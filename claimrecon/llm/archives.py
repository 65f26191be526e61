"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its header
lines; each record then declares its length. The converter reads records by
those declarations and makes up what WARC asks for beyond them: identifiers,
timestamps, record types and payload digests. Archives are gzip files, written
and read through Spark.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by ARC version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
RECORD_END = "\r\n\r\n"
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
CAPTURES = "capture_id string, url string, ip string, date string, mime string, http_header string, payload binary, payload_digest string"
RECORDS = "record_id string, record_type string, url string, date string, refers_to_id string, http_header string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def inflated(data: bytes) -> bytes:
    """The content of a gzip file of one or more members; data that isn't gzip is returned as it is."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out += (member.decompress(data), member.flush())
        data = member.unused_data
    return b"".join(out) if out else data


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header and body of a captured HTTP response; content without a status line is all body."""
    end = EMPTY_LINE.search(content) if content.startswith(b"HTTP/") else None
    return (content[:end.start()], content[end.end():]) if end else (b"", content)


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block."""
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)]
        if not line.strip():  # between records
            at += len(line) + 1
            continue
        if line.startswith(b"filedesc:"):
            length = int(line.rsplit(b" ", 1)[1])
            fields = ARC_FIELDS[data[end + 1:end + 2]]
        else:
            # Only the URL may hold spaces, so fields are counted from the end.
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            if len(values) != len(fields):
                raise ValueError(f"not an ARC header line: {line[:200]!r}")
            header = dict(zip(fields, values, strict=True))
            length = int(header["length"])
            yield header, data[end + 1:end + 1 + length]
        at = end + 1 + length


def from_files(spark: SparkSession, path: str, schema: str, rows: Callable[[str, bytes], Iterator[tuple]]) -> DataFrame:
    """Records of the archives in a folder. An archive is read whole, so archives should have a customary size (up to 1 GB)."""
    target = pa.schema([(x.split()[0], {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[x.split()[1]]) for x in schema.split(", ")])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                held, size = [], 0
                for row in rows(name.as_py(), inflated(content.as_py())):
                    held.append(dict(zip(target.names, row, strict=True)))
                    size += len(held[-1]["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, target)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, target)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the ARC files under ``path``, each with an identifier made from its archive and place."""
    def rows(name: str, data: bytes) -> Iterator[tuple]:
        archive = name.rsplit("/", 1)[-1]
        for place, (header, content) in enumerate(arc_records(data)):
            http, payload = split_http(content)
            d = header["date"].ljust(14, "0")
            date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
            identity = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{place}')}>"
            yield identity, header["url"], header["ip"], date, header["type"], http.decode("utf-8", "replace"), payload, payload_digest(payload)

    return from_files(spark, path, CAPTURES, rows)


def write_warc(captures: DataFrame, path: str, order: Column) -> None:
    """Write ``captures`` as WARC 1.1 files into the new folder ``path``.

    Of captures with the same payload digest the one with the highest
    ``order`` is a response, and the others are revisits that name it and
    leave the payload out. Archives are compressed at the fastest level,
    which takes less than half the time for files an eighth larger.
    """
    last = captures.select("payload_digest", order.alias("rank"), "capture_id").groupBy("payload_digest").agg(F.max_by("capture_id", F.struct("rank", "capture_id")).alias("original"))
    both = captures.join(last, "payload_digest")
    revisit = F.col("capture_id") != F.col("original")
    http = F.when(F.col("http_header") != "", F.concat("http_header", F.lit(RECORD_END))).otherwise("").cast("binary")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").when(F.col("http_header") != "", "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("capture_id")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("original")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))), line("Payload-Length", F.octet_length("payload").cast("string")),
        line("Content-Type", F.when(F.col("http_header") != "", "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # A WARC record ends with two line ends, which the text writer sets between rows.
    both.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.mode("errorifexists").option("lineSep", RECORD_END).options(**FAST_GZIP).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``. payload_bytes and payload_digest describe the full payload, also of a revisit, whose ``payload`` is NULL.

    A digest that doesn't fit its payload fails the job.
    """
    def rows(name: str, data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            end = data.index(b"\r\n\r\n", at)
            fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
            block = data[end + 4:end + 4 + int(fields["Content-Length"])]
            at = end + 8 + len(block)
            http, payload = split_http(block)
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            revisit = fields["WARC-Type"] == "revisit"
            if not revisit and payload_digest(payload) != digest:
                raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} doesn't fit its digest")
            yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"], fields.get("WARC-Refers-To"),
                   http.decode("utf-8", "replace"), digest, int(fields["Payload-Length"]), None if revisit else payload)

    return from_files(spark, path, RECORDS, rows)


def with_originals(records: DataFrame, name: str) -> DataFrame:
    """Add ``refers_to``, the column ``name`` of the record that a revisit refers to; NULL for other records.

    Only revisits are joined, so the many records that refer to nothing stay where they are.
    """
    originals = records.where("refers_to_id is null").select(F.col("record_id").alias("refers_to_id"), F.col(name).alias("refers_to"))
    revisits = records.where("refers_to_id is not null").join(originals, "refers_to_id", "left")
    return revisits.unionByName(records.where("refers_to_id is null").withColumn("refers_to", F.lit(None).cast(records.schema[name].dataType)))
