"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block, whose second line says which fields the header line of
each record has; the last field is the length of what follows.  The converter reads records by
these lengths and writes WARC records with identifiers, timestamps, types and digests that ARC
lacks.  Of records with equal payloads one is kept whole; the others refer to it.

Files are read and written by Spark alone, so they can lie in any store that it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.llm.frames import read, settled
from keelson.session import run_folder

#: Records in a file, its version block or warcinfo record included.
FILE_RECORDS = 5_000

#: Header fields of the two ARC versions, in order.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename"
    " Archive-length",
}

RECORD = (
    "uri string, ip string, date string, content_type string, http string, payload binary, "
    "payload_bytes long, payload_digest string, file string, position long"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write(rows: DataFrame, folder: str, ending: str) -> None:
    """Write one text value per record, each followed by the ending, in gzipped files."""
    rows.select(F.col("value").cast("string").alias("value")).write.options(
        **{"lineSep": ending, "compression": "gzip", "maxRecordsPerFile": FILE_RECORDS,
           "zlib.compress.level": "BEST_SPEED"}
    ).text(folder)


def _with_openings(opening: bytes, record: Callable[[dict], bytes]) -> Callable:
    """Turn rows into records and put an opening record first in every file."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                values = []
                for row in batch.slice(start, 200).to_pylist():
                    if written % FILE_RECORDS == 0:
                        values.append(opening)
                        written += 1
                    values.append(record(row))
                    written += 1
                yield pa.record_batch([pa.array(values, pa.binary())], ["value"])

    return convert


def write_arc(captures: DataFrame, folder: str, version: str = "1") -> None:
    """Write captures (uri, ip, date, content_type, http, payload) as gzipped ARC files.

    Null fields become "-", spaces in them "%20".  A null payload is empty.
    """
    fields = ARC_FIELDS[version]
    about = f"{version} 0 keelson\n{fields}\n".encode()
    named = {"URL": "uri", "IP-address": "ip", "Archive-date": "date", "Content-type": "content_type"}

    def line(row: dict, length: int) -> bytes:
        known = {name: row.get(column) for name, column in named.items()}
        known["Archive-length"] = length
        values = (str(known.get(f) or "-") if f != "Archive-length" else str(length) for f in fields.split())
        return (" ".join(quote(v, safe="!#$%&'()*+,/:;=?@[]~-") for v in values) + "\n").encode()

    def record(row: dict) -> bytes:
        block = (row["http"] or "").encode() + (row["payload"] or b"")
        return line(row, len(block)) + block

    opening = line(
        {"uri": "filedesc://keelson.arc", "ip": "0.0.0.0", "date": "19960101000000",
         "content_type": "text/plain"}, len(about)
    ) + about
    _write(captures.mapInArrow(_with_openings(opening, record), "value binary"), folder, "\n")


def _arc_records(source: BinaryIO) -> Iterator[tuple[dict, bytes]]:
    """Header fields and content of each record, by the field line of the version block."""
    fields = ARC_FIELDS["1"].split()
    while line := source.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            continue
        content = source.read(int(text.rsplit(" ", 1)[-1]))
        if text.startswith("filedesc:"):
            fields = content.split(b"\n")[1].decode().split()
        else:
            # The URL comes first and may hold spaces as they are; the other fields have none.
            yield dict(zip(fields, text.rsplit(" ", len(fields) - 1), strict=False)), content


def _read_files(
    spark: SparkSession, folder: str, schema: str, rows_of: Callable[[BinaryIO, str], Iterator[dict]]
) -> DataFrame:
    """Read every file of a folder in its own task, record by record."""
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                ready = []
                source = gzip.open(io.BytesIO(content.as_py()))
                for row in rows_of(source, path.as_py().rsplit("/", 1)[-1]):
                    ready.append(row)
                    if len(ready) == 200:
                        yield pa.RecordBatch.from_pylist(ready, schema=arrow)
                        ready = []
                if ready:
                    yield pa.RecordBatch.from_pylist(ready, schema=arrow)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of gzipped ARC files of either version, with the digest of each payload.

    HTTP headers, if any, are what comes before the first blank line.
    """

    def rows(source: BinaryIO, file: str) -> Iterator[dict]:
        for position, (fields, content) in enumerate(_arc_records(source)):
            http, blank, payload = content.partition(b"\r\n\r\n")
            if not blank or not http.startswith(b"HTTP/"):
                http, blank, payload = b"", b"", content
            yield {
                "uri": fields["URL"], "ip": fields["IP-address"], "date": fields["Archive-date"],
                "content_type": fields["Content-type"],
                "http": (http + blank).decode("utf-8", "replace"), "payload": payload,
                "payload_bytes": len(payload), "payload_digest": payload_digest(payload),
                "file": file, "position": position,
            }

    return _read_files(spark, folder, RECORD, rows)


def warc_time(date: str | None) -> str:
    """ISO time of an ARC date, which has 14 digits, or 12 in old files."""
    digits = (date or "").ljust(14, "0")
    if not digits.isdigit() or digits[:4] == "0000":
        digits = "19960101000000"
    y, m, d, h, mi, s = (digits[a:b] for a, b in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14)))
    return f"{y}-{m}-{d}T{h}:{mi}:{s}Z"


def record_id(file: str, position: int) -> str:
    """The identifier that a converted record always gets."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}/{position}')}>"


def convert_arc(
    spark: SparkSession, arc: str, warc: str, order: Column, least_bytes: int = 0
) -> None:
    """Convert ARC files to WARC files.

    Of records with equal payloads of at least least_bytes, the first by order stays a response;
    the others become revisits of it, without payload.  Records that tie are told apart by file
    and position.  A payload that very many records share is not gathered anywhere: only its
    first record is looked up.
    """
    records = read_arc(spark, arc).withColumn("order", order)
    whole = F.struct("order", "file", "position", "uri", "http")
    first = records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    first = settled(
        first.agg(F.min(whole).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = records.drop("order").join(first, "payload_digest", "left")

    def record(row: dict) -> bytes:
        first = row["first"]
        again = first and (first["file"], first["position"]) != (row["file"], row["position"])
        http, payload = row["http"].encode(), b"" if again else row["payload"]
        fields = {
            "WARC-Type": ("revisit" if again else "response") if http else "resource",
            "WARC-Record-ID": record_id(row["file"], row["position"]),
            "WARC-Date": warc_time(row["date"]),
            "WARC-Target-URI": row["uri"],
            "WARC-IP-Address": row["ip"],
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "WARC-Block-Digest": f"sha1:{payload_digest(http + payload)}",
            "Content-Type": "application/http; msgtype=response" if http else row["content_type"],
            "Content-Length": len(http) + len(payload),
            "Payload-Length": row["payload_bytes"],
        }
        if again:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": record_id(first["file"], first["position"]),
                "WARC-Refers-To-Target-URI": first["uri"],
                "Refers-To-Capture": _capture(first["http"]),
            }
        head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v not in (None, "-"))
        return f"WARC/1.1\r\n{head}\r\n".encode() + http + payload

    about = b"software: keelson\r\nformat: WARC File Format 1.1\r\n"
    opening = (
        "WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Date: 1996-01-01T00:00:00Z\r\n"
        f"WARC-Record-ID: {record_id('warcinfo', 0)}\r\nContent-Type: application/warc-fields\r\n"
        f"Content-Length: {len(about)}\r\n\r\n"
    ).encode() + about
    rows = rows.select("uri", "ip", "date", "content_type", "http", "payload", "payload_bytes",
                       "payload_digest", "file", "position", "first")
    _write(rows.mapInArrow(_with_openings(opening, record), "value binary"), warc, "\r\n\r\n")


def _capture(http: str) -> str | None:
    """Value of the header by which a crawl numbers its captures."""
    for line in http.split("\r\n"):
        if line.startswith("X-Capture: "):
            return line[11:]
    return None


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of gzipped WARC files but for warcinfo: headers as a map, HTTP headers, payload.

    The payload of a revisit is null.
    """

    def rows(source: BinaryIO, file: str) -> Iterator[dict]:
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while line := source.readline().decode("utf-8", "replace").rstrip("\r\n"):
                name, _, value = line.partition(": ")
                headers[name] = value
            content = source.read(int(headers["Content-Length"]))
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, payload = b"", content
            if headers.get("Content-Type", "").startswith("application/http"):
                http, _, payload = content.partition(b"\r\n\r\n")
            yield {
                "record_type": headers["WARC-Type"], "headers": list(headers.items()),
                "http": http.decode("utf-8", "replace"),
                "payload": None if headers["WARC-Type"] == "revisit" else payload,
            }

    return _read_files(
        spark, folder, "record_type string, headers map<string, string>, http string, payload binary", rows
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages as ARC, convert that to WARC and list what the WARC files hold.

    Each page's HTTP headers carry its number, by which the first of equal payloads is chosen.
    """
    arc, warc = run_folder(spark, "arc"), run_folder(spark, "warc")
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Capture: "),
                    number, F.lit("\r\n\r\n"))
    captures = read(spark, folder, "pages").select(
        F.col("url").alias("uri"), F.lit("0.0.0.0").alias("ip"), F.lit("20240506000000").alias("date"),
        F.lit("text/html").alias("content_type"), http.alias("http"),
        F.col("html").cast("binary").alias("payload"),
    )
    write_arc(captures, arc)
    capture = F.regexp_extract("http", r"X-Capture: (-?\d+)", 1)
    convert_arc(spark, arc, warc, F.coalesce(capture.try_cast("long"), F.lit(2**63 - 1)))
    header = lambda name: F.col("headers")[name]
    return read_warc(spark, warc).select(
        capture.try_cast("long").alias("page_id"),
        header("Payload-Length").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        "record_type",
        header("Refers-To-Capture").try_cast("long").alias("refers_to"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"),
    )
