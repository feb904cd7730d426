"""Converting legacy ARC web archives to WARC.

An ARC file opens with a block that names its version, which decides the fields
of the one-line header before each record; the last field declares the record's
length.  The converter reads records by these lengths and writes WARC records
with what ARC lacks: record identifiers, types, ISO timestamps and payload
digests.  Of records with equal payloads one keeps the payload, and the others
become revisits of it.  A capture that is given twice gives two records, each
with an identifier of its own.

Archives are written by Spark's text writer, whose line separator is the two
line ends that close a WARC record, and read back one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import join_counted, saved

#: Header fields after the URL, by ARC version.
FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads below this size are stored each time.
REVISIT_BYTES = 1000
#: Bytes of records in one archive file before compression, about.
FILE_BYTES = 256 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARSED = "record_id string, uri string, ip string, date string, http binary, payload binary, length long, digest string"
_READ = "record_id string, record_type string, refers_to string, http binary, length long, digest string"


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, version blocks left out.

    A record that is cut short has what there is; a line that is no header ends
    the file, as nothing says where the next record starts.
    """
    at, version = 0, 1
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        at = end + 1 if end >= 0 else len(data)
        if not line:
            continue
        first = line.startswith("filedesc://")
        names = FIELDS[1 if first and line.count(" ") == 4 else version]
        parts = line.rsplit(" ", len(names))
        if len(parts) <= len(names) or not parts[-1].isdigit():
            return
        header = dict(zip(("url", *names), parts, strict=True))
        content = data[at : at + int(header["length"])]
        at += int(header["length"])
        if first:
            version = 2 if content[:1] == b"2" else 1
        else:
            yield header, content


def timestamp(date: str) -> str:
    """ISO form of ARC's 14 digits; missing parts count as the earliest, and no date as 1970."""
    digits = re.sub(r"\D", "", date)[:14]
    full = digits + "19700101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in _PARSED.split(", ")])
    for batch in batches:
        rows, held = [], 0
        for data in batch["content"]:
            data = data.as_py() or b""
            for header, content in parse_arc(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                http, gap, payload = content.partition(b"\r\n\r\n") if content[:5] == b"HTTP/" else (b"", b"", content)
                digest = hashlib.sha1(payload).digest()
                rows.append((
                    str(uuid.uuid4()), header["url"], header["ip"], timestamp(header["date"]),
                    http + gap, payload, len(payload), base64.b32encode(digest).decode(),
                ))
                held += len(content)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)


_ARROW = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def convert_archives(archives: DataFrame, folder: str, order: Column | None = None, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write the records of ARC files (``content``, plain or gzipped) as WARC files to ``folder``.

    Of records with equal payloads of ``revisit_bytes`` or more, the one with the
    largest ``order`` (an expression over ``uri``, ``date`` and ``http``, by
    default the date) is the response; ties go to the greater address.  Null
    contents hold no records.

    Equal payloads are found by their digests alone.  Payloads move once, dealt
    out by record, so no task holds all copies of one.
    """
    # identifiers are drawn while parsing, so the parsed records are saved
    records = saved(archives.select("content").mapInArrow(_arc_records, _PARSED), "parsed-archives", "zstd")
    rank = F.struct((F.col("date") if order is None else order).alias("order"), "uri", "record_id").alias("rank")
    large = saved(records.where(F.col("length") >= revisit_bytes).select("record_id", "digest", "length", rank), "large-payloads")
    first = large.groupBy("digest", "length").agg(F.max("rank").alias("first"), F.count("*").alias("many")).where("many > 1")
    first = first.select("digest", "length", F.col("first.record_id").alias("kept"), "many")
    revisits = join_counted(large, first, ["digest", "length"], large.count()).where("kept <> record_id").select("record_id", "kept")
    count, size = records.agg(F.count("*"), F.sum(F.col("length") + F.octet_length("http"))).first()
    records = records.join(revisits, "record_id", "left")
    again = F.col("kept").isNotNull()
    plain = F.octet_length("http") == 0
    body = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))

    def line(name: str, *value: str | Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").when(plain, "resource").otherwise("response")),
        line("WARC-Record-ID", "<urn:uuid:", F.col("record_id"), ">"),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        F.when(F.col("ip").rlike("^[0-9a-fA-F.:]+$"), line("WARC-IP-Address", F.col("ip"))).otherwise(""),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(again, F.concat(line("WARC-Refers-To", "<urn:uuid:", F.col("kept"), ">"), line("WARC-Profile", PROFILE))).otherwise(""),
        line("Content-Type", F.when(plain, "application/octet-stream").otherwise("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
    )
    files = records.select(F.concat(F.encode(header, "UTF-8"), body).cast("string").alias("value"))
    files.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", max(1, FILE_BYTES * count // max(1, size or 0))
    ).text(folder)


def parse_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of each record of a WARC file."""
    while line := file.readline():
        if not line.strip():
            continue  # closes the record before
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(": ")
            header[name.lower()] = value
        yield header, file.read(int(header["content-length"]))


def _warc_records(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    columns = [(c.split()[0], _ARROW[c.split()[1]]) for c in _READ.split(", ")]
    schema = pa.schema([*columns, ("payload", pa.binary())] if payloads else columns)

    def packed(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)

    for batch in batches:
        for data in batch["content"]:
            data = data.as_py()
            file = io.BytesIO(data)
            rows, held = [], 0
            for header, content in parse_warc(gzip.open(file) if data[:2] == b"\x1f\x8b" else file):
                http, gap, payload = content.partition(b"\r\n\r\n") if "http" in header["content-type"] else (b"", b"", content)
                again = header["warc-type"] == "revisit"
                digest = base64.b32decode(header["warc-payload-digest"][5:]) if again else hashlib.sha1(payload).digest()
                names = [header[n][10:-1] if n in header else None for n in ("warc-record-id", "warc-refers-to")]
                row = [names[0], header["warc-type"], names[1], http + gap, None if again else len(payload), digest.hex()]
                rows.append([*row, payload] if payloads else row)
                held += 200 + len(http) + payloads * len(payload)
                if held > 8 << 20:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Records of the WARC files in a folder, read by their declared lengths.

    ``digest`` is the SHA-1 of the payload in hex, computed from what was read;
    revisits have that of their response, and no ``length``.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(partial(_warc_records, payloads=payloads), _READ + (", payload binary" if payloads else ""))
