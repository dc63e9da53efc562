"""Deduplicated web archives: a payload is stored once, later captures revisit it.

Captures meet by payload digest. The first capture of a payload becomes a response record;
the others become revisit records that name it. The archives are gzipped WARC 1.1 files with
fresh headers, written and read by Spark, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.tables import numbered, stored

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Records that a reading task holds at once.
BATCH_BYTES = 8 << 20
BATCH_RECORDS = 500


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: four base32 digits for every five hex digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0, records_per_file: int = 4_000) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) under ``path``, one record per row.

    Of equal payloads of at least ``min_bytes`` bytes, the smallest ``page_id`` is the response;
    rows without an id come last, and repeated ids count as separate captures. A null payload
    is an empty one. ``date`` is the WARC date of all records.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload).alias("digest"))
    pages = numbered(pages, "row", "captures")
    headers = pages.where(F.octet_length("html") >= min_bytes)
    order = F.struct(F.col("page_id").isNull(), "page_id", "row")
    shared = headers.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    # As a table of its own, so that a digest with very many captures can be split in the join.
    shared = stored(shared.select("digest", F.col("first.row").alias("first_row")), "shared-payloads")
    judged = pages.join(shared, "digest", "left")
    revisit = (F.octet_length("html") >= min_bytes) & (F.col("first_row") != F.col("row"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(row: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), row.cast("string"), F.lit(">"))

    common = [
        line("WARC-Record-ID", urn(F.col("row"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.translate("url", "\r\n\t ", "")), line("Page-ID", F.col("page_id").cast("string")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
    ]
    response = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\n"), *common,
        line("Content-Length", (F.octet_length("html") + len(HTTP)).cast("string")), F.lit("\r\n" + HTTP), F.col("html"),
    )
    reference = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Profile: {SAME_PAYLOAD}\r\n"), *common,
        line("WARC-Refers-To", urn(F.col("first_row"))), F.lit(f"Content-Length: {len(HTTP)}\r\n\r\n{HTTP}"),
    )
    records = judged.select(F.when(revisit, reference).otherwise(response).alias("record"))
    # Two line ends close a WARC record.
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": records_per_file}
    records.write.options(**options).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``page_id``, ``record_type``, ``record_id``, ``revisits``, ``payload_digest``
    and ``payload``. Digests of responses are computed anew; a revisit has no payload.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                with gzip.open(pa.BufferReader(packed.as_buffer())) as file:
                    rows, size = [], 0
                    while fields := _headers(file):
                        payload = file.read(int(fields["Content-Length"]))[len(HTTP) :]
                        file.read(4)
                        response = fields["WARC-Type"] == "response"
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else fields["WARC-Payload-Digest"][5:]
                        page = fields.get("Page-ID")
                        rows.append((
                            int(page) if page else None, fields["WARC-Type"], fields["WARC-Record-ID"],
                            fields.get("WARC-Refers-To"), digest, payload if response else None,
                        ))
                        size += len(payload)
                        if size > BATCH_BYTES or len(rows) == BATCH_RECORDS:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["page_id", "record_type", "record_id", "revisits", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        parse, "page_id long, record_type string, record_id string, revisits string, payload_digest string, payload binary"
    )


def _headers(file: gzip.GzipFile) -> dict[str, str]:
    """Fields of the next record, none at the end of the file."""
    fields = {}
    while line := file.readline().removesuffix(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Gives every revisit the size of the payload it stands for and the page that holds it."""
    records = records.select("page_id", "record_type", "record_id", "revisits", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    records = stored(records, "records")
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("revisits"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    joined = records.where("record_type = 'revisit'").join(originals, "revisits", "left")
    revisits = joined.select("page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    responses = records.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")
    )
    return responses.unionByName(revisits)
