"""Web archives in which each payload is stored once.

Headers are grouped by payload digest. The first record of a payload is written as a response, and
later ones as revisits that refer to it. The archives are WARC 1.1 files in gzip. Spark's text writer writes
them: two line ends close every WARC record, so they serve as its line separator.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

END = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2000
RECORD_SCHEMA = ("record_id string, page_id long, url string, record_type string, payload string, "
                 "payload_bytes long, payload_digest string, refers_to_record string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [x.as_py() or b"" for x in batch.column("payload").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([payload_digest(x) for x in payloads], pa.string()),
             pa.array([len(x) for x in payloads], pa.int64())],
            names=[*batch.schema.names, "digest", "bytes"])


def write_archives(pages: DataFrame, folder: str, min_payload_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` to new files in ``folder``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A missing html is an empty payload. Of the records with equal payloads of at
    least ``min_payload_bytes`` bytes, that with the smallest page_id is the response and all others
    are revisits, also rows that repeat its page_id. Smaller payloads are always responses.
    """
    spark = pages.sparkSession
    ship_package(spark)
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    records = materialize(
        source.mapInArrow(_digests, "page_id long, url string, payload string, digest string, bytes long")
        .withColumn("record", F.monotonically_increasing_id()), new_run_dir(spark, "captures"))
    headers = records.where(F.col("bytes") >= min_payload_bytes).select("digest", "page_id", "record")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record"))["record"]
    shared = headers.groupBy("digest").agg(first.alias("first"), F.count("*").alias("records")).where("records > 1")
    revisits = (headers.join(shared, "digest").where("record <> first").select("record", "first"))

    # Records of different archives may be read together, so their ids name the archive.
    archive = uuid.uuid4()

    def identity(record: str) -> Column:
        return F.concat(F.lit(f"<urn:uuid:{archive}:"), F.col(record), F.lit(">"))

    same = F.col("first").isNotNull()
    block = F.when(same, HTTP_HEADER).otherwise(F.concat(F.lit(HTTP_HEADER), "payload"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(same, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), identity("record")),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
             F.when(same, F.concat(F.lit("WARC-Refers-To: "), identity("first"))),
             F.when(same, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
             F.concat(F.lit("Page-ID: "), "page_id"), F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    (records.join(revisits, "record", "left")
     .select(F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(re.findall(r"([^:\r\n]+): ?([^\r\n]*)", data[at:end].decode()))
        size = int(fields["Content-Length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = [pa.int64() if x.endswith("long") else pa.string() for x in RECORD_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in parse_records(zlib.decompress(content.as_buffer(), 47)):
                body = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
                page = fields.get("Page-ID")
                rows.append((fields["WARC-Record-ID"], int(page) if page else None, fields.get("WARC-Target-URI"),
                             fields["WARC-Type"], body, None if body is None else len(body),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:") if body is None else payload_digest(body),
                             fields.get("WARC-Refers-To")))
                if len(rows) == 500:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; revisits have no payload of their own."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(_read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to the responses that hold their payload.

    Returns for each record ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page_id of the response.
    """
    records = records.select("record_id", "page_id", "record_type", "payload_bytes", "payload_digest", "refers_to_record")
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                                 F.col("payload_bytes").alias("original_bytes"))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to_record")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.select(*columns, F.lit(None).cast("long").alias("refers_to")).union(
        revisits.withColumn("payload_bytes", F.col("original_bytes")).select(*columns, "refers_to"))


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and return what the archives hold for each page."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(materialize(read_archives(spark, folder).drop("payload"), f"{folder}-index"))
