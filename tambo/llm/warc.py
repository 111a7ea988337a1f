"""Web archives (WARC 1.1) that store equal payloads once.

Page headers meet by payload digest. The first page of each digest becomes a
``response`` record, the others become ``revisit`` records that refer to it.
Archives are written and read by Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches
from tambo.session import work_root

LEAST_SHARED_BYTES = 100
RECORDS_PER_ARCHIVE = 1_000
_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, url: Column) -> Column:
    """A name-based URN, so that a repeated task writes the same record again."""
    digest = F.md5(F.concat_ws("|", F.coalesce(page_id.cast("string"), F.lit("-")), url))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page to archives in the new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload. Payloads of at least ``LEAST_SHARED_BYTES`` are stored once, with
    the smallest page_id that has them; rows that repeat that page_id store it
    again. White space in addresses is written as ``%20``, and null addresses
    are left out. Every record gets fresh headers with its payload's digest.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"),
    )
    originals = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("page_id", "url")).alias("first"),
        F.min("page_id").alias("first_page"),
    )
    originals = originals.where("copies > 1 AND first_page IS NOT NULL")
    # The smallest struct may hold a null page_id, so the first page's address is looked up by its id.
    named = rows.select("digest", F.col("page_id").alias("first_page"), F.col("url").alias("first_url"))
    originals = originals.select("digest", "first_page").join(named, ["digest", "first_page"])
    originals = originals.groupBy("digest", "first_page").agg(F.min("first_url").alias("first_url"))
    rows = rows.join(originals, "digest", "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("first_page").eqNullSafe(F.col("page_id"))

    def header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_LINE))

    def either(stored: Column, referred: Column) -> Column:
        return F.when(revisit, referred).otherwise(stored)

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"),
        header("Content-Length", F.col("bytes").cast("string")), F.lit(_LINE),
    )
    block = either(F.concat(http, F.col("payload")), http)
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        header("WARC-Type", either(F.lit("response"), F.lit("revisit"))),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))),
        header("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        F.coalesce(header("Page-ID", F.col("page_id").cast("string")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        either(F.lit(""), F.concat(
            header("WARC-Profile", _PROFILE),
            header("WARC-Refers-To", _record_id(F.col("first_page"), F.col("first_url"))),
        )),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE), block,
    )
    # Two line ends close a record, which is what the text writer puts after each value.
    rows.select(record.alias("value")).write.option("lineSep", _LINE * 2).option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE
    ).text(path, compression="gzip")


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, found by its stated length."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split(_LINE)[1:]
        headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, archive[start:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder, payload sizes and digests taken from the stored bytes.

    A revisit has no payload of its own and takes both from the response that it
    refers to. Columns: ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    (the response's page_id).
    """
    bound_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for headers, block in parse_records(gzip.decompress(archive.as_py())):
                    response = headers["warc-type"] == "response"
                    payload = block[block.index(b"\r\n\r\n") + 4 :] if response else None
                    page_id = headers.get("page-id")
                    rows.append({
                        "record_id": headers["warc-record-id"], "original_id": headers.get("warc-refers-to"),
                        "page_id": page_id and int(page_id), "url": headers.get("warc-target-uri"),
                        "payload": payload, "bytes": len(payload) if response else None,
                        "digest": hashlib.sha256(payload).hexdigest() if response else None,
                        "record_type": headers["warc-type"],
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=kind)

    text, number = pa.string(), pa.int64()
    kind = pa.schema([
        ("record_id", text), ("original_id", text), ("page_id", number), ("url", text), ("payload", pa.binary()),
        ("bytes", number), ("digest", text), ("record_type", text),
    ])
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    records = files.mapInArrow(
        read, "record_id string, original_id string, page_id long, url string, payload binary, bytes long, "
        "digest string, record_type string",
    )
    responses = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("page_id").alias("refers_to"), F.min("bytes").alias("own_bytes"), F.min("digest").alias("own_digest")
    )
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    stored = records.where("record_type = 'response'").withColumns(
        {"payload_bytes": F.col("bytes"), "payload_digest": F.col("digest"), "refers_to": F.lit(None).cast("long")}
    )
    revisits = records.where("record_type = 'revisit'").join(responses, "original_id", "left").withColumns(
        {"payload_bytes": F.col("own_bytes"), "payload_digest": F.col("own_digest")}
    )
    return stored.select(*columns).unionByName(revisits.select(*columns))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the session's shared folder and read them back.

    An empty table gives an empty result.
    """
    spark = pages.sparkSession
    path = f"{work_root(spark)}/corpus/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    return read_archives(spark, path)
