"""Writing pages as web archives (WARC 1.1) in which equal payloads are stored once.

The pages' headers meet by payload digest, and the page with the smallest id keeps the
response. All others become revisit records that name it. Spark's text writer puts the
records into files, so a lost executor's part is written again and never twice. The two
line ends that close every WARC record are the writer's line separator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import fresh_dir

LEAST_BYTES = 100  # smaller payloads cost less than a reference
# An archive is read as a whole, so its size is bounded: pages of similar sizes share archives,
# and the largest of them decides how many fit. A page beyond the last size has its own.
ARCHIVE_BYTES = 512 << 20
PAGE_SIZES = (48 << 10, 1 << 20, 32 << 20)
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    """A stable UUID made from the page's id."""
    parts = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"
    return F.regexp_replace(F.md5(F.concat(F.lit("page:"), page.cast("string"))), parts, "<urn:uuid:$1-$2-$3-$4-$5>")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    named = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v), F.lit(END)) for name, v in fields]
    return F.concat(*(F.coalesce(line, F.lit("")) for line in named))


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", taken: datetime | None = None
) -> None:
    """One record per page under `path`, which must not exist.

    The payload is the page's HTML in UTF-8; NULL counts as empty. Of pages with equal
    payloads of LEAST_BYTES or more, that with the smallest id is a response and the others
    revisit it. Pages that repeat its id as well are responses too. Pages without an id revisit
    it as well; where no page of a payload has an id, all are responses. A NULL address is written
    as about:blank.
    """
    pages = pages.select(
        F.col(key).alias("page"),
        F.coalesce(F.regexp_replace(url, r"[\s\p{Cntrl}]", "%20"), F.lit("about:blank")).alias("url"),
        F.coalesce(html, F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html")})
    headers = pages.where(F.col("bytes") >= LEAST_BYTES).select("digest", "page", "url")
    first = headers.groupBy("digest").agg(
        F.min(F.when(F.col("page").isNotNull(), F.struct("page", "url"))).alias("first"),
        F.max("page").alias("last"),
        F.count_if(F.col("page").isNull()).alias("unnamed"),
    )
    # Written first, so that Spark knows its size and moves no pages if it is small.
    known = fresh_dir(pages.sparkSession, "repeated-payloads")
    repeated = (F.col("last") > F.col("first.page")) | (F.col("first").isNotNull() & (F.col("unnamed") > 0))
    first.where(repeated).select("digest", "first").write.parquet(known)
    joined = pages.join(pages.sparkSession.read.parquet(known), "digest", "left")

    later = F.col("page").isNull() | (F.col("first.page") < F.col("page"))
    revisit = F.col("first.page").isNotNull() & later & (F.col("bytes") >= LEAST_BYTES)
    date = F.lit((taken or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _lines(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.coalesce(_record_id(F.col("page")), F.lit("<urn:uuid:00000000-0000-0000-0000-000000000000>"))),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Profile", F.when(revisit, PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first.page")))),
            ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.url"))),
            ("WARC-Refers-To-Date", F.when(revisit, date)),
            ("Page-Id", F.col("page").cast("string")),
            ("Refers-To-Page-Id", F.when(revisit, F.col("first.page").cast("string"))),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", F.octet_length("block").cast("string")),
        ),
        F.lit(END),
        "block",
    )
    records = joined.withColumn("block", block)
    least = 0
    for most in (*PAGE_SIZES, None):
        own = records.where(F.col("bytes") >= least)
        own = own if most is None else own.where(F.col("bytes") < most)
        fitting = 1 if most is None else max(1, ARCHIVE_BYTES // most)
        writer = own.select(record.alias("record")).write.mode("append" if least else "errorifexists")
        writer.option("lineSep", END * 2).option("maxRecordsPerFile", fitting).text(path)
        least = most


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an archive file."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at : body - 4].decode().split(END)
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = body + int(fields["Content-Length"])
        yield fields, content[body:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are those of the payload read; a revisit record names
    those of the payload it refers to.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def describe(fields: dict[str, str], block: bytes) -> dict[str, object]:
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if fields["WARC-Type"] == "revisit":
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        page, other = fields.get("Page-Id"), fields.get("Refers-To-Page-Id")
        values = (page and int(page), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], other and int(other))
        return dict(zip(schema.names, values, strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [describe(*record) for record in parse_archive(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # Few files at a time reach a Python worker, as each task reads only a few.
    return files.mapInArrow(read, columns)
