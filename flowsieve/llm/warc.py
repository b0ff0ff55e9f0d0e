"""A content-addressed web archive: payloads once, record headers apart, records by joins.

``payloads/`` holds WARC files (gzip) with one record per distinct payload, named by its
SHA-256 digest. ``headers/`` holds the exact header of every captured page's record: a
``response``, or a ``revisit`` of the response with the same payload. Joining the two on the
digest gives the original records back, byte for byte.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
# Payloads of up to so many bytes lie so many to a file, larger ones each in its own. A file is
# read in one piece, so none may grow large through its number of records.
FILES = [(1 << 16, 5000), (1 << 22, 64), ((1 << 31) - 1, 1)]
BATCH_BYTES = 8 << 20
# What the standard calls a revisit whose payload has the digest of the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column | str) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits make four characters."""
    digest = F.sha1(data)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column]) -> Column:
    """A WARC header block; a field without a value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")) for name, value in fields]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK))


def header_field(name: str, header: str = "header") -> Column:
    """A field's value in a header block, null if it has none; ids and digests without what marks them as such."""
    value = F.regexp_extract(header, rf"\n{name}: (?:<urn:page:|sha1:)?([^\r\n>]*)", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0) -> None:
    """Write every page as a record of the archive in ``folder``, which must not exist yet.

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest id is the
    response and the others revisit it; smaller payloads are always responses. A null payload
    is empty. Repeated rows each have a record. Pages without an id come last in that order.
    """
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    digested = pages.select(
        F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), body.alias("body"), F.sha2(body, 256).alias("key"))

    # A payload that many pages share is reduced to one copy in each task before it moves.
    distinct = lambda sized: sized.groupBy("key").agg(F.first("body").alias("body")).select(F.concat(
        _header(("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), "key", F.lit(">"))),
                ("WARC-Date", date), ("WARC-Block-Digest", F.concat(F.lit("sha256:"), "key")),
                ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("body"))),
        F.lit(BREAK), "body").alias("value"))
    above = -1
    for most, records in FILES:
        sized = digested.where((F.octet_length("body") > above) & (F.octet_length("body") <= most))
        distinct(sized).write.mode("errorifexists" if above < 0 else "append").option("lineSep", BREAK * 2).option("compression", "gzip").option(
            "maxRecordsPerFile", records).text(f"{folder}/payloads")
        above = most

    records = digested.select("id", "url", "key", F.octet_length("body").alias("size"), base32_sha1("body").alias("digest"))
    first = records.groupBy("key").agg(F.min("id").alias("first_id"))
    again = (F.col("size") >= least_bytes) & ~F.coalesce(F.col("id") == F.col("first_id"), F.col("first_id").isNull())
    name = lambda i: F.concat(F.lit("<urn:page:"), F.col(i).cast("string"), F.lit(">"))
    records.join(first, "key").select("id", "url", "key", "size", "digest", F.when(again, F.col("first_id")).alias("refers_to")).select(
        "id", "key", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to",
        _header(("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")), ("WARC-Record-ID", name("id")),
                ("WARC-Date", date), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                ("WARC-Refers-To", name("refers_to")), ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), SAME_PAYLOAD)), ("Content-Type", F.lit("text/html; charset=utf-8")),
                ("Content-Length", F.col("size"))).alias("header"),
    ).write.parquet(f"{folder}/headers")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, payload) of each record in gzipped WARC files, one record at a time."""
    keys, payloads, size = [], [], 0
    flush = lambda: pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(payloads, pa.binary())], names=["key", "payload"])
    for batch in batches:
        for content in batch.column("content"):
            with gzip.open(io.BytesIO(content.as_py())) as file:
                while line := file.readline():
                    if not line.startswith(b"WARC/"):
                        raise ValueError(f"a WARC record should start here: {line[:40]!r}")
                    fields = {}
                    while (line := file.readline().rstrip(b"\r\n")):
                        name, _, value = line.partition(b": ")
                        fields[name] = value
                    payload = file.read(int(fields[b"Content-Length"]))
                    file.read(4)
                    keys.append(fields[b"WARC-Block-Digest"].removeprefix(b"sha256:").decode())
                    payloads.append(payload)
                    size += len(payload)
                    if size >= BATCH_BYTES:
                        yield flush()
                        keys, payloads, size = [], [], 0
    yield flush()


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(key, payload) of every stored payload; stops at one that its digest does not fit."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/payloads").select("content")
    found = files.mapInArrow(_records, "key string, payload binary")
    fits = F.sha2("payload", 256) == F.col("key")
    return found.select("key", F.when(fits, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "key"))).alias("payload"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(id, key, record_type, refers_to, header) of every record."""
    return spark.read.parquet(f"{folder}/headers")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """(id, record): every page's own WARC record, header and whole payload, as bytes."""
    record = F.concat(F.encode("header", "UTF-8"), F.lit(BREAK.encode()), "payload", F.lit(BREAK.encode() * 2))
    return read_headers(spark, folder).join(read_payloads(spark, folder), "key").select("id", record.alias("record"))
