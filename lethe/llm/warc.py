"""Web archives without repeated payloads.

Of pages with the same payload only one is written whole. The others become revisit records,
which name the record that holds the payload. Which is which comes from the payload digests
alone; payloads travel once, to the archive file that they go to. Archives are written with new
headers by Spark's text writer, whose line separator ends a record, and read back by the record
lengths that the headers give.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
ARCHIVE_BYTES = 32 << 20
_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: str) -> Column:
    """SHA-1 in upper-case base32: 160 bits are 8 times 5 hexadecimal or 4 base-32 digits."""
    code = F.sha1(F.col(payload))
    parts = [F.lpad(F.conv(F.substring(code, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX, _BASE32)


def resolve_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                     min_bytes: int = 0) -> DataFrame:
    """``(key, url, payload_bytes, payload_digest, refers_to, refers_url)``, without payloads.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the smallest key is kept and
    the others refer to it. A null payload is an empty one.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    heads = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload")).select(
        "key", "url", F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"))
    first = heads.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.min_by(F.struct("key", "url"), "key").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (F.col("payload_bytes") >= min_bytes) & (F.col("key") != F.col("first.key"))
    return heads.join(first, "payload_digest", "left").select(
        "key", "url", "payload_bytes", "payload_digest", F.when(again, F.col("first.key")).alias("refers_to"),
        F.when(again, F.col("first.url")).alias("refers_url"))


def _record_id(key: Column) -> Column:
    code = F.sha1(F.concat(F.lit("page:"), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.substring(code, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line; none for a null value. Control characters cannot stand in a header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F\x7F]", ""), F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0,
            written: datetime | None = None, parts: int = 1) -> DataFrame:
    """``(key, record)``: each page's archive record, without the separator that ends it, in
    ``parts`` partitions."""
    heads = resolve_revisits(pages, key, url, html, min_bytes)
    bodies = pages.select(F.col(key).alias("key"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    # The join takes over this partitioning, so payloads are shuffled once.
    rows = bodies.repartition(parts, "key").join(heads.hint("shuffle_hash"), "key")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    rows = rows.withColumn("block", F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))))
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("key"))), _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Source-Key", F.col("key").cast("string")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)), _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_url")),
        _header("WARC-Refers-To-Source-Key", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(END), F.col("block"))
    return rows.select("key", text.alias("record"))


def write_archives(pages: DataFrame, path: str, html: str = "html", **columns) -> None:
    """Write one record per page (a page without a key gets none) to gzipped archives in ``path``."""
    size = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    files = max(pages.sparkSession.sparkContext.defaultParallelism, -(-size // ARCHIVE_BYTES))
    records(pages, html=html, parts=files, **columns).select("record").write.text(path, compression="gzip", lineSep=END)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode("utf-8", "replace").split("\r\n")
        heads = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        length = int(heads["content-length"])
        yield heads, archive[body:body + length]
        at = body + length + 4


def read_archives(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """One row per record: key, URL, type, digest, payload length, the key it refers to, and the
    payload (null for a revisit)."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                out = []
                for heads, block in parse(gzip.decompress(content)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = heads["warc-type"] == "response"
                    out.append((heads.get("warc-source-key"), heads.get("warc-target-uri"), heads["warc-type"],
                                heads["warc-payload-digest"].removeprefix("sha1:"),
                                int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                heads.get("warc-refers-to-source-key"), payload.decode() if whole else None))
                yield pd.DataFrame(out, columns=names)

    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = ["string", "string", "string", "string", "long", "string", "string"]
    # One archive at a time: a batch holds one file.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    read = files.mapInPandas(rows, ", ".join(map(" ".join, zip(names, kinds))))
    return read.withColumns({c: F.col(c).cast(key_type) for c in ("page_id", "refers_to")})
