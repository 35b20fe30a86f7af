"""Web captures as WARC archives: written by Spark, read back, and assembled into one row per capture.

A capture is three records: the request, the response (or a revisit, if
another capture holds the same payload) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``; assembly brings the records of a capture
together by that identifier, wherever in the archives they stand.
"""

from __future__ import annotations

import gzip
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import Staging
from riskloom.sources.tables import read_table

END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
MIN_SHARED = 1000  # bytes; smaller payloads are always stored
RECORDS_PER_FILE = 6000
BATCH_BYTES = 16_000_000


def _record_id(kind: str, page: Column) -> Column:
    """An identifier that depends on the page's row only, so a task that runs again writes the same one."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, fields: dict[str, Column], block: Column) -> Column:
    """Header and block of one record; fields that are null are left out."""
    head = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *head, length), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write three records for every page to archives below ``path``, compressed by gzip.

    Of pages with one payload of at least ``MIN_SHARED`` bytes, that of
    largest id is stored and the others are revisits of it. A null page is an
    empty payload. Every row gives a capture of its own, also where ids are null
    or repeated.
    """
    body = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"\s", "%20").alias("url"),
                        body.alias("body"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    # Numbering moves whole pages, so it is left out where no two rows are alike.
    alike = rows.groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    number = F.lit(1) if alike.isEmpty() else F.row_number().over(Window.partitionBy("id", "digest").orderBy("url"))
    rows = rows.withColumn("number", number)
    shared = rows.filter(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
    # Stored, so that Spark knows its size and needn't move the pages for a few shared payloads.
    shared = Staging(pages.sparkSession, "shared_payloads").write(shared.filter("n > 1").drop("n"), "shared")
    rows = rows.join(shared, "digest", "left")
    page = F.concat_ws(" ", F.col("id").cast("string"), "digest", F.col("number").cast("string"))
    revisit = F.coalesce(F.col("holder") != F.coalesce("id", F.lit(-1)), F.lit(False))
    own, http = _record_id("response", page), F.lit("application/http")
    uri = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit("1970-01-01T00:00:00Z")}
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END),
                      F.when(revisit, F.lit("")).otherwise(F.col("body")))
    refers = F.when(revisit, _record_id("response", F.concat_ws(" ", F.col("holder").cast("string"), "digest", F.lit("1"))))
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    records = F.array(
        _record(F.lit("request"), {"WARC-Record-ID": _record_id("request", page), "WARC-Concurrent-To": own, **uri, "Content-Type": http},
                F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + END))),
        _record(F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
                {"WARC-Record-ID": own, **uri, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "WARC-Refers-To": refers,
                 "WARC-Profile": profile, "Content-Type": http}, answer),
        _record(F.lit("metadata"), {"WARC-Record-ID": _record_id("metadata", page), "WARC-Concurrent-To": own, **uri,
                                    "Content-Type": F.lit("application/warc-fields")},
                F.concat_ws("", F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")),
                            F.when(revisit, F.concat(F.lit("same-as-page: "), F.col("holder").cast("string"), F.lit("\r\n"))))))
    # Every record ends with two line breaks, which the text writer puts there.
    rows.select(F.explode(records).alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def parse_records(data: bytes):
    """Header fields (names in lower case) and block of each record in an archive, compressed by gzip or not."""
    archive = gzip.GzipFile(fileobj=io.BytesIO(data)) if data.startswith(GZIP) else io.BytesIO(data)
    while archive.readline():  # the version line
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))
        archive.read(len(END))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, one row each; the block is split into HTTP head and payload."""
    names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]
    columns = ["type", "record_id", "concurrent_to", "refers_to", "uri", "digest", "head", "payload"]

    def parse(frames):
        for frame in frames:
            rows, size = [], 0
            for content in frame["content"]:
                for fields, block in parse_records(content):
                    head, _, payload = block.partition(b"\r\n\r\n") if fields["warc-type"] != "metadata" else (block, b"", b"")
                    rows.append((*[fields.get(n) for n in names], head.decode("utf-8"), payload))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    schema = ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` with ``request``, ``answer`` (response or revisit) and ``metadata``.

    A missing record leaves a null; a record that occurs twice counts once.
    """
    def one(kinds: list[str], *fields: str) -> Column:
        return F.first(F.when(F.col("type").isin(kinds), F.struct(*fields)), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        one(["request"], "record_id", "uri", "head").alias("request"),
        one(["response", "revisit"], "type", "record_id", "uri", "digest", "refers_to", "head", "payload").alias("answer"),
        one(["metadata"], "record_id", "head").alias("metadata"))


def capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each capture holds."""
    staging = Staging(spark, "warc")
    path = f"{staging.home}/archives"
    write_captures(read_table(spark, data_dir, "pages"), path)
    found = assemble_captures(read_records(spark, path))

    def number(text: Column, name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"{name}: (-?\d+)", 1), F.lit("")).cast("long")

    revisit = F.col("answer.type") == "revisit"
    stored = F.octet_length("answer.payload").cast("long")
    return found.select(
        number(F.col("metadata.head"), "page-id").alias("page_id"),
        F.when(revisit, number(F.col("answer.head"), "Content-Length")).otherwise(stored).alias("payload_bytes"),
        F.when(revisit, F.substring_index("answer.digest", ":", -1)).otherwise(F.sha1("answer.payload")).alias("payload_digest"),
        F.col("answer.type").alias("record_type"),
        F.when(revisit, number(F.col("metadata.head"), "same-as-page")).alias("refers_to"))
