"""WARC archives: write pages as request, response or revisit, and metadata records, and assemble captures again."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from ..sources.tables import read_table
from .components import smallest_reachable

END = "\r\n"
RECORD = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload, of ``least_bytes`` or more, a page with a smaller id has too.

    Works on digests only; copies combine inside tasks before they meet.
    """
    html = F.coalesce("html", F.lit(""))
    prints = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha2(html.cast("binary"), 256).alias("_digest"))
    first = prints.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return prints.join(first, "_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("|", F.lit(kind), page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 15_000) -> None:
    """Write page_id, url and html as gzipped WARC files under ``path``, three records a page.

    A page whose payload another one has already (see :func:`revisits`) becomes a
    revisit record without the payload. Null html is an empty payload; rows that
    are equal in page_id and html are the same capture. A file holds at most
    ``records_per_file`` records, and no more than one task's rows.
    """
    html = F.coalesce("html", F.lit(""))
    told = pages.select(
        "page_id", html.alias("_html"), F.sha2(html.cast("binary"), 256).alias("_digest"), F.octet_length(html).alias("_size"),
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20").alias("_url"),
    ).join(revisits(pages), "page_id", "left")
    again, digest = F.col("refers_to").isNotNull(), F.col("_digest")
    capture = _record_id("response", F.col("page_id"), digest)

    def record(kind: Column, own: Column, media: str, block: Column, more: Column) -> Column:
        return F.concat(
            F.lit(f"WARC/1.1{END}WARC-Type: "), kind, F.lit(f"{END}WARC-Record-ID: "), own, F.lit(f"{END}WARC-Date: {date}{END}WARC-Target-URI: "), F.col("_url"),
            more, F.lit(f"{END}Content-Type: {media}{END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block,
        )

    beside = F.concat(F.lit(f"{END}WARC-Concurrent-To: "), capture)
    host = F.coalesce(F.nullif(F.regexp_extract("_url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")), F.lit("localhost"))
    asked = F.concat(F.lit("GET "), F.col("_url"), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("_size").cast("string"), F.lit(END + END))
    source = F.when(again, F.concat(
        F.lit(f"{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: "),
        _record_id("response", F.col("refers_to"), digest),
    )).otherwise("")
    notes = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END))
    records = F.array(
        record(F.lit("request"), _record_id("request", F.col("page_id"), digest), "application/http; msgtype=request", asked, beside),
        record(F.when(again, "revisit").otherwise("response"), capture, "application/http; msgtype=response",
               F.when(again, head).otherwise(F.concat(head, F.col("_html"))), F.concat(F.lit(f"{END}WARC-Payload-Digest: sha256:"), digest, source)),
        record(F.lit("metadata"), _record_id("metadata", F.col("page_id"), digest), "application/warc-fields", notes, beside),
    )
    # Two line ends close a record, so they are what stands between lines here.
    writer = told.select(F.explode(records)).write.option("lineSep", END + END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case. Concurrent records may be named in several fields; spaces join them."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]} {value}" if name == "warc-concurrent-to" and name in fields else value
    return fields


def parse_archive(content: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive file, gzipped or plain, as rows of RECORD. Lengths come from the headers alone."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # line ends between records
        head = _header(stream)
        block = stream.read(int(head.get("content-length", 0)))
        kind, fields, payload = head.get("warc-type"), {}, block
        if head.get("content-type", "").startswith("application/http"):
            start, _, payload = block.partition(b"\r\n\r\n")
            fields = _header(io.BytesIO(start.partition(b"\r\n")[2]))
        elif head.get("content-type") == "application/warc-fields":
            fields, payload = _header(io.BytesIO(block)), b""
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":  # says what the payload was, without holding it
            size, digest = int(fields.get("content-length", 0)), re.sub("^sha256:", "", head.get("warc-payload-digest", ""))
        yield (head.get("warc-record-id"), kind, head.get("warc-concurrent-to", "").split(), head.get("warc-refers-to"), head.get("warc-target-uri"),
               head.get("warc-date"), fields, size, digest, payload if with_payload else None)


def read_records(spark: SparkSession, path: str, with_payload: bool = True, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per record of the WARC files under ``path``; each file is read by one task."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows, held = [], 0
                for row in parse_archive(content, with_payload):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held >= batch_bytes:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``request``, ``response`` (or what revisits one) and ``metadata``.

    Records that reach each other over concurrent-to identifiers are one capture,
    be it through a shared response, a chain or mutual links; an identifier that
    no record has links those that name it. Of several records of one kind the
    one with the smallest identifier stands, and repeated records count once. A
    part that no record gives is null, so records without a response are captures
    too. The records are read several times: store them first if that is slow.
    """
    def part(*kinds: str) -> Column:
        whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
        return F.min_by(whole, F.when(F.col("type").isin(*kinds), F.col("record_id")))

    # Most records name one response that names none, so that its identifier already is the capture's.
    # Only where a named record names others, or a record names several, do captures have to be joined.
    hub = F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id")
    naming = records.where(F.size("concurrent_to") > 0).select("record_id", "concurrent_to")
    named = naming.select(F.explode("concurrent_to").alias("record_id")).distinct()
    onward = naming.join(named, "record_id", "left_semi").select(F.col("record_id").alias("a"), hub.alias("b"))
    beside = naming.where(F.size("concurrent_to") > 1).select(hub.alias("a"), F.explode("concurrent_to").alias("b"))
    joined = smallest_reachable(onward.union(beside)).select(F.col("a").alias("_hub"), F.col("b").alias("_first"))
    return records.withColumn("_hub", hub).join(joined, "_hub", "left").groupBy(F.coalesce("_first", "_hub").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit", "resource").alias("response"), part("metadata").alias("metadata")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and say what each page's capture holds."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble(materialize(read_records(spark, path, with_payload=False), "records")).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), F.col("response.record_id").alias("record_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("_to"),
        F.col("response.target_uri").alias("url"),
    )
    captures = materialize(captures, "captures")
    named = captures.where("record_type = 'response'").select(F.col("record_id").alias("_to"), F.col("page_id").alias("refers_to"))
    return captures.join(named, "_to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
