"""WARC archives whose repeated payloads are stored once.

Captures are resolved by their headers alone: (payload digest, page, URL) rows meet by
digest, and of equal payloads the one of the largest page stays a response while the
others become revisits of it. The archives are then written with fresh headers, a
revisit without its payload. Reading an archive joins revisits to the responses they
refer to.

The files are plain WARC/1.1 text compressed as a whole. Records end in two line ends,
so Spark's own text writer makes them, on any file system; because compressed files are
not split, the reader sees each file's records in order and cuts them by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts
from adlens.session import run_folder

# Smaller payloads are always stored: a revisit record would save little.
LEAST_BYTES = 1000
LINE = "\r\n"
GAP = LINE * 2
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_type string, page_id long, url string, payload_digest string, refers_to long, payload binary"


def resolved(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, payload_bytes, payload_digest, refers_to, refers_to_url.

    ``refers_to`` is null for responses. A null html is an empty payload. If the page that
    stays is repeated, each of its rows is a response.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha1(payload).alias("payload_digest"))
    headers = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "url", "payload_digest")
    kept = (headers.groupBy("payload_digest").agg(F.max(F.struct("page_id", "url")).alias("kept"), F.min("page_id").alias("least"))
            .where(F.col("least") < F.col("kept.page_id")))
    revisits = (headers.join(kept, "payload_digest").where(F.col("page_id") < F.col("kept.page_id"))
                .select(F.col("page_id").alias("p"), F.col("payload_digest").alias("d"), F.col("kept.page_id").alias("refers_to"),
                        F.col("kept.url").alias("refers_to_url")).dropDuplicates(["p", "d"]))
    # By page and digest: equal payloads, however many, spread over all tasks.
    return (pages.join(revisits, (F.col("page_id") == F.col("p")) & (F.col("payload_digest") == F.col("d")), "left")
            .drop("p", "d"))


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    part = lambda at, n: F.substring(h, at, n)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12)), F.lit(">"))


def _uri(url: Column, page_id: Column) -> Column:
    """A URI that fits in one header line; pages without a URL are named by their id."""
    return F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), page_id.cast("string")),
                      F.lit("urn:page:unknown"))


def written(pages: DataFrame, path: str) -> None:
    """Write :func:`resolved` pages as WARC files into the new folder ``path``."""
    head = lambda name, value: F.concat(F.lit(name + ": "), value)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    lines = F.concat_ws(  # skips null lines
        LINE, F.lit("WARC/1.1"), head("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        head("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))),
        head("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        head("WARC-Target-URI", _uri(F.col("url"), F.col("page_id"))), head("X-Page-Id", F.col("page_id").cast("string")),
        head("X-Page-Url", F.regexp_replace(F.base64(F.encode("url", "UTF-8")), r"\s", "")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "),
                                 _record_id(F.col("refers_to"), F.col("payload_digest")),
                                 F.lit(f"{LINE}WARC-Refers-To-Target-URI: "), _uri(F.col("refers_to_url"), F.col("refers_to")),
                                 F.lit(f"{LINE}X-Refers-To-Page-Id: "), F.col("refers_to").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        head("Content-Length", F.octet_length(block).cast("string")))
    (pages.select(F.concat(lines, F.lit(GAP), block)).write.option("lineSep", GAP).option("compression", "gzip").text(path))


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import base64
    import hashlib

    gap, held, start, rows, size = GAP.encode(), bytearray(), 0, [], 0
    schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        data, offsets = texts.buffer_of(batch.column(0))
        data = memoryview(data)
        for a, b in zip(offsets[:-1], offsets[1:]):
            held += data[a:b]
            held += gap
            while True:
                # Where a payload ends in line ends, the reader may split off part of the gap after it.
                while start < len(held) and held[start] in b"\r\n":
                    start += 1
                if (end := held.find(gap, start)) < 0:
                    break
                fields = dict(line.split(": ", 1) for line in held[start:end].decode().split(LINE)[1:])
                to = end + len(gap) + int(fields["Content-Length"])
                if len(held) < to + len(gap):
                    break
                payload = bytes(held[held.index(gap, end + len(gap)) + len(gap):to])
                start = to + len(gap)
                whole = fields["WARC-Type"] == "response"
                number = lambda name: int(fields[name]) if name in fields else None
                rows.append((fields["WARC-Type"], number("X-Page-Id"),
                             base64.b64decode(fields["X-Page-Url"]).decode() if "X-Page-Url" in fields else None,
                             hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"][5:],
                             number("X-Refers-To-Page-Id"), payload if whole else None))
                size += len(payload)
                if size > 16 * texts.PIECE_BYTES or len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if start:
                del held[:start]
                start = 0
    if held:
        raise ValueError("the archive ends inside a record")
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder; revisits have no payload, and digests are of what was read."""
    return spark.read.option("lineSep", GAP).text(path).mapInArrow(_cut_records, RECORD)


def captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record with the size and digest of its full payload, revisits joined to their responses."""
    found = tables.stored(records(spark, path).select("page_id", "url", "payload_digest", "record_type", "refers_to",
                                                      F.octet_length("payload").cast("long").alias("payload_bytes")), "warc_headers")
    kept = (found.where("record_type = 'response'").join(found.select(F.col("refers_to").alias("r")).distinct(), F.col("page_id") == F.col("r"), "left_semi")
            .groupBy(F.col("page_id").alias("r"), F.col("payload_digest").alias("d")).agg(F.max("payload_bytes").alias("full")))
    return (found.join(kept, (F.col("refers_to") == F.col("r")) & (F.col("payload_digest") == F.col("d")), "left")
            .select("page_id", "url", F.coalesce("payload_bytes", "full").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives without repeated payloads, and list what the archives hold."""
    path = run_folder(spark, "warc")
    written(resolved(tables.read(spark, tables_dir, "pages")), path)
    return captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
