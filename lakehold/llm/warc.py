"""WARC archives of web pages, written and read as a table of record chunks.

A long payload becomes several WARC segments: a ``response`` record followed by
``continuation`` records, each no longer than a chunk. Spark's text writer puts
out one segment per row, since a WARC record ends with two line ends, which it
takes as row separator. Reading goes through the files as a stream of pieces and
gives rows of record, chunk number and data. The digest is carried from chunk to
chunk, so no record is ever held as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import read_table
from lakehold.session import checkpoint_dir

#: Characters of payload in a segment.
CHUNK = 1 << 20
LINE = "\r\n"
END = LINE + LINE
PAGE_ID = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``payload``."""
    parts = (F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def segments(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
             least_bytes: int = 0, chunk: int = CHUNK) -> DataFrame:
    """WARC records of pages, without their final line ends: ``page_id``, ``place``, ``segment``, ``record``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is archived in full and the others refer to it. A null payload
    counts as empty, a null address as ``about:blank``.

    Every row gets a record, also without an id or with one that others have.
    Records are named after the id and the digest, so pages that share an id stay
    apart; those that share the payload too are archived in full each.
    """
    full = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(url_col, F.lit("about:blank")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload")).withColumn("same", F.sha2("payload", 256))
    first = full.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("original"))
    # The place only keeps the segments of one row together.
    known = full.withColumn("place", F.monotonically_increasing_id()).join(first, "same", "left").withColumn(
        "revisit", F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id")))
    size = F.octet_length("payload")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))
    common = F.concat(F.lit(f"WARC/1.1{LINE}"), header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    header("Content-Length", size), F.lit(LINE))
    count = F.greatest(F.lit(1), F.ceil(F.length("payload") / chunk)).cast("int")
    parts = known.withColumns({"segments": F.when(F.col("revisit"), 1).otherwise(count), "http": http,
                               "digest": base32_sha1(F.col("payload"))}).withColumn(
        "segment", F.explode(F.sequence(F.lit(1), F.col("segments"))))
    data = F.when(F.col("revisit"), "").otherwise(F.substring("payload", (F.col("segment") - 1) * chunk + 1, F.lit(chunk)))
    body = F.when(F.col("segment") == 1, F.concat("http", data)).otherwise(data)
    named = lambda page: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), "digest")
    name = F.when(F.col("revisit"), F.concat(named("page_id"), F.lit(":"), F.col("place").cast("string"))).otherwise(named("page_id"))
    first_part = F.concat(
        header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(name, F.lit(">"))), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{LINE}"),
            header("WARC-Refers-To", F.concat(named("original"), F.lit(">"))))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"))
    later = F.concat(F.lit(f"WARC-Type: continuation{LINE}"), header("WARC-Segment-Origin-ID", F.concat(name, F.lit(">"))),
                     header("WARC-Record-ID", F.concat(name, F.lit(":"), F.col("segment").cast("string"), F.lit(">"))))
    numbered = F.when(F.col("segments") > 1, header("WARC-Segment-Number", F.col("segment"))).otherwise("")
    record = F.concat(common, F.when(F.col("segment") == 1, first_part).otherwise(later), numbered,
                      header("Content-Length", F.octet_length("body")), F.lit(LINE), "body")
    return parts.withColumn("body", body).select("page_id", "place", "segment", record.alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write the rows of ``segments`` as gzip-compressed WARC files; a record's segments follow one another.

    ``segments`` makes all segments of a page from one row, so they are in one
    partition already and only need sorting.
    """
    (records.sortWithinPartitions("page_id", "place", "segment").select("record")
     .write.option("lineSep", END).option("compression", "gzip").text(path))


_CHUNKS = ("page_id long, chunk int, data binary, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, last boolean")


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the pieces between double line ends.

    A block may hold double line ends itself, and its own end may run into the
    record's. So the pieces are joined again and blocks are cut by their length.
    """
    end, held = END.encode(), bytearray()
    for piece in pieces:
        held += piece + end
        while (at := held.find(end)) >= 0:
            head = held[:at].decode().strip()
            del held[:at + len(end)]
            if not head:
                continue
            headers = dict(line.split(": ", 1) for line in head.split(LINE)[1:])
            size = int(headers["Content-Length"])
            while len(held) < size:
                held += next(pieces) + end
            yield headers, bytes(held[:size])
            del held[:size]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "chunk", "data", "record_type", "refers_to", "payload_bytes", "payload_digest", "last"]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    number = lambda text: int(page) if (page := text.strip("<>").removeprefix(PAGE_ID).split(":")[0]) else None
    rows, held = [], 0
    pieces = (value.as_buffer().to_pybytes() if value.is_valid else b"" for batch in batches for value in batch.column(0))
    for headers, block in _records(pieces):
        if headers["WARC-Type"] != "continuation":
            http, _, block = block.partition(END.encode())
            page, kind, chunk, digest, seen = number(headers["WARC-Record-ID"]), headers["WARC-Type"], 0, hashlib.sha1(), 0
            total = int(http.decode().rsplit("Content-Length: ", 1)[1])
            refers = number(headers["WARC-Refers-To"]) if kind == "revisit" else None
            stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        digest.update(block)
        seen += len(block)
        last = kind == "revisit" or seen == total
        sum_now = stated if kind == "revisit" else base64.b32encode(digest.digest()).decode()
        if last and sum_now != stated:
            raise ValueError(f"the payload of page {page} does not match its digest")
        rows.append((page, chunk, block, kind, refers, total if kind == "revisit" else seen, sum_now, last))
        chunk, held = chunk + 1, held + len(block)
        if held > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of the archives in ``path``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk;
    where ``last`` is true, all of it, and the digest has been compared with the
    header. Revisits have one chunk without data and the figures of what they
    refer to.
    """
    return spark.read.option("lineSep", END).text(path).mapInArrow(_parse, _CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write an archive of ``pages``, read it back and describe every record."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(segments(read_table(spark, folder, "pages")), path)
    return read_archives(spark, path).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
