"""Landed delivery files as a DataFrame of text lines.

Loads work on lines, not on a CSV parser's idea of records: quotes are
ordinary characters in these files, a row may have too few or too many
fields, and every line must be accounted for as loaded or rejected. A lines
DataFrame has ``file_name`` (path relative to the landing root), ``line_no``
(increasing within a file; 1 is the header) and ``line``.

Two sources give that shape: a table that already holds landed lines, and
the files themselves on shared storage.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.sources.feeds import FEEDS, Feed

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A separator that never occurs in the files, so the reader keeps each line whole.
_UNIT_SEPARATOR = "\x1f"


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines stored as a Parquet table with the lines layout."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


#: Encodings that Spark's reader decodes itself.
_DECODED_BY_SPARK = {"utf-8", "us-ascii", "ascii", "iso8859-1", "utf-16", "utf-16-be", "utf-16-le", "utf-32"}


def upper_half(encoding: str) -> str:
    """The characters of a single-byte code page for the bytes 128 to 255; bytes without one give U+FFFD."""
    return bytes(range(128, 256)).decode(encoding, "replace")


def _decoded(line: Column, encoding: str) -> Column:
    """A line that was read as ISO-8859-1, whose characters are the file's bytes, in its own code page."""
    return F.translate(line, upper_half("iso8859-1"), upper_half(encoding))


def read_landed_files(spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS,
                      encoding: str = "UTF-8") -> DataFrame:
    """Lines of each feed's file under ``root``, decoded from ``encoding``.

    Each file is scanned in parallel splits. The header is dropped by the
    reader (once per file, even across splits), so no line here is number 1;
    line numbers increase within a file in read order but are not
    contiguous. Blank lines are skipped and line endings (LF or CRLF) are
    removed by the reader. ``encoding`` may be any single-byte code page that
    Python knows, besides UTF-8, UTF-16 and UTF-32.
    """
    name = codecs.lookup(encoding).name
    own = name not in _DECODED_BY_SPARK
    parts = []
    for feed in feeds:
        raw = (spark.read
               .schema("line STRING, _raw STRING")
               .option("header", True)
               .option("sep", _UNIT_SEPARATOR)
               .option("quote", "")
               .option("escape", "")
               .option("nullValue", None)
               .option("emptyValue", "")
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False)
               .option("encoding", "ISO-8859-1" if own else encoding)
               .option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", "_raw")
               .csv(f"{root.rstrip('/')}/{feed.file_name}"))
        line = F.coalesce(F.col("_raw"), F.col("line"), F.lit(""))
        parts.append(raw.select(
            F.lit(feed.file_name).alias("file_name"),
            (F.monotonically_increasing_id() + 2).alias("line_no"),
            (_decoded(line, name) if own else line).alias("line"),
        ))
    return reduce(DataFrame.unionByName, parts)


def read_landed_parts(spark: SparkSession, roots: Mapping[str, str], feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Lines of files that arrive in parts, each under its own root and in its own encoding.

    ``roots`` maps each part's root to its encoding. Line numbers are only
    distinct within a part.
    """
    return reduce(DataFrame.unionByName, (read_landed_files(spark, root, feeds, encoding) for root, encoding in roots.items()))
