"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df``, written once to the session's shared folder and read from there.

    This cuts the lineage and keeps costly steps from running again, and any
    executor can read the files when another one is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id`` (long) and ``text`` (null read as empty), whatever the rest of ``df`` is."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def bucket_of(id_col: str | Column, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo ``buckets``: a stable way to part rows."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str)
                   else id_col.cast("string")) % F.lit(buckets)


_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().translate(_LETTERS).split()


def per_batch(rows: Callable[[pa.RecordBatch], pa.RecordBatch | None], most_bytes: int = 1 << 25
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``rows`` to slices of about ``most_bytes``.

    Every row is passed on; a single larger row makes a slice of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, step):
                out = rows(batch.slice(at, step))
                if out is not None:
                    yield out
    return run
