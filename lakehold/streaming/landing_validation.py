"""Validate landed lines as they arrive, with Structured Streaming.

Lines are read as a stream from a folder of Parquet files with the lines
layout (``file_name``, ``line_no``, ``line``) and checked by their own
file's load rules, with no error limit. The job is exactly-once end to end:

* a line is identified by ``(file_name, line_no)``; ``dropDuplicates`` keeps
  the identities seen so far in the checkpointed state store, so a line that
  arrives again (a replayed file) is never counted twice;
* each micro-batch writes its rejected lines and its per-file, per-outcome
  counts under ``batch_id=<n>`` with overwrite, so a batch retried after a
  failure replaces its own output instead of adding to it;
* the source offsets live in the checkpoint, so a restarted stream resumes
  where it stopped, neither skipping nor recounting lines.

The final counts are a sum over the per-batch counts: one small row per
file, outcome and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.ingest import validate_lines
from lakehold.operators.store import read_if_written
from lakehold.sources.feeds import FEEDS, Feed
from lakehold.sources.landing import LINES_SCHEMA

COUNTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


class LandingValidation:
    """A restartable validation stream over one landing folder.

    ``source`` is a folder of Parquet files with the lines layout;
    ``file_glob`` narrows it to matching file names. ``root`` holds the
    checkpoint, the per-batch counts and the quarantine; it must be on
    storage every executor and the driver can reach.
    """

    def __init__(self, spark: SparkSession, source: str, root: str,
                 feeds: Sequence[Feed] = FEEDS, files_per_batch: int | None = None,
                 file_glob: str | None = None):
        self.spark = spark
        self.source = source
        self.file_glob = file_glob
        self.root = root.rstrip("/")
        self.feeds = tuple(feeds)
        self.files_per_batch = files_per_batch

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def outcomes(self) -> DataFrame:
        """The streaming DataFrame of first-seen data lines with their outcome."""
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        lines = reader.parquet(self.source)
        # Only rejected lines keep their text on the way to where repeats are dropped.
        return (validate_lines(lines, self.feeds)
                .withColumn("line", F.when(F.col("outcome") != "loaded", F.col("line")))
                .dropDuplicates(["file_name", "line_no"]))

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))
             .coalesce(1).write.mode("overwrite")
             .parquet(f"{self.counts_path}/batch_id={batch_id}"))
            (batch.where(F.col("outcome") != "loaded")
             .select("file_name", F.col("line_no").cast("long").alias("line_no"), "line",
                     F.col("outcome").alias("reason"))
             .write.mode("overwrite")
             .parquet(f"{self.quarantine_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    def run(self, timeout_s: float | None = None) -> None:
        """Process everything that has arrived, then stop (``availableNow``)."""
        query = (self.outcomes().writeStream
                 .foreachBatch(self._write_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"landing validation did not finish within {timeout_s} s")
        if query.exception() is not None:
            raise query.exception()

    def counts(self) -> DataFrame:
        """Lines per file and outcome over every batch processed so far."""
        per_batch = read_if_written(self.spark, self.counts_path, COUNTS_SCHEMA)
        if per_batch is None:
            per_batch = self.spark.createDataFrame([], COUNTS_SCHEMA)
        return (per_batch.groupBy("file_name", "outcome")
                .agg(F.sum("lines").cast("long").alias("lines")))

    def quarantine(self) -> DataFrame:
        """Every rejected line seen so far, with its reason."""
        rejected = read_if_written(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA) if rejected is None else rejected
