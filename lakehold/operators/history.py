"""The log of batch loads, read back: what each feed and each run did.

The log has a row per run and feed. Rows that agree in both are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.operators.ranking import sortable

#: Run numbers per block when a feed's earlier loads are looked up.
RUNS_PER_BLOCK = 10_000

LOADED, FAILED = "loaded", "failed"


def seconds_passed(start: str, end: str) -> Column:
    """How often the clock passed a full second between two zoneless timestamps."""
    second = [(sortable(c, "timestamp_ntz") - F.pmod(sortable(c, "timestamp_ntz"), F.lit(1_000_000))) for c in (start, end)]
    return ((second[1] - second[0]) / 1_000_000).cast("long")


def _feeds(log: DataFrame) -> DataFrame:
    """One row per run and feed, with table names in one spelling."""
    return log.dropDuplicates(["run_id", "seq"]).withColumn("table_name", F.lower("table_name"))


def load_history(log: DataFrame, runs_per_block: int = RUNS_PER_BLOCK) -> DataFrame:
    """Every feed of every run with its change from the feed's previous successful load.

    The log has few feeds and ever more runs, so a feed's runs are cut into
    blocks by run number. The previous load is looked up within the block, and
    where that has none, in what the blocks before it ended with.
    """
    feeds = _feeds(log).select(
        "run_id", "seq", "system", "table_name", "status", "rows_loaded", "rows_rejected",
        seconds_passed("started_at", "ended_at").alias("duration_s"),
        F.floor(F.col("run_id") / runs_per_block).alias("_block"))
    load = F.when(F.col("status") == LOADED, F.struct("rows_loaded", "duration_s"))

    def latest_before(value: Column, by: list[str], order: str) -> Column:
        return F.last(value, ignorenulls=True).over(
            Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    ends = feeds.groupBy("seq", "_block").agg(F.max(F.when(F.col("status") == LOADED, F.struct(
        "run_id", load.alias("load"))))["load"].alias("_end"))
    carried = ends.select("seq", "_block", latest_before(F.col("_end"), ["seq"], "_block").alias("_carried"))
    found = (feeds.withColumn("_within", latest_before(load, ["seq", "_block"], "run_id"))
             .join(carried, ["seq", "_block"], "left")
             .withColumn("_previous", F.when(F.col("status") == LOADED, F.coalesce("_within", "_carried"))))
    return found.select(
        "run_id", "seq", "system", "table_name", "status", "rows_loaded", "rows_rejected", "duration_s",
        (F.col("rows_loaded") - F.col("_previous.rows_loaded")).alias("rows_change"),
        (F.col("duration_s") - F.col("_previous.duration_s")).alias("duration_change_s"))


def load_batches(log: DataFrame, feeds: int = 6) -> DataFrame:
    """One row per run: completed, failed or incomplete (stopped), its totals and the first failure."""
    failure = F.min(F.when(F.col("status") == FAILED, F.struct(
        "seq", "table_name", "error_condition", "error_state", "error_message")))
    loaded = F.col("status") == LOADED
    runs = _feeds(log).groupBy("run_id").agg(
        failure.alias("_failure"), F.count_if(loaded).alias("feeds_loaded"),
        F.count_if(loaded & F.col("seq").between(1, feeds)).alias("_expected"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_loaded", "rows_rejected")),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    status = (F.when(F.col("_failure").isNotNull(), FAILED).when(F.col("_expected") == feeds, "completed")
              .otherwise("incomplete"))
    return runs.select(
        "run_id", status.alias("status"), "feeds_loaded", "rows_loaded", "rows_rejected", "started_at", "ended_at",
        seconds_passed("started_at", "ended_at").alias("duration_s"), F.col("_failure.table_name").alias("failed_table"),
        "_failure.error_condition", "_failure.error_state", "_failure.error_message")


def load_anomalies(log: DataFrame, compared: int = 30, fewest: int = 10, loads_per_block: int = RUNS_PER_BLOCK) -> DataFrame:
    """Successful loads with far fewer or more rows, or far slower, than the feed's loads before them.

    Each load is compared with the median of up to ``compared`` loads before
    it; with under ``fewest`` it isn't judged. A feed's loads are numbered and
    cut into blocks, and each block also gets the last loads of the block before,
    so that no task needs a feed's whole history.
    """
    took = sortable("ended_at", "timestamp_ntz") - sortable("started_at", "timestamp_ntz")
    loads = _feeds(log).where(F.col("status") == LOADED).select(
        "run_id", "seq", "table_name", F.col("rows_loaded").cast("double").alias("rows"),
        F.when(took >= 0, took / 1_000_000).alias("seconds"), F.floor(F.col("run_id") / loads_per_block).alias("_runs"))
    sizes = loads.groupBy("seq", "_runs").agg(F.count(F.lit(1)).alias("_n")).select(
        "seq", "_runs", F.coalesce(F.sum("_n").over(Window.partitionBy("seq").orderBy("_runs").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("seq", "_runs").orderBy("run_id")) - 1
    block = F.floor(F.col("_place") / loads_per_block)
    also = F.floor((F.col("_place") + compared) / loads_per_block)
    placed = loads.join(sizes, ["seq", "_runs"]).withColumn("_place", place).withColumn("_own", block).withColumn(
        "_block", F.explode(F.sequence(block, also)))
    earlier = Window.partitionBy("seq", "_block").orderBy("_place").rowsBetween(-compared, -1)

    def typical(name: str) -> Column:
        values = F.array_sort(F.collect_list(name).over(earlier))
        middle = [F.get(values, F.floor((F.size(values) - i) / 2).cast("int")) for i in (0, 1)]
        return F.when(F.count(F.lit(1)).over(earlier) >= fewest, (middle[0] + middle[1]) / 2)

    judged = placed.select("*", typical("rows").alias("_rows"), typical("seconds").alias("_seconds")).where("_block = _own")
    rows, seconds = F.col("rows"), F.col("seconds")
    findings = [F.when(unlike, F.struct(F.lit(name).alias("finding"), value.alias("value"), usual.alias("typical")))
                for name, value, usual, unlike in (
                    ("few_rows", rows, F.col("_rows"), rows < F.col("_rows") / 2),
                    ("many_rows", rows, F.col("_rows"), rows > F.col("_rows") * 2),
                    ("slow", seconds, F.col("_seconds"), seconds > F.col("_seconds") * 5))]
    return judged.select("run_id", "seq", "table_name", F.inline(F.array_compact(F.array(*findings))))
