"""Choosing rows by an order without sorting whole groups or whole tables.

``pick_first`` keeps one row per key as an aggregate: ``min`` over a struct
that leads with the ordering fields. It is a hash aggregate with a partial
(map-side) step, so a key holding a third of all rows is reduced inside each
task before the shuffle instead of being sorted in one task, as a
``row_number`` window would do.

``global_position`` numbers all rows of a DataFrame in a total order using
range partitioning: each range is sorted on its own and offset by the row
counts of the ranges before it, which are few (one per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.session import checkpoint_dir

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def sortable(col: Column | str, kind: str) -> Column:
    """A numeric stand-in for a date or zoneless timestamp, order preserved."""
    c = F.col(col) if isinstance(col, str) else col
    if kind == "date":
        return F.unix_date(c).cast("long")
    if kind == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)
    return c


def dealt_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """The same rows, dealt by ``keys`` over all ``spark.sql.shuffle.partitions``.

    Adaptive execution merges small partitions by their compressed size, and a scan
    gives a task as much of a file as it may. A step that keeps nearly all its rows in
    memory, such as a distinct count, then needs far more than it reads. Here the
    number of tasks stays as set.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


class Order:
    """One ordering term: an expression, its direction and where NULLs go."""

    def __init__(self, expr: Column | str, descending: bool = False, nulls_last: bool = True):
        self.expr = F.col(expr) if isinstance(expr, str) else expr
        self.descending = descending
        self.nulls_last = nulls_last


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per ``keys``: the first by ``order``, remaining ties broken by every column.

    Descending terms must be numeric (use :func:`sortable` for dates and
    timestamps).
    """
    fields = []
    for i, term in enumerate(order):
        flag = term.expr.isNull() if term.nulls_last else term.expr.isNotNull()
        value = -term.expr if term.descending else term.expr
        fields += [flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    payload = [c for c in df.columns if c not in keys]
    chosen = df.groupBy(*keys).agg(
        F.min(F.struct(*fields, *[F.col(c) for c in payload])).alias("_pick"))
    return chosen.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload]).select(
        *df.columns)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None, running: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (end it with a unique key). Rows are
    range-partitioned on the order, sorted within each range and numbered
    there; each range is then offset by the sizes of the ranges before it.
    The partitioned rows are checkpointed to shared storage so both passes
    see the same ranges. ``running`` names a column of whole numbers, whose
    sum up to and including each row is added as ``running_<column>``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # Record number inside the partition: the id's low 33 bits.
    ranged = ranged.withColumn("_idx", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
    summed = F.coalesce(F.sum(running) if running else F.lit(0), F.lit(0)).cast("long")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), summed.alias("_sum"))
    # One row per partition: a bounded table, safe to number in one window and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.sum("_size").over(before).alias("_offset"), F.sum("_sum").over(before).alias("_start"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1).cast("long")))
    if running:
        within = F.sum(running).over(Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(f"running_{running}", (F.coalesce("_start", F.lit(0)) + F.coalesce(within, F.lit(0))).cast("long"))
    return out.drop("_part", "_row", "_idx", "_offset", "_start")
