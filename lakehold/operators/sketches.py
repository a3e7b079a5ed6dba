"""Approximate distinct counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers; the relative standard error is below 1%.
SKETCH_SIZE = 14


def approx_distinct(value: Column) -> Column:
    """An aggregate that estimates how many different non-NULL values there are.

    Sketches have a fixed size and merge across tasks, so values are not
    shuffled. ``value`` is text, binary or a whole number.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_SIZE))), F.lit(0)).cast("double")
