"""Row choice and global numbering checked against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakehold.operators.ranking import Order, global_position, pick_first


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(7)
    # Many ties in the measure and one heavy value, as a skewed key would give.
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3, 5, 8]) * 10) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.position for r in global_position(
        df, [F.col("v").desc(), F.col("k")], partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}


def test_pick_first_matches_python(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 20), rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, d int, s string")
    got = {r.k: (r.d, r.s) for r in pick_first(df, ["k"], [
        Order(F.col("d"), descending=True), Order("s")]).collect()}

    def rank(r):
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "")

    expected = {}
    for r in sorted(rows, key=rank):
        expected.setdefault(r[0], (r[1], r[2]))
    assert got == expected
