"""Deliveries through the stored layers: accumulate, refresh, compare builds and publish reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lakehold.operators import history
from lakehold.operators.load import BRONZE, QUARANTINE, REJECT_SCHEMA, audit_rows, load_bronze
from lakehold.operators.store import TableStore
from lakehold.plans import report_jobs, warehouse_jobs
from lakehold.plans.bronze_jobs import landed_lines, warehouse
from lakehold.plans.load_sql import feed_rows_sql
from lakehold.sources.feeds import FEEDS, Feed
from tests.conftest import duckdb_over, rows_of

ONE = Feed(1, "TEST", "one", "one.csv", (("n", "int"), ("s", "text")))
TWO = Feed(2, "TEST", "two", "two.csv", (("n", "int"),))
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def refreshed(folder):
    """DuckDB views of the bronze tables after a refresh: loaded feeds replaced, the failed one empty, the rest as given."""
    con, failed = duckdb_over(folder), False
    for feed in FEEDS:
        if not failed:
            con.execute(f"CREATE TABLE loaded AS {feed_rows_sql(feed)}")
            failed = not con.execute("SELECT count(*) FROM loaded").fetchone()[0]
            con.execute(f"DROP VIEW {feed.table}")
            con.execute(f"ALTER TABLE loaded RENAME TO {feed.table}")
    return con


def test_appended_feeds_fail_without_harm_and_old_versions_stay(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    header = [("one.csv", 1, "h"), ("two.csv", 1, "h")]

    def load(*lines):
        rows = header + [(name, i, text) for i, (name, text) in enumerate(lines, 2)]
        run = load_bronze(store, spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), (ONE, TWO), append=True)
        return [r.status for r in audit_rows(store, run).collect()]
    assert load(("one.csv", "1,a"), ("two.csv", "5")) == ["loaded", "loaded"]
    first = store.version(BRONZE, "one")
    assert load(("one.csv", "1,a"), *[("two.csv", "no")] * 11) == ["loaded", "failed"]
    assert load(*[("one.csv", "x,a")] * 11) == ["failed", "skipped"]
    assert [tuple(r) for r in store.read(BRONZE, "one").collect()] == [(1, "a"), (1, "a")]
    assert [tuple(r) for r in store.read(BRONZE, "one", first).collect()] == [(1, "a")]
    assert store.read(BRONZE, "two").collect()[0].n == 5 and store.read(QUARANTINE, "two").count() == 11
    with pytest.raises(LookupError):
        store.read(BRONZE, "one", "never")


def test_tables_committed_together_appear_together(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    staged = [store.stage("gold", name, spark.range(3)) for name in ("a", "b")]
    reader = lambda: TableStore(spark, store.root)
    assert not reader().exists("gold", "a")
    store.commit(*staged, store.empty("gold", "c", REJECT_SCHEMA))
    assert [reader().rows("gold", name) for name in "abc"] == [3, 3, 0]


def test_reports_come_from_the_stored_star(spark, folder):
    got = {r.report: r for r in warehouse_jobs.publish_reports(spark, folder).collect()}
    assert len({r.total_sales + r.unassigned_sales for r in got.values()}) == 1
    stored = warehouse(spark, folder)
    for name, job in (("customer_report", report_jobs.customer_report), ("product_report", report_jobs.product_report),
                      ("sales_trend_monthly", report_jobs.sales_trend_monthly)):
        table = stored.read("reports", name)
        assert rows_of(table) == rows_of(job(spark, folder)) and got[name].rows == table.count()


def test_builds_log_each_table_and_layer(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    built = warehouse_jobs.build_warehouse(spark, folder).collect()
    log = warehouse(spark, folder).read_log(warehouse_jobs.BUILD_LOG, warehouse_jobs.BUILD_LOG_SCHEMA)
    last = log.where(F.col("build_id") == log.agg(F.max("build_id")).first()[0]).collect()
    assert {(r.layer, r.table_name) for r in last} == {*((r.layer, r.table_name) for r in built), ("silver", None), ("gold", None)}
    assert all(r.duration_s >= 0 and r.started_at <= r.ended_at for r in last)


def test_history_reaches_over_failed_and_stopped_runs(spark):
    at = lambda second, micro=0: dt.datetime(2024, 3, 1, 10, 0, second, micro)
    rows = [(1, 1, "T1", "loaded", 5, at(0, 900_000), at(1, 100_000)), (1, 2, "t2", "failed", 0, at(2), at(3)),
            (2, 1, "t1", "failed", 0, at(4), None), (3, 1, "t1", "loaded", 9, at(5), at(9)), (3, 1, "t1", "loaded", 9, at(5), at(9)),
            (3, 2, "t2", "loaded", None, at(9), at(9)), (40, 1, "t1", "loaded", 7, at(9), at(5)), (40, 2, "t2", "loaded", 4, at(6), at(7))]
    log = spark.createDataFrame([(r, s, "CRM", t, st, n, 0, a, b, "E", None, f"{r}\n{s}") for r, s, t, st, n, a, b in rows],
                                "run_id long, seq int, system string, table_name string, status string, rows_loaded long, "
                                "rows_rejected long, started_at timestamp_ntz, ended_at timestamp_ntz, error_condition string, "
                                "error_state string, error_message string")
    for block in (2, 1000):
        found = history.load_history(log, block).select("run_id", "seq", "table_name", "duration_s", "rows_change", "duration_change_s")
        assert sorted(map(tuple, found.collect())) == [
            (1, 1, "t1", 1, None, None), (1, 2, "t2", 1, None, None), (2, 1, "t1", None, None, None), (3, 1, "t1", 4, 4, 3),
            (3, 2, "t2", 0, None, None), (40, 1, "t1", -4, -2, -8), (40, 2, "t2", 1, None, 1)]
    runs = history.load_batches(log, feeds=2).select("run_id", "status", "feeds_loaded", "rows_loaded", "duration_s", "failed_table",
                                                     "error_message")
    assert sorted(map(tuple, runs.collect())) == [
        (1, "failed", 1, 5, 3, "t2", "1\n2"), (2, "failed", 0, 0, None, "t1", "2\n1"), (3, "completed", 2, 9, 4, None, None),
        (40, "completed", 2, 11, 1, None, None)]


def test_running_sums_over_many_ranges(spark):
    from lakehold.operators.ranking import global_position
    values = [(i, (i * 37) % 11 - 3) for i in range(200)]
    got = global_position(spark.createDataFrame(values, "k int, v int"), [F.col("v").desc(), F.col("k")], partitions=7, running="v")
    total, want = 0, []
    for place, (k, v) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        total += v
        want.append((k, place, total))
    assert sorted((r.k, r.position, r.running_v) for r in got.collect()) == sorted(want)
