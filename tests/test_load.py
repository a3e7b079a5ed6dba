"""Bronze loads: full refresh, error limit, batch order, reruns and file sources."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakehold.operators.load import (
    BRONZE,
    QUARANTINE,
    TooManyRejects,
    audit_rows,
    full_refresh,
    load_bronze,
)
from lakehold.operators.store import TableStore
from lakehold.sources.feeds import FEEDS, Feed
from lakehold.sources.landing import read_landed_files, read_landed_parts

PROBE = Feed(1, "TEST", "probe", "probe.csv", (("n", "int"), ("s", "text")))
OTHER = Feed(2, "TEST", "other", "other.csv", (("k", "text"), ("v", "int")))
LAST = Feed(3, "TEST", "last", "last.csv", (("k", "text"),))


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _file(name, texts):
    return [(name, 1, "header")] + [(name, i + 2, t) for i, t in enumerate(texts)]


def test_refresh_is_repeatable_and_keeps_repeats(spark):
    store = _store(spark)
    lines = _lines(spark, _file("probe.csv", ["1,a", "1,a", "x,b", ""]))
    for _ in range(2):
        row = full_refresh(store, lines, PROBE)
        assert (row["status"], row["rows_loaded"], row["rows_rejected"]) == ("loaded", 2, 1)
    assert sorted(store.read(BRONZE, "probe").collect()) == [(1, "a"), (1, "a")]
    rejects = store.read(QUARANTINE, "probe").collect()
    assert [(r.line_no, r.line, r.reason) for r in rejects] == [(4, "x,b", "bad_int")]


def test_more_than_ten_rejects_fails_and_empties(spark):
    store = _store(spark)
    full_refresh(store, _lines(spark, _file("probe.csv", ["1,a"])), PROBE)
    bad = _lines(spark, _file("probe.csv", ["1,a"] + ["x,b"] * 11))
    try:
        full_refresh(store, bad, PROBE)
        raised = False
    except TooManyRejects:
        raised = True
    assert raised
    assert store.read(BRONZE, "probe").count() == 0
    ten = _lines(spark, _file("probe.csv", ["1,a"] + ["x,b"] * 10))
    assert full_refresh(store, ten, PROBE)["rows_loaded"] == 1


def test_batch_stops_at_first_failure(spark):
    store = _store(spark)
    lines = _lines(spark, _file("probe.csv", ["1,a"])
                   + _file("other.csv", ["k,x"] * 11)
                   + _file("last.csv", ["z"]))
    full_refresh(store, _lines(spark, _file("last.csv", ["old"])), LAST)
    run = load_bronze(store, lines, (PROBE, OTHER, LAST))
    audit = [(r.seq, r.status, r.rows_loaded, r.rows_rejected) for r in audit_rows(store, run).collect()]
    assert audit == [(1, "loaded", 1, 0), (2, "failed", 0, 11), (3, "skipped", None, None)]
    assert store.read(BRONZE, "other").count() == 0
    assert [r.k for r in store.read(BRONZE, "last").collect()] == ["old"]


def test_uncommitted_write_is_invisible_and_rerun_needs_no_cleanup(spark):
    store = _store(spark)
    lines = _lines(spark, _file("probe.csv", ["1,a", "2,b"]))
    full_refresh(store, lines, PROBE)
    _, path = store.new_version_path(BRONZE, "probe")
    spark.createDataFrame([(9, "stray")], "n int, s string").write.parquet(path)
    assert sorted(store.read(BRONZE, "probe").collect()) == [(1, "a"), (2, "b")]
    full_refresh(store, lines, PROBE)
    assert sorted(store.read(BRONZE, "probe").collect()) == [(1, "a"), (2, "b")]


def test_landed_files_line_endings_and_bom(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    variants = {
        "lf": b"n,s\n1,a\n2, b \n",
        "crlf": b"n,s\r\n1,a\r\n2, b \r\n",
        "bom": b"\xef\xbb\xbfn,s\n1,a\n2, b ",
    }
    results = {}
    for name, data in variants.items():
        folder = os.path.join(root, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "probe.csv"), "wb") as fh:
            fh.write(data)
        lines = read_landed_files(spark, folder, (PROBE,))
        store = _store(spark)
        full_refresh(store, lines, PROBE)
        results[name] = sorted(store.read(BRONZE, "probe").collect())
    assert results["lf"] == results["crlf"] == results["bom"] == [(1, "a"), (2, " b ")]


def test_legacy_code_page_files(spark):
    texts = {"ISO-8859-1": "Søren", "ISO-8859-2": "Łódź", "ISO-8859-13": "Ķekava", "windows-1252": "José €", "UTF-8": "Łø"}
    roots = {}
    for encoding, text in texts.items():
        folder = tempfile.mkdtemp(prefix="encoded-")
        with open(os.path.join(folder, "probe.csv"), "wb") as fh:
            fh.write(f"n,s\n1,{text}\n".encode(encoding))
        roots[folder] = encoding
    store = _store(spark)
    full_refresh(store, read_landed_parts(spark, roots, (PROBE,)), PROBE)
    assert {r.s for r in store.read(BRONZE, "probe").collect()} == {*texts.values()}


def test_six_feeds_on_delivery(spark, data_dir):
    from lakehold.sources.landing import read_landing_table
    lines = read_landing_table(spark, f"{data_dir}/sf0.001/landing_lines.parquet")
    store = _store(spark)
    run = load_bronze(store, lines)
    audit = audit_rows(store, run).collect()
    assert [r.table_name for r in audit] == [f.table for f in FEEDS]
    data_lines = (lines.where((F.col("line_no") != 1) & (F.regexp_replace("line", "\r$", "") != ""))
                  .groupBy("file_name").count().collect())
    per_file = {r.file_name: r["count"] for r in data_lines}
    for feed, r in zip(FEEDS, audit):
        if r.status == "loaded":
            assert r.rows_loaded + r.rows_rejected == per_file[feed.file_name]
        if r.status == "failed":
            assert r.rows_loaded == 0 and r.rows_rejected > 10


def test_define_truncate_and_append(spark):
    from lakehold.operators.load import bulk_append, define_tables, load_failures, truncate
    store = _store(spark)
    define_tables(store, (PROBE, OTHER))
    assert store.read(BRONZE, "probe").count() == 0
    assert store.read(BRONZE, "other").columns == ["k", "v"]
    lines = _lines(spark, _file("probe.csv", ["1,a", "x,b", "2,c"]))
    assert bulk_append(store, lines, PROBE) == 2
    assert bulk_append(store, lines, PROBE) == 2
    assert sorted(store.read(BRONZE, "probe").collect()) == [(1, "a"), (1, "a"), (2, "c"), (2, "c")]
    full_refresh(store, lines, PROBE)
    assert sorted(store.read(BRONZE, "probe").collect()) == [(1, "a"), (2, "c")]
    truncate(store, PROBE)
    assert store.read(BRONZE, "probe").count() == 0
    bad = _lines(spark, _file("other.csv", ["k,x"] * 11))
    run = load_bronze(store, bad, (OTHER,))
    failures = load_failures(store, run).collect()
    assert [(f.table_name, f.rows_rejected, f.error_condition) for f in failures] == [
        ("other", 11, "TOO_MANY_REJECTED_LINES")]
