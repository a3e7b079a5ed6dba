"""Bronze loads: full refresh of one table per feed, and the six-feed batch.

A full refresh parses the feed's lines once, writing every classified line to
a fresh version directory split into loaded and rejected lines, while an
``Observation`` counts both in the same pass. The loaded part becomes the
table, unless more than ``max_errors`` lines were rejected: then the feed
fails and the table ends empty, as a truncate-then-load would leave it. The
rejected part becomes the feed's quarantine. One audit row per feed records
counts, status and timing; the batch records its own start, end and duration.

Nothing here collects data rows to the driver: only counts come back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.ingest import classify_lines, validate_lines
from lakehold.operators.store import Staged, TableStore, log_rows
from lakehold.sources.feeds import FEEDS, MAX_ERRORS, TEXT_LIMIT, Feed

BRONZE = "bronze"
QUARANTINE = "quarantine"
AUDIT_LOG = "load_audit"
BATCH_LOG = "load_batches"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("system", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("duration_s", T.LongType()),
    T.StructField("error_condition", T.StringType()),
    T.StructField("error_state", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

BATCH_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("feeds", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("duration_s", T.LongType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

AUDIT_COLUMNS = ("seq", "system", "table_name", "status", "rows_loaded", "rows_rejected",
                 "duration_s", "error_message")


class TooManyRejects(Exception):
    """A feed had more unloadable lines than its error limit allows."""

    condition = "TOO_MANY_REJECTED_LINES"
    state = "22000"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def whole_seconds(start: dt.datetime, end: dt.datetime) -> int:
    """Second boundaries crossed between two clock readings."""
    return int(end.replace(tzinfo=dt.timezone.utc).timestamp()) - int(
        start.replace(tzinfo=dt.timezone.utc).timestamp())


def new_run_id() -> str:
    return _now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def full_refresh(store: TableStore, lines: DataFrame, feed: Feed, run_id: str | None = None,
                 max_errors: int = MAX_ERRORS, text_limit: int = TEXT_LIMIT, append: bool = False) -> dict:
    """Replace bronze ``feed.table`` with the feed's loadable lines; returns its audit row.

    Raises :class:`TooManyRejects` after recording the failure when the feed
    has more than ``max_errors`` rejected lines. A failed feed leaves its table
    empty. With ``append``, the lines are added to the table instead, and a
    failed feed leaves it as it was.
    """
    run_id = run_id or new_run_id()
    started = _now()
    row = dict(run_id=run_id, seq=feed.seq, system=feed.system, table_name=feed.table,
               started_at=started, error_condition=None, error_state=None, error_message=None)
    try:
        loaded, rejected = _stage_and_commit(store, lines, feed, max_errors, text_limit, append)
    except TooManyRejects as exc:
        row.update(status="failed", rows_loaded=0, rows_rejected=exc.args[1],
                   error_condition=exc.condition, error_state=exc.state,
                   error_message=exc.args[0])
        _finish(store, row)
        raise
    except Exception as exc:
        if not append:
            store.write_empty(BRONZE, feed.table, feed.schema)
        row.update(status="failed", rows_loaded=0, rows_rejected=None,
                   error_message=str(exc), **_error_fields(exc))
        _finish(store, row)
        raise
    row.update(status="loaded", rows_loaded=loaded, rows_rejected=rejected)
    _finish(store, row)
    return row


def _error_fields(exc: Exception) -> dict:
    if isinstance(exc, PySparkException):
        return dict(error_condition=exc.getCondition(), error_state=exc.getSqlState())
    return dict(error_condition=type(exc).__name__, error_state=None)


def _finish(store: TableStore, row: dict) -> None:
    row["ended_at"] = _now()
    row["duration_s"] = whole_seconds(row["started_at"], row["ended_at"])
    record = [tuple(row.get(f.name) for f in AUDIT_SCHEMA)]
    store.append(AUDIT_LOG, log_rows(store.spark, record, AUDIT_SCHEMA))


def _stage_and_commit(store: TableStore, lines: DataFrame, feed: Feed, max_errors: int,
                      text_limit: int, append: bool) -> tuple[int, int]:
    classified = classify_lines(lines, feed, text_limit)
    ok = F.col("reason").isNull()
    staged = classified.select(
        *feed.column_names,
        F.lit(feed.file_name).alias("file_name"),
        F.col("line_no").cast("long").alias("line_no"),
        F.when(~ok, F.col("line")).alias("line"),
        F.col("reason"),
        ok.alias("_loaded"),
    )
    counts = Observation(f"load_{feed.table}_{uuid.uuid4().hex[:8]}")
    staged = staged.observe(
        counts,
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("rejected"),
    )
    version, path = store.new_version_path("staging", feed.table)
    staged.write.partitionBy("_loaded").parquet(path)
    loaded, rejected = int(counts.get["loaded"]), int(counts.get["rejected"])

    quarantine = Staged(QUARANTINE, feed.table, version, f"{path}/_loaded=false" if rejected else None, rejected,
                        REJECT_SCHEMA)
    if rejected > max_errors:
        store.commit(quarantine, *([] if append else [store.empty(BRONZE, feed.table, feed.schema)]))
        raise TooManyRejects(
            f"{feed.file_name}: {rejected} lines could not be loaded "
            f"(limit {max_errors}); table {feed.table} {'unchanged' if append else 'left empty'}", rejected)
    if not append:
        table = Staged(BRONZE, feed.table, version, f"{path}/_loaded=true" if loaded else None, loaded, feed.schema)
        store.commit(quarantine, table)
    elif loaded:
        store.commit(quarantine, store.extended(BRONZE, feed.table, f"{path}/_loaded=true", loaded, feed.schema))
    else:
        store.commit(quarantine)
    return loaded, rejected


def define_tables(store: TableStore, feeds: Sequence[Feed] = FEEDS,
                  schemas: Mapping[str, T.StructType] | None = None) -> None:
    """Make every feed's bronze table exist, empty, whatever it held.

    Columns are those that the feed declares, or those in ``schemas`` by table.
    """
    store.commit(*(store.empty(BRONZE, feed.table, (schemas or {}).get(feed.table, feed.schema)) for feed in feeds))


def truncate(store: TableStore, feed: Feed) -> None:
    """Remove all rows of the feed's bronze table and keep its columns."""
    store.write_empty(BRONZE, feed.table, feed.schema)


def bulk_append(store: TableStore, lines: DataFrame, feed: Feed,
                text_limit: int = TEXT_LIMIT) -> int:
    """Append the feed's loadable lines to its bronze table, repeats kept; returns the count.

    Unlike :func:`full_refresh` this keeps the rows already loaded (loading
    the same file twice doubles them) and applies no error limit.
    """
    classified = classify_lines(lines, feed, text_limit)
    return store.append_rows(BRONZE, feed.table,
                             classified.where(F.col("reason").isNull())
                             .select(*feed.column_names))


def load_bronze(store: TableStore, lines: DataFrame, feeds: Sequence[Feed] = FEEDS,
                raise_on_error: bool = False, max_errors: int = MAX_ERRORS, append: bool = False) -> str:
    """Refresh every feed in order, stopping at the first failure; returns the run id.

    Feeds after a failure are recorded as ``skipped`` and their tables are
    left as they were. The failure is recorded in the audit; it is raised
    only when ``raise_on_error`` is set. With ``append``, rows are added to the
    tables instead of replacing them (see :func:`full_refresh`).
    """
    run_id = new_run_id()
    started = _now()
    failure: Exception | None = None
    for feed in sorted(feeds, key=lambda f: f.seq):
        if failure is not None:
            _finish(store, dict(run_id=run_id, seq=feed.seq, system=feed.system,
                                table_name=feed.table, status="skipped", rows_loaded=None,
                                rows_rejected=None, started_at=_now()))
            continue
        try:
            full_refresh(store, lines, feed, run_id, max_errors, append=append)
        except Exception as exc:
            failure = exc
    ended = _now()
    batch = [(run_id, "failed" if failure else "loaded", len(feeds), started, ended,
              whole_seconds(started, ended))]
    store.append(BATCH_LOG, log_rows(store.spark, batch, BATCH_SCHEMA))
    if failure is not None and raise_on_error:
        raise failure
    return run_id


def audit_rows(store: TableStore, run_id: str) -> DataFrame:
    """The audit rows of one batch run, in feed order."""
    audit = store.read_log(AUDIT_LOG, AUDIT_SCHEMA)
    return (audit.where(F.col("run_id") == run_id)
            .select(*AUDIT_COLUMNS).orderBy("seq"))


def load_failures(store: TableStore, run_id: str) -> DataFrame:
    """The failed feeds of one batch run with the failure's condition, state and message."""
    audit = store.read_log(AUDIT_LOG, AUDIT_SCHEMA)
    return (audit.where((F.col("run_id") == run_id) & (F.col("status") == "failed"))
            .select("seq", "table_name", "rows_rejected", "error_condition", "error_state",
                    "error_message"))


def batch_timings(store: TableStore, run_id: str) -> DataFrame:
    """Start, end and whole-second duration of one batch run."""
    return store.read_log(BATCH_LOG, BATCH_SCHEMA).where(F.col("run_id") == run_id)


def quarantine_rejects(store: TableStore, lines: DataFrame, feeds: Sequence[Feed] = FEEDS,
                       name: str = "landing_rejects") -> DataFrame:
    """Write every unloadable line of every file to the quarantine; return it.

    All data lines are classified in one pass and written split into loaded
    and rejected parts (text kept only for rejects); the rejected part
    becomes the quarantine table. Splitting by partition rather than
    filtering keeps the classification from being copied into a filter.
    """
    outcomes = validate_lines(lines, feeds)
    rejected = F.col("outcome") != "loaded"
    staged = outcomes.select(
        "file_name", F.col("line_no").cast("long").alias("line_no"),
        F.when(rejected, F.col("line")).alias("line"),
        F.when(rejected, F.col("outcome")).alias("reason"),
        (~rejected).alias("_loaded"))
    counts = Observation(f"quarantine_{name}_{uuid.uuid4().hex[:8]}")
    staged = staged.observe(counts, F.count_if(~F.col("_loaded")).alias("rejected"))
    version, path = store.new_version_path("staging", name)
    staged.write.partitionBy("_loaded").parquet(path)
    rows = int(counts.get["rejected"])
    store.commit(Staged(QUARANTINE, name, version, f"{path}/_loaded=false" if rows else None, rows, REJECT_SCHEMA))
    return store.read(QUARANTINE, name)
