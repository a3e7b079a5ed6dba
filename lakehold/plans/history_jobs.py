"""Jobs over the log of past batch loads (``load_audit`` in the given folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehold.operators import history


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/load_audit.parquet")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and duration of every feed in every run, with the change from its previous load."""
    return history.load_history(_log(spark, folder))


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, duration and row counts of every run, and the failure that ended it."""
    return history.load_batches(_log(spark, folder))


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Successful loads with unusually few or many rows, or an unusually long duration, for their feed."""
    return history.load_anomalies(_log(spark, folder))


# Reference SQL (DuckDB) over ``load_audit``.
_FEEDS_SQL = """
WITH feeds AS (
  SELECT DISTINCT ON (run_id, seq) * REPLACE (lower(table_name) AS table_name) FROM load_audit)"""
FEED_HISTORY_SQL = f"""{_FEEDS_SQL},
timed AS (SELECT *, date_diff('second', started_at, ended_at) AS duration_s FROM feeds)
SELECT t.run_id, t.seq, t.system, t.table_name, t.status, t.rows_loaded, t.rows_rejected, t.duration_s,
       t.rows_loaded - p.rows_loaded AS rows_change, t.duration_s - p.duration_s AS duration_change_s
FROM timed t ASOF LEFT JOIN (SELECT * FROM timed WHERE status = 'loaded') p
  ON t.status = 'loaded' AND t.seq = p.seq AND t.run_id > p.run_id"""
RUN_OUTCOMES_SQL = f"""{_FEEDS_SQL},
failures AS (SELECT DISTINCT ON (run_id) * FROM feeds WHERE status = 'failed' ORDER BY run_id, seq),
runs AS (
  SELECT run_id, count(*) FILTER (status = 'loaded') AS feeds_loaded,
         count(DISTINCT seq) FILTER (status = 'loaded' AND seq BETWEEN 1 AND 6) AS expected,
         CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
         CAST(coalesce(sum(rows_rejected), 0) AS BIGINT) AS rows_rejected,
         min(started_at) AS started_at, max(ended_at) AS ended_at
  FROM feeds GROUP BY run_id)
SELECT r.run_id, CASE WHEN f.run_id IS NOT NULL THEN 'failed' WHEN expected = 6 THEN 'completed' ELSE 'incomplete' END AS status,
       r.feeds_loaded, r.rows_loaded, r.rows_rejected, r.started_at, r.ended_at,
       date_diff('second', r.started_at, r.ended_at) AS duration_s, f.table_name AS failed_table,
       f.error_condition, f.error_state, f.error_message
FROM runs r LEFT JOIN failures f USING (run_id)"""
UNUSUAL_LOADS_SQL = f"""{_FEEDS_SQL},
loads AS (
  SELECT run_id, seq, table_name, CAST(rows_loaded AS DOUBLE) AS n,
         CASE WHEN ended_at >= started_at THEN date_diff('microsecond', started_at, ended_at) / 1e6 END AS took
  FROM feeds WHERE status = 'loaded'),
compared AS (
  SELECT *, median(n) OVER w AS usual_n, median(took) OVER w AS usual_took, count(*) OVER w AS earlier FROM loads
  WINDOW w AS (PARTITION BY seq ORDER BY run_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT run_id, seq, table_name, 'few_rows' AS finding, n AS value, usual_n AS typical
FROM compared WHERE earlier >= 10 AND n < 0.5 * usual_n
UNION ALL SELECT run_id, seq, table_name, 'many_rows', n, usual_n FROM compared WHERE earlier >= 10 AND n > 2 * usual_n
UNION ALL SELECT run_id, seq, table_name, 'slow', took, usual_took FROM compared WHERE earlier >= 10 AND took > 5 * usual_took"""
