"""Warehouse tables on shared storage, replaced atomically.

Plain Parquet has no transaction: overwriting a directory in place leaves a
half-written or empty table if the job stops. So every write of a table goes
to a fresh version directory, and the version becomes current only when a
one-row commit record is appended to the warehouse's commit log after the
write succeeded. Readers resolve a table through the log, so a stopped job
leaves nothing visible and a rerun needs no cleanup.

The commit log is a Parquet table; appending one small file is the commit.
A file may hold the records of several tables, which then change together: a
reader sees all of them or none. A store reads the log once and remembers the
commits it makes itself. Old versions are kept and stay readable (they are the
table's history); removing them is an operational choice left to the owner of
the storage. One writer per warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def log_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows for a log; as an Arrow table, they need no job of their own to be written."""
    columns = zip(*rows)
    return spark.createDataFrame(pa.table({name: list(column) for name, column in zip(schema.fieldNames(), columns)}), schema)


class Staged(NamedTuple):
    """A written version of a table that nobody sees until it is committed."""

    layer: str
    name: str
    version: str
    path: str | None
    rows: int
    schema: T.StructType


class TableStore:
    """Versioned Parquet tables under ``root``, grouped by layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[tuple[str, str], dict] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def new_version_path(self, layer: str, name: str) -> tuple[str, str]:
        version = _new_version()
        return version, f"{self.root}/{layer}/{name}/v={version}"

    def commit(self, *tables: Staged) -> None:
        """Make these versions the current contents of their tables, all at once; a ``None`` path means empty."""
        current = self._tables()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = [(t.layer, t.name, t.version, t.path, int(t.rows), t.schema.json(), now) for t in tables]
        log_rows(self.spark, records, COMMIT_SCHEMA).write.mode("append").parquet(self.log_path)
        for record in records:
            current[record[:2]] = dict(zip(COMMIT_SCHEMA.fieldNames(), record))

    def write(self, layer: str, name: str, df: DataFrame) -> int:
        """Write ``df`` as the new contents of ``layer.name``; returns its row count."""
        staged = self.stage(layer, name, df)
        self.commit(staged)
        return staged.rows

    def stage(self, layer: str, name: str, df: DataFrame) -> Staged:
        """Write ``df`` as a version of ``layer.name`` that ``commit`` can publish."""
        version, path = self.new_version_path(layer, name)
        observed = Observation(f"rows_{layer}_{name}_{version}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return Staged(layer, name, version, path, int(observed.get["rows"]), df.schema)

    def empty(self, layer: str, name: str, schema: T.StructType) -> Staged:
        """A version of ``layer.name`` without rows."""
        return Staged(layer, name, _new_version(), None, 0, schema)

    def write_empty(self, layer: str, name: str, schema: T.StructType) -> None:
        """Make ``layer.name`` an empty table with ``schema``."""
        self.commit(self.empty(layer, name, schema))

    def adopted(self, layer: str, name: str, path: str, schema: T.StructType) -> Staged:
        """A version of ``layer.name`` made of Parquet files that lie elsewhere; nothing is copied."""
        return Staged(layer, name, _new_version(), path, self.spark.read.schema(schema).parquet(path).count(), schema)

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, self.log_path, COMMIT_SCHEMA)

    def _tables(self) -> dict[tuple[str, str], dict]:
        """The latest record of every table."""
        if self._committed is None:
            log = self._log()
            latest = [] if log is None else log.groupBy("layer", "table_name").agg(F.max(F.struct(
                "committed_at", "version", "path", "rows", "schema_json")).alias("c")).collect()
            self._committed = {(r["layer"], r["table_name"]): r["c"].asDict() for r in latest}
        return self._committed

    def _current(self, layer: str, name: str) -> dict | None:
        return self._tables().get((layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self._current(layer, name) is not None

    def version(self, layer: str, name: str) -> str:
        """Name of the current version, with which ``read`` finds it again later."""
        return self._record(layer, name, None)["version"]

    def _record(self, layer: str, name: str, version: str | None) -> dict:
        found = self._current(layer, name)
        if found is not None and version not in (None, found["version"]):
            one = (F.col("layer") == layer) & (F.col("table_name") == name) & (F.col("version") == version)
            found = next((r.asDict() for r in self._log().where(one).collect()), None)
        if found is None:
            raise LookupError(f"table {layer}.{name} has never been written under {self.root}"
                              + (f" as version {version}" if version else ""))
        return found

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        """The committed contents of ``layer.name``, now or as of an earlier version."""
        record = self._record(layer, name, version)
        schema = T.StructType.fromJson(json.loads(record["schema_json"]))
        paths = self._paths(record)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def _paths(current) -> list[str]:
        """Folders of a committed version: one, several (after appends) or none (empty)."""
        path = current["path"]
        if path is None:
            return []
        return json.loads(path) if path.startswith("[") else [path]

    def extended(self, layer: str, name: str, path: str, rows: int, schema: T.StructType) -> Staged:
        """A version of ``layer.name`` with the files at ``path`` added; what is there is not copied.

        ``schema`` counts only if the table is new.
        """
        current = self._current(layer, name)
        if current is None:
            return Staged(layer, name, _new_version(), path, rows, schema)
        return Staged(layer, name, _new_version(), json.dumps([*self._paths(current), path]), int(current["rows"]) + rows,
                      T.StructType.fromJson(json.loads(current["schema_json"])))

    def append_rows(self, layer: str, name: str, df: DataFrame) -> int:
        """Add ``df``'s rows to ``layer.name``, keeping its rows and any repeats; returns how many."""
        new = self.stage(layer, name, df)
        self.commit(self.extended(layer, name, new.path, new.rows, new.schema))
        return new.rows

    def rows(self, layer: str, name: str) -> int:
        current = self._current(layer, name)
        return 0 if current is None else int(current["rows"])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only log table (audits, quarantines)."""
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        log = read_if_written(self.spark, f"{self.root}/{name}", schema)
        return self.spark.createDataFrame([], schema) if log is None else log
