"""Streaming validation: any grouping of arrivals, replays and restarts give exact counts."""

from __future__ import annotations

import os
import tempfile

from lakehold.operators.ingest import validate_lines
from lakehold.sources.feeds import FEEDS
from lakehold.sources.landing import read_landing_table
from lakehold.streaming.landing_validation import LandingValidation


def _batch_counts(lines):
    return sorted((r.file_name, r.outcome, r["count"]) for r in
                  validate_lines(lines, FEEDS).groupBy("file_name", "outcome").count().collect())


def test_stream_counts_survive_replay_and_restart(spark, data_dir):
    lines = read_landing_table(spark, f"{data_dir}/sf0.001/landing_lines.parquet")
    expected = _batch_counts(lines)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=11)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
    job = LandingValidation(spark, landing + "/*", os.path.join(work, "state"), files_per_batch=1)
    job.run()
    # Restart: the last third arrives, and the first third arrives again.
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "arrival-2"))
    parts[0].coalesce(1).write.parquet(os.path.join(landing, "arrival-3"))
    LandingValidation(spark, landing + "/*", os.path.join(work, "state"), files_per_batch=1).run()
    got = sorted((r.file_name, r.outcome, r.lines) for r in job.counts().collect())
    assert got == expected
    rejects = sum(n for _, outcome, n in expected if outcome != "loaded")
    assert job.quarantine().count() == rejects
