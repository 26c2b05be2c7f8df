"""Successive incremental loads of one object: each continues from the mark committed last."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.incremental import incremental_filter
from voltlake.operators.ledger import current_runs
from voltlake.operators.watermarks import current_marks, mark_as_timestamp
from voltlake.plans.runner import RunResult, run_to_bronze
from voltlake.sinks.bronze import EVENT_SCHEMA, Lake, SourceIdentity, with_lineage

FIRST_MARK = datetime(1900, 1, 1, tzinfo=timezone.utc)


def successful_runs(lake: Lake, object_id: str) -> DataFrame:
    """The object's runs whose last word in the ledger is SUCCESS."""
    events = lake.read_state("run_events", EVENT_SCHEMA).filter(F.col("object_id") == object_id)
    return current_runs(events).filter(F.col("status") == "SUCCESS")


def committed_mark(lake: Lake, object_id: str) -> tuple[str, datetime] | None:
    """The mark of the object's last successful run with one, as text and as UTC time."""
    commits = successful_runs(lake, object_id).filter("watermark_value is not null").withColumnRenamed("end_time_utc", "committed_at_utc")
    row = current_marks(commits).select("watermark_value", mark_as_timestamp(F.col("watermark_value")).alias("time")).first()
    return (row[0], row[1].astimezone(timezone.utc)) if row and row[1] else None


def load_increment(
    lake: Lake,
    source: SourceIdentity,
    table: DataFrame,
    mark_column: str,
    run_id: str,
    run_ts: datetime,
    checks: Callable[[DataFrame], list[str]] | None = None,
    first_mark: datetime = FIRST_MARK,
) -> RunResult:
    """Load the rows of ``table`` above the object's mark in the lake and commit the new mark.

    A run that fails publishes nothing and leaves the mark, so the next run
    loads its rows again. A run without new rows fails too.
    """
    text, mark = committed_mark(lake, source.object_id) or (None, first_mark)
    rows = with_lineage(incremental_filter(table, mark_column, mark), source, run_id, run_ts)
    return run_to_bronze(lake, source, rows, run_id, run_ts, mark_column=mark_column, previous_mark=text, checks=checks)


def published_runs(lake: Lake, object_id: str) -> list[str]:
    """Folders that hold the object's successful runs; merged runs share one."""
    return sorted(r[0] for r in successful_runs(lake, object_id).select("target_path").distinct().collect())
