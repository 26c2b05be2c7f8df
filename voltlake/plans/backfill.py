"""Loading what incremental runs missed.

A strict mark loses rows that arrive late: their load time lies at or below the
mark when they appear. A backfill compares the source with everything readable
in the lake and loads the difference as a run without a mark, so the
incremental runs go on from where they were.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.reconcile import missing_rows
from voltlake.plans.increments import published_runs
from voltlake.plans.runner import RunResult, run_to_bronze
from voltlake.sinks.bronze import Lake, SourceIdentity, with_lineage


def backfill(
    lake: Lake, source: SourceIdentity, table: DataFrame, time_column: str, run_id: str, run_ts: datetime, arrival_column: str | None = None
) -> RunResult:
    """Load the rows of ``table`` that no successful run holds; repeated rows count as often as they occur.

    ``arrival_column`` tells when a row appeared in the source, such as an
    extract's batch number. A mark takes or loses nearly all rows that share
    their arrival and the hour of ``time_column``, so only the lost ones have to
    be compared one by one. Without it, every hour that lost a row is compared whole.

    An attempt that breaks off publishes nothing, so the next one loads the
    same rows. A backfill that finds nothing fails as an empty extract.
    """
    folders = published_runs(lake, source.object_id)
    missed = table
    if folders:
        stored = lake.spark.read.schema(table.schema).parquet(*folders)
        hour = F.date_trunc("hour", F.col(time_column))
        missed = missing_rows(table, stored, F.xxhash64(hour, arrival_column) if arrival_column else hour)
    return run_to_bronze(lake, source, with_lineage(missed, source, run_id, run_ts), run_id, run_ts)
