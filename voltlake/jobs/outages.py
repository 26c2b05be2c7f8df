"""Outage records, kept current by polling the outage API."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.jobs.api import LINKED_OBJECT, outage_fields
from voltlake.operators.json_shape import explode_records, parse_payload
from voltlake.plans.polling import latest_versions, poll_changes
from voltlake.plans.runner import EmptyExtract, RunResult
from voltlake.sinks.bronze import Lake, SourceIdentity
from voltlake.sources.http import Paging, RetryPolicy

ENDPOINT = "https://outages.invalid/v1/events"
PAGING = Paging("link", record_path="$.records", next_path="$.next", max_pages=100_000)
REPORT_SCHEMA = (
    "run_no int, since timestamp, records_loaded bigint, outages_known bigint, outages_open bigint, mark_after timestamp"
)


def outage_versions(pages: DataFrame) -> DataFrame:
    """The outages on the given pages; an outage changes when it starts and when it is restored."""
    records = explode_records(pages.withColumn("v", parse_payload(F.col("payload"))), "v", "$.records", ["request_id"])
    outages = records.select(*outage_fields(F.col("record")))
    return outages.withColumn("changed_at", F.greatest("started_at", "restored_at"))


def poll_outages(lake: Lake, source: SourceIdentity, run_id: str, run_ts: datetime, transport, checks=None,
                 retry: RetryPolicy = RetryPolicy(), endpoint: str = ENDPOINT) -> RunResult:
    """Load the outages that changed since the last successful poll as new versions."""
    return poll_changes(lake, source, endpoint, outage_versions, "changed_at", run_id, run_ts, transport, PAGING, retry, checks=checks)


def current_outages(lake: Lake) -> DataFrame | None:
    """The latest version of every outage loaded so far."""
    return latest_versions(lake, LINKED_OBJECT, ["outage_id"], "changed_at")


def poll_report(lake: Lake, run_no: int, result: RunResult) -> tuple:
    """One line on a finished poll (columns of REPORT_SCHEMA): what it asked for, loaded and left open.

    A poll that failed for another reason than an empty answer raises its error."""
    if result.failure is not None and not isinstance(result.failure, EmptyExtract):
        raise result.failure
    outages = current_outages(lake)
    counts = outages.agg(F.count("*"), F.count_if(F.col("restored_at").isNull())).first() if outages else (0, 0)
    marks = [datetime.fromisoformat(text) for text in (result.previous_mark, result.new_mark or result.previous_mark)]
    return run_no, marks[0], result.rows_written, *counts, marks[1]
