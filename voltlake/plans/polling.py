"""Polling an API for changes: every run asks only for what changed since the last one."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.latest import latest_by
from voltlake.plans.increments import FIRST_MARK, committed_mark, published_runs
from voltlake.plans.runner import RunFailed, RunResult, fail_run, mark_text, run_to_bronze
from voltlake.sinks.bronze import Lake, SourceIdentity, with_lineage
from voltlake.sources.http import Paging, RetryPolicy, fetch_pages, with_param


def poll_changes(
    lake: Lake,
    source: SourceIdentity,
    endpoint: str,
    shape: Callable[[DataFrame], DataFrame],
    mark_column: str,
    run_id: str,
    run_ts: datetime,
    transport,
    paging: Paging,
    retry: RetryPolicy = RetryPolicy(),
    headers: dict[str, str] | None = None,
    mark_param: str = "since",
    checks: Callable[[DataFrame], list[str]] | None = None,
    first_mark: datetime = FIRST_MARK,
) -> RunResult:
    """Ask ``endpoint`` for what changed after the object's mark, and load it as new versions.

    The mark is sent as the parameter ``mark_param``. Raw pages are landed in the
    lake first; ``shape`` turns them into rows, whose largest ``mark_column``
    becomes the new mark in the event that publishes them. An answer with a
    failed page, or one that the page limit cut off, publishes nothing: the next
    run asks again from the same mark. So does a run without any change.
    """
    committed = committed_mark(lake, source.object_id)
    since = mark_text(committed[1] if committed else first_mark)
    request = [(1, source.object_id, with_param(endpoint, mark_param, since))]
    requests = lake.spark.createDataFrame(request, "request_id bigint, object_id string, url string")
    pages = fetch_pages(requests, transport, paging, retry, headers, tasks=1, path=f"{lake.state('raw_pages')}/run_id={run_id}")
    answered = F.count_distinct(F.when(F.col("http_status") == 200, F.col("request_url")))
    if pages.agg((F.count_distinct("request_url") > answered) | F.bool_or("truncated")).first()[0]:
        failure = RunFailed("the answer is incomplete: a page failed or the page limit was reached")
        return fail_run(lake, source, run_id, run_ts, failure, since)
    rows = with_lineage(shape(pages.filter("http_status = 200")), source, run_id, run_ts)
    return run_to_bronze(lake, source, rows, run_id, run_ts, mark_column=mark_column, previous_mark=since, checks=checks)


def latest_versions(lake: Lake, object_id: str, keys: list[str], mark_column: str) -> DataFrame | None:
    """The newest published version of every record; None before the first successful run."""
    folders = published_runs(lake, object_id)
    return latest_by(lake.spark.read.parquet(*folders), keys, mark_column) if folders else None
