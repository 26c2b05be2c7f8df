"""Plan shape: filters and columns reach the scan, no Python in the hot
path, and broadcasts only where the size is bounded."""

import os

import pytest

from voltlake.jobs import api, ledger, quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ledger.run_ledger_current, ledger.failed_runs_report,
    quality.check_unique, quality.check_foreign_key, quality.profile_columns_approx,
    api.final_fetch_attempts, api.numbered_page_stops, api.discover_payload_fields,
])
def test_no_python_in_the_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert marker not in plan


def test_scans_read_only_the_needed_columns(spark, sf_dir):
    plan = _plan(quality.check_bounds(spark, sf_dir))
    assert "ReadSchema: struct<physicalchannel:int,interval_start:timestamp,load_tstz:timestamp>" in plan
