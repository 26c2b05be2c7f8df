"""Successive incremental loads, over readings made up for the test."""

from datetime import datetime, timezone

import pytest
from voltlake.plans.increments import committed_mark, load_increment, published_runs
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, SourceIdentity

SOURCE = SourceIdentity("meters", "hub", "database", "meters", "incremental")


def at(hour):
    return datetime(2026, 1, 1, hour, 0, 0, 5, tzinfo=timezone.utc)


def lost(staged):
    raise ConnectionError("made-up fault")


def test_runs_continue_from_the_last_committed_mark(spark):
    lake = Lake(spark, new_workspace(spark, "increments-test"))
    rows = spark.createDataFrame([(h, at(h)) for h in (1, 2, 2, 3)], "n int, loaded timestamp")

    def run(no, up_to, checks=None):
        return load_increment(lake, SOURCE, rows.filter(f"n <= {up_to}"), "loaded", f"run-{no}", at(no), checks)

    assert run(1, 1).rows_written == 1
    assert run(2, 2, lost).status == "FAILED"
    assert committed_mark(lake, "meters")[1] == at(1)
    assert run(3, 2).rows_written == 2  # the rows of the broken run, copies included
    assert run(4, 2).status == "FAILED"  # nothing new
    assert run(5, 3).rows_written == 1
    assert committed_mark(lake, "meters")[1] == at(3)
    assert sorted(r.n for r in spark.read.parquet(*published_runs(lake, "meters")).collect()) == [1, 2, 2, 3]


@pytest.mark.parametrize("step", ["write_run", "list_files", "append_manifest", "SUCCESS", "SUCCESS, but written", "SUCCESS and FAILED, but written"])
def test_every_row_is_readable_once_whatever_step_breaks(spark, monkeypatch, step):
    lake = Lake(spark, new_workspace(spark, "broken-step"))
    rows = spark.createDataFrame([(h, at(h)) for h in (1, 2, 3)], "n int, loaded timestamp")
    assert load_increment(lake, SOURCE, rows.filter("n = 1"), "loaded", "run-1", at(1)).status == "SUCCESS"
    append = lake.append_event

    def append_event(source, run_id, status, *args, **kwargs):
        if status in step.split(",")[0]:
            if "written" in step and status == "SUCCESS":
                append(source, run_id, status, *args, **kwargs)
            raise ConnectionError("made-up fault")
        append(source, run_id, status, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(lake, "append_event", append_event)
        if hasattr(lake, step):
            broken.setattr(lake, step, lambda *args, **kwargs: lost(None))
        try:
            assert load_increment(lake, SOURCE, rows, "loaded", "run-2", at(2)).status == "FAILED"
        except ConnectionError:
            assert "FAILED" in step
    load_increment(lake, SOURCE, rows, "loaded", "run-3", at(3))
    assert sorted(r.n for r in spark.read.parquet(*published_runs(lake, "meters")).collect()) == [1, 2, 3]
    assert committed_mark(lake, "meters")[1] == at(3)
