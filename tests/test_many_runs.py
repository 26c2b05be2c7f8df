"""Many runs published by one job, merged runs and backfills, over readings made up for the test."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from voltlake.operators.reconcile import missing_rows
from voltlake.plans import many_runs
from voltlake.plans.backfill import backfill
from voltlake.plans.increments import committed_mark, load_increment, published_runs, successful_runs
from voltlake.plans.many_runs import compact_runs, land_runs
from voltlake.session import new_workspace
from voltlake.sinks.bronze import MANIFEST_SCHEMA, Lake, SourceIdentity

SOURCE = SourceIdentity("meters", "hub", "database", "meters", "incremental")


def at(day, month=1):
    return datetime(2026, month, day, tzinfo=timezone.utc)


def readable(lake):
    folders = published_runs(lake, "meters")
    return sorted((r._ingest_run_id, r._ingest_timestamp_utc, r.n) for r in lake.spark.read.parquet(*folders).collect()) if folders else []


@pytest.fixture
def daily(spark):
    lake = Lake(spark, new_workspace(spark, "many-runs-test"))
    runs = [("a", at(1), None), ("b", at(2), None), ("c", at(3, 2), None), ("d", at(4, 2), "made-up refusal, password=hidden"), ("e", at(5, 2), None)]
    rows = [("a", at(1), 1), ("a", at(1), 1), ("b", at(2), 2), ("c", at(3, 2), None), ("d", at(4, 2), 4)]
    runs = spark.createDataFrame(runs, "run_id string, start_time_utc timestamp, error_message string")
    return lake, spark.createDataFrame(rows, "run_id string, start_time_utc timestamp, n int").na.fill(3), runs


LANDED = [
    ("a", "2026-01-01T00:00:00+00:00", 1),
    ("a", "2026-01-01T00:00:00+00:00", 1),
    ("b", "2026-01-02T00:00:00+00:00", 2),
    ("c", "2026-02-03T00:00:00+00:00", 3),
]


def test_runs_land_together_and_refused_ones_stay_out(daily):
    lake, rows, runs = daily
    land_runs(lake, SOURCE, rows, runs)
    assert readable(lake) == LANDED
    manifests = lake.read_state("manifests", MANIFEST_SCHEMA).collect()
    assert {m.run_id: m.rows_written for m in manifests} == {"a": 2, "b": 1, "c": 1}
    errors = lake.spark.read.parquet(lake.state("run_events")).filter("status = 'FAILED'").select("run_id", "error_message").collect()
    assert {e.run_id for e in errors} == {"d", "e"} and "hidden" not in str(errors)


def test_merging_changes_no_readable_row(daily, monkeypatch):
    lake, rows, runs = daily
    land_runs(lake, SOURCE, rows, runs)

    def lost(*args, **kwargs):
        raise ConnectionError("made-up fault")

    for step in ("written_runs", "append_manifests", "append_run_events"):
        with monkeypatch.context() as broken, pytest.raises(ConnectionError):
            broken.setattr(many_runs, step, lost)
            compact_runs(lake, SOURCE)
        assert readable(lake) == LANDED
    assert compact_runs(lake, SOURCE) == 2  # January's; February has one run only
    assert readable(lake) == LANDED
    assert len(published_runs(lake, "meters")) == 2
    assert compact_runs(lake, SOURCE) == 0
    assert {r.run_id: r.rows_written for r in successful_runs(lake, "meters").collect()} == {"a": 2, "b": 1, "c": 1}


def test_a_broken_landing_publishes_nothing(daily, monkeypatch):
    lake, rows, runs = daily
    monkeypatch.setattr(many_runs, "append_manifests", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        land_runs(lake, SOURCE, rows, runs)
    assert readable(lake) == []


def test_missing_rows_count_copies_nulls_and_nan(spark):
    schema = "n int, t timestamp, x double, a string, b string"
    source = [(1, at(1), 1.0, "u", None)] * 3 + [(2, at(1), float("nan"), None, None), (3, None, None, "v", "w"), (4, at(2), 0.0, None, "u")]
    stored = [source[0], source[3], (4, at(2), 0.0, "u", None)]
    got = missing_rows(spark.createDataFrame(source, schema), spark.createDataFrame(stored, schema), F.date_trunc("hour", F.col("t")))
    assert sorted(r.n for r in got.collect()) == [1, 1, 3, 4]
    assert missing_rows(spark.createDataFrame(source, schema), spark.createDataFrame(source[::-1], schema), F.col("t")).count() == 0


def test_a_backfill_loads_late_rows_and_leaves_the_mark(spark):
    lake = Lake(spark, new_workspace(spark, "backfill-test"))
    table = spark.createDataFrame([(1, at(1)), (1, at(1)), (2, at(2)), (3, at(3))], "n int, loaded timestamp")
    load_increment(lake, SOURCE, table.filter("n = 2"), "loaded", "run-1", at(4))
    load_increment(lake, SOURCE, table, "loaded", "run-2", at(5))  # takes 3 alone, as 1 arrived late
    assert backfill(lake, SOURCE, table, "loaded", "late", at(6)).rows_written == 2
    assert sorted(n for _, _, n in readable(lake)) == [1, 1, 2, 3]
    assert committed_mark(lake, "meters")[1] == at(3)
    assert backfill(lake, SOURCE, table, "loaded", "again", at(7)).rows_written == 0


def test_a_backfill_compares_only_lost_rows_one_by_one(spark, monkeypatch):
    lake = Lake(spark, new_workspace(spark, "backfill-test"))
    table = spark.range(500).selectExpr("id", "timestamp '2026-01-01 00:30:00' AS loaded", "if(id % 100 = 7, null, if(id % 100 = 8, 2, 1)) AS batch")
    load_increment(lake, SOURCE, table.filter("batch = 1"), "loaded", "run-1", at(4))
    compared, plain = [], type(table).exceptAll

    def counted(ours, theirs):
        compared.append(ours.count())
        return plain(ours, theirs)

    monkeypatch.setattr(type(table), "exceptAll", counted)
    assert backfill(lake, SOURCE, table, "loaded", "late", at(6), "batch").rows_written == 10
    assert compared == [10]
    assert sorted(n for n, in spark.read.parquet(*published_runs(lake, "meters")).select("id").collect()) == list(range(500))
