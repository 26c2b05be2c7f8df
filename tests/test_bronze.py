"""The bronze run protocol: publish order, failures and marks."""

from datetime import datetime, timezone

from voltlake.plans.increments import committed_mark, published_runs
from voltlake.plans.runner import run_to_bronze
from voltlake.session import new_workspace
from voltlake.sinks.bronze import EVENT_SCHEMA, MANIFEST_SCHEMA, Lake, SourceIdentity, with_lineage

SOURCE = SourceIdentity("obj_a", "sys", "database", "thing", "incremental")
TS = datetime(2026, 7, 1, tzinfo=timezone.utc)


def test_success_publishes_and_commits_the_mark(spark):
    lake = Lake(spark, new_workspace(spark, "test-run"))
    rows = spark.createDataFrame([(1, datetime(2026, 1, 1, 5)), (2, datetime(2026, 1, 2, 6, 0, 0, 250))], "id int, t timestamp")
    result = run_to_bronze(lake, SOURCE, with_lineage(rows, SOURCE, "r1", TS), "r1", TS, mark_column="t")
    assert result.status == "SUCCESS" and result.rows_written == 2
    assert result.new_mark == "2026-01-02T06:00:00.000250Z"
    assert "/object=thing/ingest_year=2026/ingest_month=07/ingest_day=01/run_id=r1/" in result.target_path
    events = lake.read_state("run_events", EVENT_SCHEMA).orderBy("event_id").select("status").collect()
    assert [e.status for e in events] == ["RUNNING", "SUCCESS"]
    assert committed_mark(lake, "obj_a")[0] == result.new_mark
    assert spark.read.parquet(result.target_path).count() == 2
    sidecar = spark.read.json(result.target_path + "_manifest").first()
    assert sidecar.rows_written == 2 and sidecar.run_id == "r1"


def test_empty_extract_fails_without_publishing_or_committing(spark):
    lake = Lake(spark, new_workspace(spark, "test-empty"))
    rows = spark.createDataFrame([], "id int, t timestamp")
    result = run_to_bronze(lake, SOURCE, rows, "r2", TS, mark_column="t", previous_mark="2026-01-01T00:00:00Z")
    assert result.status == "FAILED" and result.target_path is None
    assert committed_mark(lake, "obj_a") is None
    assert [e.status for e in lake.read_state("run_events", EVENT_SCHEMA).collect()].count("FAILED") == 1


def test_blocking_check_stops_before_publish(spark):
    lake = Lake(spark, new_workspace(spark, "test-block"))
    rows = spark.createDataFrame([(1,), (1,)], "id int")
    result = run_to_bronze(lake, SOURCE, rows, "r3", TS,
                           checks=lambda staged: ["rowid_unique"] if staged.groupBy("id").count().filter("count > 1").count() else [])
    assert result.status == "FAILED" and "rowid_unique" in result.error
    assert published_runs(lake, "obj_a") == []
    assert lake.read_state("manifests", MANIFEST_SCHEMA).count() == 0


def test_declared_error_checks_block_publishing(spark):
    from voltlake.jobs.quality import blocking_checks

    # Made-up readings: a repeated row id (error) and an unknown change type (warning only).
    rows = spark.createDataFrame(
        [(1, "MV1", 1, datetime(2026, 1, 1), 1.0, "A", "I", datetime(2026, 1, 1, 1), 1),
         (1, "MV1", 2, datetime(2026, 1, 1), 1.0, "A", "X", datetime(2026, 1, 1, 1), 1)],
        "row_id long, recorderid string, physicalchannel int, interval_start timestamp, interval_kwh double, "
        "status_code string, changetype string, load_tstz timestamp, etl_batch_nbr long",
    )
    recorders = spark.createDataFrame([("MV1",)], "recorderid string")
    lake = Lake(spark, new_workspace(spark, "test-suite"))
    check = blocking_checks(recorders, [" RowID_Unique ", "changetype_valid_values"])
    result = run_to_bronze(lake, SOURCE, rows, "r4", TS, checks=check)
    assert result.status == "FAILED" and result.error.endswith("rowid_unique")
    warn_only = blocking_checks(recorders, ["changetype_valid_values"])
    assert run_to_bronze(lake, SOURCE, rows, "r5", TS, checks=warn_only).status == "SUCCESS"
