"""Streaming pipelines across stops and restarts, on made-up landed files."""

from datetime import datetime

from pyspark.sql import types as T
from voltlake.session import new_workspace
from voltlake.streaming import pipelines as sp

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_time_utc", T.TimestampType()),
        T.StructField("end_time_utc", T.TimestampType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("watermark_value", T.StringType()),
    ]
)


def _event(eid, run, status, minute, rows=None, error=None):
    t = datetime(2026, 1, 1, 0, minute)
    end = t if status != "RUNNING" else None
    return (eid, run, "obj", status, t, datetime(2026, 1, 1), end, rows, rows, f"/b/{run}" if rows else None, error, None)


def test_ledger_state_survives_restarts_and_late_running_events(spark):
    root = new_workspace(spark, "test-ledger-stream")
    landing, state, checkpoint = f"{root}/landing", f"{root}/state", f"{root}/checkpoint"
    waves = [
        [_event(1, "r1", "RUNNING", 0), _event(2, "r2", "RUNNING", 1)],
        # Terminal events; r2's error carries a made-up password.
        [_event(3, "r1", "SUCCESS", 5, rows=10), _event(4, "r2", "FAILED", 6, error="login password=hunter2 failed")],
        # A re-sent RUNNING event after the terminal one, and a re-sent success.
        [_event(5, "r1", "RUNNING", 7), _event(6, "r1", "SUCCESS", 5, rows=10)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, EVENTS).write.mode("append").parquet(landing)
        sp.start_ledger_stream(sp.landed_stream(spark, landing, EVENTS, 1), state, checkpoint).awaitTermination()
    got = {r.run_id: r for r in sp.current_ledger(spark, state).collect()}
    assert got["r1"].status == "SUCCESS" and got["r1"].rows_written == 10 and got["r1"].end_time_utc == datetime(2026, 1, 1, 0, 5)
    assert got["r2"].status == "FAILED" and "hunter2" not in got["r2"].error_message


def test_dedup_stream_lands_each_key_once_across_restarts(spark):
    root = new_workspace(spark, "test-dedup-stream")
    landing, target, checkpoint = f"{root}/landing", f"{root}/target", f"{root}/checkpoint"
    schema = "row_id long, v string"
    for wave in ([(1, "a"), (2, "b"), (2, "b")], [(2, "b"), (3, "c")], [(1, "a")]):
        spark.createDataFrame(wave, schema).write.mode("append").parquet(landing)
        stream = sp.landed_stream(spark, landing, spark.createDataFrame([], schema).schema, 1)
        sp.start_dedup_stream(stream, ["row_id"], target, checkpoint).awaitTermination()
    # Restarting with nothing new changes nothing.
    sp.start_dedup_stream(sp.landed_stream(spark, landing, spark.createDataFrame([], schema).schema, 1), ["row_id"], target,
                          checkpoint).awaitTermination()
    assert sorted((r.row_id, r.v) for r in spark.read.parquet(target).select("row_id", "v").collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_dedup_within_a_window_forgets_old_keys(spark):
    root = new_workspace(spark, "test-window-stream")
    landing, target, checkpoint = f"{root}/landing", f"{root}/target", f"{root}/checkpoint"
    schema = spark.createDataFrame([], "row_id long, load_tstz timestamp").schema

    def land(*rows):
        times = [(i, datetime(2026, 1, 1, hour)) for i, hour in rows]
        spark.createDataFrame(times, schema).coalesce(1).write.mode("append").parquet(landing)
        query = sp.start_dedup_stream(sp.landed_stream(spark, landing, schema, 1), ["row_id"], target, checkpoint,
                                      time_column="load_tstz", window="2 hours")
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    land((1, 1), (2, 1), (2, 1))
    land((2, 1), (3, 2))  # a late copy and a new row, both inside the window
    assert land((4, 9)) <= 4
    assert land((5, 10), (6, 3)) == 2  # row 6 lies below the window; only rows 4 and 5 are remembered
    assert sorted(r.row_id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4, 5]
