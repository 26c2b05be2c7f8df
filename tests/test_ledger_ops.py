"""Ledger operators on made-up events with out-of-order, re-sent and late
rows."""

from datetime import datetime

from pyspark.sql import functions as F

from voltlake.operators import ledger

SCHEMA = ("event_id long, run_id string, object_id string, source_system string, source_type string, object_name string, "
          "status string, event_time timestamp, start_time_utc timestamp, end_time_utc timestamp, rows_extracted long, "
          "rows_written long, target_path string, error_message string, watermark_value string")


def ev(eid, run, status, minute, obj="o1", system="s1", rows=None, written=None, error=None, end=True):
    t = datetime(2026, 2, 1, 0, minute)
    return (eid, run, obj, system, "database", "t", status, t, datetime(2026, 2, 1, 0, 0),
            t if end and status != "RUNNING" else None, rows, written, f"/b/{run}" if rows is not None else None, error, None)


def test_current_runs_fold_out_of_order_and_resent_events(spark):
    # Made-up events; the error text carries a made-up password.
    events = spark.createDataFrame([
        ev(3, "r1", "SUCCESS", 9, rows=5, written=5),
        ev(1, "r1", "RUNNING", 1),
        ev(4, "r1", "RUNNING", 12),
        ev(5, "r1", "SUCCESS", 9, rows=5, written=5),
        ev(2, "r2", "RUNNING", 2),
        ev(6, "r3", "FAILED", 4, error="Conn: password=abc123\nTraceback ..."),
    ], SCHEMA)
    got = {r.run_id: r for r in ledger.current_runs(events).collect()}
    assert got["r1"].status == "SUCCESS" and got["r1"].rows_written == 5 and got["r1"].end_time_utc == datetime(2026, 2, 1, 0, 9)
    assert got["r2"].status == "RUNNING" and got["r2"].rows_written is None
    assert got["r3"].status == "FAILED" and "abc123" not in got["r3"].error_message


def test_summary_failure_report_and_reconcile(spark):
    events = spark.createDataFrame([
        ev(1, "a", "SUCCESS", 1, obj="o1", rows=10, written=10),
        ev(2, "b", "SUCCESS", 2, obj="o1", rows=7, written=6),
        ev(3, "c", "FAILED", 3, obj="o2", error="ValueError: bad\nmore"),
        ev(4, "d", "FAILED", 4, obj="o3", error=None),
        ev(5, "e", "RUNNING", 5, obj="o2"),
    ], SCHEMA)
    runs = ledger.current_runs(events)
    summary = {r.object_id: r for r in ledger.object_summary(runs).collect()}
    assert (summary["o1"].runs, summary["o1"].successes, summary["o1"].rows_written) == (2, 2, 16)
    assert (summary["o2"].failures, summary["o2"].unfinished, summary["o2"].rows_written, summary["o2"].success_rate) == (1, 1, 0, 0.0)
    kinds = {(r.source_system, r.error_kind): r.failed_runs for r in ledger.failure_report(runs).collect()}
    assert kinds == {("s1", "ValueError"): 1, ("s1", "unknown"): 1}
    objects = spark.createDataFrame([("o1", "s1", True), ("o4", "s1", True), ("o5", "s1", False)],
                                    "object_id string, source_system string, enabled boolean")
    rec = {r.object_id: r.status for r in ledger.reconcile(objects, runs, "s1", F.lit(datetime(2026, 1, 1)),
                                                            F.lit(datetime(2026, 3, 1))).collect()}
    assert rec == {"o1": "mismatch", "o4": "missing"}
