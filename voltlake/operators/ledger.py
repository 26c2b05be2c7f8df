"""Run ledger operators.

The ledger is an append-only table of run events (RUNNING, then SUCCESS or
FAILED). A run's current state is a grouped aggregate over its events, so
late, re-sent or out-of-order events never need an update in place. Every
roll-up here is a hash aggregate with a map-side partial step; the only
joins are against the (small, bounded) catalog tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import redact_credentials

TERMINAL_STATUSES = ("SUCCESS", "FAILED")

LEDGER_COLUMNS = [
    "run_id",
    "object_id",
    "source_system",
    "source_type",
    "status",
    "start_time_utc",
    "end_time_utc",
    "rows_extracted",
    "rows_written",
    "target_path",
    "error_message",
    "watermark_value",
]


def current_runs(events: DataFrame) -> DataFrame:
    """One row per run_id with its current state.

    Status is the terminal event's status when the run has one, else
    RUNNING; arrival order and event time never demote a finished run. Start
    is the earliest and end the latest non-null time over all events. Counts,
    path, error and mark come from the terminal event, the error redacted.
    Re-sent copies of an event change nothing.
    """
    is_terminal = F.col("status").isin(*TERMINAL_STATUSES)
    terminal = F.struct(
        F.col("status"),
        F.col("rows_extracted"),
        F.col("rows_written"),
        F.col("target_path"),
        F.col("error_message"),
        F.col("watermark_value"),
    )
    rank = F.struct(is_terminal.cast("int"), F.col("event_time"), F.col("event_id"))
    agg = events.groupBy("run_id").agg(
        F.max("object_id").alias("object_id"),
        F.max("source_system").alias("source_system"),
        F.max("source_type").alias("source_type"),
        F.max("object_name").alias("object_name"),
        F.max_by(terminal, rank).alias("__t"),
        F.max(is_terminal).alias("__done"),
        F.min("start_time_utc").alias("start_time_utc"),
        F.max("end_time_utc").alias("end_time_utc"),
    )
    done = F.col("__done")

    def final(field: str) -> Column:
        return F.when(done, F.col(f"__t.{field}"))

    return agg.select(
        "run_id",
        "object_id",
        "source_system",
        "source_type",
        "object_name",
        F.when(done, F.col("__t.status")).otherwise(F.lit("RUNNING")).alias("status"),
        "start_time_utc",
        "end_time_utc",
        final("rows_extracted").alias("rows_extracted"),
        final("rows_written").alias("rows_written"),
        final("target_path").alias("target_path"),
        redact_credentials(final("error_message")).alias("error_message"),
        final("watermark_value").alias("watermark_value"),
    )


def object_summary(runs: DataFrame) -> DataFrame:
    """Per object: run counts by outcome, rows written by successes, the
    last successful end time and the success rate."""
    ok = F.col("status") == "SUCCESS"
    return runs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("successes"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.count_if(F.col("status") == "RUNNING").alias("unfinished"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_written"))), F.lit(0)).cast("bigint").alias("rows_written"),
        F.max(F.when(ok, F.col("end_time_utc"))).alias("last_success_end"),
        (F.count_if(ok) / F.count(F.lit(1))).cast("double").alias("success_rate"),
    )


def error_kind(message: Column) -> Column:
    """The first line of a message up to its first ':', trimmed;
    'unknown' when there is no message."""
    first_line = F.substring_index(message, "\n", 1)
    head = F.when(F.instr(first_line, ":") > 0, F.substring_index(first_line, ":", 1)).otherwise(first_line)
    return F.when(message.isNull(), F.lit("unknown")).otherwise(F.regexp_replace(head, r"(?U)^\s+|\s+$", ""))


def failure_report(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by source system and error kind. Messages are
    already redacted by :func:`current_runs`, so no credential reaches the
    output; the sample is the message of the latest failure."""
    failed = runs.filter(F.col("status") == "FAILED").withColumn("error_kind", error_kind(F.col("error_message")))
    return failed.groupBy("source_system", "error_kind").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.count_distinct("object_id").alias("objects"),
        F.max("end_time_utc").alias("last_failure"),
        F.max_by(F.col("error_message"), F.struct(F.col("end_time_utc"), F.col("run_id"))).alias("sample_message"),
    )


def newest_success(runs: DataFrame, objects: DataFrame, strategies: tuple[str, ...] = ("full", "snapshot")) -> DataFrame:
    """For objects loaded whole each time, the newest successful run: its
    folder holds the current copy. Ties on end time go to the larger run_id."""
    kinds = objects.select(
        "object_id", F.lower(F.trim(F.col("load_strategy"))).alias("__strategy")
    ).filter(F.col("__strategy").isin(*strategies))
    ok = runs.filter(F.col("status") == "SUCCESS").join(kinds, "object_id", "left_semi")
    pick = F.struct("target_path", "rows_written", "end_time_utc", "run_id")
    return (
        ok.groupBy("object_id")
        .agg(F.max_by(pick, F.struct("end_time_utc", "run_id")).alias("__p"))
        .select(
            "object_id",
            F.col("__p.run_id").alias("run_id"),
            F.col("__p.target_path").alias("target_path"),
            F.col("__p.rows_written").alias("rows_written"),
            F.col("__p.end_time_utc").alias("end_time_utc"),
        )
    )


def expired(runs: DataFrame, objects: DataFrame, as_of: Column) -> DataFrame:
    """Successful runs whose raw data outlived the object's retention days.
    Lists only; nothing is deleted."""
    retention = objects.select(
        "object_id", F.col("raw_payload_retention_days").alias("retention_days")
    ).filter(F.col("retention_days").isNotNull())
    expires = F.col("end_time_utc") + F.make_interval(days=F.col("retention_days"))
    return (
        runs.filter(F.col("status") == "SUCCESS")
        .join(retention, "object_id")
        .withColumn("expires_at", expires)
        .filter(F.col("expires_at") < as_of)
        .select("run_id", "object_id", "target_path", "end_time_utc", "retention_days", "expires_at")
    )


def reconcile(objects: DataFrame, runs: DataFrame, source_system: str, start: Column, end: Column) -> DataFrame:
    """Objects a system should extract against its successful runs in the
    window [start, end), with row-count agreement."""
    expected = (
        objects.filter((F.col("source_system") == source_system) & (F.col("enabled") == F.lit(True)))
        .select("object_id")
        .withColumn("expected", F.lit(True))
    )
    window_runs = runs.filter(
        (F.col("status") == "SUCCESS")
        & (F.col("source_system") == source_system)
        & (F.col("start_time_utc") >= start)
        & (F.col("start_time_utc") < end)
    )
    counted = window_runs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_extracted").alias("rows_extracted"),
        F.sum("rows_written").alias("rows_written"),
        F.max(F.coalesce(F.col("rows_extracted") != F.col("rows_written"), F.lit(False))).alias("__mismatch"),
    )
    joined = expected.join(counted, "object_id", "full_outer")
    return joined.select(
        "object_id",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("rows_extracted"), F.lit(0)).cast("bigint").alias("rows_extracted"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(F.col("expected").isNotNull() & F.col("runs").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("unexpected"))
        .when(F.col("__mismatch"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
