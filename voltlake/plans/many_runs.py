"""Publishing many bronze runs with one job, and merging small runs.

Thousands of small runs, such as one for each landed file, would start
thousands of jobs one by one. ``land_runs`` writes all of them together, each
into its own run folder, and appends their manifests and ledger events in one
write each. ``compact_runs`` later merges the small folders of a month.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import redact_credentials
from voltlake.plans.increments import successful_runs
from voltlake.plans.runner import RunFailed
from voltlake.sinks.bronze import EVENT_SCHEMA, MANIFEST_SCHEMA, Lake, SourceIdentity, bronze_run_path, object_folder, state_rows, with_lineage

DATE_FOLDERS = {"ingest_year": "yyyy", "ingest_month": "MM", "ingest_day": "dd"}


def run_ids(start: datetime, number: Column) -> Column:
    """Run ids for the runs of one job, told apart by a whole number."""
    return F.format_string("%s-%08x", F.lit(start.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")), number.cast("bigint"))


def append_run_events(lake: Lake, source: SourceIdentity, runs: DataFrame, status: str, **values: Column) -> None:
    """One ledger event for each row of ``runs`` (run_id, start_time_utc), appended together."""
    now = datetime.now(timezone.utc)
    event_id = F.lit(int(now.timestamp() * 1_000_000)) + F.monotonically_increasing_id()
    common = {"event_id": event_id, "run_id": F.col("run_id"), "status": F.lit(status), "event_time": F.lit(now), "start_time_utc": F.col("start_time_utc")}
    events = state_rows(runs.coalesce(1), EVENT_SCHEMA, source, **common | values)
    lake.append_rows("run_events", events.withColumn("error_message", redact_credentials(F.col("error_message"))))


def append_manifests(lake: Lake, source: SourceIdentity, written: DataFrame, n_columns: int) -> None:
    """One manifest for each row of ``written`` (run_id, rows, files)."""
    values = {
        "run_id": F.col("run_id"),
        "rows_extracted": F.col("rows"),
        "rows_written": F.col("rows"),
        "target_files": F.col("files"),
        "created_at_utc": F.current_timestamp(),
        "masking_policy_applied": F.lit(False),
        "column_count": F.lit(n_columns),
        "truncated": F.lit(False),
    }
    lake.append_rows("manifests", state_rows(written, MANIFEST_SCHEMA, source, **values))


def written_runs(lake: Lake, folder: str, runs: DataFrame) -> DataFrame:
    """Rows and files of each of ``runs`` under ``folder``, counted in the files themselves."""
    stored = lake.spark.read.schema("_ingest_run_id string").parquet(folder)
    placed = stored.select(F.col("_ingest_run_id").alias("run_id"), F.col("_metadata.file_path").alias("file"))
    by_file = placed.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id", "file").agg(F.count("*").alias("rows"))
    return by_file.groupBy("run_id").agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list("file")).alias("files"))


def land_runs(lake: Lake, source: SourceIdentity, rows: DataFrame, runs: DataFrame) -> None:
    """Publish every run of ``runs`` (run_id, start_time_utc, error_message) with its part of ``rows``.

    ``rows`` carry the run_id and start_time_utc of their run. A run with an
    error message, or without rows, ends as FAILED and publishes nothing. All
    other runs become readable together, by one append to the ledger. Use one
    such job at a time for an object, as its runs share a folder.
    """
    start = F.col("start_time_utc")
    append_run_events(lake, source, runs, "RUNNING")
    try:
        good = runs.filter("error_message is null")
        stamped = with_lineage(rows.join(good.select("run_id"), "run_id", "left_semi"), source, "", datetime.now(timezone.utc)).withColumns(
            {
                "_ingest_run_id": F.col("run_id"),
                "_ingest_timestamp_utc": F.concat(F.regexp_replace(F.date_format(start, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.0+$", ""), F.lit("+00:00")),
                **{name: F.date_format(start, part) for name, part in DATE_FOLDERS.items()},
            }
        )
        folder = object_folder(lake.root, source)
        # Rebalancing gives a small run one file and spreads a huge one over many tasks.
        balanced = stamped.drop("start_time_utc").hint("rebalance", F.col("run_id"))
        balanced.write.mode("append").partitionBy(*DATE_FOLDERS, "run_id").parquet(folder)
        written = written_runs(lake, folder, good)
        append_manifests(lake, source, written, len(stamped.columns) - len(DATE_FOLDERS) - 2)
        path = bronze_run_path(
            F.lit(lake.root), F.lit(None), F.lit(source.source_type), F.lit(source.source_system), F.lit(source.object_name), start, F.col("run_id")
        )
        ended = F.lit(datetime.now(timezone.utc))
        empty = good.join(written, "run_id", "left_anti").withColumn("error_message", F.lit("row_count_gt_zero failed: the extract has no rows"))
        refused = runs.filter("error_message is not null").unionByName(empty)
        append_run_events(lake, source, refused, "FAILED", end_time_utc=ended, error_message=F.col("error_message"))
        counts = {"rows_extracted": F.col("rows"), "rows_written": F.col("rows")}
        append_run_events(lake, source, good.join(written, "run_id"), "SUCCESS", end_time_utc=ended, target_path=path, **counts)
    except Exception as error:
        append_run_events(lake, source, runs, "FAILED", end_time_utc=F.lit(datetime.now(timezone.utc)), error_message=F.lit(str(error)))
        raise


def compact_runs(lake: Lake, source: SourceIdentity) -> int:
    """Merge the folders of all successful runs that started in the same UTC month; return how many runs moved.

    The merged files are written to a new folder and checked against the row
    counts in the ledger. One append to the ledger then points all merged runs
    to it. Until then readers see the old folders, which stay where they are
    for readers that already opened them. Rows keep their run id and ingest
    time, and a run keeps its start, end and mark.
    """
    runs = successful_runs(lake, source.object_id).withColumn("month", F.date_format("start_time_utc", "yyyy-MM"))
    scattered = runs.groupBy("month").agg(F.count_distinct("target_path").alias("folders")).filter("folders > 1")
    merging = runs.join(scattered, "month", "left_semi")
    folders = [r[0] for r in merging.select("target_path").distinct().collect()]
    if not folders:
        return 0
    rows = lake.spark.read.option("mergeSchema", "true").parquet(*folders)
    target = f"{object_folder(lake.root, source)}/merged={uuid.uuid4().hex}"
    months = merging.select(F.col("run_id").alias("_ingest_run_id"), F.col("month").alias("run_month"))
    rows.join(months, "_ingest_run_id").select(*rows.columns, "run_month").hint("rebalance", F.col("run_month")).write.partitionBy("run_month").parquet(target)
    written = written_runs(lake, target, merging)
    wrong = merging.join(written, "run_id", "left").filter("rows is distinct from rows_written").count()
    if wrong:
        raise RunFailed(f"{wrong} merged runs differ from their row counts in the ledger")
    append_manifests(lake, source, written, len(rows.columns))
    kept = {name: F.col(name) for name in ("end_time_utc", "rows_extracted", "rows_written", "watermark_value")}
    moved = F.concat(F.lit(f"{target}/run_month="), F.col("month"), F.lit("/"))
    n_runs = merging.count()
    append_run_events(lake, source, merging, "SUCCESS", target_path=moved, **kept)
    return n_runs
