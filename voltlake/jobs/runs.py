"""Scheduled runs: one object end to end, and every enabled object in one
batch, each through its processor with its own audit and marks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.jobs import DEFAULT_RUN_ID, DEFAULT_RUN_TS
from voltlake.plans.runner import RunResult, run_object, run_to_bronze
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, SourceIdentity, new_run_id, with_lineage
from voltlake.sources.tables import read_table

RUN_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("previous_mark", T.StringType()),
        T.StructField("new_mark", T.TimestampType()),
    ]
)


def _as_row(result: RunResult) -> tuple:
    mark = None
    if result.new_mark:
        mark = datetime.fromisoformat(result.new_mark.rstrip("Z")).replace(tzinfo=timezone.utc)
    return (result.object_id, result.run_id, result.status, result.rows_extracted, result.rows_written, result.previous_mark, mark)


def run_meter_channel_object(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """One end-to-end run of the incremental meter-channel object."""
    from voltlake.jobs.metering import METER_OBJECT, MARK_COLUMN, interval_rows, stored_mark
    from voltlake.operators.incremental import incremental_filter

    lake = Lake(spark, new_workspace(spark, "meter-run"))
    previous_text, mark = stored_mark(spark, data_dir)

    def load(source: SourceIdentity) -> RunResult:
        rows = incremental_filter(read_table(spark, data_dir, "meter_intervals"), MARK_COLUMN, mark)
        shaped = with_lineage(interval_rows(rows), source, run_id, run_ts)
        return run_to_bronze(lake, source, shaped, run_id, run_ts, mark_column=MARK_COLUMN, previous_mark=previous_text)

    result = run_object(spark, data_dir, METER_OBJECT, load, previous_mark=previous_text, run_id=run_id)
    return spark.createDataFrame([_as_row(result)], RUN_SCHEMA)


def _object_sources(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], tuple[DataFrame, str | None]]]:
    """Processors of the objects whose sources have landed, keyed by object:
    each gives the shaped rows (before lineage) and the mark column."""
    from voltlake.jobs import api, files, metering
    from voltlake.operators import api_pages as ap
    from voltlake.sources import landed

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def pages(object_id: str) -> DataFrame:
        return ap.good_pages(table("api_pages").filter(F.col("object_id") == object_id))

    def linked() -> DataFrame:
        rows, _broken = api.linked_records(table("api_pages").filter(F.col("object_id") == api.LINKED_OBJECT))
        return rows

    return {
        metering.METER_OBJECT: lambda: (metering.interval_rows(table("meter_intervals")), "load_tstz"),
        "meterhub_mv_recorder_master": lambda: (table("recorder_master"), "load_tstz"),
        "meterhub_mv_customer_master": lambda: (table("customer_master"), "load_tstz"),
        files.CUSTOMER_DROP_OBJECT: lambda: (files.customer_drop_rows(table("raw_file_lines")), None),
        "billing_drops_meter_reads": lambda: (
            landed.delimited_rows(table("raw_file_lines"), "pipe", "|", False, files.METER_READ_COLUMNS, keep_undeclared=False),
            None,
        ),
        "tariff_feed_rate_table": lambda: (landed.fixed_width_rows(table("raw_file_lines"), files.TARIFF_LAYOUT), None),
        "sensor_lake_field_events": lambda: (files.json_line_rows(landed.json_line_records(table("raw_file_lines"))[0]), None),
        "survey_drops_workbook_sections": lambda: (landed.sectioned_schema_rows(table("raw_file_lines")), None),
        api.OFFSET_OBJECT: lambda: (api.offset_records(pages(api.OFFSET_OBJECT)), None),
        api.NUMBERED_OBJECT: lambda: (api.nested_rows(pages(api.NUMBERED_OBJECT)), None),
        api.WEATHER_OBJECT: lambda: (
            api.weather_rows(ap.good_pages(table("api_pages").filter(F.col("object_id") == api.WEATHER_OBJECT), False)),
            None,
        ),
        api.LINKED_OBJECT: lambda: (linked(), None),
    }


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("processor", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("start_mark", T.StringType()),
        T.StructField("new_mark", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def ingest_all_enabled_objects(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, parallel: int = 8, salt: str | None = None
) -> DataFrame:
    """Every catalog object in one scheduled batch: skipped and blocked
    objects are reported; the others run through their processor (a few at
    a time, each its own Spark jobs) with their own ledger events and
    marks. Columns the catalog declares masked are masked before staging
    (an unknown policy fails the run rather than land clear text). Objects
    whose source has not landed fail with that reason."""
    from voltlake.functions.text import redact_credentials
    from voltlake.jobs.catalog import catalog_run_plan
    from voltlake.operators.incremental import incremental_filter
    from voltlake.operators.watermarks import mark_as_timestamp
    from voltlake.jobs.masking import DEFAULT_SALT, tokenize_with_vault, vault_lake
    from voltlake.jobs.metering import DEFAULT_MARK
    from voltlake.operators.masking import MASK_POLICIES, apply_masks, declared_masks
    from voltlake.plans.runner import all_identities

    columns = read_table(spark, data_dir, "source_columns")

    salt = salt or DEFAULT_SALT
    lake = Lake(spark, new_workspace(spark, "batch"))
    plan_df = catalog_run_plan(spark, data_dir).withColumn("__start", mark_as_timestamp(F.col("start_mark")))
    plan = plan_df.collect()
    identity = all_identities(spark, data_dir)
    sources = _object_sources(spark, data_dir)

    def run_one(row) -> tuple:
        object_id = row["object_id"]
        if row["action"] != "run":
            status = "SKIPPED" if row["action"] == "skip" else "POLICY_FAILED"
            return (object_id, row["action"], row["processor"], None, status, None, None, None, row["reason"])
        run_id = new_run_id(run_ts)
        source = identity[object_id]
        try:
            if object_id not in sources:
                raise LookupError(f"no landed source for object {object_id}")
            rows, mark_column = sources[object_id]()
        except Exception as exc:
            lake.append_event(source, run_id, "RUNNING", run_ts)
            lake.append_event(source, run_id, "FAILED", run_ts, end=datetime.now(timezone.utc), error_message=str(exc))
            return (object_id, row["action"], row["processor"], run_id, "FAILED", 0, row["start_mark"], None, str(exc))
        # Incremental objects (those with a starting mark) load above it; a
        # mark that does not parse as a time starts from the default mark.
        incremental = mark_column is not None and row["start_mark"] is not None
        if incremental:
            rows = incremental_filter(rows, mark_column, row["__start"] or DEFAULT_MARK)
        masks = {p: [c for c in cols if c in rows.columns] for p, cols in declared_masks(columns, object_id).items()}
        masks = {p: cols for p, cols in masks.items() if cols}
        unknown = sorted(set(masks) - set(MASK_POLICIES))
        if unknown:
            message = f"unsupported mask policy: {', '.join(unknown)}"
            lake.append_events([
                (source, run_id, "RUNNING", run_ts, None, None, None, None, None, None),
                (source, run_id, "FAILED", run_ts, datetime.now(timezone.utc), None, None, None, message, None),
            ])
            return (object_id, row["action"], row["processor"], run_id, "FAILED", 0, row["start_mark"], None, message)
        if masks:
            rows = apply_masks(rows, masks.get("redact", ()), masks.get("hash", ()), masks.get("partial", ()), salt=salt)
            if masks.get("tokenize"):
                rows = tokenize_with_vault(vault_lake(spark), rows, tuple(masks["tokenize"]))
        shaped = with_lineage(rows, source, run_id, run_ts)
        result = run_to_bronze(
            lake, source, shaped, run_id, run_ts,
            mark_column=mark_column if incremental else None, previous_mark=row["start_mark"],
            masking_applied=bool(masks),
        )
        return (object_id, row["action"], row["processor"], result.run_id, result.status, result.rows_written,
                row["start_mark"], result.new_mark, result.error)

    # Objects whose source has not landed fail at once; their RUNNING and
    # FAILED events go to the ledger in a single append.
    missing = [r for r in plan if r["action"] == "run" and r["object_id"] not in sources]
    failed_events, failed_rows = [], []
    for row in missing:
        run_id = new_run_id(run_ts)
        message = f"no landed source for object {row['object_id']}"
        source = identity[row["object_id"]]
        failed_events.append((source, run_id, "RUNNING", run_ts, None, None, None, None, None, None))
        failed_events.append((source, run_id, "FAILED", run_ts, datetime.now(timezone.utc), None, None, None, message, None))
        failed_rows.append((row["object_id"], "run", row["processor"], run_id, "FAILED", 0, row["start_mark"], None, message))
    if failed_events:
        lake.append_events(failed_events)
    runnable = [r for r in plan if not (r["action"] == "run" and r["object_id"] not in sources)]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = failed_rows + list(pool.map(run_one, runnable))
    out = spark.createDataFrame(results, BATCH_SCHEMA)
    return out.withColumn("error", redact_credentials(F.col("error")))
