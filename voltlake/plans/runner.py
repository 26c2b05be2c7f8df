"""One bronze run: audit, write, check, publish.

The order of side effects is fixed: RUNNING event; data in the run's folder
(with the row count and new mark observed during the write); checks; manifest;
SUCCESS event. That one event publishes the rows and commits the new mark, so the
two can't disagree. Any failure appends a FAILED event with a redacted message,
which also takes back a SUCCESS event whose append reported an error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.text import blank_to_null, strip_ws
from voltlake.operators import catalog as cat
from voltlake.operators.latest import catalog_objects
from voltlake.sinks.bronze import Lake, SourceIdentity, run_folder

class RunFailed(Exception):
    """A run that stopped before publishing."""


class EmptyExtract(RunFailed):
    """The source had nothing to load."""


@dataclass
class RunResult:
    object_id: str
    run_id: str
    status: str
    rows_extracted: int = 0
    rows_written: int = 0
    target_path: str | None = None
    previous_mark: str | None = None
    new_mark: str | None = None
    error: str | None = None
    failure: Exception | None = None


def mark_text(ts: object) -> str | None:
    """ISO-8601 UTC text of a timestamp mark, microseconds kept only when
    present."""
    if ts is None:
        return None
    if isinstance(ts, datetime):
        # Naive values come from the Python side in the process's local zone.
        value = ts.astimezone(timezone.utc)
        text = value.strftime("%Y-%m-%dT%H:%M:%S")
        if value.microsecond:
            text += f".{value.microsecond:06d}"
        return text + "Z"
    return str(ts)


def identities(objects_raw: DataFrame, systems: DataFrame, columns: DataFrame, storages: DataFrame) -> DataFrame:
    """Lineage identity and security settings of every catalog object."""
    current = catalog_objects(objects_raw)
    resolved = cat.resolve(objects_raw, systems, columns)
    return (
        current.alias("o")
        .join(resolved.alias("r"), "object_id", "left")
        .join(F.broadcast(storages).alias("s"), F.col("r.target_storage_name") == F.col("s.storage_name"), "left")
        .select(
            F.col("o.object_id").alias("object_id"),
            F.coalesce(F.col("r.source_system"), strip_ws(F.col("o.source_system"))).alias("source_system"),
            F.coalesce(F.col("r.source_type"), blank_to_null(F.col("o.source_type"))).alias("source_type"),
            cat.object_name(F.col("o.object_id"), F.col("o.source_system"), F.col("o.table_name")).alias("object_name"),
            F.coalesce(F.col("r.load_strategy"), blank_to_null(F.col("o.load_strategy")), F.lit("full")).alias("load_strategy"),
            F.col("r.classification").alias("classification"),
            F.coalesce(F.col("o.contains_bcsi"), F.lit(False)).alias("contains_bcsi"),
            F.coalesce(F.col("o.contains_pii"), F.lit(False)).alias("contains_pii"),
            F.coalesce(F.col("o.encryption_required"), F.lit(False)).alias("encryption_required"),
            F.coalesce(F.col("o.masking_required"), F.lit(False)).alias("masking_required"),
            F.col("s.encryption_mode").alias("storage_encryption_mode"),
        )
    )


def all_identities(spark: SparkSession, data_dir: str) -> dict[str, SourceIdentity]:
    """Identities of all catalog objects, one small row each."""
    from voltlake.sources.tables import read_table

    frame = identities(*[read_table(spark, data_dir, n) for n in ("source_objects", "source_systems", "source_columns", "storage_targets")])
    return {r["object_id"]: SourceIdentity(**r.asDict()) for r in frame.collect()}


def source_identity(spark: SparkSession, data_dir: str, object_id: str, load_strategy: str | None = None) -> SourceIdentity:
    """Settings of one object from the resolved catalog (one small row)."""
    from voltlake.sources.tables import read_table

    objects_raw = read_table(spark, data_dir, "source_objects").filter(F.col("object_id") == object_id)
    systems = read_table(spark, data_dir, "source_systems")
    columns = read_table(spark, data_dir, "source_columns").filter(F.col("object_id") == object_id)
    storages = read_table(spark, data_dir, "storage_targets")
    row = identities(objects_raw, systems, columns, storages).first()
    if row is None:
        raise KeyError(f"object {object_id} is not in the catalog")
    identity = SourceIdentity(**row.asDict())
    if load_strategy:
        identity = replace(identity, load_strategy=load_strategy)
    return identity


def fail_run(
    lake: Lake, source: SourceIdentity, run_id: str, run_ts: datetime, failure: Exception, previous_mark: str | None = None
) -> RunResult:
    """Record a run that stopped before its rows could be written."""
    lake.append_event(source, run_id, "FAILED", run_ts, end=datetime.now(timezone.utc), error_message=str(failure))
    return RunResult(source.object_id, run_id, "FAILED", previous_mark=previous_mark, error=str(failure), failure=failure)


def run_to_bronze(
    lake: Lake,
    source: SourceIdentity,
    rows: DataFrame,
    run_id: str,
    run_ts: datetime,
    mark_column: str | None = None,
    previous_mark: str | None = None,
    checks: Callable[[DataFrame], list[str]] | None = None,
    masking_applied: bool = False,
    schema_mode: str | None = None,
    write_mode: str | None = None,
    max_records_per_file: int = 5_000_000,
    mark_floor: datetime | None = None,
) -> RunResult:
    """Run one load through the fixed commit order and report it.

    ``mark_floor`` keeps the new mark from falling below an earlier one when
    a run re-reads rows under the mark (late-arrival overlap)."""
    start = run_ts
    result = RunResult(source.object_id, run_id, "FAILED", previous_mark=previous_mark)
    try:
        lake.append_event(source, run_id, "RUNNING", start)
        final = run_folder(lake.root, source, run_id, run_ts)
        written = lake.write_run(rows, final, mark_column, max_records_per_file=max_records_per_file)
        result.rows_extracted = written.rows
        if written.rows == 0:
            raise EmptyExtract("row_count_gt_zero failed: the extract has no rows")
        if checks is not None:
            blocking = checks(lake.spark.read.parquet(final))
            if blocking:
                raise RunFailed("blocking checks failed: " + ",".join(blocking))
        files = lake.list_files(final)
        mark = written.mark
        if mark_floor is not None and mark is not None:
            mark = max(mark.astimezone(timezone.utc), mark_floor.astimezone(timezone.utc))
        new_mark = mark_text(mark) if mark_column else None
        lake.append_manifest(
            source,
            run_id,
            written.rows,
            written.rows,
            files,
            masking_policy_applied=masking_applied,
            schema_mode=schema_mode,
            column_count=len(rows.columns),
            write_mode=write_mode,
            run_path=final,
        )
        lake.append_event(
            source,
            run_id,
            "SUCCESS",
            start,
            end=datetime.now(timezone.utc),
            rows_extracted=written.rows,
            rows_written=written.rows,
            target_path=final,
            watermark_value=new_mark,
        )
        result.status = "SUCCESS"
        result.rows_written = written.rows
        result.target_path = final
        result.new_mark = new_mark
    except Exception as exc:
        result.error, result.failure = str(exc), exc
        lake.append_event(source, run_id, "FAILED", start, end=datetime.now(timezone.utc), error_message=str(exc))
    return result


def published_rows(lake: Lake, result: RunResult, empty_like: DataFrame) -> DataFrame:
    """What a run published, read back from its bronze folder.

    An extract without rows gives an empty frame of the same schema; any
    other failure is raised."""
    if result.failure is not None and not isinstance(result.failure, EmptyExtract):
        raise result.failure
    if result.status == "SUCCESS" and result.target_path:
        return lake.spark.read.schema(empty_like.schema).parquet(result.target_path)
    return lake.spark.createDataFrame([], empty_like.schema)


def run_object(
    spark: SparkSession,
    data_dir: str,
    object_id: str,
    load: Callable[[SourceIdentity], RunResult],
    previous_mark: str | None = None,
    run_id: str | None = None,
) -> RunResult:
    """Run one catalog object the way the scheduler does.

    A disabled object is skipped with no side effects. A storage or
    masking policy violation stops the run before anything is read
    (POLICY_FAILED, no ledger row). Otherwise ``load`` runs the object's
    processor through :func:`run_to_bronze`.
    """
    from voltlake.sources.tables import read_table

    objects = read_table(spark, data_dir, "source_objects").filter(F.col("object_id") == object_id)
    current = catalog_objects(objects).select("enabled").first()
    if current is None:
        raise KeyError(f"object {object_id} is not in the catalog")
    if current["enabled"] is False:
        return RunResult(object_id, run_id or "", "SKIPPED", None, None, previous_mark=previous_mark)
    systems = read_table(spark, data_dir, "source_systems")
    columns = read_table(spark, data_dir, "source_columns").filter(F.col("object_id") == object_id)
    storages = read_table(spark, data_dir, "storage_targets")
    resolved = cat.resolve(objects, systems, columns)
    rules = sorted(r["rule"] for r in cat.policy_violations(resolved, objects, columns, storages).collect())
    if rules:
        return RunResult(object_id, run_id or "", "POLICY_FAILED", None, None, previous_mark=previous_mark, error=",".join(rules))
    return load(source_identity(spark, data_dir, object_id))
