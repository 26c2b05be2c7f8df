"""Run-history jobs over the append-only ledger (``run_events``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.text import redact_credentials as redact
from voltlake.jobs.sql_parts import (
    CATALOG_OBJECTS_CTE,
    CATALOG_SYSTEMS_CTE,
    CURRENT_MARKS_CTE,
    LEDGER_CTE,
    RESOLVED_CTE,
    redact_sql,
)
from voltlake.operators import catalog as cat
from voltlake.operators import ledger
from voltlake.operators.latest import catalog_objects
from voltlake.sources.tables import read_table

RECONCILE_SYSTEM = "meterhub_mv"
RECONCILE_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)
RECONCILE_TO = datetime(2026, 7, 1, tzinfo=timezone.utc)
RETENTION_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current_runs(read_table(spark, data_dir, "run_events"))


def run_ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every run, folded from its ledger events."""
    return _runs(spark, data_dir).select(*ledger.LEDGER_COLUMNS)


RUN_LEDGER_CURRENT_SQL = f"""
WITH {LEDGER_CTE}
SELECT run_id, object_id, source_system, source_type, status, start_time_utc, end_time_utc,
       rows_extracted, rows_written, target_path, error_message, watermark_value
FROM run_ledger_current
"""


def object_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: runs by outcome, rows written, last success, success rate."""
    return ledger.object_summary(_runs(spark, data_dir))


OBJECT_RUN_SUMMARY_SQL = f"""
WITH {LEDGER_CTE}
SELECT object_id, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'RUNNING') AS unfinished,
       coalesce(sum(rows_written) FILTER (WHERE status = 'SUCCESS'), 0)::BIGINT AS rows_written,
       max(end_time_utc) FILTER (WHERE status = 'SUCCESS') AS last_success_end,
       (count(*) FILTER (WHERE status = 'SUCCESS'))::DOUBLE / count(*) AS success_rate
FROM run_ledger_current GROUP BY object_id
"""


def failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs by source system and redacted error kind."""
    return ledger.failure_report(_runs(spark, data_dir))


FAILED_RUNS_REPORT_SQL = f"""
WITH {LEDGER_CTE},
failed AS (
  SELECT *, CASE WHEN error_message IS NULL THEN 'unknown'
              ELSE regexp_replace(
                     CASE WHEN strpos(split_part(error_message, chr(10), 1), ':') > 0
                          THEN split_part(split_part(error_message, chr(10), 1), ':', 1)
                          ELSE split_part(error_message, chr(10), 1) END,
                     '^\\s+|\\s+$', '', 'g') END AS error_kind
  FROM run_ledger_current WHERE status = 'FAILED'
)
SELECT source_system, error_kind, count(*) AS failed_runs, count(DISTINCT object_id) AS objects,
       max(end_time_utc) AS last_failure,
       arg_max(error_message, (end_time_utc, run_id)) AS sample_message
FROM failed GROUP BY source_system, error_kind
"""


def redact_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger error message with credentials redacted and cut to the
    stored length."""
    events = read_table(spark, data_dir, "run_events")
    return events.filter(F.col("error_message").isNotNull()).select(
        "event_id", "run_id", redact(F.col("error_message")).alias("error_message")
    )


REDACT_CREDENTIALS_SQL = f"""
SELECT event_id, run_id, {redact_sql('error_message')} AS error_message
FROM run_events WHERE error_message IS NOT NULL
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest successful run of every full or snapshot object."""
    objects = catalog_objects(read_table(spark, data_dir, "source_objects"))
    return ledger.newest_success(_runs(spark, data_dir), objects)


LATEST_SNAPSHOT_SQL = f"""
WITH {LEDGER_CTE}, {CATALOG_OBJECTS_CTE}
SELECT r.object_id, r.run_id, r.target_path, r.rows_written, r.end_time_utc
FROM run_ledger_current r
WHERE r.status = 'SUCCESS'
  AND r.object_id IN (SELECT object_id FROM catalog_objects
                      WHERE lower(trim(load_strategy)) IN ('full', 'snapshot'))
QUALIFY row_number() OVER (PARTITION BY r.object_id ORDER BY r.end_time_utc DESC NULLS LAST, r.run_id DESC) = 1
"""


def expired_runs(spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF) -> DataFrame:
    """Successful runs past their object's retention period (list only)."""
    objects = catalog_objects(read_table(spark, data_dir, "source_objects"))
    return ledger.expired(_runs(spark, data_dir), objects, F.lit(as_of))


EXPIRED_RUNS_SQL = f"""
WITH {LEDGER_CTE}, {CATALOG_OBJECTS_CTE}
SELECT r.run_id, r.object_id, r.target_path, r.end_time_utc,
       o.raw_payload_retention_days AS retention_days,
       r.end_time_utc + to_days(o.raw_payload_retention_days) AS expires_at
FROM run_ledger_current r JOIN catalog_objects o USING (object_id)
WHERE r.status = 'SUCCESS' AND o.raw_payload_retention_days IS NOT NULL
  AND r.end_time_utc + to_days(o.raw_payload_retention_days) < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


def reconcile_counts(
    spark: SparkSession,
    data_dir: str,
    source_system: str = RECONCILE_SYSTEM,
    start: datetime = RECONCILE_FROM,
    end: datetime = RECONCILE_TO,
) -> DataFrame:
    """Objects one system should extract against its successful runs in a
    time window, with row-count agreement."""
    objects = catalog_objects(read_table(spark, data_dir, "source_objects"))
    return ledger.reconcile(objects, _runs(spark, data_dir), source_system, F.lit(start), F.lit(end))


RECONCILE_COUNTS_SQL = f"""
WITH {LEDGER_CTE}, {CATALOG_OBJECTS_CTE},
expected AS (
  SELECT object_id FROM catalog_objects WHERE source_system = 'meterhub_mv' AND enabled
),
runs AS (
  SELECT object_id, count(*) AS runs, sum(rows_extracted) AS rows_extracted, sum(rows_written) AS rows_written,
         bool_or(coalesce(rows_extracted <> rows_written, false)) AS mismatch
  FROM run_ledger_current
  WHERE status = 'SUCCESS' AND source_system = 'meterhub_mv'
    AND start_time_utc >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND start_time_utc < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY object_id
)
SELECT coalesce(e.object_id, r.object_id) AS object_id, e.object_id IS NOT NULL AS expected,
       coalesce(r.runs, 0)::BIGINT AS runs, coalesce(r.rows_extracted, 0)::BIGINT AS rows_extracted,
       coalesce(r.rows_written, 0)::BIGINT AS rows_written,
       CASE WHEN e.object_id IS NOT NULL AND r.object_id IS NULL THEN 'missing'
            WHEN e.object_id IS NULL THEN 'unexpected'
            WHEN r.mismatch THEN 'mismatch' ELSE 'ok' END AS status
FROM expected e FULL OUTER JOIN runs r ON e.object_id = r.object_id
"""


def _resolved_with_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = cat.resolve(
        read_table(spark, data_dir, "source_objects"),
        read_table(spark, data_dir, "source_systems"),
        read_table(spark, data_dir, "source_columns"),
    )
    # Storage targets are a fixed-size lookup table.
    storages = F.broadcast(read_table(spark, data_dir, "storage_targets"))
    return resolved.join(storages, resolved["target_storage_name"] == storages["storage_name"], "left")


def manifest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest record of every successful run of a resolved object."""
    runs = _runs(spark, data_dir).filter(F.col("status") == "SUCCESS")
    resolved = _resolved_with_storage(spark, data_dir).select(
        "object_id", "load_strategy", "classification", F.col("encryption_mode").alias("storage_encryption_mode")
    )
    flags = catalog_objects(read_table(spark, data_dir, "source_objects")).select(
        "object_id",
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            for c in ("contains_bcsi", "contains_pii", "encryption_required", "masking_required")
        ],
    )
    return runs.join(resolved, "object_id").join(flags, "object_id", "left").select(
        "run_id",
        "object_id",
        "source_system",
        "source_type",
        "object_name",
        "load_strategy",
        "rows_extracted",
        "rows_written",
        F.col("end_time_utc").alias("created_at_utc"),
        "classification",
        "contains_bcsi",
        "contains_pii",
        "encryption_required",
        "masking_required",
        F.lit(None).cast("boolean").alias("masking_policy_applied"),
        "storage_encryption_mode",
    )


def bronze_run_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful run's expected bronze folder, compared with the path
    the ledger recorded."""
    runs = _runs(spark, data_dir).filter(F.col("status") == "SUCCESS")
    stores = _resolved_with_storage(spark, data_dir).filter(F.col("storage_name").isNotNull()).select(
        "object_id", "root_uri", "path_prefix"
    )
    from voltlake.sinks.bronze import bronze_run_path

    joined = runs.join(stores, "object_id")
    expected = bronze_run_path(
        F.col("root_uri"),
        F.col("path_prefix"),
        F.col("source_type"),
        F.col("source_system"),
        F.col("object_name"),
        F.col("start_time_utc"),
        F.col("run_id"),
    )
    return joined.select(
        "run_id",
        expected.alias("expected_path"),
        "target_path",
        F.coalesce(F.col("target_path") == expected, F.lit(False)).alias("matches"),
    )


MANIFEST_ROWS_SQL = f"""
WITH {LEDGER_CTE}, {CATALOG_OBJECTS_CTE}, {CATALOG_SYSTEMS_CTE}, {RESOLVED_CTE}
SELECT r.run_id, r.object_id, r.source_system, r.source_type, r.object_name, c.load_strategy,
       r.rows_extracted, r.rows_written, r.end_time_utc AS created_at_utc, c.classification,
       coalesce(o.contains_bcsi, false) AS contains_bcsi, coalesce(o.contains_pii, false) AS contains_pii,
       coalesce(o.encryption_required, false) AS encryption_required,
       coalesce(o.masking_required, false) AS masking_required,
       NULL::BOOLEAN AS masking_policy_applied, st.encryption_mode AS storage_encryption_mode
FROM run_ledger_current r
JOIN resolved c USING (object_id)
LEFT JOIN catalog_objects o USING (object_id)
LEFT JOIN storage_targets st ON st.storage_name = c.target_storage_name
WHERE r.status = 'SUCCESS'
"""

BRONZE_RUN_PATHS_SQL = f"""
WITH {LEDGER_CTE}, {CATALOG_OBJECTS_CTE}, {CATALOG_SYSTEMS_CTE}, {RESOLVED_CTE},
p AS (
  SELECT r.run_id, r.target_path,
         st.root_uri || CASE WHEN coalesce(st.path_prefix, '') <> '' THEN '/' || st.path_prefix ELSE '' END
         || '/bronze/source_type=' || r.source_type || '/source_system=' || r.source_system || '/object=' || r.object_name
         || '/ingest_year=' || strftime(r.start_time_utc, '%Y') || '/ingest_month=' || strftime(r.start_time_utc, '%m')
         || '/ingest_day=' || strftime(r.start_time_utc, '%d') || '/run_id=' || r.run_id || '/' AS expected_path
  FROM run_ledger_current r
  JOIN resolved c USING (object_id)
  JOIN storage_targets st ON st.storage_name = c.target_storage_name
  WHERE r.status = 'SUCCESS'
)
SELECT run_id, expected_path, target_path, coalesce(target_path = expected_path, false) AS matches FROM p
"""


def mark_ledger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object, the mark carried by its latest successful run in the
    ledger against its current committed mark. A run that succeeded but
    whose commit never landed (a crash between the two) shows as
    'different' or 'no_commit'."""
    from voltlake.operators.watermarks import current_marks

    runs = _runs(spark, data_dir).filter((F.col("status") == "SUCCESS") & F.col("watermark_value").isNotNull())
    latest = runs.groupBy("object_id").agg(
        F.max_by(F.struct("run_id", "watermark_value"), F.struct("end_time_utc", "run_id")).alias("__r")
    ).select("object_id", F.col("__r.run_id").alias("ledger_run_id"), F.col("__r.watermark_value").alias("ledger_mark"))
    commits = current_marks(read_table(spark, data_dir, "watermark_commits")).select(
        "object_id", F.col("run_id").alias("committed_run_id"), F.col("watermark_value").alias("committed_mark")
    )
    joined = latest.join(commits, "object_id", "full_outer")
    status = (
        F.when(F.col("committed_mark").isNull(), F.lit("no_commit"))
        .when(F.col("ledger_mark").isNull(), F.lit("no_ledger_mark"))
        .when(F.col("ledger_mark") == F.col("committed_mark"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select("object_id", "ledger_run_id", "ledger_mark", "committed_run_id", "committed_mark", status.alias("status"))


MARK_LEDGER_AGREEMENT_SQL = f"""
WITH {LEDGER_CTE}, {CURRENT_MARKS_CTE},
latest AS (
  SELECT object_id, run_id AS ledger_run_id, watermark_value AS ledger_mark FROM run_ledger_current
  WHERE status = 'SUCCESS' AND watermark_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY end_time_utc DESC NULLS LAST, run_id DESC) = 1
)
SELECT coalesce(l.object_id, c.object_id) AS object_id, l.ledger_run_id, l.ledger_mark,
       c.run_id AS committed_run_id, c.watermark_value AS committed_mark,
       CASE WHEN c.watermark_value IS NULL THEN 'no_commit' WHEN l.ledger_mark IS NULL THEN 'no_ledger_mark'
            WHEN l.ledger_mark = c.watermark_value THEN 'same' ELSE 'different' END AS status
FROM latest l FULL OUTER JOIN current_marks c ON l.object_id = c.object_id
"""
