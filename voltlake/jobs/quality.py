"""Data-quality jobs over the metering extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.jobs import DEFAULT_RUN_TS
from voltlake.operators import quality as q
from voltlake.operators.latest import catalog_objects
from voltlake.operators.profile import chunk_bounds, profile_columns
from voltlake.sources.tables import read_table

INTERVALS = "meter_intervals"
CHANGE_TYPES = ("I", "U", "D")
STATUS_CODES = ("A", "E", "M")
ACTIVE_FLAGS = ("Y", "N")
INTERVAL_KEY = ("recorderid", "physicalchannel", "interval_start")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null key and required values, and blank status codes, in the readings."""
    df = read_table(spark, data_dir, INTERVALS)
    checks = [q.not_null(c) for c in ("recorderid", "physicalchannel", "interval_start", "load_tstz", "etl_batch_nbr")]
    checks += [q.not_null("interval_kwh", nan_is_null=True), q.populated("status_code")]
    return q.run_row_checks(df, INTERVALS, checks)


CHECK_NOT_NULL_SQL = """
SELECT * , failed_rows = 0 AS passed FROM (
  SELECT 'not_null' AS "check", 'meter_intervals' AS table_name, 'recorderid' AS "column", count(*) FILTER (WHERE recorderid IS NULL) AS failed_rows FROM meter_intervals
  UNION ALL SELECT 'not_null', 'meter_intervals', 'physicalchannel', count(*) FILTER (WHERE physicalchannel IS NULL) FROM meter_intervals
  UNION ALL SELECT 'not_null', 'meter_intervals', 'interval_start', count(*) FILTER (WHERE interval_start IS NULL) FROM meter_intervals
  UNION ALL SELECT 'not_null', 'meter_intervals', 'load_tstz', count(*) FILTER (WHERE load_tstz IS NULL) FROM meter_intervals
  UNION ALL SELECT 'not_null', 'meter_intervals', 'etl_batch_nbr', count(*) FILTER (WHERE etl_batch_nbr IS NULL) FROM meter_intervals
  UNION ALL SELECT 'not_null', 'meter_intervals', 'interval_kwh', count(*) FILTER (WHERE interval_kwh IS NULL OR isnan(interval_kwh)) FROM meter_intervals
  UNION ALL SELECT 'populated', 'meter_intervals', 'status_code', count(*) FILTER (WHERE status_code IS NULL OR regexp_replace(status_code, '\\s', '', 'g') = '') FROM meter_intervals
)
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing a row id, and rows sharing the composite interval key."""
    df = read_table(spark, data_dir, INTERVALS)
    return q.union_all(
        [
            q.duplicate_key_rows(df, ["row_id"], "rowid_unique", INTERVALS),
            q.duplicate_key_rows(df, list(INTERVAL_KEY), "composite_pk_unique", INTERVALS),
        ]
    )


CHECK_UNIQUE_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'rowid_unique' AS "check", 'meter_intervals' AS table_name, 'row_id' AS "column",
         coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS failed_rows
  FROM (SELECT row_id, count(*) AS n FROM meter_intervals WHERE row_id IS NOT NULL GROUP BY row_id)
  UNION ALL
  SELECT 'composite_pk_unique', 'meter_intervals', 'recorderid,physicalchannel,interval_start',
         coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM meter_intervals
        WHERE recorderid IS NOT NULL AND physicalchannel IS NOT NULL AND interval_start IS NOT NULL
        GROUP BY recorderid, physicalchannel, interval_start)
)
"""


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each metering extract."""
    return q.union_all(
        [q.surplus_copies(read_table(spark, data_dir, t), t) for t in (INTERVALS, "recorder_master", "customer_master")]
    )


CHECK_DUPLICATE_ROWS_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'no_duplicate_rows' AS "check", 'meter_intervals' AS table_name, '*' AS "column",
         (SELECT count(*) FROM meter_intervals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_intervals)) AS failed_rows
  UNION ALL
  SELECT 'no_duplicate_rows', 'recorder_master', '*',
         (SELECT count(*) FROM recorder_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recorder_master))
  UNION ALL
  SELECT 'no_duplicate_rows', 'customer_master', '*',
         (SELECT count(*) FROM customer_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master))
)
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without a recorder and recorders without a customer."""
    intervals = read_table(spark, data_dir, INTERVALS)
    recorders = read_table(spark, data_dir, "recorder_master")
    customers = read_table(spark, data_dir, "customer_master")
    return q.union_all(
        [
            q.orphans(intervals, "recorderid", recorders, "recorderid", INTERVALS),
            q.orphans(recorders, "customerid", customers, "customerid", "recorder_master"),
        ]
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'fk_check' AS "check", 'meter_intervals' AS table_name, 'recorderid' AS "column", count(*) AS failed_rows
  FROM meter_intervals m WHERE recorderid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM recorder_master r WHERE r.recorderid = m.recorderid)
  UNION ALL
  SELECT 'fk_check', 'recorder_master', 'customerid', count(*)
  FROM recorder_master r WHERE customerid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customerid = r.customerid)
)
"""


def check_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed code lists (compared exactly)."""
    intervals = read_table(spark, data_dir, INTERVALS)
    recorders = read_table(spark, data_dir, "recorder_master")
    return q.union_all(
        [
            q.run_row_checks(
                intervals,
                INTERVALS,
                [q.valid_values("changetype", CHANGE_TYPES), q.valid_values("status_code", STATUS_CODES)],
            ),
            q.run_row_checks(recorders, "recorder_master", [q.valid_values("active_flag", ACTIVE_FLAGS)]),
        ]
    )


CHECK_VALID_VALUES_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'valid_values' AS "check", 'meter_intervals' AS table_name, 'changetype' AS "column",
         count(*) FILTER (WHERE changetype IS NOT NULL AND changetype NOT IN ('I', 'U', 'D')) AS failed_rows FROM meter_intervals
  UNION ALL SELECT 'valid_values', 'meter_intervals', 'status_code',
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code NOT IN ('A', 'E', 'M')) FROM meter_intervals
  UNION ALL SELECT 'valid_values', 'recorder_master', 'active_flag',
         count(*) FILTER (WHERE active_flag IS NOT NULL AND active_flag NOT IN ('Y', 'N')) FROM recorder_master
)
"""


def check_bounds(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Non-positive channels and readings timed after the run started."""
    df = read_table(spark, data_dir, INTERVALS)
    limit = F.lit(run_ts)
    return q.run_row_checks(
        df,
        INTERVALS,
        [q.positive("physicalchannel"), q.not_after("interval_start", limit), q.not_after("load_tstz", limit)],
    )


CHECK_BOUNDS_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'positive' AS "check", 'meter_intervals' AS table_name, 'physicalchannel' AS "column",
         count(*) FILTER (WHERE physicalchannel <= 0) AS failed_rows FROM meter_intervals
  UNION ALL SELECT 'no_future', 'meter_intervals', 'interval_start',
         count(*) FILTER (WHERE interval_start > TIMESTAMPTZ '2026-07-01 00:00:00+00') FROM meter_intervals
  UNION ALL SELECT 'no_future', 'meter_intervals', 'load_tstz',
         count(*) FILTER (WHERE load_tstz > TIMESTAMPTZ '2026-07-01 00:00:00+00') FROM meter_intervals
)
"""


def check_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phone, email and tax id values not in their text format."""
    df = read_table(spark, data_dir, "customer_master")
    return q.run_row_checks(
        df,
        "customer_master",
        [
            q.matches_format("phone", q.PHONE_PATTERN),
            q.matches_format("email", q.EMAIL_PATTERN),
            q.matches_format("tax_id", q.TAX_ID_PATTERN),
        ],
    )


CHECK_FORMAT_SQL = """
SELECT *, failed_rows = 0 AS passed FROM (
  SELECT 'format_check' AS "check", 'customer_master' AS table_name, 'phone' AS "column",
         count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\\(\\d{3}\\) \\d{3}-\\d{4}')) AS failed_rows
  FROM customer_master
  UNION ALL SELECT 'format_check', 'customer_master', 'email',
         count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]+'))
  FROM customer_master
  UNION ALL SELECT 'format_check', 'customer_master', 'tax_id',
         count(*) FILTER (WHERE tax_id IS NOT NULL AND NOT regexp_full_match(tax_id, '\\d{3}-\\d{2}-\\d{4}'))
  FROM customer_master
)
"""

# Severity of each check of the meter-channel suite; only 'error' blocks.
METER_SUITE_SEVERITY = {
    "row_count_gt_zero": "error",
    "composite_pk_not_null": "error",
    "composite_pk_unique": "warning",
    "rowid_unique": "error",
    "load_tstz_not_null": "error",
    "changetype_valid_values": "warning",
    "recorderid_fk_check": "warning",
    "physicalchannel_positive": "info",
    "etl_batch_nbr_not_null": "error",
}
METER_OBJECT = "meterhub_mv_meter_channel"


def suite_results(intervals: DataFrame, recorders: DataFrame, names: list[str]) -> DataFrame:
    """Results of the named interval checks: row checks fused into one scan,
    key and foreign-key checks as their own aggregates."""
    row_checks = {
        "row_count_gt_zero": q.RowCheck("row_count_gt_zero", "*", F.lit(False)),
        "composite_pk_not_null": q.any_null("composite_pk_not_null", INTERVAL_KEY),
        "load_tstz_not_null": q.RowCheck("load_tstz_not_null", "load_tstz", F.col("load_tstz").isNull()),
        "changetype_valid_values": q.valid_values("changetype", CHANGE_TYPES, "changetype_valid_values"),
        "physicalchannel_positive": q.positive("physicalchannel", "physicalchannel_positive"),
        "etl_batch_nbr_not_null": q.RowCheck("etl_batch_nbr_not_null", "etl_batch_nbr", F.col("etl_batch_nbr").isNull()),
    }
    frames = []
    wanted_rows = [row_checks[n] for n in names if n in row_checks and n != "row_count_gt_zero"]
    if wanted_rows:
        frames.append(q.run_row_checks(intervals, INTERVALS, wanted_rows))
    if "row_count_gt_zero" in names:
        empty = intervals.agg(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("failed_rows"))
        frames.append(q.label(empty, "row_count_gt_zero", INTERVALS, "*"))
    if "composite_pk_unique" in names:
        frames.append(q.duplicate_key_rows(intervals, list(INTERVAL_KEY), "composite_pk_unique", INTERVALS))
    if "rowid_unique" in names:
        frames.append(q.duplicate_key_rows(intervals, ["row_id"], "rowid_unique", INTERVALS))
    if "recorderid_fk_check" in names:
        frames.append(q.orphans(intervals, "recorderid", recorders, "recorderid", INTERVALS, "recorderid_fk_check"))
    return q.union_all(frames)


def declared_checks(spark: SparkSession, data_dir: str, object_id: str) -> list[str]:
    """The object's declared check names, trimmed and lowercased, once each
    (one catalog row, so this is tiny)."""
    row = (
        catalog_objects(read_table(spark, data_dir, "source_objects").filter(F.col("object_id") == object_id))
        .select("dq_checks")
        .first()
    )
    names: list[str] = []
    for raw in (row["dq_checks"] if row and row["dq_checks"] else []):
        if raw is None:
            continue
        name = raw.strip().lower()
        if name and name not in names:
            names.append(name)
    return names


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter-channel object's declared checks with severities; an
    error-level failure blocks publishing."""
    names = [n for n in declared_checks(spark, data_dir, METER_OBJECT) if n in METER_SUITE_SEVERITY]
    intervals = read_table(spark, data_dir, INTERVALS)
    recorders = read_table(spark, data_dir, "recorder_master")
    results = suite_results(intervals, recorders, names)
    severity = F.create_map(*[F.lit(x) for kv in METER_SUITE_SEVERITY.items() for x in kv])
    sev = F.element_at(severity, F.col("check"))
    return results.select(
        "check",
        sev.alias("severity"),
        "failed_rows",
        "passed",
        ((sev == "error") & (F.col("failed_rows") > 0)).alias("blocks_run"),
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and null counts and approximate distinct counts per column."""
    return profile_columns(read_table(spark, data_dir, INTERVALS))


def chunk_boundaries_approx(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Row-id ranges of about equal row counts for a parallel chunked read."""
    return chunk_bounds(read_table(spark, data_dir, INTERVALS), "row_id", n)


def blocking_checks(recorders: DataFrame, names: list[str], severity: dict[str, str] = METER_SUITE_SEVERITY):
    """A check step for the run protocol: runs the named interval checks on
    the staged rows and returns the error-level checks that failed, which
    stops the run before anything is published."""

    def check(staged: DataFrame) -> list[str]:
        wanted = [n.strip().lower() for n in names if n and n.strip().lower() in severity]
        results = suite_results(staged, recorders, wanted).collect()
        return sorted(r["check"] for r in results if severity.get(r["check"]) == "error" and r["failed_rows"] > 0)

    return check
