"""Publishing interval readings that pass their checks, and setting the others aside."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.jobs import DEFAULT_RUN_ID, DEFAULT_RUN_TS
from voltlake.jobs.metering import INTERVAL_COLUMNS, METER_OBJECT, interval_rows
from voltlake.jobs.quality import METER_SUITE_SEVERITY, suite_results
from voltlake.plans.runner import published_rows, run_to_bronze, source_identity
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake
from voltlake.sources.tables import read_table

# Columns that must be filled, by the name of the check that says so.
REQUIRED = {
    "composite_pk_not_null": ["recorderid", "physicalchannel", "interval_start"],
    "etl_batch_nbr_not_null": ["etl_batch_nbr"],
    "load_tstz_not_null": ["load_tstz"],
}
BLOCKING = [*REQUIRED, "rowid_unique"]
# Reported, but no reason to hold back a row.
REPORTED = ["composite_pk_unique", "changetype_valid_values", "physicalchannel_positive"]
COPIES_AT_ONCE = 10_000


def checked_rows(readings: DataFrame) -> DataFrame:
    """``readings`` with the blocking checks that each row fails, null if none, and its outcome.

    One copy of repeated rows passes as unique, the others fail. Copies are
    counted and then written out again in batches, so that no task has to
    hold or sort all copies of a row.
    """
    counted = readings.groupBy(*readings.columns).agg(F.count("*").alias("copies"))
    batches = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPIES_AT_ONCE))
    batched = counted.withColumn("batch", F.explode(batches))
    first = F.col("batch") * COPIES_AT_ONCE
    copies = batched.withColumn("copy", F.explode(F.sequence(first, F.least(first + COPIES_AT_ONCE, "copies") - 1)))
    empty = {name: F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False)) for name, columns in REQUIRED.items()}
    failed = F.concat_ws(",", *[F.when(hit, name) for name, hit in (empty | {"rowid_unique": F.col("copy") > 0}).items()])
    return copies.select(
        *readings.columns,
        F.when(failed == "", "published").otherwise("quarantined").alias("outcome"),
        F.when(failed != "", failed).alias("failed_checks"),
    )


def publish_checked(lake: Lake, source, readings: DataFrame, run_id: str, run_ts: datetime) -> DataFrame:
    """Publish the rows of ``readings`` that pass, and return all rows with their outcome.

    The others go to the lake's table ``quarantined_rows``, and the results of
    the milder checks to ``check_results``. The staged rows are checked once
    more; if any fail or none are left, the run fails and publishes nothing.
    """
    path = lake.state(f"checked_rows/run_id={run_id}")
    checked_rows(readings).write.parquet(path)
    checked = lake.spark.read.parquet(path)
    aside = lake.state(f"quarantined_rows/run_id={run_id}")
    checked.filter("outcome = 'quarantined'").write.parquet(aside)

    def check(staged: DataFrame) -> list[str]:
        severity = F.element_at(F.create_map(*[F.lit(x) for pair in METER_SUITE_SEVERITY.items() for x in pair]), F.col("check"))
        suite_results(staged, staged, REPORTED).withColumn("severity", severity).write.parquet(lake.state(f"check_results/run_id={run_id}"))
        return sorted(r["check"] for r in suite_results(staged, staged, BLOCKING).collect() if r["failed_rows"])

    passed = checked.filter("outcome = 'published'").select(*readings.columns)
    result = run_to_bronze(lake, source, passed, run_id, run_ts, checks=check)
    published = published_rows(lake, result, passed).withColumns({"outcome": F.lit("published"), "failed_checks": F.lit(None).cast("string")})
    return published.unionByName(lake.spark.read.schema(checked.schema).parquet(aside))


def publish_checked_intervals(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All interval readings, published or quarantined."""
    lake = Lake(spark, new_workspace(spark, "meter-checked"))
    readings = interval_rows(read_table(spark, data_dir, "meter_intervals"))
    return publish_checked(lake, source_identity(spark, data_dir, METER_OBJECT), readings, run_id, run_ts).select(*INTERVAL_COLUMNS, "outcome", "failed_checks")


PUBLISH_CHECKED_INTERVALS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY row_id) AS n FROM meter_intervals
), failed AS (
  SELECT *, nullif(concat_ws(',',
    CASE WHEN recorderid IS NULL OR physicalchannel IS NULL OR interval_start IS NULL THEN 'composite_pk_not_null' END,
    CASE WHEN etl_batch_nbr IS NULL THEN 'etl_batch_nbr_not_null' END,
    CASE WHEN load_tstz IS NULL THEN 'load_tstz_not_null' END,
    CASE WHEN n > 1 THEN 'rowid_unique' END), '') AS failed_checks FROM numbered
)
SELECT row_id, recorderid, physicalchannel, interval_start, CASE WHEN NOT isnan(interval_kwh) THEN interval_kwh END AS interval_kwh,
       status_code, changetype, load_tstz, etl_batch_nbr,
       CASE WHEN failed_checks IS NULL THEN 'published' ELSE 'quarantined' END AS outcome, failed_checks
FROM failed
"""
