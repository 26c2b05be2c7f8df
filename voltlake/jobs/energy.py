"""Metered energy per customer, and the readings missing from a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.text import strip_ws
from voltlake.operators.latest import latest_by
from voltlake.sources.tables import read_table

STEP_MINUTES = 15


def valid_readings(intervals: DataFrame) -> DataFrame:
    """The latest version of every interval, unless it is deleted or has no finite value."""
    rows = intervals.select("recorderid", "physicalchannel", "interval_start", "interval_kwh", "changetype", "load_tstz", "row_id")
    latest = latest_by(rows, ["recorderid", "physicalchannel", "interval_start"], ["load_tstz", "row_id"])
    deleted = F.coalesce(F.upper(strip_ws(F.col("changetype"))) == "D", F.lit(False))
    finite = F.col("interval_kwh").isNotNull() & ~F.isnan("interval_kwh") & (F.abs("interval_kwh") != float("inf"))
    return latest.filter(~deleted & finite)


def customer_periods(recorders: DataFrame) -> DataFrame:
    """For every recorder the periods (valid_from, valid_to) with one customer.

    The first period has no start and the last no end. Copies and versions
    that keep the customer add no period, so a recorder has as many as it had
    customers in turn.
    """
    versions = latest_by(recorders.select("recorderid", "load_tstz", "customerid"), ["recorderid", "load_tstz"], F.lit(0))
    in_time = Window.partitionBy("recorderid").orderBy("load_tstz")
    before = versions.select("*", F.lag("customerid").over(in_time).alias("before"), F.row_number().over(in_time).alias("n"))
    changes = before.filter((F.col("n") == 1) | ~F.col("customerid").eqNullSafe(F.col("before")))
    return changes.select(
        F.col("recorderid").alias("recorder"),
        "customerid",
        F.when(F.col("n") > 1, F.col("load_tstz")).alias("valid_from"),
        F.lead("load_tstz").over(in_time).alias("valid_to"),
    )


def customer_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per customer and month; readings without a known customer come under null."""
    readings = valid_readings(read_table(spark, data_dir, "meter_intervals"))
    periods = customer_periods(read_table(spark, data_dir, "recorder_master"))
    start = F.col("interval_start")
    in_force = (
        (F.col("recorderid") == F.col("recorder"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= start))
        & (F.col("valid_to").isNull() | (start < F.col("valid_to")))
    )
    month = F.trunc(F.to_date("interval_start"), "month").alias("month")
    return (
        readings.join(periods, in_force, "left")
        .groupBy("customerid", month)
        .agg(F.count("*").alias("intervals"), F.sum("interval_kwh").alias("kwh"))
    )


VALID_READINGS_CTE = """
latest AS (
  SELECT recorderid, physicalchannel, interval_start, interval_kwh, changetype, load_tstz FROM meter_intervals
  QUALIFY row_number() OVER (PARTITION BY recorderid, physicalchannel, interval_start ORDER BY load_tstz DESC, row_id DESC) = 1
), valid AS (
  SELECT * FROM latest WHERE upper(trim(coalesce(changetype, ''))) <> 'D' AND isfinite(interval_kwh)
)"""

CUSTOMER_MONTHLY_ENERGY_SQL = f"""
WITH {VALID_READINGS_CTE}, versions AS (SELECT DISTINCT recorderid, load_tstz, customerid FROM recorder_master),
owned AS (
  SELECT v.*, coalesce(
    (SELECT max_by(struct_pack(c := m.customerid), m.load_tstz) FROM versions m
     WHERE m.recorderid = v.recorderid AND m.load_tstz <= v.interval_start),
    (SELECT min_by(struct_pack(c := m.customerid), m.load_tstz) FROM versions m WHERE m.recorderid = v.recorderid)
  ).c AS customerid FROM valid v
)
SELECT customerid, date_trunc('month', interval_start)::DATE AS month, count(*) AS intervals, sum(interval_kwh) AS kwh
FROM owned GROUP BY ALL
"""


def find_gaps(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Stretches of a channel in which at least one reading is missing.

    Readings are compared inside each month first. Only the ends of gaps and
    of months are then compared across months, so no task sorts all readings
    of a busy channel.
    """
    start, step = F.col("interval_start"), F.expr(f"INTERVAL {step_minutes} MINUTES")
    channel = ["recorderid", "physicalchannel"]
    in_month = Window.partitionBy(*channel, F.trunc(F.to_date("interval_start"), "month")).orderBy("interval_start")
    near = readings.select(*channel, "interval_start", F.lag(start).over(in_month).alias("last"), F.lead(start).over(in_month).alias("next"))
    ends = near.filter(F.col("last").isNull() | F.col("next").isNull() | (F.col("next") >= start + 2 * step))
    following = F.coalesce("next", F.lead(start).over(Window.partitionBy(*channel).orderBy("interval_start")))
    gaps = ends.withColumn("gap_end", following).filter(F.col("gap_end") >= start + 2 * step).withColumn("gap_start", start + step)
    seconds = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.select(*channel, "gap_start", "gap_end", F.floor(seconds / (step_minutes * 60_000_000)).alias("missing_intervals"))


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing readings of every channel; readings dated over a day after their load are ignored."""
    readings = valid_readings(read_table(spark, data_dir, "meter_intervals"))
    return find_gaps(readings.filter(F.col("interval_start") <= F.col("load_tstz") + F.expr("INTERVAL 1 DAY")))


INTERVAL_GAPS_SQL = f"""
WITH {VALID_READINGS_CTE}, pairs AS (
  SELECT recorderid, physicalchannel, interval_start + INTERVAL 15 MINUTE AS gap_start,
         lead(interval_start) OVER (PARTITION BY recorderid, physicalchannel ORDER BY interval_start) AS gap_end
  FROM valid WHERE interval_start <= load_tstz + INTERVAL 1 DAY
)
SELECT recorderid, physicalchannel, gap_start, gap_end,
       floor((epoch_us(gap_end) - epoch_us(gap_start)) / 900000000)::BIGINT AS missing_intervals
FROM pairs WHERE gap_end >= gap_start + INTERVAL 15 MINUTE
"""
