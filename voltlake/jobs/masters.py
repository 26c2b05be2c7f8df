"""Views over the versioned metering extracts: current master versions and
daily readings from the latest version of each interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.tables import read_table


def recorder_master_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every recorder from the versioned master extract:
    its row with the latest load_tstz (versions that are exact repeats are
    one row)."""
    from voltlake.operators.latest import latest_by

    return latest_by(read_table(spark, data_dir, "recorder_master"), ["recorderid"], "load_tstz")


RECORDER_MASTER_CURRENT_SQL = """
SELECT recorderid, customerid, meter_sdp_id, meter_type_id, channel_count, install_date, active_flag, time_zone, load_tstz
FROM recorder_master
QUALIFY row_number() OVER (PARTITION BY recorderid ORDER BY load_tstz DESC) = 1
"""


def customer_master_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every customer: the row with the latest load_tstz."""
    from voltlake.operators.latest import latest_by

    return latest_by(read_table(spark, data_dir, "customer_master"), ["customerid"], "load_tstz")


CUSTOMER_MASTER_CURRENT_SQL = """
SELECT customerid, name, addr1, addr2, contact, phone, email, account_number, tax_id, load_tstz
FROM customer_master
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY load_tstz DESC) = 1
"""


def interval_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per recorder and channel from the latest version of each
    interval (later versions replace earlier ones; deleted intervals and
    null or NaN readings do not count)."""
    from voltlake.operators.latest import latest_by

    rows = read_table(spark, data_dir, "meter_intervals").select(
        "recorderid", "physicalchannel", "interval_start", "interval_kwh", "changetype", "load_tstz", "row_id"
    )
    latest = latest_by(rows, ["recorderid", "physicalchannel", "interval_start"], ["load_tstz", "row_id"])
    live = latest.filter((F.col("changetype") != "D") | F.col("changetype").isNull())
    kwh = F.when(~F.isnan("interval_kwh"), F.col("interval_kwh"))
    return live.groupBy("recorderid", "physicalchannel", F.to_date("interval_start").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(kwh).alias("intervals_with_kwh"),
        F.round(F.sum(kwh), 6).alias("kwh_total"),
    )


INTERVAL_DAILY_READINGS_SQL = """
WITH latest AS (
  SELECT * FROM meter_intervals
  QUALIFY row_number() OVER (PARTITION BY recorderid, physicalchannel, interval_start ORDER BY load_tstz DESC, row_id DESC) = 1
), live AS (
  SELECT *, CASE WHEN NOT isnan(interval_kwh) THEN interval_kwh END AS kwh FROM latest
  WHERE changetype <> 'D' OR changetype IS NULL
)
SELECT recorderid, physicalchannel, CAST(interval_start AS DATE) AS reading_date, count(*) AS intervals,
       count(kwh) AS intervals_with_kwh, round(sum(kwh), 6) AS kwh_total
FROM live GROUP BY recorderid, physicalchannel, CAST(interval_start AS DATE)
"""

