"""Column-name rules, lenient casts and credential redaction."""

from datetime import date, datetime
from pyspark.sql import functions as F

from voltlake.functions import casts


def _one(spark, value, fn, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(fn(F.col("v")).alias("r")).first()["r"]


def test_whole_numbers(spark):
    for value, expected in [("2", 2), ("2.0", 2), ("1e3", 1000), (" 7 ", 7), ("1.5", None), ("x", None), ("", None), (None, None)]:
        assert _one(spark, value, casts.to_long) == expected


def test_doubles_drop_nan_and_bad_text(spark):
    for value, expected in [("1.25", 1.25), ("NaN", None), ("n/a", None), ("", None)]:
        assert _one(spark, value, casts.to_double) == expected


def test_timestamps_parse_each_value_alone(spark):
    cases = [
        ("2026-05-10T08:49:48Z", datetime(2026, 5, 10, 8, 49, 48)),
        ("2026-05-10T08:49:48", datetime(2026, 5, 10, 8, 49, 48)),
        ("2026-05-10T08:49Z", datetime(2026, 5, 10, 8, 49)),
        ("2026-05-10 08:49:48", datetime(2026, 5, 10, 8, 49, 48)),
        ("7/6/2026 9:33:37 PM", datetime(2026, 7, 6, 21, 33, 37)),
        ("12/31/2026 12:00:00 AM", datetime(2026, 12, 31, 0, 0)),
        ("2026-05-10", None),
        ("yesterday", None),
        ("", None),
    ]
    for value, expected in cases:
        assert _one(spark, value, casts.to_timestamp_utc) == expected, value


def test_dates_take_two_layouts(spark):
    for value, expected in [("2026-04-17", date(2026, 4, 17)), ("05/30/2026", date(2026, 5, 30)),
                            ("2026-02-30", None), ("30/05/2026", None), ("", None)]:
        assert _one(spark, value, casts.to_date_lenient) == expected, value
