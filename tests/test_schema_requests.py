"""Schema application on extracted frames and request planning."""

from datetime import date

import pytest

from voltlake.operators.requests import RuntimeValue, render_requests, resolve_runtime_values


@pytest.fixture(scope="module")
def extract(spark):
    # Made-up database extract with untidy names and text values.
    rows = [("007", "Ann", "2026-01-02T03:04:05Z", "1.0", "x"), ("8", None, "bad", "2.5", "y")]
    return spark.createDataFrame(rows, "`Customer ID` string, `Customer-Name` string, `Updated TS` string, `Qty` string, extra string")


def test_requests_fail_without_required_values(spark):
    # Made-up station contexts.
    contexts = spark.createDataFrame([("ST1", "40.1"), ("ST2", "")], "station string, lat string")
    values = [RuntimeValue("lat", "parameter_set_value", "lat", required=True), RuntimeValue("day", "days_ahead", offset_days=2),
              RuntimeValue("fmt", "static", "json")]
    rendered = render_requests(resolve_runtime_values(contexts, values, date(2026, 7, 1)), "https://x.invalid/{fmt}",
                               [("lat", "{lat}"), ("day", "{day}")]).orderBy("station").collect()
    assert rendered[0].url == "https://x.invalid/json?lat=40.1&day=2026-07-03" and rendered[0].status == "ready"
    assert rendered[1].url is None and rendered[1].status == "failed"
