"""JSON shaping on made-up payloads: time series, records and flattening."""

import json

from voltlake.jobs import api

PAGES = ("object_id string, request_id long, page_no int, payload string, page_id long, param_set_name string, "
         "param_set_path string, request_url string")


def test_weather_rows_index_hourly_and_look_up_daily_by_date(spark):
    # A made-up forecast document with a short rain array and a missing day.
    doc = {
        "latitude": 40.5, "longitude": -80.25, "elevation": 300, "timezone": "GMT",
        "hourly": {
            "time": ["2026-05-01T00:00", "2026-05-01T01:00", "2026-05-02T00:00"],
            "temperature_2m": [10.5, 11.0, 12.5],
            "relative_humidity_2m": [50, 51, 52],
            "rain": [0.0],
            "wind_speed_10m": [3.0, 4.0, 5.0],
        },
        "daily": {"time": ["2026-05-02"], "shortwave_radiation_sum": [7.5]},
    }
    pages = spark.createDataFrame([("wx", 1, 1, json.dumps(doc), 1, "set_a", "p/a.csv", "u"),
                                   ("wx", 2, 1, "<html>oops</html>", 2, "set_a", "p/a.csv", "u2")], PAGES)
    got = sorted(api.weather_rows(pages).collect(), key=lambda r: r.time)
    assert [r.time for r in got] == ["2026-05-01T00:00", "2026-05-01T01:00", "2026-05-02T00:00"]
    assert [r.rain for r in got] == [0.0, None, None]
    assert [r.shortwave_radiation_sum for r in got] == [None, None, 7.5]
    assert [r.relative_humidity_2m for r in got] == [50, 51, 52]
    assert all(r.latitude == 40.5 and r.elevation == 300 and r._parameter_set_name == "set_a" for r in got)


def test_records_skip_non_objects_and_flatten_unmodeled_fields(spark):
    # Made-up pages: a list with a scalar item, a lone object and broken JSON.
    payloads = [
        {"items": [{"zone": "A", "mw": "n/a", "revisionNote": {"reasonCode": "R1"}, "tags": [1]}, 7]},
        {"items": {"zone": "B", "mw": 12.5}},
    ]
    rows = [("o", i, 1, json.dumps(p), i, None, None, "u") for i, p in enumerate(payloads)]
    rows.append(("o", 9, 1, '{"items": [', 9, None, None, "u"))
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.zone: r for r in api.offset_records(pages).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].mw is None and got["B"].mw == 12.5
    assert got["A"].revision_note_reason_code == "R1" and got["B"].revision_note_reason_code is None
    assert "tags" not in api.offset_records(pages).columns
