"""API jobs: shaping landed response pages into bronze rows, paging and
retry audits, schema discovery, and request planning from parameter sets."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.casts import to_timestamp_us, to_timestamp_utc
from voltlake.functions.text import strip_ws
from voltlake.jobs import DEFAULT_RUN_ID, DEFAULT_RUN_TS
from voltlake.operators import api_pages as ap
from voltlake.operators import json_shape as js
from voltlake.operators.requests import RuntimeValue, render_requests, resolve_runtime_values, typed_parameters
from voltlake.plans.runner import published_rows, run_to_bronze, source_identity
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, with_lineage
from voltlake.sources.tables import read_table

OFFSET_OBJECT = "gridops_east_hourly_load"
NUMBERED_OBJECT = "gridops_central_load_forecast"
WEATHER_OBJECT = "skycast_wx_weather_forecast"
LINKED_OBJECT = "outage_links_outage_events"
# Unmodeled fields each object's runs always carry (null when absent).
OFFSET_EXTRA = ["revision_note_reason_code"]
NUMBERED_EXTRA = [
    "time_interval_resolution", "time_interval_start", "time_interval_end", "time_interval_value", "load",
    "market_day_day_type", "market_day_season_code",
]
RECORD_PATHS = {OFFSET_OBJECT: "$.items", NUMBERED_OBJECT: "$.data", LINKED_OBJECT: "$.records"}


def _pages(spark: SparkSession, data_dir: str, object_id: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages").filter(F.col("object_id") == object_id)


def _text(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "string")


def _flatten(records: DataFrame, declared: list[tuple[str, Column]], expected: list[str]) -> list[Column]:
    """Declared columns, then every other leaf as text under its flattened
    name. ``expected`` names come first and are null when absent."""
    flat = js.flat_columns(F.col("record"), js.discover_leaves(records, "record"), expected)
    names = {name for name, _ in declared}
    return [value.alias(name) for name, value in declared] + [value.alias(name) for name, value in flat.items() if name not in names]


def _land(spark: SparkSession, data_dir: str, object_id: str, rows: DataFrame, lake: Lake, run_id: str, run_ts: datetime) -> DataFrame:
    source = source_identity(spark, data_dir, object_id)
    shaped = with_lineage(rows, source, run_id, run_ts)
    result = run_to_bronze(lake, source, shaped, run_id, run_ts)
    return published_rows(lake, result, shaped)


def _quarantine(lake: Lake, good: DataFrame) -> None:
    """Pages whose body is not JSON, kept aside with their page id."""
    bad = good.filter(js.parse_payload(F.col("payload")).isNull()).select(
        "object_id", "request_id", "page_no", "page_id", F.lit("not valid JSON").alias("reason")
    )
    bad.write.mode("append").parquet(lake.state("quarantine_pages"))


def _report_failed(lake: Lake, pages: DataFrame) -> None:
    ap.failed_requests(pages).write.mode("append").parquet(lake.state("failed_requests"))


def ingest_api_offset_pages(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Offset-paged hourly load pages shaped into typed rows, unmodeled
    nested fields flattened."""
    lake = Lake(spark, new_workspace(spark, "api-offset"))
    pages = _pages(spark, data_dir, OFFSET_OBJECT)
    good = ap.good_pages(pages)
    _quarantine(lake, good)
    _report_failed(lake, pages)
    rows = offset_records(good)
    return _land(spark, data_dir, OFFSET_OBJECT, rows, lake, run_id, run_ts)


def offset_records(good: DataFrame) -> DataFrame:
    records = js.materialize(
        js.explode_records(good.withColumn("v", js.parse_payload(F.col("payload"))), "v", "$.items", ["page_id"])
    )
    r = F.col("record")
    declared = [
        ("datetime_beginning_utc", to_timestamp_utc(_text(r, "$.datetime_beginning_utc"))),
        ("datetime_beginning_ept", to_timestamp_utc(_text(r, "$.datetime_beginning_ept"))),
        ("nerc_region", _text(r, "$.nerc_region")),
        ("mkt_region", _text(r, "$.mkt_region")),
        ("zone", _text(r, "$.zone")),
        ("load_area", _text(r, "$.load_area")),
        ("mw", F.try_variant_get(r, "$.mw", "double")),
        ("is_verified", F.try_variant_get(r, "$.is_verified", "boolean")),
    ]
    return records.select(*_flatten(records, declared, OFFSET_EXTRA))


def ingest_api_nested_records(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Numbered-page forecast records: declared nested paths plus every leaf
    flattened; pages after the first empty page are ignored."""
    lake = Lake(spark, new_workspace(spark, "api-nested"))
    pages = _pages(spark, data_dir, NUMBERED_OBJECT)
    good = ap.good_pages(pages, finished_only=False)
    _quarantine(lake, good)
    _report_failed(lake, pages)
    rows = nested_rows(good)
    return _land(spark, data_dir, NUMBERED_OBJECT, rows, lake, run_id, run_ts)


def nested_rows(good: DataFrame) -> DataFrame:
    """Forecast records of the pages up to each request's first empty page."""
    v = js.parse_payload(F.col("payload"))
    # A page without a readable payload doesn't end the request; an empty list does.
    data = F.try_variant_get(v, "$.data", "array<variant>")
    empty = data.isNotNull() & (F.size(data) == 0)
    first_empty = good.filter(empty).groupBy("request_id").agg(F.min("page_no").alias("first_empty"))
    kept = good.join(first_empty, "request_id", "left").filter(
        F.col("first_empty").isNull() | (F.col("page_no") <= F.col("first_empty"))
    )
    records = js.materialize(js.explode_records(kept.withColumn("v", v), "v", "$.data", ["page_id"]))
    r = F.col("record")
    declared = [
        ("resolution", _text(r, "$.timeInterval.resolution")),
        ("start", to_timestamp_us(_text(r, "$.timeInterval.start"))),
        ("end", to_timestamp_us(_text(r, "$.timeInterval.end"))),
        ("interval_value", _text(r, "$.timeInterval.value")),
        ("local_resource_zone", _text(r, "$.localResourceZone")),
        ("load_mw", F.try_variant_get(r, "$.load", "double")),
    ]
    return records.select(*_flatten(records, declared, NUMBERED_EXTRA))


# Hourly and daily variables requested from the forecast API, in request order.
WEATHER_HOURLY = [("temperature_2m", "double"), ("relative_humidity_2m", "bigint"), ("rain", "double"), ("wind_speed_10m", "double")]
WEATHER_DAILY = [("shortwave_radiation_sum", "double")]


def weather_rows(good: DataFrame) -> DataFrame:
    """One row per hourly time step with station scalars and the daily
    values of the step's date. Arrays are pulled out of each document once,
    before the time steps are exploded."""
    v = js.parse_payload(F.col("payload"))
    docs = good.select("param_set_name", "param_set_path", v.alias("v")).filter(F.col("v").isNotNull())
    doc = F.col("v")
    arrays = docs.select(
        "param_set_name",
        "param_set_path",
        F.try_variant_get(doc, "$.hourly.time", "array<string>").alias("__times"),
        F.try_variant_get(doc, "$.daily.time", "array<string>").alias("__days"),
        *[F.try_variant_get(doc, f"$.hourly.{n}", f"array<{k}>").alias(f"__h_{n}") for n, k in WEATHER_HOURLY],
        *[F.try_variant_get(doc, f"$.daily.{n}", f"array<{k}>").alias(f"__d_{n}") for n, k in WEATHER_DAILY],
        F.try_variant_get(doc, "$.latitude", "double").alias("latitude"),
        F.try_variant_get(doc, "$.longitude", "double").alias("longitude"),
        F.try_variant_get(doc, "$.elevation", "bigint").alias("elevation"),
        F.try_variant_get(doc, "$.timezone", "string").alias("timezone"),
    )
    steps = arrays.select("*", F.posexplode("__times").alias("i", "time"))
    daily_time = F.substring_index(F.col("time"), "T", 1)
    day_pos = F.array_position(F.col("__days"), daily_time)
    cols = [
        to_timestamp_utc(F.col("time")).alias("forecast_time"),
        F.col("time"),
        daily_time.alias("daily_time"),
    ]
    cols += [F.get(F.col(f"__h_{n}"), F.col("i")).alias(n) for n, _ in WEATHER_HOURLY]
    cols += [F.when(day_pos > 0, F.get(F.col(f"__d_{n}"), (day_pos - 1).cast("int"))).alias(n) for n, _ in WEATHER_DAILY]
    cols += [
        "latitude",
        "longitude",
        "elevation",
        "timezone",
        F.col("param_set_name").alias("_parameter_set_name"),
        F.col("param_set_path").alias("_parameter_set_path"),
    ]
    return steps.select(*cols)


def ingest_weather_timeseries(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Weather forecast documents unnested into hourly rows."""
    lake = Lake(spark, new_workspace(spark, "api-weather"))
    pages = _pages(spark, data_dir, WEATHER_OBJECT)
    good = ap.good_pages(pages, finished_only=False)
    _quarantine(lake, good)
    return _land(spark, data_dir, WEATHER_OBJECT, weather_rows(good), lake, run_id, run_ts)


def outage_fields(record: Column) -> list[Column]:
    """The columns of an outage record."""
    return [
        _text(record, "$.outageId").alias("outage_id"),
        _text(record, "$.feederId").alias("feeder_id"),
        to_timestamp_utc(_text(record, "$.startedAt")).alias("started_at"),
        to_timestamp_utc(_text(record, "$.restoredAt")).alias("restored_at"),
        F.try_variant_get(record, "$.customersOut", "bigint").alias("customers_out"),
        _text(record, "$.cause.code").alias("cause_code"),
    ]


def linked_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the pages reached by following next links, and the
    requests whose chain broke at a link with no landed page."""
    ok = pages.filter(F.col("http_status") == 200)
    pick = F.struct("page_id", "payload")
    landed = (
        ok.groupBy("request_id", "request_url")
        .agg(F.max_by(pick, F.struct("attempt", F.col("page_id") * -1)).alias("__p"))
        .select("request_id", "request_url", "__p.*")
    )
    reached = ap.follow_links(landed)
    since = (
        landed.filter(F.col("request_url").contains("since="))
        .groupBy("request_id")
        .agg(F.min(ap.url_param(F.col("request_url"), "since")).alias("since"))
    )
    chain = landed.join(reached.select("page_id"), "page_id", "left_semi").join(since, "request_id", "left")
    records = js.explode_records(chain.withColumn("v", js.parse_payload(F.col("payload"))), "v", "$.records", ["request_id", "since"])
    rows = records.select("request_id", *outage_fields(F.col("record")), "since")
    broken = reached.filter("broken").select("request_id", "page_id")
    return rows, broken


def ingest_linked_pages(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Outage records of the pages reachable through next links."""
    lake = Lake(spark, new_workspace(spark, "api-linked"))
    rows, broken = linked_records(_pages(spark, data_dir, LINKED_OBJECT))
    broken.write.mode("append").parquet(lake.state("broken_chains"))
    return _land(spark, data_dir, LINKED_OBJECT, rows, lake, run_id, run_ts)


def final_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: pages, retries, outcome and retry-policy breaches."""
    return ap.fetch_summary(read_table(spark, data_dir, "api_pages"))


def numbered_page_stops(spark: SparkSession, data_dir: str, max_pages: int = 1000) -> DataFrame:
    """The numbered-paging stop rule applied to landed forecast pages."""
    return ap.numbered_stops(ap.final_attempts(_pages(spark, data_dir, NUMBERED_OBJECT)), "$.data", max_pages)


def offset_page_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset-paging stop rule applied to landed hourly load pages."""
    return ap.offset_stops(ap.final_attempts(_pages(spark, data_dir, OFFSET_OBJECT)), "$.items")


def discover_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf field of the record payloads per API object: JSON type,
    column name and how many records hold a value."""
    pages = read_table(spark, data_dir, "api_pages").filter(
        (F.col("http_status") == 200) & F.col("object_id").isin(*RECORD_PATHS)
    )
    distinct_pages = pages.dropDuplicates(["object_id", "request_id", "page_no", "request_url", "attempt", "payload"])
    frames = []
    for object_id, path in RECORD_PATHS.items():
        subset = distinct_pages.filter(F.col("object_id") == object_id)
        records = js.materialize(
            js.explode_records(subset.withColumn("v", js.parse_payload(F.col("payload"))), "v", path, ["object_id"])
        )
        leaves = js.discover_leaves(records, "record")
        if not leaves:
            continue
        counts = records.agg(
            *[F.count_if(js.leaf_value(F.col("record"), leaf).isNotNull()).alias(f"c{i}") for i, leaf in enumerate(leaves)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(".".join(leaf.path)).alias("field_path"),
                    F.lit(js.flat_name(leaf.path)).alias("column_name"),
                    F.lit(leaf.json_type).alias("json_type"),
                    F.col(f"c{i}").alias("records_with_field"),
                )
                for i, leaf in enumerate(leaves)
            ]
        )
        frames.append(counts.select(F.lit(object_id).alias("object_id"), F.explode(rows).alias("f")).select("object_id", "f.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _clean(col: Column) -> Column:
    """Trimmed text with a leading byte-order mark removed."""
    return strip_ws(F.regexp_replace(col, "^\ufeff", ""))


def parameter_contexts(station_sets: DataFrame) -> DataFrame:
    """One request context per parameter-set row (sets are concatenated)."""
    lat = _clean(F.col("val_lat")).try_cast("double")
    lon = _clean(F.col("val_lon")).try_cast("double")
    grouping = _clean(F.col("cat_grouping"))
    return station_sets.select(
        F.col("set_name").alias("_parameter_set_name"),
        F.col("set_path").alias("_parameter_set_path"),
        "row_no",
        _clean(F.col("id_station")).alias("station_id"),
        _clean(F.col("cat_lrz")).alias("lrz"),
        _clean(F.col("cat_place")).alias("place"),
        _clean(F.col("cat_state")).alias("state"),
        F.when(grouping != "", grouping).alias("grouping"),
        F.when(~F.isnan(lat), lat).alias("latitude"),
        F.when(~F.isnan(lon), lon).alias("longitude"),
        (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)).alias("ok"),
        _clean(F.col("val_lat")).alias("__lat_text"),
        _clean(F.col("val_lon")).alias("__lon_text"),
    )


def expand_parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station parameter-set rows as request contexts, failing those that
    lack required coordinates."""
    return parameter_contexts(read_table(spark, data_dir, "station_sets")).drop("__lat_text", "__lon_text")


EXPAND_PARAMETER_SETS_SQL = """
WITH s AS (
  SELECT set_name, set_path, row_no,
         regexp_replace(regexp_replace(id_station, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS station_id,
         regexp_replace(regexp_replace(cat_lrz, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS lrz,
         regexp_replace(regexp_replace(cat_place, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS place,
         regexp_replace(regexp_replace(cat_state, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS state,
         regexp_replace(regexp_replace(cat_grouping, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS grouping,
         TRY_CAST(regexp_replace(regexp_replace(val_lat, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS latitude,
         TRY_CAST(regexp_replace(regexp_replace(val_lon, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS longitude
  FROM station_sets
)
SELECT set_name AS _parameter_set_name, set_path AS _parameter_set_path, row_no, station_id, lrz, place, state,
       nullif(grouping, '') AS grouping,
       CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
       CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS ok
FROM s
"""

FORECAST_ENDPOINT = "https://api.skycast.invalid/v1/forecast"
FORECAST_QUERY = "daily=shortwave_radiation_sum&hourly=temperature_2m,relative_humidity_2m,rain,wind_speed_10m"
FORECAST_DAYS_AHEAD = 15
DEFAULT_RUN_DATE = date(2026, 7, 1)
# Runtime values of the forecast request: coordinates from the station's
# parameter-set row, dates from the run date.
FORECAST_VALUES = [
    RuntimeValue("latitude", "parameter_set_value", "__lat_text", required=True),
    RuntimeValue("longitude", "parameter_set_value", "__lon_text", required=True),
    RuntimeValue("start_date", "current_date"),
    RuntimeValue("end_date", "days_ahead", offset_days=FORECAST_DAYS_AHEAD),
]
FORECAST_REQUEST = [
    ("latitude", "{latitude}"),
    ("longitude", "{longitude}"),
    ("daily", "shortwave_radiation_sum"),
    ("hourly", "temperature_2m,relative_humidity_2m,rain,wind_speed_10m"),
    ("start_date", "{start_date}"),
    ("end_date", "{end_date}"),
]


def render_station_requests(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """One forecast request URL per station context for the run date;
    contexts without valid coordinates are refused."""
    contexts = parameter_contexts(read_table(spark, data_dir, "station_sets"))
    valued = resolve_runtime_values(contexts, FORECAST_VALUES, run_date).withColumn(
        "runtime_ok", F.col("runtime_ok") & F.col("ok")
    )
    rendered = render_requests(valued, FORECAST_ENDPOINT, FORECAST_REQUEST)
    return rendered.select(
        "_parameter_set_name",
        "row_no",
        F.col("runtime_start_date").alias("start_date"),
        F.col("runtime_end_date").alias("end_date"),
        "url",
        "status",
    )


_CLEAN = "regexp_replace(regexp_replace({c}, '^\\x{{FEFF}}', ''), '^\\s+|\\s+$', '', 'g')"

RENDER_STATION_REQUESTS_SQL = f"""
WITH s AS (
  SELECT set_name, row_no, {_CLEAN.format(c="val_lat")} AS lat_text, {_CLEAN.format(c="val_lon")} AS lon_text
  FROM station_sets
), c AS (
  SELECT *, TRY_CAST(lat_text AS DOUBLE) AS lat, TRY_CAST(lon_text AS DOUBLE) AS lon FROM s
)
SELECT set_name AS _parameter_set_name, row_no, '2026-07-01' AS start_date, '2026-07-16' AS end_date,
       CASE WHEN coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon), false)
            THEN '{FORECAST_ENDPOINT}?latitude=' || lat_text || '&longitude=' || lon_text ||
                 '&{FORECAST_QUERY}&start_date=2026-07-01&end_date=2026-07-16' END AS url,
       CASE WHEN coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon), false)
            THEN 'ready' ELSE 'failed' END AS status
FROM c
"""

FINAL_FETCH_ATTEMPTS_SQL = """
WITH a AS (
  SELECT DISTINCT object_id, request_id, attempt, page_no, requested_at, http_status, request_url,
         param_set_name, param_set_path, payload
  FROM api_pages
), p AS (
  SELECT object_id, request_id, page_no, request_url, arg_max(http_status, attempt) AS final_status,
         count(*) AS attempt_rows, count(DISTINCT attempt) AS n_attempts, max(attempt) AS last_attempt,
         min(attempt) FILTER (WHERE http_status IN (400, 401, 403, 404)) AS first_fatal
  FROM a GROUP BY object_id, request_id, page_no, request_url
)
SELECT request_id, max(object_id) AS object_id, count(*) AS pages,
       count(*) FILTER (WHERE final_status = 200) AS pages_ok, sum(attempt_rows)::BIGINT AS attempts,
       CASE WHEN count(*) FILTER (WHERE final_status <> 200) = 0 THEN 'ok' ELSE 'failed' END AS outcome,
       min(final_status) FILTER (WHERE final_status <> 200) AS final_error_status,
       coalesce(bool_or(coalesce(last_attempt > first_fatal, false) OR n_attempts > 4), false) AS policy_breach
FROM p GROUP BY request_id
"""


# Parameters of the typed forecast request. Dates stay text in their format.
TYPED_VALUES = [
    RuntimeValue("latitude", "parameter_set_value", "val_lat", required=True, kind="float"),
    RuntimeValue("longitude", "parameter_set_value", "val_lon", required=True, kind="float"),
    RuntimeValue("station", "parameter_set_value", "id_station"),
    RuntimeValue("forecast_days", "static", "16", kind="integer"),
    RuntimeValue("include_current", "static", " Yes ", kind="boolean"),
    RuntimeValue("start_date", "current_date", kind="date"),
    RuntimeValue("end_date", "current_date", offset_days=15, date_format="MM/dd/yyyy", kind="date"),
    RuntimeValue("previous_day", "yesterday", kind="date"),
    RuntimeValue("archive_day", "yesterday", offset_days=-3, kind="date"),
]


def render_typed_requests(spark: SparkSession, data_dir: str, run_date: date = date(2026, 6, 30)) -> DataFrame:
    """The request parameters of every station in their declared types."""
    rows = typed_parameters(read_table(spark, data_dir, "station_sets"), TYPED_VALUES, run_date)
    return rows.select("set_name", "row_no", *[v.name for v in TYPED_VALUES], "status")


RENDER_TYPED_REQUESTS_SQL = """
WITH s AS (
  SELECT set_name, row_no, nullif(regexp_replace(id_station, '^\\s+|\\s+$', '', 'g'), '') AS station,
         TRY_CAST(trim(val_lat) AS DOUBLE) AS lat, TRY_CAST(trim(val_lon) AS DOUBLE) AS lon FROM station_sets
), v AS (
  SELECT *, CASE WHEN isfinite(lat) THEN lat END AS latitude, CASE WHEN isfinite(lon) THEN lon END AS longitude FROM s
)
SELECT set_name, row_no, latitude, longitude, station, 16::BIGINT AS forecast_days, true AS include_current,
       '2026-06-30' AS start_date, '07/15/2026' AS end_date, '2026-06-29' AS previous_day, '2026-06-27' AS archive_day,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'failed' ELSE 'ready' END AS status
FROM v
"""
