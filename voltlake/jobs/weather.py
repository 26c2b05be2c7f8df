"""Weather documents with all of their fields, and weather beside the metered load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.casts import to_timestamp_utc
from voltlake.functions.text import python_dedupe
from voltlake.jobs.api import OFFSET_OBJECT, WEATHER_HOURLY, WEATHER_OBJECT
from voltlake.operators import api_pages as ap
from voltlake.operators import json_shape as js
from voltlake.operators.latest import latest_by
from voltlake.sources.tables import read_table

# Hourly lists and document values that are always columns, null where absent.
HOURLY = ["time", *[name for name, _ in WEATHER_HOURLY]]
DOCUMENT = {"latitude": "double", "longitude": "double", "elevation": "double", "timezone": "string", "timezone_abbreviation": "string"}
DECLARED = ["dt_as_of", "tm_start", "val_latitude", "val_longitude", "val_temperature_2m"]


def good_documents(spark: SparkSession, data_dir: str, object_id: str, finished_only: bool) -> DataFrame:
    """The pages of an API object that count, with their payload parsed as ``v``."""
    pages = read_table(spark, data_dir, "api_pages").filter(F.col("object_id") == object_id)
    good = ap.good_pages(pages, finished_only=finished_only)
    return good.withColumn("v", js.parse_payload(F.col("payload"))).drop("payload").filter("v is not null")


def hourly_lists(docs: DataFrame) -> dict[str, str]:
    """Every name under ``hourly`` that holds a list in any document, with the type of its items."""
    fields = docs.select(F.explode(F.try_variant_get("v", "$.hourly", "map<string,variant>")).alias("name", "value"))
    lists = fields.filter(F.schema_of_variant("value").startswith("ARRAY"))
    found = lists.groupBy("name").agg(F.schema_of_variant_agg("value").alias("kind")).collect()
    numeric = {r["name"]: r["kind"][len("ARRAY<") :].split("(")[0].rstrip(">") in js.NUMBER_TYPES for r in found}
    known = {"time": "string", **{name: "double" for name, _ in WEATHER_HOURLY}}
    return known | {name: "double" if numeric[name] else "string" for name in sorted(numeric) if name not in known}


def hours_with_all_fields(docs: DataFrame) -> DataFrame:
    """One row per hour of each document (v, param_set_name, param_set_path).

    Declared columns come first, then every hourly list by position and the
    document's own values, each under its name in snake case.
    """
    lists = hourly_lists(docs)
    arrays = docs.select(
        "param_set_name",
        "param_set_path",
        *[F.try_variant_get("v", js.variant_path(("hourly", n)), f"array<{kind}>").alias(f"list_{i}") for i, (n, kind) in enumerate(lists.items())],
        *[F.try_variant_get("v", f"$.{n}", kind).alias(f"doc_{n}") for n, kind in DOCUMENT.items()],
    )
    hours = arrays.select("*", F.posexplode("list_0").alias("hour_no", "hour"))
    at = {name: F.get(F.col(f"list_{i}"), F.col("hour_no")) for i, name in enumerate(lists)}
    declared = [F.to_date(F.try_to_timestamp(F.substring("hour", 1, 10), F.lit("yyyy-MM-dd"))), to_timestamp_utc(F.col("hour"))]
    declared += [F.col("doc_latitude"), F.col("doc_longitude"), at["temperature_2m"]]
    values = [*declared, *at.values(), *[F.col(f"doc_{n}") for n in DOCUMENT], F.col("param_set_name"), F.col("param_set_path")]
    names = [*DECLARED, *[js.flat_name((n,)) for n in [*lists, *DOCUMENT]], "_parameter_set_name", "_parameter_set_path"]
    return hours.select(*[v.alias(n) for v, n in zip(values, python_dedupe(names), strict=True)])


def timeseries_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather with every field that the documents hold, declared or not."""
    return hours_with_all_fields(good_documents(spark, data_dir, WEATHER_OBJECT, finished_only=False))


TIMESERIES_EXTRAS_SQL = """
WITH good AS (
  SELECT * FROM api_pages WHERE object_id = 'skycast_wx_weather_forecast' AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY attempt DESC, page_id) = 1
), docs AS (
  SELECT param_set_name, param_set_path, payload::JSON AS v FROM good WHERE json_valid(payload)
), hours AS (
  SELECT *, unnest(range(json_array_length(v, '$.hourly.time')::BIGINT)) AS i FROM docs
), fields AS (
  SELECT *, v ->> ('$.hourly.time[' || i || ']') AS "time" FROM hours
)
SELECT TRY_CAST(left("time", 10) AS DATE) AS dt_as_of, TRY_CAST("time" || ':00Z' AS TIMESTAMPTZ) AS tm_start,
       (v ->> '$.latitude')::DOUBLE AS val_latitude, (v ->> '$.longitude')::DOUBLE AS val_longitude,
       (v ->> ('$.hourly.temperature_2m[' || i || ']'))::DOUBLE AS val_temperature_2m, "time",
       (v ->> ('$.hourly.temperature_2m[' || i || ']'))::DOUBLE AS temperature_2m,
       (v ->> ('$.hourly.relative_humidity_2m[' || i || ']'))::DOUBLE AS relative_humidity_2m,
       (v ->> ('$.hourly.rain[' || i || ']'))::DOUBLE AS rain,
       (v ->> ('$.hourly.wind_speed_10m[' || i || ']'))::DOUBLE AS wind_speed_10m,
       (v ->> '$.latitude')::DOUBLE AS latitude, (v ->> '$.longitude')::DOUBLE AS longitude,
       (v ->> '$.elevation')::DOUBLE AS elevation, v ->> '$.timezone' AS timezone,
       v ->> '$.timezone_abbreviation' AS timezone_abbreviation,
       param_set_name AS _parameter_set_name, param_set_path AS _parameter_set_path
FROM fields
"""


def hourly_load(docs: DataFrame) -> DataFrame:
    """Load areas and their summed load for each hour; of repeated records the newest page's counts."""
    records = js.explode_records(docs, "v", "$.items", ["page_id", "requested_at"])
    area = F.try_variant_get("record", "$.load_area", "string")
    hour = to_timestamp_utc(F.try_variant_get("record", "$.datetime_beginning_utc", "string"))
    named = records.select(area.alias("load_area"), hour.alias("hour_utc"), F.try_variant_get("record", "$.mw", "double").alias("mw"), "requested_at", "page_id", "record_pos")
    known = named.filter("load_area is not null and hour_utc is not null")
    newest = latest_by(known, ["load_area", "hour_utc"], ["requested_at", "page_id", "record_pos"])
    return newest.groupBy("hour_utc").agg(F.count("mw").alias("load_areas"), F.sum("mw").alias("load_mw"))


def hourly_weather(docs: DataFrame) -> DataFrame:
    """Stations and their mean weather for each hour; of repeated records the newest page's counts."""
    lists = [F.try_variant_get("v", f"$.hourly.{n}", f"array<{kind}>").alias(n) for n, kind in (("time", "string"), ("temperature_2m", "double"), ("wind_speed_10m", "double"))]
    place = [F.try_variant_get("v", f"$.{n}", "double").alias(n) for n in ("latitude", "longitude")]
    hours = docs.select("page_id", "requested_at", *place, *lists).select("*", F.posexplode("time").alias("hour_no", "hour"))
    values = [F.get(n, F.col("hour_no")).alias(n) for n in ("temperature_2m", "wind_speed_10m")]
    known = hours.select("latitude", "longitude", to_timestamp_utc(F.col("hour")).alias("hour_utc"), *values, "requested_at", "page_id", "hour_no").filter("hour_utc is not null")
    newest = latest_by(known, ["latitude", "longitude", "hour_utc"], ["requested_at", "page_id", "hour_no"])
    return newest.groupBy("hour_utc").agg(F.count("*").alias("stations"), *[F.avg(n).alias(n) for n in ("temperature_2m", "wind_speed_10m")])


def hourly_load_with_weather(spark: SparkSession, data_dir: str, stations: str = "east_stations") -> DataFrame:
    """Input table of a load model: the metered load of every hour beside the weather at the ``stations``."""
    load = hourly_load(good_documents(spark, data_dir, OFFSET_OBJECT, finished_only=True))
    weather = hourly_weather(good_documents(spark, data_dir, WEATHER_OBJECT, finished_only=False).filter(F.col("param_set_name") == stations))
    return load.join(weather, "hour_utc", "left").select(
        "hour_utc", "load_areas", "load_mw", F.coalesce("stations", F.lit(0)).alias("stations"), "temperature_2m", "wind_speed_10m"
    )
