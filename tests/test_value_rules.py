"""Value rules on made-up odd values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from voltlake.functions.casts import to_double, to_long
from voltlake.jobs.api import nested_rows
from voltlake.operators import masking
from voltlake.operators.requests import RuntimeValue, resolve_runtime_values
from voltlake.plans.runner import RunResult, published_rows


def values(spark, texts, rule):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("t"))).collect()]


def test_only_plain_numbers_are_numbers(spark):
    assert values(spark, ["12d", "12f", "0x1p3", "NaN", "1e3", " 2.5 ", "-.5", "3."], to_double) == [None] * 4 + [1000.0, 2.5, -0.5, 3.0]
    assert values(spark, ["2.00000000001", "2.0", "1e3", "12d", "7\n"], to_long) == [None, 2, 1000, None, 7]


def test_yesterday_with_an_offset_counts_from_today(spark):
    specs = [RuntimeValue("a", "yesterday"), RuntimeValue("b", "yesterday", offset_days=-1), RuntimeValue("c", "yesterday", offset_days=-3)]
    row = resolve_runtime_values(spark.range(1), specs, date(2026, 3, 10)).first()
    assert (row.runtime_a, row.runtime_b, row.runtime_c) == ("2026-03-09", "2026-03-09", "2026-03-07")


def test_a_value_with_two_tokens_keeps_one_row(spark):
    vault = spark.createDataFrame([("id", "x", "t2"), ("id", "x", "t1")], masking.VAULT_SCHEMA_STRUCT)
    got = masking.tokenize(spark.createDataFrame([("x",), ("x",), (None,)], "id string"), "id", vault)
    assert sorted((r.id or "") for r in got.collect()) == ["", "t1", "t1"]


def test_a_broken_page_does_not_end_a_request(spark):
    page = '{"data": [{"load": %d}]}'
    rows = [(1, 1, 1, page % 1), (2, 1, 2, None), (3, 1, 3, page % 3), (4, 1, 4, '{"data": []}'), (5, 1, 5, page % 5)]
    good = spark.createDataFrame(rows, "page_id bigint, request_id bigint, page_no int, payload string")
    good = good.withColumns({c: F.lit("x") for c in ("object_id", "param_set_name", "param_set_path", "request_url")})
    assert sorted(r.load_mw for r in nested_rows(good).collect()) == [1.0, 3.0]


def test_a_failed_run_is_not_an_empty_table(spark):
    failed = RunResult("o", f"{datetime.now(timezone.utc):%Y}", "FAILED", failure=OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        published_rows(None, failed, spark.range(1))
