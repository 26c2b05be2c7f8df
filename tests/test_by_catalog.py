"""Loads built from catalog entries, over customer rows made up for the test."""

from pyspark.sql import Row

from voltlake.jobs.by_catalog import column_fill, planned_columns, shape_by_plan
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake


def entry(match, name, kind, policy="none"):
    return Row(match_name=match, column_name=name, data_type=kind, mask_policy=policy)


def test_names_types_and_masks_come_from_the_plan(spark):
    table = spark.createDataFrame([("7", "1.5", "Ann", -0.0), ("x", None, "Ann", 0.0), ("7", "2", None, float("nan"))], "id string, kwh string, name string, extra double")
    plan = planned_columns(table, [entry("id", "number", "bigint"), entry("kwh", "kwh", "float"), entry("name", "customer", "string", "redact"), entry("gone", "gone", "date")])
    rows = shape_by_plan(table, plan, Lake(spark, new_workspace(spark, "vault-test")))
    assert rows.dtypes == [("number", "bigint"), ("kwh", "double"), ("customer", "string"), ("gone", "date"), ("extra", "double")]
    found = {r.column_name: (r.row_count, r.filled, r.distinct_values) for r in column_fill(rows, rows.columns).collect()}
    assert found == {"number": (3, 2, 1), "kwh": (3, 2, 2), "customer": (3, 2, 1), "gone": (3, 0, 0), "extra": (3, 2, 1)}
    assert "Ann" not in str(rows.collect())
