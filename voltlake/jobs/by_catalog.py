"""Loads built from catalog entries alone: names, types and masks of the published columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.casts import nan_to_null
from voltlake.functions.text import python_dedupe
from voltlake.jobs import DEFAULT_RUN_ID, DEFAULT_RUN_TS
from voltlake.jobs.masking import DEFAULT_SALT, tokenize_with_vault, vault_lake
from voltlake.operators.catalog import load_plan
from voltlake.operators.latest import catalog_objects
from voltlake.operators.masking import apply_masks
from voltlake.operators.schema import ColumnSpec, cast_columns
from voltlake.plans.runner import all_identities, published_rows, run_to_bronze
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, with_lineage
from voltlake.sources.tables import read_table

METERING_TABLES = {
    "meterhub_mv_meter_channel": "meter_intervals",
    "meterhub_mv_recorder_master": "recorder_master",
    "meterhub_mv_customer_master": "customer_master",
}


def planned_columns(table: DataFrame, plan: Sequence[Row]) -> list[Row]:
    """``plan`` and the table's other columns, which keep their name and type, with unique names."""
    known = {p.match_name for p in plan}
    others = [Row(match_name=c, column_name=c, data_type=None, mask_policy="none") for c in table.columns if c not in known]
    every = [*plan, *others]
    names = python_dedupe([p.column_name for p in every])
    return [Row(match_name=p.match_name, column_name=n, data_type=p.data_type, mask_policy=p.mask_policy) for p, n in zip(every, names, strict=True)]


def shape_by_plan(table: DataFrame, plan: Sequence[Row], vault: Lake, salt: str = DEFAULT_SALT) -> DataFrame:
    """``table`` with the planned names, types and masks. Columns that it lacks are null."""
    renamed = table.select(*[(F.col(p.match_name) if p.match_name in table.columns else F.lit(None).cast("string")).alias(p.column_name) for p in plan])
    typed = cast_columns(renamed, [ColumnSpec(p.column_name, p.data_type) for p in plan if p.data_type])
    numbers = {name: nan_to_null(F.col(name)) for name, kind in typed.dtypes if kind == "double"}
    masks = {policy: tuple(p.column_name for p in plan if p.mask_policy == policy) for policy in ("redact", "hash", "partial", "tokenize")}
    masked = apply_masks(typed.withColumns(numbers), masks["redact"], masks["hash"], masks["partial"], salt=salt)
    return tokenize_with_vault(vault, masked, masks["tokenize"]) if masks["tokenize"] else masked


def column_fill(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, filled values and distinct values of each column, counted in one pass over all columns."""
    kinds = dict(rows.dtypes)
    # Adding zero makes negative zero equal to zero.
    text = {c: (F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).cast("string") for c in columns}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value.alias("value")) for c, value in text.items()]))
    values = rows.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count("*").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values")
    )


def load_metering_by_catalog(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the metering sources as their catalog entries say, and report every published column."""
    lake, sources = Lake(spark, new_workspace(spark, "by-catalog")), all_identities(spark, data_dir)
    plans = load_plan(read_table(spark, data_dir, "source_columns"), catalog_objects(read_table(spark, data_dir, "source_objects")))
    entries = plans.filter(F.col("object_id").isin(*METERING_TABLES)).orderBy("object_id", "match_name").collect()
    reports = []
    for object_id, name in METERING_TABLES.items():
        table = read_table(spark, data_dir, name)
        plan = planned_columns(table, [e for e in entries if e.object_id == object_id])
        rows = with_lineage(shape_by_plan(table, plan, vault_lake(spark)), sources[object_id], run_id, run_ts)
        masked = any(p.mask_policy != "none" for p in plan)
        result = run_to_bronze(lake, sources[object_id], rows, run_id, run_ts, masking_applied=masked, schema_mode="hybrid")
        described = spark.createDataFrame([(object_id, p.column_name, p.data_type, p.mask_policy) for p in plan], "object_id string, column_name string, data_type string, mask_policy string")
        reports.append(described.join(column_fill(published_rows(lake, result, rows), [p.column_name for p in plan]), "column_name"))
    return reduce(DataFrame.unionByName, reports).select("object_id", "column_name", "data_type", "mask_policy", "row_count", "filled", "distinct_values")
