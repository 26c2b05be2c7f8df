"""Landing customer drop files under their declared schema, each file as a run of its own."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.jobs import DEFAULT_RUN_TS
from voltlake.jobs.files import CUSTOMER_DROP_COLUMNS, CUSTOMER_DROP_OBJECT
from voltlake.operators.schema import ColumnSpec
from voltlake.plans.increments import successful_runs
from voltlake.plans.many_runs import land_runs, run_ids
from voltlake.plans.runner import source_identity
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake
from voltlake.sources import landed
from voltlake.sources.tables import read_table

REQUIRED = ("customer_id", "region_code")
DROP_SCHEMA = [
    ColumnSpec(name, kind, nullable=name not in REQUIRED)
    for name, kind in [*CUSTOMER_DROP_COLUMNS, ("balance_due", "string"), ("active", "string"), ("region_code", "string")]
]


def judge_files(raw_lines: DataFrame, file_type: str, declared: Sequence[ColumnSpec], delimiter: str = ",", quoted: bool = True) -> DataFrame:
    """For each file its status and the declared columns that its header lacks.

    A file without data rows is ``empty``, one without a required column
    ``refused``, any other ``landed``. Header names are compared in their
    normalised form. A file without a header line lacks every column.
    """
    lines = landed.lines_of(raw_lines, file_type)
    files = lines.groupBy("file_id").agg(F.max("line_no").alias("last_line"))
    filled = landed.data_lines(lines).select("file_id").distinct().withColumn("filled", F.lit(True))
    headers = landed.headers(lines, delimiter, quoted, landed.header_width(lines, delimiter, quoted))
    names = F.coalesce("names", F.array().cast("array<string>"))

    def lacking(columns: Sequence[ColumnSpec]):
        return F.array_except(F.array(*[F.lit(c.name) for c in columns]).cast("array<string>"), names)

    refused = F.size(lacking([c for c in declared if not c.nullable])) > 0
    missing = F.array_join(F.sort_array(lacking(declared)), ",")
    status = F.when(F.col("filled").isNull(), "empty").when(refused, "refused").otherwise("landed")
    return files.join(filled, "file_id", "left").join(headers, "file_id", "left").select(
        "file_id", status.alias("status"), F.when(missing != "", missing).alias("missing_columns")
    )


def land_drops(lake: Lake, source, raw_lines: DataFrame, run_ts: datetime) -> DataFrame:
    """Land every drop file that has its required columns; one row for each file with its outcome.

    Missing optional columns are landed as null and undeclared ones as text.
    ``rows_landed`` is counted in the lake after publishing.
    """
    run = {"run_id": run_ids(run_ts, F.col("file_id")), "start_time_utc": F.lit(run_ts)}
    files = judge_files(raw_lines, "csv", DROP_SCHEMA).withColumns(run)
    reason = F.when(F.col("status") == "empty", "row_count_gt_zero failed: the file has no data rows").when(
        F.col("status") == "refused", F.concat(F.lit("missing required columns; the header lacks "), "missing_columns")
    )
    rows = landed.delimited_rows(raw_lines, "csv", ",", True, [(c.name, c.type) for c in DROP_SCHEMA], carried=["file_id"]).withColumns(run)
    land_runs(lake, source, rows.drop("file_id"), files.select("run_id", "start_time_utc", reason.alias("error_message")))
    landed_rows = successful_runs(lake, source.object_id).select("run_id", "rows_written")
    return files.join(landed_rows, "run_id", "left").select(
        "file_id", "status", "missing_columns", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_landed")
    )


def land_drops_by_schema(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The outcome of every landed customer drop file under the declared schema."""
    lake = Lake(spark, new_workspace(spark, "drops-by-schema"))
    return land_drops(lake, source_identity(spark, data_dir, CUSTOMER_DROP_OBJECT), read_table(spark, data_dir, "raw_file_lines"), run_ts)
