"""Data-quality checks.

Every check returns rows of ``(check, table_name, column, failed_rows,
passed)``. Row-level checks (nulls, blanks, code lists, bounds, formats) are
fused into one aggregate per table, so a suite scans the table once. Key
checks group by the key; foreign-key checks pre-aggregate the child by key
before the anti join, so a hot key (one recorder holding a large share of all
readings) collapses map-side instead of skewing a join task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHONE_PATTERN = r"^\(\d{3}\) \d{3}-\d{4}\z"
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]+\z"
TAX_ID_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: ``failing`` is true on a failing row."""

    check: str
    column: str
    failing: Column


def not_null(column: str, nan_is_null: bool = False) -> RowCheck:
    c = F.col(column)
    failing = c.isNull() | F.isnan(c) if nan_is_null else c.isNull()
    return RowCheck("not_null", column, failing)


def populated(column: str) -> RowCheck:
    c = F.col(column)
    return RowCheck("populated", column, c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == ""))


def any_null(check: str, columns: Sequence[str]) -> RowCheck:
    failing = F.lit(False)
    for name in columns:
        failing = failing | F.col(name).isNull()
    return RowCheck(check, ",".join(columns), failing)


def valid_values(column: str, allowed: Sequence[str], check: str = "valid_values") -> RowCheck:
    c = F.col(column)
    return RowCheck(check, column, c.isNotNull() & ~c.isin(*allowed))


def positive(column: str, check: str = "positive") -> RowCheck:
    return RowCheck(check, column, F.col(column) <= 0)


def not_after(column: str, limit: Column, check: str = "no_future") -> RowCheck:
    return RowCheck(check, column, F.col(column) > limit)


def matches_format(column: str, pattern: str, check: str = "format_check") -> RowCheck:
    c = F.col(column)
    return RowCheck(check, column, c.isNotNull() & ~c.rlike(pattern))


def run_row_checks(df: DataFrame, table_name: str, checks: Sequence[RowCheck]) -> DataFrame:
    """All row checks of one table in a single aggregate, one result row
    per check."""
    counts = df.agg(*[F.count_if(F.coalesce(c.failing, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks)])
    results = F.array(
        *[
            F.struct(
                F.lit(c.check).alias("check"),
                F.lit(table_name).alias("table_name"),
                F.lit(c.column).alias("column"),
                F.col(f"c{i}").alias("failed_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.explode(results).alias("r")).select("r.*").withColumn("passed", F.col("failed_rows") == 0)


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], check: str, table_name: str) -> DataFrame:
    """Rows whose key (all parts non-null) occurs more than once, every copy
    counted."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    per_key = df.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    failed = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("failed_rows"))
    return label(failed, check, table_name, ",".join(keys))


def surplus_copies(df: DataFrame, table_name: str, check: str = "no_duplicate_rows") -> DataFrame:
    """Row count minus distinct row count (nulls equal to nulls)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    failed = per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failed_rows"))
    return label(failed, check, table_name, "*")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, table_name: str, check: str = "fk_check") -> DataFrame:
    """Child rows whose non-null value has no parent, copies included.

    The child is first reduced to one row per distinct value with its row
    count (partial aggregation absorbs hot values), then anti-joined with the
    distinct parent keys.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = per_value.join(keys, column, "left_anti")
    failed = missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failed_rows"))
    return label(failed, check, table_name, column)


def label(failed: DataFrame, check: str, table_name: str, column: str) -> DataFrame:
    return failed.select(
        F.lit(check).alias("check"),
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column"),
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
