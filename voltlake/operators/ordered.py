"""Order-dependent operators that stay balanced under skew.

Running values over a file's lines (the latest marker above a row, a row's
number within its table) are usually a window partitioned by file. One huge
file would then sit in a single task. Here the order key is cut into blocks:
the window runs per (group, block), and a second window over the small table
of per-block summaries carries values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 65_536


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = the latest non-null ``value`` at or before each row within
    ``keys`` by ``order`` (an integer such as a line number)."""
    blk = F.floor(F.col(order) / block)
    tagged = df.withColumn("__blk", blk)
    local_w = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("__local", F.last(F.col(value), ignorenulls=True).over(local_w))
    summary = (
        tagged.filter(F.col(value).isNotNull())
        .groupBy(*keys, "__blk")
        .agg(F.max_by(F.col(value), F.col(order)).alias("__blk_last"))
    )
    # Every block takes the latest marker of the blocks before it.
    all_blocks = tagged.select(*keys, "__blk").distinct()
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        all_blocks.join(summary, [*keys, "__blk"], "left")
        .withColumn("__prior", F.last("__blk_last", ignorenulls=True).over(before))
        .select(*keys, "__blk", "__prior")
    )
    return (
        local.join(prior, [*keys, "__blk"], "left")
        .withColumn(out, F.coalesce(F.col("__local"), F.col("__prior")))
        .drop("__blk", "__local", "__prior")
    )


def numbered(df: DataFrame, keys: Sequence[str], order: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = 1, 2, ... per ``keys`` in ``order`` (ties broken arbitrarily
    but consistently)."""
    tagged = df.withColumn("__blk", F.floor(F.col(order) / block))
    local_w = Window.partitionBy(*keys, "__blk").orderBy(order)
    local = tagged.withColumn("__rn", F.row_number().over(local_w))
    counts = tagged.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    offset_w = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(offset_w), F.lit(0))).drop("__n")
    return (
        local.join(offsets, [*keys, "__blk"], "left")
        .withColumn(out, (F.col("__rn") + F.col("__off")).cast("int"))
        .drop("__blk", "__rn", "__off")
    )
