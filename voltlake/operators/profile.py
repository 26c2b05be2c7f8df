"""Column profiling and chunk planning with mergeable sketches.

Both operators are single aggregates whose partial states (HyperLogLog++
registers, quantile summaries) merge across partitions, so they scale with
the data without a shuffle of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SKETCH_TYPES = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)


def profile_columns(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: exact rows and nulls (NaN counts as null) and an
    approximate count of distinct non-null values.

    Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``;
    2^14 buckets give about 0.8% standard error). Types the sketch does not
    take are counted through their exact text form."""
    metrics = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
            counted = F.when(~F.isnan(c), c)
        else:
            counted = c
        if not isinstance(field.dataType, SKETCH_TYPES):
            counted = counted.cast("string")
        metrics += [
            F.count_if(missing).alias(f"n__{field.name}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(counted, lg_config_k)).alias(f"d__{field.name}"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *metrics)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"n__{f.name}").alias("nulls"),
                F.col(f"d__{f.name}").cast("double").alias("distinct_approx"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.col("__rows").alias("rows"), F.explode(rows).alias("p")).select(
        F.col("p.column").alias("column"), "rows", F.col("p.nulls").alias("nulls"), F.col("p.distinct_approx").alias("distinct_approx")
    )


def chunk_bounds(df: DataFrame, column: str, n: int, accuracy: int = 100_000) -> DataFrame:
    """Split ``column``'s range into ``n`` consecutive ``[lower, upper)``
    ranges of about equal row counts, with the exact count of each.

    Cut points are approximate quantiles (one mergeable aggregate); each
    row's chunk is then the number of cut points at or below its value, a
    per-row expression, and counts are a grouped aggregate.
    """
    fractions = [i / n for i in range(1, n)]
    stats = df.agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.percentile_approx(column, fractions, accuracy).alias("q") if fractions else F.array().alias("q"),
    ).first()
    if stats["lo"] is None:
        return df.sparkSession.createDataFrame([], "chunk_no int, lower_bound bigint, upper_bound bigint, rows bigint")
    lo, hi = int(stats["lo"]), int(stats["hi"])
    cuts = [min(max(int(q) + 1, lo), hi + 1) for q in (stats["q"] or [])]
    cuts = sorted(cuts)
    lowers = [lo] + cuts
    uppers = cuts + [hi + 1]
    spark = df.sparkSession
    plan = spark.createDataFrame(
        [(i + 1, lowers[i], uppers[i]) for i in range(n)], "chunk_no int, lower_bound bigint, upper_bound bigint"
    )
    cut_array = F.array(*[F.lit(c).cast("bigint") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    chunk_of = (F.size(F.filter(cut_array, lambda u: u <= F.col(column))) + 1).cast("int")
    counts = df.filter(F.col(column).isNotNull()).groupBy(chunk_of.alias("chunk_no")).agg(F.count(F.lit(1)).alias("rows"))
    return plan.join(F.broadcast(counts), "chunk_no", "left").select(
        "chunk_no", "lower_bound", "upper_bound", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
