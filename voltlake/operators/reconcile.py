"""Finding the rows of a source that a copy of it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.session import new_workspace


def block_digests(df: DataFrame, block: Column) -> DataFrame:
    """Row count and sum of row hashes of every block, built where the rows are."""
    # Hashes skip nulls, so the places of the nulls are hashed as well.
    row_hash = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return df.groupBy(block.alias("block")).agg(F.count("*").alias("n"), F.sum(row_hash.cast("decimal(20,0)")).alias("total"))


def missing_rows(source: DataFrame, stored: DataFrame, block: Column) -> DataFrame:
    """The rows of ``source`` that ``stored`` lacks, each as often as it lacks it.

    ``block`` cuts both sides into blocks, such as the hours of a load time.
    Whole rows are only shuffled and compared in blocks whose digests differ,
    so a copy that lacks little costs two scans and little more. The list of
    these blocks is stored first: Spark then knows how short it is and sends it
    to the rows, not the rows to it. Nulls equal each other, as do NaN values.
    """
    stored = stored.select(*source.columns)
    ours, theirs = block_digests(source, block).alias("a"), block_digests(stored, block).alias("b")
    equal = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("block", "n", "total")]
    path = new_workspace(source.sparkSession, "differing-blocks")
    ours.join(theirs, equal, "left_anti").select("block").write.parquet(path)
    differing = source.sparkSession.read.parquet(path)

    def affected(df: DataFrame) -> DataFrame:
        return df.join(differing, block.eqNullSafe(F.col("block")), "left_semi")

    return affected(source).exceptAll(affected(stored))
