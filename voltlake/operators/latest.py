"""Latest-version selection for restated rows.

The catalog and the masters are append-only: an object restated on a later
row supersedes earlier ones. Picking the winner is a grouped ``max_by`` over a
struct, which Spark evaluates with a partial (map-side) aggregate before the
shuffle, so a key holding a large share of the rows never lands whole in one
task and no sort of the full table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Column | str | Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    ``order`` may be a list, compared left to right (a struct), so ties on the
    first part are broken by the next.
    """
    if isinstance(order, (list, tuple)):
        order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    else:
        order_col = F.col(order) if isinstance(order, str) else order
    payload = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), order_col).alias("__w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in payload])


def catalog_objects(source_objects: DataFrame) -> DataFrame:
    """Each object's current catalog row: its row with the largest row_no."""
    return latest_by(source_objects, ["object_id"], "row_no")


def catalog_systems(source_systems: DataFrame) -> DataFrame:
    """Each source system's current row: its row with the largest row_no."""
    return latest_by(source_systems, ["source_system"], "row_no")
