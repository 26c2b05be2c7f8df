"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed. A leaf of an archive's tree covers a range of offsets
and hashes its records in order; each node above covers a fixed number of
ranges. Two replicas with equal roots are equal. Where roots differ, only the
branches below differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.shared import saved

# Offsets that a leaf covers, and children of a node above.
LEAF_BYTES = 1 << 16
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """Archive, offset and digest of every record (archive, offset, content); a null content equals an empty one."""
    return records.select("archive", "offset", F.sha2(F.coalesce("content", F.lit("")), 256).alias("digest"))


def build_levels(hashes: DataFrame, depth: int) -> list[DataFrame]:
    """Nodes (archive, place, digest) of every level, leaves first and roots last.

    A node's digest covers the places and digests of its children in order.
    Records at one offset are ordered by digest.
    """
    levels, below, width = [], hashes.select("archive", F.col("offset").alias("place"), "digest"), LEAF_BYTES
    for _ in range(depth):
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))
        text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["digest"])), ",")
        below = below.groupBy("archive", F.floor(F.col("place") / width).alias("place")).agg(F.sha2(text, 256).alias("digest"))
        below = saved(below, "merkle-level")
        levels.append(below)
        width = FANOUT
    return levels


def tree_depth(longest: int) -> int:
    """Levels until one node covers offsets up to ``longest``."""
    depth, covered = 1, LEAF_BYTES
    while covered <= longest:
        depth, covered = depth + 1, covered * FANOUT
    return depth


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places (archive, place) whose digests differ or that one side lacks."""
    both = left.select("archive", "place", F.col("digest").alias("left")).join(
        right.select(F.col("archive").alias("archive_"), F.col("place").alias("place_"), F.col("digest").alias("right")),
        F.col("archive").eqNullSafe(F.col("archive_")) & (F.col("place") == F.col("place_")),
        "full",
    )
    return both.filter(~F.col("left").eqNullSafe(F.col("right"))).select(F.coalesce("archive", "archive_").alias("archive"), F.coalesce("place", "place_").alias("place"))


def below(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """The ``nodes`` that lie under one of ``parents``."""
    known = parents.select(F.col("archive").alias("archive_"), F.col("place").alias("place_"))
    under = F.col("archive").eqNullSafe(F.col("archive_")) & (F.floor(F.col("place") / width) == F.col("place_"))
    return nodes.join(known, under, "left_semi")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """One row (archive, offset, damage) for each record that differs between two replicas.

    Both have the columns archive, offset and content. ``damage`` is "changed",
    "missing" (from the replica) or "added". Repeated records at one offset
    count as one if they are equal; of different ones each is compared.
    Records without an offset can't be placed and are left out.
    """
    sides = [saved(record_hashes(r.filter("offset is not null")).distinct(), "record-hashes") for r in (original, replica)]
    longest = max(s.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for s in sides)
    trees = [build_levels(s, tree_depth(longest)) for s in sides]
    found = saved(differing(trees[0][-1], trees[1][-1]), "merkle-differences")
    for level in range(len(trees[0]) - 2, -1, -1):
        found = saved(differing(*(below(t[level], found, FANOUT) for t in trees)), "merkle-differences")
    records = [below(s.withColumnRenamed("offset", "place"), found, LEAF_BYTES) for s in sides]
    tagged = records[0].withColumn("side", F.lit(1)).union(records[1].withColumn("side", F.lit(2)))
    unequal = tagged.groupBy("archive", "place", "digest").agg(F.sum("side").alias("sides")).filter("sides < 3")
    damage = F.when(F.max("sides") == 1, "missing").when(F.min("sides") == 2, "added").otherwise("changed")
    return unequal.groupBy("archive", F.col("place").alias("offset")).agg(damage.alias("damage"))
