"""Hard negatives for contrastive training: rows of another label that score close to a positive.

The search reads vectors by dimension (BOND). For each anchor, a block of rows
is read in the order in which the anchor's components weigh most. After some
dimensions, each row's score lies between its partial sum plus the least and plus
the greatest that the remaining dimensions can add. Rows that can no longer
reach a wanted range of scores, or the best rows in it, leave the candidates, so
that the light dimensions are read for few rows only.

Anchors find their positives first. Each positive's score then sets the range
for its negatives. Every anchor meets every block of rows once per search; a
task holds one block at a time and anchors pass by it in a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.shared import numbered, saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores at least and at most so many percent of its positive.
RANGE = (30, 90)
BLOCK = 2048
# Dimensions read between two looks at the bounds.
STEP = 8
LAST = (1 << 63) - 1
FOUND = "anchor_row bigint, range_no int, row_no bigint, vec_id bigint, score bigint"


def whole_components(vector: Column) -> Column:
    """The vector in whole steps of 1/SCALE; null if a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, scaled)


class Block:
    """Rows by dimension, with the least and greatest value of each."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.labels = rows, ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def search(self, anchor: np.ndarray, candidates: np.ndarray, lows: np.ndarray, highs: np.ndarray, wanted: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each range of scores the best ``wanted`` of the candidates in it: range number, places and scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the dimensions from each place in the order on can add, at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
        sums = np.zeros(len(candidates), np.int64)
        for start in range(0, len(order), STEP):
            dims = order[start : start + STEP]
            sums += anchor[dims] @ self.columns[np.ix_(dims, candidates)]
            least, most = rest[:, min(start + STEP, len(order))]
            alive = np.zeros(len(candidates), bool)
            for low, high in zip(lows, highs, strict=True):
                reaches = (sums >= low - most) & (sums <= high - least)
                inside = sums[(sums >= low - least) & (sums <= high - most)]
                if len(inside) > wanted:  # so many rows are sure to end in the range with at least this score
                    reaches &= sums + most >= np.partition(inside, -wanted)[-wanted] + least
                alive |= reaches
            if not alive.all():
                candidates, sums = candidates[alive], sums[alive]
            if not len(candidates):
                break
        found = []
        for number, (low, high) in enumerate(zip(lows, highs, strict=True)):
            fits = np.flatnonzero((sums >= low) & (sums <= high))
            best = fits[np.lexsort((self.rows[candidates[fits]], self.ids[candidates[fits]], -sums[fits]))[:wanted]]
            found.append((number, candidates[best], sums[best]))
        return found


def score_ranges(scores: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of a negative for each positive score."""
    return np.array([-(-RANGE[0] * s // 100) for s in scores], np.int64), np.array([RANGE[1] * s // 100 for s in scores], np.int64)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(np.int64)


def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each block for all anchors that follow it: without scores for positives, else for negatives."""
    current, parts, block = None, [], None
    for batch in batches:
        numbers, is_anchor = batch["block"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(is_anchor.astype(int)) != 0)) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            part = batch.slice(start, end - start)
            if not len(part):
                continue
            if numbers[start] != current:
                current, parts, block = numbers[start], [], None
            if not is_anchor[start]:
                parts.append(part)
                continue
            if not parts:
                continue
            if block is None:
                rows, ids, labels = (np.concatenate([p[c].to_numpy() for p in parts]) for c in ("row_no", "vec_id", "label"))
                block = Block(rows, ids, labels, np.concatenate([matrix(p) for p in parts]))
            for row, label, anchor, scores in zip(part["row_no"].to_pylist(), part["label"].to_pylist(), matrix(part), part["scores"].to_pylist(), strict=True):
                if scores is None:
                    candidates = np.flatnonzero((block.labels == label) & (block.rows != row))
                    best = block.search(anchor, candidates, np.array([-LAST // 2]), np.array([LAST // 2]), POSITIVES)
                else:
                    best = block.search(anchor, np.flatnonzero(block.labels != label), *score_ranges(scores), NEGATIVES)
                found += [(np.full(len(at), row), np.full(len(at), number), block.rows[at], block.ids[at], sums) for number, at, sums in best]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 5
        names = [f.split()[0] for f in FOUND.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "range_no" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)


def best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, wanted: int) -> DataFrame:
    """The best ``wanted`` rows for each anchor and range of scores, with their ``rank``."""
    held = rows.select("block", F.lit(False).alias("is_anchor"), "row_no", "vec_id", "label", "vector", F.lit(None).cast("array<bigint>").alias("scores"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    passing = anchors.select(every.alias("block"), F.lit(True).alias("is_anchor"), "row_no", "vec_id", "label", "vector", "scores")
    stream = held.union(passing).repartition("block").sortWithinPartitions("block", "is_anchor")
    order = Window.partitionBy("anchor_row", "range_no").orderBy(F.desc("score"), "vec_id", "row_no")
    return stream.mapInArrow(search_blocks, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine_negatives(vectors: DataFrame) -> DataFrame:
    """The hard negatives of every anchor of ``vectors`` (vec_id, label, vector, is_anchor).

    Scores are inner products of whole components and must fit 64 bits. An
    anchor's positives are its best other rows of the same label; each gets the
    best rows of other labels that score within RANGE of it. Equal scores go by
    id, null ids last. Rows with a null label or vector, or with a component
    that is null or not finite, take no part. Short vectors count as filled up
    with zeros. Repeated rows are rows of their own, each with its own result
    if it is an anchor. An anchor without positives or negatives gives no rows.
    """
    table, row = numbered(vectors, "vectors")
    whole = table.select(
        F.col(row).alias("row_no"), F.coalesce("vec_id", F.lit(LAST)).alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole_components(F.col("vector")).alias("vector"), "is_anchor"
    ).filter("label is not null and vector is not null")
    n_rows, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, width = max(1, -(-n_rows // BLOCK)), max(1, width or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    rows = saved(whole.withColumn("vector", filled).withColumn("block", F.pmod(F.xxhash64("row_no"), F.lit(blocks))), "whole-vectors")
    anchors = rows.filter("is_anchor").withColumn("scores", F.lit(None).cast("array<bigint>"))

    positives = saved(best_rows(rows, anchors, blocks, POSITIVES), "positives")
    scores = F.array_sort(F.collect_list(F.struct("rank", "score")))["score"]
    ready = anchors.drop("scores").join(positives.groupBy("anchor_row").agg(scores.alias("scores")), F.col("row_no") == F.col("anchor_row"))
    negatives = best_rows(rows, ready, blocks, NEGATIVES)

    def known(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(LAST))

    pairs = positives.select("anchor_row", (F.col("rank") - 1).alias("range_no"), known("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row_no").alias("anchor_row"), known("vec_id").alias("anchor_id"))
    joined = negatives.select("anchor_row", "range_no", "rank", known("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(pairs, ["anchor_row", "range_no"])
    return joined.join(named, "anchor_row").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
