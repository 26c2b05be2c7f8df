"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and that stream of
words is cut into blocks of equal size; the last block that the mix takes ends at
the source's target. The schedule has one slot for each of these blocks. Slot i
gets the point frac(i * golden ratio). In order of their points, the slots go to
the sources, as many to each as it has blocks; then the slots of a source are
ranked and slot r takes its block r. The points fill the unit interval evenly, so
every stretch of the schedule has the wanted proportions, not only the whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.shared import map_texts, numbered, saved

# Words of a block. Mixes of few words have smaller blocks, for about SLOTS slots.
BLOCK = 512
SLOTS = 1 << 17
MAX_REPEATS = 3
# The golden ratio's fraction in units of 2**-64: products wrap around like fractions.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Parts that a long ordered list is dealt to, for running totals.
PART_BITS = 12


def share_targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, no target above ``max_repeats`` times its size.

    What a full source can't take is shared anew among the others.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        open_ -= full
        left -= sum(targets[i] for i in full)
    return targets


def count_words(rows: DataFrame) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``size``, its number of words."""

    def make():
        return lambda texts: [[len(t.encode().split()) for t in texts]]

    return map_texts(rows, "text", make, [T.StructField("size", T.LongType())])


def totals_before(rows: DataFrame, groups: list[str], order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``start``, the sum of ``amount`` over the rows before it in its group.

    The column ``part`` numbers ranges of ``order``. Totals run over the parts
    of a group first and then inside each part, so that no task holds a whole
    group.
    """
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*groups, "part").agg(F.sum(amount).alias("total"))
    parts = parts.select(*groups, "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(*groups, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return rows.join(parts, [*groups, "part"]).withColumn("start", start).drop("part", "part_start")


def schedule(df: DataFrame, quotas: list[int], block: int) -> DataFrame:
    """Slots in order, each with its source's number and the rank of its block."""
    bounds = np.cumsum([-(-quota // block) for quota in quotas], dtype=np.int64)
    n_slots = int(bounds[-1]) if quotas else 0

    def points(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            point = frame["id"].to_numpy().astype(np.uint64) * GOLDEN >> np.uint64(1)
            yield pd.DataFrame({"slot": frame["id"], "point": point.astype(np.int64)})

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = np.searchsorted(bounds, frame["start"], side="right")
            yield pd.DataFrame({"slot": frame["slot"], "source_no": number.astype(np.int64)})

    slots = df.sparkSession.range(n_slots).mapInPandas(points, "slot bigint, point bigint")
    slots = slots.withColumn("part", F.shiftright("point", 63 - PART_BITS))
    placed = totals_before(slots, [], ["point"], F.lit(1)).select("slot", "start").mapInPandas(place, "slot bigint, source_no bigint")
    placed = placed.withColumn("part", F.floor(F.col("slot") / max(1, n_slots >> PART_BITS)))
    return totals_before(placed, ["source_no"], ["slot"], F.lit(1)).withColumnRenamed("start", "block")


def shuffled_streams(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``, each row's place in its source's shuffled stream of words."""
    dealt = sized.withColumn("order", F.xxhash64("id", "size")).withColumn("part", F.shiftrightunsigned("order", 64 - PART_BITS))
    return totals_before(dealt, ["source_no"], ["order", "row_no"], F.col("size")).drop("order")


def mix_sources(rows: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The pieces of ``rows`` (id, row_no, source, text) that the mix takes, in blocks.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    A row has a piece for every block that it overlaps in every pass over its
    source: ``slot`` is null where the mix doesn't take the piece, else
    ``words`` of it go there. A row without words has one piece, never taken.
    Every source gives its target, rounded up to a whole word.
    """
    sized = saved(count_words(rows), "mix-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_targets([r["size"] for r in sources], [i % 3 + 1 for i in range(len(sources))], max_repeats)
    quotas = [math.ceil(round(t, 3)) for t in targets]
    block = min(BLOCK, max(1, sum(quotas) // SLOTS))
    numbers = rows.sparkSession.createDataFrame(
        [(r["source"], i, r["size"], t, q) for i, (r, t, q) in enumerate(zip(sources, targets, quotas, strict=True))],
        "name string, source_no bigint, source_size bigint, target double, quota bigint",
    )
    known = sized.join(numbers, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    last_pass = F.floor((F.col("quota") - 1) / F.col("source_size"))
    passes = shuffled_streams(known).withColumn("pass", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.lit(0).cast("bigint"), last_pass.cast("bigint")))))
    start = F.col("start") + F.col("pass") * F.col("source_size")
    end = start + F.col("size")
    blocks = F.sequence(F.floor(start / block), F.floor((end - 1) / block))
    pieces = passes.withColumns({"from": start, "to": end}).withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    words = F.least("to", (F.col("block") + 1) * block, "quota") - F.greatest("from", F.col("block") * block)
    return (
        pieces.join(schedule(rows, quotas, block), ["source_no", "block"], "left")
        .withColumn("slot", F.when(words > 0, F.col("slot")))
        .withColumn("words", F.when(F.col("slot").isNotNull(), words).otherwise(0))
        .select("id", "row_no", "source", "size", "source_size", "target", "pass", "slot", "words")
    )


def words_taken(rows: DataFrame) -> DataFrame:
    """One line for each row of ``rows`` with the words that the mix takes of it, repeats counted."""
    return mix_sources(rows).groupBy("row_no", "id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))


@F.pandas_udf(T.StringType())
def first_words(texts: pd.Series, words: pd.Series) -> pd.Series:
    """The start of each text up to the end of that many words."""

    def cut(text: str, n: int) -> str:
        rest = text.encode().split(None, n)[n:]
        return text[: len(text) - len(rest[0].decode())].rstrip(" \t\n\x0b\x0c\r") if rest else text

    return pd.Series([cut(t or "", n) for t, n in zip(texts, words, strict=True)], dtype=object)


def apply_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", length: str = "n_chars") -> DataFrame:
    """The documents of the mix in the schedule's order: a row for each pass that takes a document.

    A document stands where the schedule takes its first words, so that every
    stretch of the output has the wanted proportions.
    A pass that ends inside a document takes its first words only; its length
    column, if there is one, then holds the new number of characters.
    """
    copy, row = numbered(docs, "mix-rows")
    rows = copy.select(F.col(key).alias("id"), F.col(row).alias("row_no"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    taken = mix_sources(rows).filter("words > 0").groupBy("row_no", "size", "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    taken = taken.select(F.struct("row_no", "size", "words", "slot", "pass").alias("mix_part"))
    part = "mix_part"
    joined = copy.join(taken, F.col(row) == F.col(f"{part}.row_no")).orderBy(f"{part}.slot", f"{part}.row_no", f"{part}.pass")
    cut = F.col(f"{part}.words") < F.col(f"{part}.size")
    changed = {text: F.when(cut, first_words(F.col(text), F.col(f"{part}.words"))).otherwise(F.col(text))}
    mixed = joined.withColumns(changed)
    if length in docs.columns:
        mixed = mixed.withColumn(length, F.when(cut, F.char_length(text)).otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return mixed.select(*docs.columns)
