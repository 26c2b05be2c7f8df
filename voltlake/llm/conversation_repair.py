"""Repair of conversations whose turns were lost, emptied, repeated or given the wrong role.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn; an empty one is fine too. Turns are kept, given another
role, deleted or inserted, each at a cost, and the cheapest repair is a shortest
path over the turns (Viterbi) through the four states of that pattern.

The path is found in parallel. All turns are sorted and cut into chunks, however
long a conversation is. Every chunk first computes the costs at its start as if
its conversation ended behind it. Where the chunk behind turns out to start with
other costs, the chunk runs again, until all cost vectors agree up to a constant;
mostly that takes one more pass, as a few turns make any two vectors converge.
The edits are then traced forwards over the same chunks in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.shared import WHITE_SPACE, numbered, saved, spread_join

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1
# What may follow: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The turn that an edit can put there, and the state after it.
PUT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# Costs from each state to a legal end without further turns.
AT_END = (0, 2 * INSERT, INSERT, 0)
CHUNK_BITS = 10


@cache
def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost to the end from each state before a turn, given those after it.

    ``turn`` is the initial of its role, a capital if the text is cut off, or
    "-" for a turn that must go.
    """
    cut_off = LEFT_TRUNCATED * turn.isupper()
    costs = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if turn != "-":
            ways.append(REROLE + cut_off + after[PUT[state][1]])
            if turn.lower() in FOLLOWS[state]:
                ways.append(KEEP + cut_off + after[FOLLOWS[state][turn.lower()]])
        costs.append(min(ways))
    for _ in range(4):
        costs = [min(costs[state], INSERT + costs[PUT[state][1]]) for state in range(4)]
    return tuple(costs)


@cache
def edits_at(turn: str, after: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The edits up to and with this turn on the cheapest way, with new roles, and the state after them.

    Of equally cheap edits the one whose initial comes first is taken.
    """
    before, cut_off, edits = costs_before(turn, after), LEFT_TRUNCATED * turn.isupper(), []
    while True:
        role, put = PUT[state]
        left = before[state]
        if left == DELETE + after[state]:
            return (*edits, ("D", None)), state
        if left == INSERT + before[put]:
            edits.append(("I", role))
            state = put
            continue
        kept = FOLLOWS[state].get(turn.lower())
        if kept is not None and left == KEEP + cut_off + after[kept]:
            return (*edits, ("K", None)), kept
        return (*edits, ("R", role)), put


def costs_through(turns: str, after: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """Cost vectors from the end of ``turns`` to their start, each less its minimum, and the sum of the minima."""
    vectors, total = [after], 0
    for turn in reversed(turns):
        costs = costs_before(turn, vectors[-1])
        least = min(costs)
        total += least
        vectors.append(tuple(c - least for c in costs))
    return vectors, total


def find_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs at the start of each chunk, ``given`` those at its end."""
    for batch in batches:
        found = [costs_through(turns, tuple(after)) for turns, after in zip(batch["turns"].to_pylist(), batch["given"].to_pylist(), strict=True)]
        results = pa.array([vectors[-1] for vectors, _ in found], pa.list_(pa.int32()))
        yield with_columns(batch, result=results, least=pa.array([total for _, total in found], pa.int64()))


STEP = pa.struct([("row_no", pa.int64()), ("role", pa.string())])


def trace_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each chunk, ``given`` the state before it; ``steps`` are the turns that come out."""
    for batch in batches:
        results, audits, steps = [], [], []
        for turns, rows, after, (state,), last in zip(*(batch[c].to_pylist() for c in ("turns", "rows", "after", "given", "is_last")), strict=True):
            vectors, _ = costs_through(turns, tuple(after))
            edits = []
            for turn, row, costs in zip(turns, rows, reversed(vectors[:-1]), strict=True):
                made, state = edits_at(turn, costs, state)
                edits += [(edit, role, None if edit == "I" else row) for edit, role in made]
            while last and AT_END[state]:
                role, state = PUT[state]
                edits.append(("I", role, None))
            results.append([state])
            audits.append("".join(edit for edit, _, _ in edits))
            steps.append([{"row_no": row, "role": role} for edit, role, row in edits if edit != "D"])
        yield with_columns(batch, result=pa.array(results, pa.list_(pa.int32())), audit=pa.array(audits, pa.string()), steps=pa.array(steps, pa.list_(STEP)))


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *columns.values()], names=[*kept, *columns])


def settle(chunks: DataFrame, neighbour: str, guess: Column, run: Callable, fields: str) -> DataFrame:
    """Run all chunks on a guess, then again those whose neighbour's result is another, until all agree.

    Each pass is written to shared storage.
    """
    state = chunks.withColumn("given", guess)
    schema = ", ".join(f"`{n}` {t}" for n, t in state.dtypes) + ", " + fields
    state = saved(state.mapInArrow(run, schema), "turn-chunks")
    while True:
        near = state.select(F.col("chunk").alias(neighbour), F.col("result").alias("true"))
        met = state.join(near, neighbour, "left")
        stale = F.coalesce(F.col("true") != F.col("given"), F.lit(False))
        if met.filter(stale).isEmpty():
            return state
        again = met.filter(stale).withColumn("given", F.col("true")).select(*[c for c in chunks.columns], "given").mapInArrow(run, schema)
        state = saved(met.filter(~stale).select(*state.columns).unionByName(again), "turn-chunks")


def mark_faults(turns: DataFrame, row: str) -> DataFrame:
    """Every turn in its place with the initial of its role and its first fault, without its text."""
    white = F.lit(WHITE_SPACE.decode())
    bare = F.btrim(F.coalesce("text", F.lit("")), white)
    initial = F.substring("role", 1, 1)
    content = [F.col("conv_id").isNull(), "conv_id", F.col("role").isNull(), "role", "text"]
    light = turns.select(
        "conv_id",
        "turn",
        F.col(row).alias("row_no"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (bare == "").alias("blank"),
        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        F.xxhash64(*content).alias("hi"),
        F.xxhash64(F.lit(0), *content).alias("lo"),
    )
    order = ["conv_id", "turn", "row_no"]
    placed = saved(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns-in-order")
    first = placed.groupBy("hi", "lo").agg(F.min("place").alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut_off"), "truncated")
    return spread_join(placed, first, ["hi", "lo"], ["place"]).select("conv_id", "turn", "row_no", "place", "initial", fault.alias("fault"))


def cut_chunks(marked: DataFrame) -> DataFrame:
    """Up to 2**CHUNK_BITS neighbouring turns of a conversation in one row, linked to the chunks around it."""
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    turns = F.array_sort(F.collect_list(F.struct("place", "row_no", "initial", code.alias("code"))))
    grouped = marked.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("range")).agg(turns.alias("all"))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = grouped.select(
        "conv_id", F.col("all")[0]["place"].alias("chunk"), F.array_join("all.code", "").alias("turns"), F.array_join("all.initial", "").alias("initials"), F.col("all.row_no").alias("rows")
    )
    linked = chunks.withColumns({"next": F.lead("chunk").over(order), "previous": F.lag("chunk").over(order), "more": F.lead(F.substring("initials", 1, 1), 1, "").over(order)})
    pairs = F.concat("initials", "more")
    legal = F.regexp_count(pairs, F.lit("(?=su|ua|au)"))
    return linked.withColumn("illegal", F.length(pairs) - 1 - legal).drop("initials", "more")


def hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each conversation of sorted turns, without holding its text."""
    none = object()
    current, digest = none, None
    for batch in batches:
        done = []
        for conversation, role, text in zip(batch["conv_id"], batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if current is none or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield digests(done, batch.schema.field("conv_id").type)
    if digest:
        yield digests([(current, digest.hexdigest())], current.type)


def digests(done: list[tuple[pa.Scalar, str]], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c.as_py() for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])


class Repair:
    """The cheapest repair of ``turns`` (conv_id, turn, role, text and others).

    Turns come in the order of ``turn``, nulls first; those of one number keep
    their stored order. A null text is blank, a null or unknown role never
    fits, and the turns of a null conv_id form a conversation of their own.
    """

    def __init__(self, turns: DataFrame):
        self.turns, self.row = numbered(turns.select("conv_id", "turn", "role", "text"), "turns")
        self.marked = saved(mark_faults(self.turns, self.row), "marked-turns")
        chunks = saved(cut_chunks(self.marked), "turn-chunks")
        costs = settle(chunks, "next", F.array(*map(F.lit, AT_END)), find_costs, "result array<int>, least bigint")
        known = costs.select("*", F.col("given").alias("after"), F.col("next").isNull().alias("is_last"), F.get("result", F.lit(START)).alias("first_cost"))
        begin = F.array(F.when(F.col("previous").isNull(), START).otherwise(ASSISTANT))
        fields = "result array<int>, audit string, steps array<struct<row_no: bigint, role: string>>"
        self.chunks = settle(known.drop("given", "result"), "previous", begin, trace_edits, fields)

    def repaired_turns(self) -> DataFrame:
        """The turns of all repaired conversations: ``conv_id``, the order (``chunk``, ``step``), ``role`` and ``text``."""
        steps = self.chunks.select("conv_id", "chunk", F.posexplode("steps").alias("step", "s"))
        texts = self.turns.select(F.col(self.row).alias("row_no"), F.col("role").alias("old_role"), "text")
        joined = steps.select("conv_id", "chunk", "step", "s.*").join(texts, "row_no", "left")
        return joined.select("conv_id", "chunk", "step", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def report(self) -> DataFrame:
        """Faults, cost, edits and a digest of the repaired turns for each conversation."""
        faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
        counted = self.marked.groupBy("conv_id").agg(gaps.alias("gaps"), *faults)
        audits = F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"]
        cost = F.sum("least") + F.sum(F.when(F.col("previous").isNull(), F.col("first_cost")).otherwise(0))
        edited = self.chunks.groupBy("conv_id").agg(F.sum("illegal").cast("bigint").alias("illegal"), cost.alias("cost"), F.array_join(audits, "").alias("audit"))
        ordered = self.repaired_turns().repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "step").select("conv_id", "role", "text")
        hashed = ordered.mapInArrow(hash_turns, f"conv_id {dict(self.turns.dtypes)['conv_id']}, repaired_sha256 string")

        def same(other: DataFrame) -> Column:
            return counted["conv_id"].eqNullSafe(other["conv_id"])

        joined = counted.join(edited, same(edited)).drop(edited["conv_id"]).join(hashed, same(hashed), "left").drop(hashed["conv_id"])
        return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
