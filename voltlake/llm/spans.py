"""Finding and writing down pattern matches with their places, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places are code points, ends exclusive; "kind_no" keeps the order of kinds.
SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of span: a pattern, a test of each match, and a cheap pattern that every matching text has."""

    kind: str
    pattern: str
    accept: Callable[[Column, str], Column] | None = None
    hint: str | None = None


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it, also inside functions of arrays."""
    return F.transform(F.array(value), body)[0]


def totals_before(numbers: Column) -> Column:
    """The sum of all earlier elements for each element, by way of the totals of blocks.

    A list that grows step by step would be copied at each step, so that texts
    with many matches would take quadratic time.
    """
    zero = F.lit(0)

    def total(part: Column) -> Column:
        return F.aggregate(part, zero, lambda a, b: a + b)

    def from_blocks(all_: Column, starts: Column) -> Column:
        def before(_: Column, i: Column) -> Column:
            inside = F.pmod(i, F.lit(BLOCK))
            return F.get(starts, F.floor(i / BLOCK).cast("int")) + total(F.slice(all_, i - inside + 1, inside))

        return F.transform(all_, before)

    def with_all(all_: Column) -> Column:
        block_totals = F.transform(F.sequence(zero, F.floor(F.size(all_) / BLOCK).cast("int")), lambda b: total(F.slice(all_, b * BLOCK + 1, F.lit(BLOCK))))
        starts = let(block_totals, lambda totals: F.transform(totals, lambda _, b: total(F.slice(totals, F.lit(1), b))))
        return let(starts, lambda s: from_blocks(all_, s))

    return let(numbers, with_all)


def matches_with_places(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: array of (start, end, value).

    The pieces between the matches have known lengths, so their running sum
    gives every match's place.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        steps = F.zip_with(found["gaps"], found["values"], lambda gap, value: gap + F.coalesce(F.length(value), F.lit(0)))

        def match(value: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.get(found["gaps"], i)
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

        return let(totals_before(steps), lambda before: F.transform(found["values"], lambda value, i: match(value, i, before)))

    return let(F.struct(gaps.alias("gaps"), values.alias("values")), placed)


def rule_spans(text: Column, rule: Rule, kind_no: int) -> Column:
    """The accepted matches of one rule; texts without its hint aren't searched further."""
    found = matches_with_places(text, rule.pattern)
    if rule.accept:
        found = F.filter(found, lambda m: rule.accept(m["value"], rule.pattern))
    spans = F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), F.lit(kind_no).alias("kind_no"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")),
    ).cast(SPANS)
    return F.when(text.rlike(rule.hint or rule.pattern), spans).otherwise(F.array().cast(SPANS))


def find_spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    return F.concat(*[rule_spans(text, rule, i) for i, rule in enumerate(rules)])


def sort_spans(spans: Column) -> Column:
    """By start, then by the order of the rules."""
    return F.array_sort(spans)


def only(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(only(spans, [kind])).cast("bigint")


def all_true(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, tests)
