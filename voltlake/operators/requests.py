"""Request planning for API sources: runtime values per parameter context
and rendered request URLs, as column expressions over the contexts table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.casts import to_boolean, to_double, to_long
from voltlake.functions.text import strip_ws


@dataclass(frozen=True)
class RuntimeValue:
    """Where one runtime value comes from.

    ``source`` is ``parameter_set_value`` (``value`` names a context column),
    ``static`` (``value`` is the text), ``current_date``, ``days_ahead``
    (``offset_days`` after the run date), ``yesterday`` or
    ``pagination_counter`` (left to the fetch loop). Dates use
    ``date_format``; anything unknown falls back to ``default``. ``kind``
    is the type for typed parameters: string, float, integer, boolean or date.
    """

    name: str
    source: str
    value: str | None = None
    offset_days: int | None = None
    date_format: str = "yyyy-MM-dd"
    default: str | None = None
    required: bool = False
    kind: str = "string"


def _value(spec: RuntimeValue, run_date: date) -> Column:
    if spec.source == "parameter_set_value" and spec.value:
        return F.col(spec.value).cast("string")
    if spec.source == "static":
        return F.lit(spec.value)
    base = F.lit(run_date)
    if spec.source in ("current_date", "days_ahead"):
        return F.date_format(F.date_add(base, spec.offset_days or 0), spec.date_format)
    if spec.source == "yesterday":
        # An offset is counted from today; without one it is a day back.
        return F.date_format(F.date_add(base, -1 if spec.offset_days is None else spec.offset_days), spec.date_format)
    return F.lit(None).cast("string")


def resolve_runtime_values(contexts: DataFrame, values: Sequence[RuntimeValue], run_date: date) -> DataFrame:
    """Adds ``runtime_<name>`` columns; empty text counts as missing and
    falls back to the default. ``runtime_ok`` is false when a required
    value is missing."""
    ok = F.lit(True)
    out = contexts
    for spec in values:
        raw = _value(spec, run_date)
        value = F.coalesce(F.when(raw != "", raw), F.lit(spec.default))
        out = out.withColumn(f"runtime_{spec.name}", value)
        if spec.required:
            ok = ok & F.col(f"runtime_{spec.name}").isNotNull()
    return out.withColumn("runtime_ok", ok)


def typed_parameters(contexts: DataFrame, values: Sequence[RuntimeValue], run_date: date) -> DataFrame:
    """``contexts`` with a column for each value in its declared type, and ``status``.

    Text is trimmed, and empty text is null. A value that doesn't fit its type
    is null, but for booleans, which are then false. ``status`` is 'failed' if
    a required value is null or infinite, else 'ready'.
    """
    casts = {"float": to_double, "integer": to_long, "boolean": lambda c: F.coalesce(to_boolean(c) & (F.lower(strip_ws(c)) != "t"), F.lit(False))}
    typed, ok = {}, F.lit(True)
    for spec in values:
        raw = strip_ws(_value(spec, run_date))
        text = F.coalesce(F.when(raw != "", raw), F.lit(spec.default))
        value = casts.get(spec.kind, lambda c: c)(text)
        if spec.kind == "float":
            value = F.when(F.abs(value) != float("inf"), value)
        typed[spec.name] = value
        if spec.required:
            ok = ok & value.isNotNull()
    return contexts.select("*", *[v.alias(n) for n, v in typed.items()], F.when(ok, "ready").otherwise("failed").alias("status"))


def render_url(endpoint: str, query: Sequence[tuple[str, str]]) -> Column:
    """The endpoint and query template with every ``{name}`` replaced by
    the context's ``runtime_<name>`` value."""

    def fill(template: str) -> Column:
        parts = re.split(r"(\{[A-Za-z_][A-Za-z0-9_]*\})", template)
        cols = [F.col(f"runtime_{p[1:-1]}") if p.startswith("{") else F.lit(p) for p in parts if p]
        return F.concat(*cols) if cols else F.lit("")

    pieces = [fill(endpoint)]
    for i, (key, template) in enumerate(query):
        pieces += [F.lit(("?" if i == 0 else "&") + key + "="), fill(template)]
    return F.concat(*pieces)


def render_requests(contexts: DataFrame, endpoint: str, query: Sequence[tuple[str, str]]) -> DataFrame:
    """One request per context: its URL when every required value is
    present (status 'ready'), else no URL and status 'failed'."""
    url = render_url(endpoint, query)
    return contexts.withColumn("url", F.when(F.col("runtime_ok"), url)).withColumn(
        "status", F.when(F.col("runtime_ok"), F.lit("ready")).otherwise(F.lit("failed"))
    )
