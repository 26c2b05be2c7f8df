"""Personal data in texts: strict patterns, and a boosted-tree model for what they miss.

Strict patterns with checks (card checksums, address ranges, digit counts)
give spans that always count. Two broad generators propose further, possibly
overlapping candidates: anything around an at sign and any long run of digits.
Gradient-boosted trees score each candidate by its form and its surroundings.
They learn from the strict spans, without seeing the checks, so that a mistyped
card number beside a card's usual context is found too. One half of all
candidates trains the model. On the other half, a threshold per generator is set
that selects what to redact.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.shared import saved
from voltlake.llm.spans import SPANS, Rule, find_spans, matches_with_places, sort_spans


def n_digits(match: Column) -> Column:
    return F.length(digits(match))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Possessive quantifiers and start conditions keep the patterns linear on very
# long runs of letters or digits; they match the same places as plain ones.
RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda match, _: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), hint=r"[0-9]\.[0-9]"),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", lambda match, _: n_digits(match).between(12, 19) & F.call_function("luhn_check", digits(match)), hint=r"[0-9](?:[\x20-]?[0-9]){11}"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match, _: n_digits(match).between(9, 15), hint=r"\+[0-9]"),
)
# Generators of candidates, and the strict kinds that stand for a true one.
GENERATORS = {
    "contact": (r"(?<!\S)[^\s@]{1,64}@[^\s@]{1,255}", "@", ["email"]),
    "number": (r"\+?(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+", r"[0-9](?:[\x20().-]{0,2}[0-9]){6}", ["ip", "card", "phone"]),
}
CONTEXT = 24
WANTED_PRECISION = 0.98
SCORE_STEPS = 200
CANDIDATE = "array<struct<generator:int,start:int,end:int,value:string,before:string,after:string>>"


def find_candidates(text: Column) -> Column:
    """Spans proposed by all generators, each with the characters around it."""
    found = []
    for i, (pattern, hint, _) in enumerate(GENERATORS.values()):
        spans = F.transform(
            matches_with_places(text, pattern),
            lambda m, i=i: F.struct(
                F.lit(i).alias("generator"),
                m["start"].alias("start"),
                m["end"].alias("end"),
                m["value"].alias("value"),
                F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT))).alias("before"),
                F.substring(text, m["end"] + 1, F.lit(CONTEXT)).alias("after"),
            ),
        ).cast(CANDIDATE)
        found.append(F.when(text.rlike(hint), spans).otherwise(F.array().cast(CANDIDATE)))
    return F.concat(*found)


def form_and_context() -> dict[str, Column]:
    """The model's inputs. Checksums and value ranges are left out on purpose."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")

    def count(chars: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, f"[{chars}]", ""))

    return {
        "length": F.length(value),
        "digits": n_digits(value),
        "letters": count("A-Za-z"),
        "dots": count("."),
        "dashes": count("-"),
        "spaces": count(r"\x20"),
        "brackets": count("()"),
        "plus": value.startswith("+") | before.endswith("+"),
        "at": value.contains("@"),
        "groups": F.size(F.split(value, "[^0-9]+")),
        "last_part": F.length(F.regexp_extract(value, r"([^.@-]*)$", 1)),
        "after_letter": before.rlike(r"\p{L}$"),
        "after_space": before.rlike(r"\s$"),
        "before_letter": after.rlike(r"^\p{L}"),
        "before_space": after.rlike(r"^\s"),
        "named_phone": before.rlike("phone|tel|call|fax|mobil"),
        "named_card": before.rlike("card|visa|credit|account|iban"),
        "named_address": before.rlike(r"\bip\b|host|server|mail"),
        "named_version": before.rlike(r"version|release|\bv$|section"),
        "generator": F.col("generator"),
    }


class CandidateModel:
    """Boosted trees over candidates, with the least score for each generator."""

    def __init__(self, forms: DataFrame):
        """Fit on one half of the candidates and set thresholds on the other.

        ``forms`` has one row for all candidates of a half that share their
        inputs and ``label``, with their number as ``copies``."""
        self.assembler = VectorAssembler(inputCols=list(form_and_context()), outputCol="form")
        self.trees, self.least = None, {}
        if forms.filter("for_training").select("label").distinct().count() < 2:
            return
        trees = GBTClassifier(featuresCol="form", labelCol="label", weightCol="copies", maxIter=10, maxDepth=4, seed=1, cacheNodeIds=False)
        self.trees = trees.fit(self.assembler.transform(forms.filter("for_training")))
        checked = self.score(forms.filter("not for_training")).groupBy("generator", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
        right: dict[int, float] = {}
        total: dict[int, float] = {}
        for r in checked.agg(F.sum(F.col("label") * F.col("copies")).alias("right"), F.sum("copies").alias("total")).orderBy(F.desc("step")).collect():
            g = int(r["generator"])
            right[g], total[g] = right.get(g, 0) + r["right"], total.get(g, 0) + r["total"]
            if right[g] >= WANTED_PRECISION * total[g]:
                self.least[g] = r["step"] / SCORE_STEPS

    def score(self, candidates: DataFrame) -> DataFrame:
        scored = self.trees.transform(self.assembler.transform(candidates))
        return scored.withColumn("score", vector_to_array("probability")[1]).drop("form", "probability", "rawPrediction", "prediction")

    def select(self, candidates: DataFrame) -> DataFrame:
        """The candidates that reach their generator's threshold."""
        if not self.least:
            return candidates.filter(F.lit(False))
        wanted = F.lit(False)
        for generator, least in self.least.items():
            wanted = wanted | ((F.col("generator") == generator) & (F.col("score") >= least))
        return self.score(candidates).filter(wanted)


def find_personal_data(rows: DataFrame) -> DataFrame:
    """``rows`` (row_no, text and others) with ``spans`` in place of the text.

    A null text has no spans. Every strict span is kept; a selected candidate
    is added unless a strict span overlaps it.
    """
    text = F.coalesce("text", F.lit(""))
    searched = rows.withColumn("strict", find_spans(text, RULES)).withColumn("candidates", find_candidates(text)).drop("text")
    found = saved(searched, "personal-data")
    each = found.filter(F.size("candidates") > 0).select("row_no", "strict", F.explode("candidates").alias("c")).select("row_no", "strict", "c.*")
    overlaps = F.exists("strict", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    half = F.xxhash64("value", "before", "start") % 2 == 0
    inputs = {name: c.cast("double") for name, c in form_and_context().items()}
    candidates = each.withColumn("label", overlaps.cast("double")).withColumn("for_training", half).withColumns(inputs)
    forms = candidates.groupBy("for_training", "label", *inputs).agg(F.count("*").cast("double").alias("copies"))
    names = F.array(*[F.lit(g) for g in GENERATORS])
    span = F.struct("start", (F.col("generator") + len(RULES)).cast("int").alias("kind_no"), "end", F.get(names, F.col("generator").cast("int")).alias("kind"))
    more = CandidateModel(saved(forms, "candidate-forms")).select(candidates.filter("label = 0")).groupBy("row_no").agg(F.collect_list(span).cast(SPANS).alias("more"))
    joined = found.join(more, "row_no", "left").withColumn("spans", sort_spans(F.concat("strict", F.coalesce("more", F.array().cast(SPANS)))))
    return joined.drop("strict", "candidates", "more")
