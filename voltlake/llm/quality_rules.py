"""Quality rules whose cut-offs adapt to each language and source.

Text signals are counted for every document. For each language and source a
mergeable quantile sketch of every signal gives the group's usual spread, and
a document that lies far outside it is rejected. Junk can be the usual in a
group that is small or holds much of it, so the language's and the whole
collection's spread bound such groups too. Two fixed rules hold everywhere: too
few words, and mostly repeated word windows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.shared import WHITE_SPACE, free_name, map_texts, saved

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
SKETCH_K = 800
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]

# Share-like signals, each with the smallest distance from the group's
# quartile that counts as unusual, so that a group of near-equal documents
# doesn't reject small differences.
SIGNALS = {
    "symbols_per_word": 0.1,
    "dup_line_share": 0.35,
    "repeat_share": 0.35,
    "word_length": 1.0,
}
TWO_SIDED = {"word_length"}
# Signals that differ by language and script, so that languages aren't compared by them.
BY_LANGUAGE = {"word_length"}
# A group of this many documents counts as much as the wider range in its limits.
FEW = 100


def text_counts(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, lines, words in repeated 3-word windows."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    word_chars = len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW - max(i, end)
                end = i + WINDOW
    return n, word_chars, symbols, len(lines) - len(set(lines)), len(lines), repeated


def count_signals(docs: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """``docs`` with ``text`` replaced by its counts, named ``prefix`` + name."""

    def make():
        return lambda texts: [list(c) for c in zip(*map(text_counts, texts), strict=True)] or [[]] * len(COUNTS)

    return map_texts(docs, text, make, [T.StructField(prefix + c, T.LongType()) for c in COUNTS])


def signal(name: str, prefix: str = "") -> Column:
    count = {c: F.col(prefix + c) for c in COUNTS}
    words = F.greatest(count["n_words"], F.lit(1))
    return {
        "symbols_per_word": count["n_symbols"] / words,
        "dup_line_share": count["n_dup_lines"] / F.greatest(count["n_lines"], F.lit(1)),
        "repeat_share": count["n_repeat_words"] / words,
        "word_length": count["word_chars"] / words,
    }[name]


def base_failed(prefix: str = "") -> Column:
    words, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def usual_ranges(sketches: DataFrame, keys: list[str], spread: float) -> DataFrame:
    """``keys``, the number of documents ``n``, and the range of every signal.

    A range lies ``reach`` outside the quartiles: ``spread`` interquartile
    ranges, or the signal's smallest distance.
    """
    ranges = []
    for name, slack in SIGNALS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(spread * (high - low), F.lit(slack))
        least = low - reach if name in TWO_SIDED else F.lit(0.0)
        ranges.append(F.struct(least.alias("min"), (high + reach).alias("max"), reach.alias("reach")).alias(name))
    return sketches.select(*keys, F.kll_sketch_get_n_double(next(iter(SIGNALS))).alias("n"), *ranges)


def narrowed(n: Column, own: Column, wider: Column) -> Column:
    """The range ``own``, drawn to its overlap with ``wider`` the more, the fewer documents it rests on.

    The pull fades smoothly with the size ``n`` of the group, so one more
    document never changes a limit by much. A range that ends far outside
    ``wider`` is cut to the overlap whatever its size.
    """
    far = (own["max"] > wider["max"] + wider["reach"]) | (own["min"] < wider["min"] - wider["reach"])
    pull = F.when(far, 1.0).otherwise(FEW**2 / (FEW**2 + n.cast("double") * n))
    overlap = {"min": F.greatest(own["min"], wider["min"]), "max": F.least(own["max"], wider["max"]), "reach": F.least(own["reach"], wider["reach"])}
    return F.struct(*[(own[end] + pull * (value - own[end])).alias(end) for end, value in overlap.items()])


def group_limits(counts: DataFrame, lang: str, source: str, spread: float = 3.0, prefix: str = "") -> DataFrame:
    """One row for each language and source: the range that every signal may take.

    Sketches are built where the rows are and merged, so that a group of any
    size sends a few kilobytes from each task. Merged further, they give the
    ranges of each language and of all documents, which bound the groups.
    """
    usable = counts.filter(~base_failed(prefix))
    sketches = usable.groupBy(F.col(lang).alias("limit_lang"), F.col(source).alias("limit_source")).agg(
        *[F.kll_sketch_agg_double(signal(s, prefix), F.lit(SKETCH_K)).alias(s) for s in SIGNALS]
    )
    sketches = saved(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(s, F.lit(SKETCH_K)).alias(s) for s in SIGNALS]
    languages = saved(sketches.groupBy(F.col("limit_lang").alias("lang")).agg(*merged), "quality-languages")
    # Grouped by a constant, no documents give no sketch instead of an empty one.
    everything = usual_ranges(languages.groupBy(F.lit(0).alias("all")).agg(*merged), [], spread).alias("a")
    by_language = usual_ranges(languages, ["lang"], spread).alias("l").crossJoin(everything)
    by_language = by_language.select(
        "lang", *[F.col(f"l.{s}") if s in BY_LANGUAGE else narrowed(F.col("l.n"), F.col(f"l.{s}"), F.col(f"a.{s}")).alias(s) for s in SIGNALS]
    )
    groups = usual_ranges(sketches, ["limit_lang", "limit_source"], spread).alias("g")
    joined = groups.join(by_language.alias("l"), F.col("limit_lang").eqNullSafe(F.col("lang")))
    ranges = joined.select("limit_lang", "limit_source", *[narrowed(F.col("g.n"), F.col(f"g.{s}"), F.col(f"l.{s}")).alias(s) for s in SIGNALS])
    return ranges.select("limit_lang", "limit_source", *[F.col(f"{s}.{end}").alias(f"{s}_{end}") for s in SIGNALS for end in ("max", "min")])


def judge(counts: DataFrame, limits: DataFrame, lang: str, source: str, prefix: str = "", verdict: str = "kept") -> DataFrame:
    """``counts`` with the column ``verdict``: false where a fixed or an adaptive rule fails."""
    box = free_name(counts, "limits")
    same_group = F.col(lang).eqNullSafe(F.col(f"{box}.limit_lang")) & F.col(source).eqNullSafe(F.col(f"{box}.limit_source"))
    usual = F.lit(True)
    for s in SIGNALS:
        usual = usual & F.coalesce(signal(s, prefix).between(F.col(f"{box}.{s}_min"), F.col(f"{box}.{s}_max")), F.lit(True))
    boxed = limits.select(F.struct(*limits.columns).alias(box))
    return counts.join(boxed, same_group, "left").withColumn(verdict, ~base_failed(prefix) & usual).drop(box)


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The counts and the verdict of every row, without its text.

    A null text counts as empty and fails for want of words; null languages
    and sources form groups of their own; repeated rows are judged alike.
    """
    picked = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    counts = saved(count_signals(picked, "text"), "quality-counts")
    limits = saved(group_limits(counts, "lang", "source"), "quality-limits")
    return judge(counts.withColumn("base_failed", base_failed()), limits, "lang", "source").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The counts are taken twice, once for the limits and once beside the full
    rows, so that no text is shuffled.
    """
    copy, verdict = (free_name(docs, c) for c in ("text_copy", "passes"))
    mark = "count_"
    while any(c.lower().startswith(mark) for c in docs.columns):
        mark += "_"
    limits = saved(
        group_limits(count_signals(docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")), "text"), "lang", "source"),
        "quality-limits",
    )
    counted = count_signals(docs.withColumn(copy, F.col(text)), copy, mark)
    return judge(counted, limits, lang, source, mark, verdict).filter(F.col(verdict)).select(*docs.columns)
