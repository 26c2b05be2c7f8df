from collections import Counter

from pyspark.sql import functions as F

from tests.llm.made_texts import WORDS
from voltlake.llm.quality_rules import keep_good, narrowed, quality_verdicts


def counts(text):
    """The counts, taken the slow way."""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(WORDS.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_counts_equal_a_plain_count(docs, rows):
    got = quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    expected = Counter((i, *counts(t or "")) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_junk_goes_and_prose_stays(spark):
    from tests.llm.made_texts import random, sentence

    rng = random.Random(1)
    prose = [(i, sentence(rng, 120), "en", "s") for i in range(200)]
    # Made-up junk: a symbol after every word.
    junk = [(1000 + i, sentence(rng, 120).replace(" ", " $$ "), "en", "s") for i in range(10)]
    df = spark.createDataFrame(prose + junk, "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in keep_good(df).collect()} == set(range(200))


def test_junk_goes_from_small_groups_and_from_groups_with_much_of_it(spark):
    from tests.llm.made_texts import random, sentence

    rng = random.Random(2)

    def prose(first, n, lang, source):
        return [(first + i, sentence(rng, 120), lang, source) for i in range(n)]

    def junk(first, n, lang, source):
        # Made-up junk: a symbol after every word.
        return [(first + i, sentence(rng, 120).replace(" ", " $$ "), lang, source) for i in range(n)]

    good = prose(0, 400, "en", "large") + prose(1000, 2, "en", "small") + prose(2000, 120, "en", "mixed")
    # A language that joins its words.
    good += [(3000 + i, " ".join(a + b + c for a, b, c in zip(*[iter(sentence(rng, 360).split())] * 3, strict=False)), "fi", "s") for i in range(3)]
    bad = junk(5000, 1, "en", "small") + junk(6000, 80, "en", "mixed") + junk(7000, 1, "de", "s") + junk(8000, 1, None, None)
    df = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in keep_good(df).collect()} == {g[0] for g in good}


def test_kept_rows_have_all_columns(docs, no_docs):
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    expected = Counter(r.doc_id for r in quality_verdicts(docs).filter("kept").collect())
    assert Counter(r.doc_id for r in kept.collect()) == expected
    assert keep_good(no_docs).count() == quality_verdicts(no_docs).count() == 0


def test_columns_named_like_limits_and_counts_pass_unchanged(spark, docs):
    named = ["limit_lang", "limits", "word_length_max", "count_n_words", "passes"]
    more = docs.withColumns({name: F.lit("own") for name in named})
    kept = keep_good(more)
    assert kept.columns == more.columns
    assert {tuple(r) for r in kept.select(*named).collect()} == {("own",) * len(named)}
    assert kept.count() == keep_good(docs).count()


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    ends = "struct<min: double, max: double, reach: double>"
    df = spark.createDataFrame([(n, (0.0, 5.0, 2.0), (1.0, 4.0, 1.5)) for n in range(1, 2001)], f"n bigint, own {ends}, wider {ends}")
    limits = [r[0] for r in df.sort("n").select(narrowed(F.col("n"), F.col("own"), F.col("wider"))["max"]).collect()]
    assert abs(limits[0] - 4) < 0.001 and abs(limits[-1] - 5) < 0.01
    assert all(0 <= b - a < 0.01 for a, b in zip(limits, limits[1:], strict=False))
