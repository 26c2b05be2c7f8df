from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.made_texts import WORDS
from voltlake.llm.mixing import apply_mix, mix_sources, share_targets, words_taken


def picked(docs):
    return docs.select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row_no"), "source", "text")


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert share_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert share_targets([10, 10, 1000], [1, 2, 1]) == [30, 30, 960]
    assert share_targets([0, 0], [1, 2]) == [0, 0]
    assert share_targets([], []) == []
    got = share_targets([5, 50, 500, 0], [1, 2, 3, 1])
    assert abs(sum(got) - 555) < 1e-6 and got[0] == 15 and got[3] == 0


def test_sources_meet_their_targets(docs, rows):
    got = words_taken(picked(docs)).collect()
    assert Counter((r.id, r["size"]) for r in got) == Counter((i, len(WORDS.findall(t or ""))) for i, t, *_ in rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert len(target) == 3
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 0.01 * wanted + 5
    again = words_taken(picked(docs.repartition(7))).collect()
    assert Counter((r.id, r.taken) for r in again) == Counter((r.id, r.taken) for r in got)


def test_small_sources_stay_beside_large_ones(spark):
    large = spark.range(4).select("id", F.lit("large").alias("source"), F.repeat(F.lit("word "), 1_000_000).alias("text"))
    small = spark.range(4, 16).select("id", F.concat(F.lit("small"), "id").alias("source"), F.lit("two words").alias("text"))
    taken = words_taken(large.union(small).withColumn("row_no", F.col("id")))
    got = taken.groupBy("source_size", "target").agg(F.min("taken").alias("least"), F.sum("taken").alias("words"), F.count("*").alias("n")).collect()
    assert {(r.source_size, r.target, r.least, r.words, r.n) for r in got if r.source_size == 2} == {(2, 6.0, 6, 72, 12)}
    assert [r.words for r in got if r.source_size > 2] == [4_000_024 - 72]


def test_every_stretch_of_the_schedule_has_the_mix(docs):
    pieces = mix_sources(picked(docs)).filter("slot is not null").collect()
    slots = {r.slot: (r.source, r.target) for r in pieces}
    total = sum({r.source: r.target for r in pieces}.values())
    tenth = len(slots) // 10
    for start in range(0, 10 * tenth, tenth):
        share = Counter(slots[s] for s in range(start, start + tenth) if s in slots)
        for (_, target), n in share.items():
            assert abs(n / tenth - target / total) < 0.02


def test_mixed_documents_come_in_mixed_order(spark):
    rows = spark.range(1200).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 400).cast("string").alias("source"), F.lit("one two three four").alias("text"))
    order = [r.source for r in apply_mix(rows).collect()]
    for start in range(0, 1200, 120):
        share = Counter(order[start : start + 120])
        assert all(abs(share[s] / 120 - w / 6) < 0.1 for s, w in (("0", 1), ("1", 2), ("2", 3)))


def test_mixed_documents_hold_the_words_taken(docs, no_docs):
    mixed = apply_mix(docs)
    assert mixed.schema == docs.schema
    texts = defaultdict(int)
    originals = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        texts[r.doc_id] += len(WORDS.findall(r.text))
        assert r.doc_id is None or originals[r.doc_id].startswith(r.text)
    taken = defaultdict(int)
    for r in words_taken(picked(docs)).collect():
        taken[r.id] += r.taken
    assert {k: v for k, v in taken.items() if v} == dict(texts)
    assert apply_mix(no_docs).count() == words_taken(picked(no_docs)).count() == 0
