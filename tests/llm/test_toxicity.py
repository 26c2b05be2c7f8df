import random
import zlib

from pyspark.sql import functions as F

from tests.llm.made_texts import sentence
from voltlake.llm.toxicity import fit, held_out, score_documents, training_sample


def made_documents(n=600):
    """Made-up prose; a third has one sentence with a word that stands for an insult."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        parts = [sentence(rng, rng.randint(5, 20)) for _ in range(rng.randint(2, 12))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] += " " + rng.choice(["grumblefoot", "Grumblefoots,", "snotbucket"]) + " indeed"
        rows.append((i, ". ".join(parts) + ".", int(i % 3 == 0)))
    return rows


def test_held_out_documents_are_judged_right(spark, docs, no_docs):
    rows = made_documents()
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    sample = training_sample(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert len(sample) == sum(zlib.crc32(str(i).encode()) % 5 != 0 for i, *_ in rows)
    model = fit(sample)
    got = score_documents(df, model).filter(held_out(F.col("doc_id"))).collect()
    assert len(got) > 80
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in got)
    assert right >= 0.97 * len(got)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        if r.toxic and r.score >= 0.5:
            start, end = map(int, r.offending.split(",")[0].split(":"))
            assert "grumble" in texts[r.doc_id][start:end].lower() or "snot" in texts[r.doc_id][start:end]
    odd = score_documents(docs, model)
    assert odd.count() == docs.count()
    assert odd.filter("score is null or score < 0 or score > 1").count() == 0
    assert score_documents(no_docs, model).count() == 0


def test_no_labels_give_a_model_that_accuses_nobody(docs):
    assert score_documents(docs, fit([])).filter("score >= 0.5").count() == 0
    assert score_documents(docs, fit([("plain words. here", 0)] * 5)).filter("score >= 0.5").count() == 0
