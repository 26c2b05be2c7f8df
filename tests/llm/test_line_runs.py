import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from voltlake.llm import line_runs
from voltlake.llm.jobs import drop_shared_lines
from voltlake.llm.line_runs import LineRuns, drop_common_lines, hashed_lines
from voltlake.session import new_workspace


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def without_common(texts, min_docs):
    seen = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    return ["\n".join(line for line in (t or "").split("\n") if not key(line) or seen[key(line)] < min_docs) for t in texts]


def made_rows(rows):
    """The documents with made-up footers in several spellings and with repeated lines."""
    foot = ["All rights reserved", " all RIGHTS reserved\t", "É footer É", "é footer é", "\x0bé FOOTER é"]
    return [(i, t if t is None else "\n".join([t, foot[n % 5], "", "only " + str(n % 40), "only " + str(n % 40)]), *rest) for n, (i, t, *rest) in enumerate(rows)]


def test_equals_a_plain_count(spark, docs, rows):
    made = made_rows(rows)
    for min_docs in (2, 10, 30):
        got = drop_common_lines(spark.createDataFrame(made, docs.schema).repartition(3), min_docs=min_docs)
        assert got.columns == [c for c in docs.columns if c != "text"] + ["text", "n_lines", "n_dropped"]
        expected = without_common([r[1] for r in made], min_docs)
        whole = Counter((r[0], t, (r[1] or "").count("\n") + 1) for r, t in zip(made, expected, strict=True))
        assert Counter((r.doc_id, r.text, r.n_lines) for r in got.collect()) == whole


def test_empty_table_and_clashing_columns(spark, no_docs):
    assert drop_common_lines(no_docs).count() == 0
    docs = spark.createDataFrame([("a\nb", 1, 2, 3, 4)] * 3, "text string, n_lines int, row_no int, common_lines int, hi int")
    for row in drop_common_lines(docs, min_docs=3).collect():
        assert (row.text, row.n_lines, row.n_dropped, row.row_no, row.common_lines, row.hi) == ("", 2, 2, 2, 3, 4)


def test_runs_merge_by_level_and_skip_settled_lines(spark):
    runs = LineRuns(spark, new_workspace(spark, "test-runs"), min_docs=5)
    whole = defaultdict(int)
    for batch in range(9):
        counts = [(1, 1, 6), (2, 2, 1), (3, batch, 1)]
        for hi, lo, n in counts:
            whole[hi, lo] += n
        runs.add(spark.createDataFrame(counts, "hi bigint, lo bigint, n_docs bigint"))
        assert {tuple(r) for r in runs.common().collect()} == {k for k, n in whole.items() if n >= 5}
    assert [level for _, _, level, _ in runs.runs()] == [2]
    _, run, _, buckets = runs.runs()[0]
    assert runs.read(run, buckets).filter("hi = 1").first().n_docs == 6  # the first batch settled it


def test_the_merge_does_not_shuffle_the_runs(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        runs = LineRuns(spark, new_workspace(spark, "test-runs"))
        counts = spark.range(1000).select(F.col("id").alias("hi"), F.col("id").alias("lo"), F.lit(1).cast("bigint").alias("n_docs"))
        runs.add(counts)
        _, run, _, buckets = runs.runs()[0]
        plan = counts.join(runs.read(run, buckets), ["hi", "lo"], "left_anti")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_later_batch_counts_the_lines_of_earlier_ones(spark):
    index = new_workspace(spark, "test-index")
    docs = spark.createDataFrame([("same\nown %d" % i,) for i in range(6)], "text string")
    assert drop_common_lines(docs, min_docs=10, index=index).agg(F.sum("n_dropped")).first()[0] == 0
    assert drop_common_lines(docs, min_docs=10, index=index).agg(F.sum("n_dropped")).first()[0] == 6


def test_job_reports_digests(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = without_common([r.text for r in docs], line_runs.MIN_DOCS)
    whole = Counter((r.doc_id, hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(docs, expected, strict=True))
    assert Counter((r.doc_id, r.kept_sha256) for r in drop_shared_lines(spark, small_dir).collect()) == whole


def test_blank_lines_have_no_hash(spark):
    lines = spark.createDataFrame([(1, "a\n \n\t\nA ")], "row_no bigint, text string")
    found = hashed_lines(lines, "row_no", "text").collect()
    assert [r.place for r in found] == [0, 3] and found[0].hi == found[1].hi
