import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_texts import sentence
from voltlake.llm.repeated_passages import remove_repeats
from voltlake.llm.shared import saved
from voltlake.llm.suffix_merge import WIDTH, front_code, merge_runs, read_run, shared_prefix


def plain_removal(rows):
    """Bytes, removed bytes, runs and digest for each row, by a set of all strings seen."""
    seen, out = set(), Counter()
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - WIDTH + 1):
            string = data[s : s + WIDTH]
            if string in seen:
                gone[s : s + WIDTH] = b"\1" * WIDTH
            seen.add(string)
        rest = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[i, len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest()] += 1
    return out


def made_rows():
    rng = random.Random(8)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(5, 120)) for _ in range(60)]
    texts += [sentence(rng, 8) + passage[rng.randint(0, 60) :] + sentence(rng, 8) for _ in range(40)]
    texts += [t[: rng.randint(0, 200)] + "#" + t[rng.randint(0, 200) :] for t in texts[:40]]
    texts += ["En " * 400, "En " * 30 + "x" + "En " * 80, "a" * 99, "a" * 100, "a" * 101, "\0" * 250, "é" * 120, "", None, texts[3], texts[3]]
    return list(enumerate(texts)) + [(None, texts[5])]


@pytest.mark.parametrize("hot", [10**9, 20, 1])
def test_removal_equals_a_plain_search(spark, hot):
    rows = made_rows()
    df = spark.createDataFrame(rows, "id bigint, text string").repartition(3)
    df = saved(df.withColumn("row_no", F.monotonically_increasing_id()), "test-rows")
    got = remove_repeats(df, hot).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == plain_removal(rows)


def test_no_rows(spark):
    df = spark.createDataFrame([], "id bigint, row_no bigint, text string")
    assert remove_repeats(df).count() == 0


def test_merge_gives_sorted_order_and_shared_lengths():
    rng = random.Random(1)
    suffixes = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))).encode().ljust(WIDTH, b"\0") for _ in range(500)]
    for n in (1, 2, 3, 8, 13):
        runs = [sorted(suffixes[i::n]) for i in range(n)]
        coded = [read_run(*front_code(r)) for r in runs]
        at, merged = [0] * n, []
        for run, shared in merge_runs(coded):
            suffix = runs[run][at[run]]
            at[run] += 1
            assert shared == (shared_prefix(merged[-1], suffix) if merged else 0)
            merged.append(suffix)
        assert merged == sorted(suffixes)
    assert list(merge_runs([])) == []
