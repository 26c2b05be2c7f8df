from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.made_texts import WORDS
from voltlake.llm.components import connected_components
from voltlake.llm.simhash_dedup import drop_near_copies, fingerprint, fingerprint_links, near_groups


def slow_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(values, max_bits=2):
    """Least reachable position for each position of ``values``."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_equal_a_comparison_of_all_pairs(docs, rows):
    prints = [slow_fingerprint(t) for _, t, *_ in rows]
    assert prints == [fingerprint(t or "") for _, t, *_ in rows]
    parts = slow_components(prints)
    least = {}
    for (i, *_), part in zip(rows, parts, strict=True):
        if i is not None:
            least[part] = min(i, least.get(part, i))
    picked = docs.select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row_no"), "text")
    got = near_groups(picked).collect()
    expected = Counter((i, f"{p:016x}", least[part]) for (i, *_), p, part in zip(rows, prints, parts, strict=True))
    assert Counter((r.id, r.fingerprint, r.component_id) for r in got) == expected
    assert sum(r.kept for r in got) == len(set(parts))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_no_link_is_lost_in_a_dense_cloud(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = set()
    for centre in rng.integers(-(2**63), 2**63 - 1, 6):
        for _ in range(40):
            v = int(centre) % 2**64
            for bit in rng.integers(0, 64, rng.integers(0, 6)):
                v ^= 1 << int(bit)
            values.add(v)
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in values], "bits bigint")
    links = fingerprint_links(df, max_bits)
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= max_bits for r in links.collect())
    named = {r.node: r.component for r in connected_components(links).collect()}
    parts = slow_components([v % 2**64 for v in values], max_bits)
    assert [named.get(v, v) for v in values] == [values[p] for p in parts]


def test_long_chains_get_one_component(spark):
    edges = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 101)}


def test_one_row_of_each_component_stays(docs, no_docs, rows):
    kept = drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len(set(slow_components([slow_fingerprint(t) for _, t, *_ in rows])))
    assert drop_near_copies(no_docs).count() == 0
