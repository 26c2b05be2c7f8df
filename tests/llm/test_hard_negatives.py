import math
import random
from collections import Counter

import numpy as np

from voltlake.llm import hard_negatives
from voltlake.llm.hard_negatives import Block, mine_negatives

SCHEMA = "vec_id bigint, label int, vector array<float>, is_anchor boolean, score bigint, block int"


def made_vectors():
    """Invented vectors in clusters, with ties, repeats, a frequent label and unusable rows."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        label = int(rng.integers(6)) if i % 3 else 0
        vector = (centres[label] + rng.normal(size=12) * 1.5).astype(np.float32).tolist()
        if i % 50 == 7:
            vector = rows[-1][2]
        rows.append((i, label, vector, i % 20 == 0, 1, 2))
    rows += [rows[40], rows[40], rows[13]]
    whole = rows[1][2]
    rows += [(1000, None, whole, True, 1, 2), (1001, 1, None, True, 1, 2), (1002, 1, [None] * 12, True, 1, 2)]
    rows += [(1003, 1, [math.nan] * 12, True, 1, 2), (1004, 1, [math.inf] * 12, True, 1, 2)]
    rows += [(1005, 99, whole, True, 1, 2), (1006, 2, whole[:5], True, 1, 2), (1007, 3, [], False, 1, 2), (None, 4, whole, False, 1, 2)]
    return rows


def expected(rows):
    usable = []
    for vec_id, label, vector, is_anchor, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((math.inf if vec_id is None else vec_id, label, [math.floor(256 * x) for x in vector], is_anchor))
    out = Counter()
    for n, (anchor, label, vector, is_anchor) in enumerate(usable):
        if not is_anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, m, other) for m, (i, other, v, _) in enumerate(usable) if m != n)
        for positive, i, _, _ in [s for s in scored if s[3] == label][:5]:
            fits = [s for s in scored if s[3] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            for rank, (score, j, *_) in enumerate(fits[:10], 1):
                out[anchor, i, rank, j, -positive, -score] += 1
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    rows = made_vectors()
    random.Random(2).shuffle(rows)
    for size in (2048, 100):
        monkeypatch.setattr(hard_negatives, "BLOCK", size)
        found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        assert Counter(tuple(math.inf if v is None else v for v in r) for r in found) == expected(rows)


def test_bounds_drop_rows_early():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (1000, 64)) // np.arange(1, 65)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple):
                read.append(key[1].size)
            return np.asarray(super().__getitem__(key))

    block = Block(np.arange(1000), np.arange(1000), np.zeros(1000), vectors)
    block.columns = block.columns.view(Counted)
    (_, places, scores), *_ = block.search(vectors[0], np.arange(1, 1000), np.array([-(10**9)]), np.array([10**9]), 5)
    exact = vectors[1:] @ vectors[0]
    assert scores.tolist() == sorted(exact, reverse=True)[:5]
    assert read[0] == 999 and read[-1] < 50


def test_empty_table_and_single_row(spark):
    for rows in ([], [(1, 1, [1.0], True, 1, 2)]):
        assert mine_negatives(spark.createDataFrame(rows, SCHEMA)).count() == 0
