import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from voltlake.llm import exact_dedup
from voltlake.llm.exact_dedup import build_directory, chain_texts, drop_exact_copies, duplicate_groups


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected_groups(rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[plain(t)].append((-len(t or ""), i is None, i or 0, i))
    return {p: (min(g)[3], len(g)) for p, g in groups.items()}


def verdicts(docs, **options):
    picked = docs.select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row_no"), "text")
    return duplicate_groups(picked, **options).collect()


def test_groups_equal_a_plain_grouping(docs, rows):
    expected = expected_groups(rows)
    whole = Counter((i, *expected[plain(t)], hashlib.sha256(plain(t).encode()).hexdigest()) for i, t, *_ in rows)
    for size in (1 << 24, 2000):  # one bucket; many buckets and overflow pages
        got = verdicts(docs, bucket_bytes=size)
        assert Counter((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got) == whole
        assert sum(r.kept for r in got) == len(expected)


def test_colliding_keys_are_told_apart_by_bytes():
    import pyarrow as pa

    made = {"owner": [0] * 5, "key": [7, 7, 7, 8, 8], "pages": [1] * 5, "id": [1, 2, 3, 4, None], "row_no": [1, 2, 3, 4, 5], "n_points": [1] * 5}
    whole = pa.RecordBatch.from_pydict(made | {"plain": [b"a", b"b", b"a", b"a", b"a"]})
    for batches in ([whole], [whole[:2], whole[2:4], whole[4:]]):  # chains may cross batches
        rows = pa.Table.from_batches(chain_texts(iter(batches))).to_pylist()
        assert {r["row_no"]: (r["keep_id"], r["group_size"], r["leads"]) for r in rows} == {
            1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False), 4: (4, 2, True), 5: (4, 2, False)
        }
        digests = {r["row_no"]: r["text_sha256"] for r in rows}
        assert digests[1] == digests[3] == digests[4] != digests[2]


def test_directory_doubles_only_where_needed():
    cells = np.zeros(16, np.int64)
    assert build_directory(cells, 10) == [(0, 1)]
    cells[[0, 1, 8]] = [6, 6, 25]
    slots = build_directory(cells, 10)
    assert len(slots) == 16
    assert slots[0] != slots[1] and slots[8][1] == 3
    assert slots[12:] == [slots[12]] * 4


def test_one_row_of_each_group_stays(docs, no_docs, rows):
    kept = drop_exact_copies(docs)
    assert kept.schema == docs.schema
    texts = [plain(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len(expected_groups(rows))
    assert drop_exact_copies(no_docs).count() == 0
    assert exact_dedup.MAX_DEPTH < 64
