import base64
import hashlib
import os
import random
from array import array
from collections import Counter

import pytest
import tiktoken

from voltlake.llm.byte_bpe import SPLIT_PATTERN, build_tokenizer, decode_ids, decode_texts, encode_texts, encoding_digests, read_ranks, token_bytes
from voltlake.llm.jobs import VOCABULARY, vocabulary_path


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, vocabulary_path())


@pytest.fixture(scope="module")
def other_library():
    """The same vocabulary in another library, as the expected result."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "'s", "'", "é", "é", "0", "½", "\x1c", "\x85", " ", " ", "🙂", "日", "=", "-", ".", "<|endoftext|>"]
    return ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(2000)] + ["=" * 300, " " * 300, "a" * 300, " \n" * 50]


def test_digests_equal_another_library(spark, docs, rows, other_library):
    texts = [(i, t) for i, t, *_ in rows] + [(1000 + i, t) for i, t in enumerate(odd_texts())]
    df = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    got = encoding_digests(df, vocabulary_path()).collect()
    expected = Counter()
    for i, t in texts:
        ids = array("I", other_library.encode_ordinary(t or ""))
        expected[i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, got)) == expected


def test_round_trip_and_offsets(docs, no_docs, rows, ranks):
    tokenizer = build_tokenizer(ranks)
    table = token_bytes(tokenizer)
    encoded = encode_texts(docs, vocabulary_path())
    assert set(encoded.columns) == set(docs.columns) - {"text"} | {"token_ids"}
    back = Counter((r.doc_id, decode_ids(r.token_ids, table).decode()) for r in encoded.collect())
    assert back == Counter((i, t or "") for i, t, *_ in rows)
    assert encode_texts(no_docs, vocabulary_path()).count() == 0


def test_columns_of_ids_decode_and_offsets_point_into_the_text(spark, ranks):
    table = token_bytes(build_tokenizer(ranks))
    texts = ["né 🙂 ok", "", None, *odd_texts()[:200]]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    encoded = encode_texts(docs, vocabulary_path(), offsets="places")
    plain = {r.doc_id: r.token_ids for r in encode_texts(docs, vocabulary_path()).collect()}
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == plain[row.doc_id] and len(row.places) == len(row.token_ids)
        for token, (start, end) in zip(row.token_ids, row.places, strict=True):
            assert table[token] in text[start:end].encode()
        assert {i for start, end in row.places for i in range(start, end)} == set(range(len(text)))
    assert {r.doc_id: r.text for r in decode_texts(encoded, vocabulary_path()).collect()} == {i: t or "" for i, t in enumerate(texts)}
    cut = spark.createDataFrame([(plain[0][:-1],), (None,)], "token_ids array<int>")
    assert [r.text for r in decode_texts(cut, vocabulary_path()).collect()] == [decode_ids(plain[0][:-1], table).decode(errors="replace"), ""]
