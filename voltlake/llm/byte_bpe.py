"""Byte-level BPE encoding and decoding over Arrow batches.

The rank file of a public vocabulary is turned into a byte-level BPE model of
the tokenizers library: every byte stands for one printable character, and
any two neighbours whose joint bytes have a rank may merge, lowest rank
first. Decoding maps the characters of the tokens back to bytes, so that a
character which was split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from voltlake.llm.shared import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after a visible character always starts a new piece of the split
# pattern, so texts can be cut there and equal chunks encoded once.
CHUNK_BREAK = re.compile(r" (?<=\S )")
# Encoded chunks that a task keeps at most; beyond that it starts afresh.
CHUNKS_KEPT = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and ranks from a file of ``base64 rank`` lines, read through Spark's file layer."""
    lines = (r[0].split() for r in spark.read.text(path).collect())
    return {base64.b64decode(p[0]): int(p[1]) for p in lines if p}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges as the ranks say and knows no special tokens."""
    letters = byte_characters()
    spell = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [
        (spell[token[:i]], spell[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id, through the reversed byte table."""
    to_byte = {letter: b for b, letter in enumerate(byte_characters())}
    table = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(to_byte[c] for c in token)
    return table


def chunk_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, packed as 32-bit integers.

    Each distinct chunk of a batch goes to the tokenizer once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CHUNKS_KEPT:
            known.clear()
        out = []
        for text in texts:
            first, *rest = CHUNK_BREAK.split(text)
            try:
                packed = b"".join([known[w] for w in rest])
            except KeyError:
                new = list({w for w in rest if w not in known})
                for w, e in zip(new, tokenizer.encode_batch_fast([" " + w for w in new], add_special_tokens=False), strict=True):
                    known[w] = array("I", e.ids).tobytes()
                packed = b"".join([known[w] for w in rest])
            out.append(array("I", tokenizer.encode(first, add_special_tokens=False).ids).tobytes() + packed)
        return out

    return encode


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", offsets: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids. A null text has none.

    ``offsets`` names a further column for the start and end character of every
    token; tokens that split a character share its offsets.
    """
    model = build_tokenizer(read_ranks(docs.sparkSession, vocabulary)).to_str()

    def make():
        tokenizer = Tokenizer.from_str(model)
        encode = chunk_encoder(tokenizer)

        def run(texts: list[str]) -> list[list]:
            if offsets is None:
                return [[array("I", packed) for packed in encode(texts)]]
            found = [tokenizer.encode(t, add_special_tokens=False) for t in texts]
            return [[e.ids for e in found], [e.offsets for e in found]]

        return run

    fields = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if offsets is not None:
        fields.append(T.StructField(offsets, T.ArrayType(T.ArrayType(T.IntegerType()))))
    return map_texts(docs, text, make, fields)


def decode_texts(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with the token ids replaced by the text that they spell.

    Characters that were split over tokens come back whole. Bytes that form no
    character, as in a cut list of ids, become U+FFFD. Null ids give an empty text.
    """
    model = build_tokenizer(read_ranks(docs.sparkSession, vocabulary)).to_str()

    def make():
        table = token_bytes(Tokenizer.from_str(model))
        return lambda lists: [[decode_ids(i, table).decode(errors="replace") for i in lists]]

    return map_texts(docs, ids, make, [T.StructField(text, T.StringType())])


def decode_ids(ids: list[int], table: list[bytes]) -> bytes:
    return b"".join([table[i] for i in ids])


def encoding_digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its token count and digests of the ids and of the decoded bytes."""
    model = build_tokenizer(read_ranks(docs.sparkSession, vocabulary)).to_str()

    def make():
        tokenizer = Tokenizer.from_str(model)
        encode, table = chunk_encoder(tokenizer), token_bytes(tokenizer)

        def run(texts: list[str]) -> list[list]:
            packed = encode(texts)
            return [
                [len(p) // 4 for p in packed],
                [hashlib.sha256(p).hexdigest() for p in packed],
                [hashlib.sha256(decode_ids(array("I", p), table)).hexdigest() for p in packed],
            ]

        return run

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return map_texts(docs, text, make, fields)
