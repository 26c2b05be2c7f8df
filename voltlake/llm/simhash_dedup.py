"""SimHash near-duplicates through an inverted index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most d bits
share at least 8 - d bytes at the same positions, so that count is the filter:
the index has a posting list for every choice of 8 - d positions and their
values, and only fingerprints that reach the guaranteed number of matches meet
in a list. There the shared bytes are tallied and the bit distance verified.
The free bytes bound the length of a list (65,536 for d = 2), whatever the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.components import connected_components
from voltlake.llm.shared import map_texts, numbered, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (seen @ BITS) > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``bits``, the fingerprint as a signed integer."""

    def make():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(rows, "text", make, [T.StructField("bits", T.LongType())])


def list_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values of one posting list that lie within ``max_bits`` of each other.

    Links inside an already connected part are left out, so that a list gives
    fewer links than it has values.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    octets = values.view(np.uint8).reshape(-1, 8)
    for start in range(0, len(values), 128):
        block = slice(start, start + 128)
        shared = np.zeros((len(values[block]), len(values)), np.uint8)
        for place in range(8):
            shared += octets[block, place, None] == octets[None, :, place]
        left, right = np.nonzero(np.triu(shared >= 8 - max_bits, start + 1))
        close = np.bitwise_count((values[left + start] ^ values[right]).view(np.uint64)) <= max_bits
        for i, j in zip((left[close] + start).tolist(), right[close].tolist(), strict=True):
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((int(values[i]), int(values[j])))
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``bits`` of ``prints`` that lie within ``max_bits``."""
    masks = []
    for free in combinations(range(8), max_bits):
        mask = ~sum(0xFF << (8 * place) for place in free)
        masks.append((mask + (1 << 63)) % (1 << 64) - (1 << 63))
    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])
    postings = prints.select("bits", F.posexplode(keys).alias("places", "shared"))
    lists = postings.groupBy("places", "shared").agg(F.collect_list("bits").alias("members")).filter(F.size("members") > 1)

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [link for members in frame["members"] for link in list_links(np.array(members, np.int64), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return lists.select("members").mapInPandas(links, "a bigint, b bigint")


def near_groups(rows: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row of ``rows`` (id, row_no, text) its fingerprint, its component and whether it stays.

    A component holds all rows reachable over links of at most ``max_bits``
    bits and is named by its smallest id. The row with that id stays, the
    first if it is repeated. Null ids come last; texts without words, null
    ones included, have fingerprint zero and link like any other.
    """
    marked = saved(with_fingerprints(rows, shingle_words), "fingerprints")
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")
    prints = saved(marked.groupBy("bits").agg(F.min(rank).alias("first")), "distinct-fingerprints")
    joined = prints.join(connected_components(fingerprint_links(prints, max_bits)), F.col("bits") == F.col("node"), "left")
    placed = joined.select("bits", "first", F.coalesce("component", "bits").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("least"))
    named = placed.join(names, "component").select("bits", "least")
    return marked.join(named, "bits").select(
        "id",
        "row_no",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"),
        (F.col("row_no") == F.col("least.row_no")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every component."""
    copy, row = numbered(docs, "near-rows")
    groups = near_groups(copy.select(F.col(key).alias("id"), F.col(row).alias("row_no"), F.col(text).alias("text")))
    stay = groups.filter("kept").select(F.col("row_no").alias(row))
    return copy.join(stay, row, "left_semi").select(*docs.columns)
