"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical without their ASCII white space. A
directory maps the leading bits of a text's 64-bit key to a bucket; a bucket
that would hold too many bytes is split by one more bit, and the directory
doubles where the bucket already used all of its bits. Each bucket belongs to
one owner task, which reads its rows in key order, chains texts whose keys
collide and tells them apart by comparing bytes. The chains are the groups of
equal texts. A bucket that no further bit can split, because its rows share one
key, is spread over overflow pages with an owner each; only their chains are
merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.shared import WHITE_SPACE, map_texts, numbered, saved, spread_join

BUCKET_BYTES = 32 << 20
# What a row takes in a bucket beside its text, so that empty texts fill buckets too.
ROW_BYTES = 64
# Leading key bits that the directory can use at most: enough for 128 TB in full buckets.
MAX_DEPTH = 22
# Columns of a row in the index, beside those of its chain.
KEPT = ["owner", "key", "pages", "id", "row_no", "n_points"]
ID = KEPT.index("id")


def build_directory(cell_bytes: np.ndarray, bucket_bytes: int) -> list[tuple[int, int]]:
    """The first owner and the number of pages for every slot of the directory.

    ``cell_bytes`` holds the bytes under each value of the leading key bits,
    at the greatest depth. The directory has as many slots as the deepest
    bucket needs.
    """
    max_depth = len(cell_bytes).bit_length() - 1
    up_to = np.concatenate([[0], np.cumsum(cell_bytes)])
    depth, buckets, unsplit = 0, [], [(0, 0)]
    while unsplit:
        own, prefix = unsplit.pop()
        width = 1 << (max_depth - own)
        size = int(up_to[(prefix + 1) * width] - up_to[prefix * width])
        if size > bucket_bytes and own < max_depth:
            depth = max(depth, own + 1)
            unsplit += [(own + 1, 2 * prefix + 1), (own + 1, 2 * prefix)]
        else:
            buckets.append((own, max(1, -(-size // bucket_bytes))))
    slots, owner = [], 0
    for own, pages in buckets:  # in key order, as the lower half is always split first
        slots += [(owner, pages)] * (1 << (depth - own))
        owner += pages
    return slots


def keyed_texts(rows: DataFrame, slots: list[tuple[int, int]] | None) -> DataFrame:
    """``rows`` with the text replaced by its key and sizes, and given a directory also by its bucket and bytes."""
    directory = None if slots is None else np.array(slots, np.int64)

    def make():
        def run(texts: list[str]) -> list[list]:
            plain = [t.encode().translate(None, WHITE_SPACE) for t in texts]
            keys = [xxhash.xxh3_64_intdigest(b) for b in plain]
            out = [[k - (1 << 63) for k in keys], list(map(len, texts)), list(map(len, plain))]
            if directory is None:
                return out
            shift = 64 - (len(directory).bit_length() - 1)
            first, pages = directory[[k >> shift for k in keys]].T if keys else ([], [])
            return out + [first, pages, plain]

        return run

    fields = [T.StructField(n, T.LongType()) for n in ("key", "n_points", "n_bytes")]
    if slots is not None:
        fields += [T.StructField("first_page", T.LongType()), T.StructField("pages", T.LongType()), T.StructField("plain", T.BinaryType())]
    return map_texts(rows, "text", make, fields)


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every row the first row of its chain, the length of the chain and the digest of its text.

    Rows arrive by owner and key, and the row to keep comes first. Of the
    current key, one text for each chain and the numbers of its rows are held.
    """
    current, chains = None, []
    kind = None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(kind)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)

    def close() -> list[tuple]:
        return [(*row, i == 0, chain[0][ID], len(chain), digest) for _, digest, chain in chains for i, row in enumerate(chain)]

    for batch in batches:
        if kind is None:
            kept = [batch.schema.field(n) for n in KEPT]
            more = [("leads", pa.bool_()), ("keep_id", batch.schema.field("id").type), ("group_size", pa.int64()), ("text_sha256", pa.string())]
            kind = pa.schema(kept + [pa.field(*m) for m in more])
        done = []
        for plain, *row in zip(batch["plain"].to_pylist(), *(batch[n].to_pylist() for n in KEPT), strict=True):
            if row[:2] != current:
                done += close()
                current, chains = row[:2], []
            chain = next((c for text, _, c in chains if text == plain), None)
            if chain is None:
                chain = []
                chains.append((plain, hashlib.sha256(plain).hexdigest(), chain))
            chain.append(row)
        yield finished(done)
    if chains:
        yield finished(close())


def bucket_cells(rows: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Bytes under each value of the leading key bits, with as many bits as the amount of text calls for."""
    top = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63))), 64 - MAX_DEPTH)
    fine = saved(keyed_texts(rows, None).groupBy(top.alias("cell")).agg(F.sum(F.col("n_bytes") + ROW_BYTES).alias("size")), "text-cells")
    total = fine.agg(F.sum("size")).first()[0] or 0
    # Four bits more than even buckets need, for the uneven ones.
    depth = min(MAX_DEPTH, (total // bucket_bytes).bit_length() + 4)
    cells = np.zeros(1 << depth, np.int64)
    for cell, size in fine.groupBy(F.shiftright("cell", MAX_DEPTH - depth)).agg(F.sum("size")).toLocalIterator():
        cells[cell] = size
    return cells


def build_index(rows: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of ``rows`` (id, row_no, text) to shared files, ordered by owner and key, and read it."""
    placed = keyed_texts(rows, build_directory(bucket_cells(rows, bucket_bytes), bucket_bytes))
    owned = placed.withColumn("owner", F.col("first_page") + F.pmod(F.xxhash64("row_no"), F.col("pages"))).select(*KEPT, "plain")
    best_first = [F.col("n_points").desc(), F.col("id").asc_nulls_last(), "row_no"]
    ordered = owned.repartition("owner").sortWithinPartitions("owner", "key", *best_first)
    more = [("leads", T.BooleanType()), ("keep_id", rows.schema["id"].dataType), ("group_size", T.LongType()), ("text_sha256", T.StringType())]
    schema = T.StructType([owned.schema[n] for n in KEPT] + [T.StructField(*m) for m in more])
    return saved(ordered.mapInArrow(chain_texts, schema), "text-index")


def duplicate_groups(rows: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For every row of ``rows`` (id, row_no, text) its group of equal texts and whether it stays.

    Of equal texts the one with the most code points stays, then the one with
    the smallest id; null ids come last, and of fully repeated rows the first
    stays. A null text equals an empty one.
    """
    index = build_index(rows, bucket_bytes)
    columns = ["id", "row_no", "keep_id", "group_size", "kept", "text_sha256"]
    whole = index.filter("pages = 1").withColumnRenamed("leads", "kept").select(*columns)
    paged = index.filter("pages > 1")
    rank = F.struct((-F.col("n_points")).alias("points"), F.col("id").isNull().alias("no_id"), "id", "row_no")
    chains = paged.filter("leads").groupBy("text_sha256").agg(F.min(rank).alias("first"), F.sum("group_size").alias("group_size"))
    merged = spread_join(paged.select("id", "row_no", "text_sha256"), chains, ["text_sha256"], ["row_no"])
    merged = merged.withColumns({"keep_id": F.col("first.id"), "kept": F.col("row_no") == F.col("first.row_no")})
    return whole.unionByName(merged.select(*columns))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals one that stays."""
    copy, row = numbered(docs, "exact-rows")
    groups = duplicate_groups(copy.select(F.col(key).alias("id"), F.col(row).alias("row_no"), F.col(text).alias("text")))
    stay = groups.filter("kept").select(F.col("row_no").alias(row))
    return copy.join(stay, row, "left_semi").select(*docs.columns)
