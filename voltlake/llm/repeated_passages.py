"""Removal of repeated passages with a distributed suffix sort.

A string of 100 bytes is a repeat if it also starts earlier in the corpus.
Sorting the suffixes at every byte would multiply the corpus by a hundred, so
only one suffix is sorted for each anchor. The anchor of a string is its
32-byte piece with the least hash, hence equal strings have equal anchors at
the same distance, and neighbouring strings mostly share theirs.

1. Anchors are counted; one that occurs once can't lie in a repeat.
2. For the others, each task sorts the suffixes that start at them, front-codes
   them and sends them off by anchor. Owners merge these runs with a loser
   tree. The prefix lengths that fall out of the merge tell which strings agree
   from the anchor on; a hash of the few bytes before it settles the rest.
3. Every document drops the bytes of its repeated strings.

An anchor that is too frequent for one owner has its strings compared by digest
in a distributed aggregation instead.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.shared import saved
from voltlake.llm.suffix_merge import WIDTH, front_code, merge_runs, read_run

ANCHOR = 32
# Strings that one anchor can serve at most, and so the bytes needed before it.
REACH = WIDTH - ANCHOR + 1
PIECE = 1 << 20
# Suffixes that an owner gets on average, and that a task sorts at once.
OWNED = 60_000
RUN = 50_000
HOT = 50_000
FACTOR = 0x9E3779B97F4A7C15
LAST = (1 << 63) - 1


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ANCHOR bytes at every place, by doubling the hashed length."""
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, FACTOR
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def least_in_reach(values: np.ndarray) -> np.ndarray:
    """The least of every REACH neighbouring values."""
    width = 1
    while 2 * width <= REACH:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = REACH - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and code of every anchor of ``text``.

    The code packs the first string that the anchor serves, the anchor's
    distance from its start, and the number of further strings it serves.
    """
    hashes, codes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin in range(0, len(text) - WIDTH + 1, PIECE):
        data = np.frombuffer(text, np.uint8, min(PIECE + WIDTH - 1, len(text) - begin), begin)
        found = anchor_hashes(data)
        order = (found >> np.uint64(32) << np.uint64(32)) | np.arange(len(found), dtype=np.uint64)
        place = (least_in_reach(order) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        more = np.diff(first, append=len(place)) - 1
        hashes.append(found[place[first]].view(np.int64))
        codes.append((first + begin) << 16 | (place[first] - first) << 8 | more)
    return np.concatenate(hashes), np.concatenate(codes)


def unpack(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the anchor, and its greatest and least distance from the start of a string."""
    first, lead, more = code >> 16, code >> 8 & 255, code & 255
    return first + lead, lead, lead - more


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [find_anchors((t or "").encode()) for t in part["text"].to_pylist()]
            rows = np.repeat(part["row_no"].to_numpy(), [len(h) for h, _ in found])
            columns = [rows, *(np.concatenate(c) for c in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_no", "anchor", "code"])


RUN_FIELDS = "owner bigint, shared binary, sizes binary, rests binary, before binary, ids binary, row_nos binary, codes binary"


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the suffixes at the anchors of each text, one for each owner."""
    waiting, n = defaultdict(list), 0

    def runs() -> pa.RecordBatch:
        rows = []
        for owner, items in waiting.items():
            items.sort()
            shared, sizes, rests = front_code([i[0] for i in items])
            numbers = [np.array([i[k] for i in items], np.int64).tobytes() for k in (2, 3, 4)]
            rows.append((owner, shared, sizes, rests, b"".join(i[1] for i in items), *numbers))
        columns = list(zip(*rows, strict=True)) or [[]] * 8
        names = [f.split()[0] for f in RUN_FIELDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(columns)], names=names)

    for batch in batches:
        for key, row, text, anchors in zip(*(batch[c].to_pylist() for c in ("id", "row_no", "text", "anchors")), strict=True):
            data = text.encode()
            for anchor in anchors:
                code = anchor["code"]
                place, lead, least = unpack(code)
                suffix = data[place : place - least + WIDTH].ljust(WIDTH, b"\0")
                waiting[anchor["owner"]].append((suffix, data[place - lead : place], LAST if key is None else key, row, code))
            n += len(anchors)
            if n >= RUN:
                yield runs()
                waiting.clear()
                n = 0
    yield runs()


def repeats(shared: list[int], before: list[bytes], ids: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start and end of the repeated bytes around each of the merged suffixes.

    Two strings whose anchors lie ``distance`` bytes after their starts are
    equal if the suffixes share the other bytes, so if no smaller prefix
    length lies between them in sorted order, and the bytes before agree.
    """
    place, most, least = unpack(codes)
    rank = np.empty(len(rows), np.int64)
    rank[np.lexsort((place, rows, ids))] = np.arange(len(rows))
    left = np.frombuffer(b"".join(b.rjust(REACH, b"\0") for b in before), np.uint8).reshape(-1, REACH)
    shared, hashes = np.array(shared), np.zeros(len(rows), np.uint64)
    nearest, farthest = np.full(len(rows), WIDTH), np.full(len(rows), -1)
    for distance in range(REACH):
        if distance:
            hashes = (hashes + left[:, REACH - distance] + np.uint64(1)) * np.uint64(FACTOR)
            hashes ^= hashes >> np.uint64(31)
        served = np.flatnonzero((least <= distance) & (distance <= most))
        same_end = np.cumsum(shared < WIDTH - distance)
        served = served[np.lexsort((rank[served], hashes[served], same_end[served]))]
        again = (np.diff(same_end[served]) == 0) & (hashes[served[1:]] == hashes[served[:-1]])
        repeated = served[1:][again]
        farthest[repeated] = distance
        nearest[repeated] = np.minimum(nearest[repeated], distance)
    hit = farthest >= 0
    return rows[hit], (place - farthest)[hit], (place - nearest)[hit] + WIDTH


def merge_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one owner after the other and list the repeated bytes."""

    def merged(runs: list[dict]) -> Iterator[pa.RecordBatch]:
        numbers = [[np.frombuffer(r[c], np.int64) for c in ("ids", "row_nos", "codes")] for r in runs]
        ends = [np.concatenate([[0], np.cumsum(n[2] >> 8 & 255)]).tolist() for n in numbers]
        at, picked, lengths, before = [0] * len(runs), [], [], []

        def found() -> pa.RecordBatch:
            ids, rows, codes = (np.array([numbers[r][k][i] for r, i in picked], np.int64) for k in range(3))
            columns = repeats(lengths, before, ids, rows, codes)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_no", "start", "end"])

        for run, shared in merge_runs([read_run(r["shared"], r["sizes"], r["rests"]) for r in runs]):
            if shared < ANCHOR and len(picked) >= RUN // 2:
                yield found()
                picked, lengths, before = [], [], []
            i = at[run]
            at[run] += 1
            picked.append((run, i))
            lengths.append(shared)
            before.append(runs[run]["before"][ends[run][i] : ends[run][i + 1]])
        if picked:
            yield found()

    owner, runs = None, []
    for batch in batches:
        for run in batch.to_pylist():
            if run["owner"] != owner:
                yield from merged(runs)
                owner, runs = run["owner"], []
            runs.append(run)
    yield from merged(runs)


def string_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each string that the anchors of each text serve, with its row and start."""
    for batch in batches:
        for key, row, text, anchors in zip(*(batch[c].to_pylist() for c in ("id", "row_no", "text", "anchors")), strict=True):
            data = text.encode()
            starts = [s for a in anchors for s in range(a["code"] >> 16, (a["code"] >> 16) + (a["code"] & 255) + 1)]
            digests = [xxhash.xxh3_128_digest(data[s : s + WIDTH]) for s in starts]
            columns = [pa.array(digests, pa.binary()), *(pa.array([v] * len(starts), pa.int64()) for v in (LAST if key is None else key, row))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int64())], names=["digest", "id", "row_no", "start"])


def find_repeats(rows: DataFrame, hot: int = HOT) -> DataFrame:
    """Row, start and end of repeated bytes of ``rows`` (id, row_no, text); ranges may overlap."""
    texts = rows.filter(F.octet_length("text") >= WIDTH)
    anchors = texts.select("row_no", "text").mapInArrow(list_anchors, "row_no bigint, anchor bigint, code bigint")
    frequent = anchors.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1")
    kept = saved(anchors.join(frequent, "anchor").select("row_no", "anchor", "code", (F.col("times") > hot).alias("hot")), "anchors")
    owners = kept.filter("not hot").count() // OWNED + 1
    listed = kept.groupBy("row_no", "hot").agg(F.collect_list(F.struct("code", F.pmod("anchor", F.lit(owners)).alias("owner"))).alias("anchors"))
    with_text = texts.join(listed, "row_no").select("id", "row_no", "text", "anchors", "hot")
    runs = with_text.filter("not hot").mapInArrow(sorted_runs, RUN_FIELDS)
    found = runs.repartition("owner").sortWithinPartitions("owner").mapInArrow(merge_owned, "row_no bigint, start bigint, end bigint")
    if kept.filter("hot").isEmpty():
        return found
    strings = saved(with_text.filter("hot").mapInArrow(string_digests, "digest binary, id bigint, row_no bigint, start bigint"), "frequent-strings")
    first = strings.groupBy("digest").agg(F.min(F.struct("id", "row_no", "start")).alias("first"))
    again = strings.join(first, "digest").filter("row_no <> first.row_no or start <> first.start")
    return found.union(again.select("row_no", "start", (F.col("start") + WIDTH).alias("end")))


def without(data: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """``data`` without the given ranges, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for r in sorted(ranges, key=lambda r: r["start"]):
        if r["start"] > at or not runs:
            kept.append(data[at : r["start"]])
            runs += 1
        at = max(at, r["end"])
    return b"".join(kept) + data[at:], runs


def remove_repeats(rows: DataFrame, hot: int = HOT) -> DataFrame:
    """For every row of ``rows`` (id, row_no, text) its bytes, those removed, and a digest of the rest.

    Earlier means a smaller id, then a smaller row number, then an earlier
    start; null ids come last. A null text counts as empty. ``rows`` is read
    several times, so its row numbers must be those of a stored table.
    """
    ranges = saved(find_repeats(rows, hot).groupBy("row_no").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
                data = (text or "").encode()
                rest, runs = without(data, found or [])
                out.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.string()], strict=True)] if out else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row_no"], *columns], names=["id", "row_no", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.join(ranges, "row_no", "left").select("id", "row_no", "text", "ranges").mapInArrow(
        digest, "id bigint, row_no bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
