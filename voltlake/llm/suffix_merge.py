"""Sorted, front-coded runs of suffixes and their merge with a loser tree.

A run stores of each suffix only what follows the prefix shared with the one
before it. The merge keeps, for every run, the length of the prefix that its
next suffix shares with the last output. The longer one wins without a look at
the text; only ties compare further bytes, starting after the known prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

WIDTH = 100


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two suffixes of WIDTH bytes that share ``known`` bytes."""
    differing = int.from_bytes(a[known:]) ^ int.from_bytes(b[known:])
    return WIDTH - (differing.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rests, and the rests of sorted suffixes."""
    shared, sizes, rests, last = bytearray(), bytearray(), [], b"\xff" * WIDTH
    for suffix in suffixes:
        n = shared_prefix(last, suffix) if rests else 0
        rest = suffix[n:].rstrip(b"\0")
        shared.append(n)
        sizes.append(len(rest))
        rests.append(rest)
        last = suffix
    return bytes(shared), bytes(sizes), b"".join(rests)


def read_run(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a run, each with the prefix length shared with the one before."""
    last, at = b"", 0
    for n, size in zip(shared, sizes, strict=True):
        last = (last[:n] + rests[at : at + size]).ljust(WIDTH, b"\0")
        at += size
        yield last, n


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """The run of every suffix in sorted order, with the prefix length shared with the one before."""
    if not runs:
        return
    slots = 1 << (len(runs) - 1).bit_length()
    heads = [next(run, (None, 0)) for run in runs] + [(None, 0)] * (slots - len(runs))
    suffix, shared = [h[0] for h in heads], [0] * slots

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length then refers to the winner."""
        if suffix[b] is None:
            return a, b
        if suffix[a] is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = shared_prefix(suffix[a], suffix[b], shared[a])
        winner, loser = (a, b) if n == WIDTH or suffix[a][n] < suffix[b][n] else (b, a)
        shared[loser] = n
        return winner, loser

    losers, winners = [0] * slots, [0] * slots + list(range(slots))
    for node in range(slots - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if slots > 1 else 0
    while suffix[best] is not None:
        yield best, shared[best]
        suffix[best], shared[best] = next(runs[best], (None, 0))
        node = (best + slots) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
