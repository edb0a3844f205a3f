"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

WORDS = 5
BATCH_BYTES = 1 << 20
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(20).integers(0, 1 << 63, 256 + WORDS, dtype=np.uint64)
# A random number for each byte, capitals A-Z as small letters; odd factors by word position.
_BYTE = _RANDOM[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_PLACE = _RANDOM[256:] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C1B


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``raw``, which ends with white space."""
    space = _IS_SPACE[raw]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:len(raw)], dtype=np.uint64)))
    return starts, mix_bits((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of five words; of the whole
    sequence if it has fewer words; nothing if it has none."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace") + b" ")
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield from _sets(held)
            held, size = [], 0
    if held:
        yield from _sets(held)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    starts, words = _word_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) for t in texts]))
    runs = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for place in range(WORDS):
        runs += words[place:place + len(runs)] * _PLACE[place]
    runs = mix_bits(runs)
    first = 0
    for end in ends:
        if end - first >= WORDS:
            yield np.unique(runs[first:end - WORDS + 1])
        elif end > first:
            whole = (words[first:end] * _PLACE[:end - first]).sum(dtype=np.uint64) + np.uint64(end - first)
            yield mix_bits(np.array([whole], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
        first = end
