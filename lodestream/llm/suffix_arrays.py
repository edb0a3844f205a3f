"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

The suffixes whose first letter is smaller than the one before them ("leftmost smaller") are
sorted by their stretches up to the next such suffix, recursively where stretches are equal.
The order of all others follows from theirs in two passes over the letters. A pass handles all
suffixes of a letter at once, so it takes few steps where the alphabet is small; names of
stretches, of which there may be many, are therefore written as two letters.
"""

from __future__ import annotations

import numpy as np

# More names than this are written as two letters each.
MAX_LETTERS = 1024
# So few names are sorted at once, as passes over the letters of short texts do little.
FEW_NAMES = 150_000


def _types(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next one. The end of the text is the least."""
    step = np.sign(np.diff(text.astype(np.int32), append=-1))
    turns = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(turns[::-1])[::-1]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order of the leftmost smaller ones."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    heads, tails = starts.copy(), ends.copy()
    places = np.arange(len(text))
    order = np.empty(len(text), dtype=np.int32)
    seed_letters = text[seeds]
    seeds = seeds[np.argsort(seed_letters, kind="stable")]
    seed_ends = np.cumsum(np.bincount(seed_letters, minlength=len(counts)))

    def before(block: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that start one letter earlier, if of the wanted kind, by their letter."""
        found = block[block > 0] - 1
        found = found[smaller[found] == kind]
        letters = text[found]
        by_letter = np.argsort(letters, kind="stable")
        return found[by_letter], letters[by_letter]

    def push_up(block: np.ndarray) -> None:
        found, letters = before(block, False)
        if len(found):
            sizes = np.bincount(letters, minlength=len(counts))
            np.add(heads, sizes, out=heads)
            order[(heads - sizes.cumsum())[letters] + places[:len(found)]] = found

    def push_down(block: np.ndarray) -> None:
        found, letters = before(block, True)
        if len(found):
            sizes = np.bincount(letters, minlength=len(counts))
            order[(tails + sizes.cumsum() - sizes - 1)[letters] - places[:len(found)]] = found
            np.subtract(tails, sizes, out=tails)

    present = np.flatnonzero(counts)
    push_up(np.array([len(text)]))
    for letter in present:
        at = starts[letter]
        while at < heads[letter]:
            at, start = heads[letter], at
            push_up(order[start:at])
        push_up(seeds[seed_ends[letter - 1] if letter else 0:seed_ends[letter]])
    for letter in present[::-1]:
        at = ends[letter]
        while at > tails[letter]:
            at, end = tails[letter], at
            push_down(order[at:end][::-1])
        push_down(order[starts[letter]:heads[letter]][::-1])
    return order


def _names(text: np.ndarray, marks: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Names of the stretches between ``marks``, rising in the order ``ranked``; equal ones share one."""
    length = np.zeros(len(text), dtype=np.int32)
    length[marks] = np.diff(np.append(marks, len(text))) + 1
    a, b = ranked[:-1], ranked[1:]
    # The last stretch holds the end of the text and equals no other.
    same = (length[a] == length[b]) & (a != marks[-1]) & (b != marks[-1])
    pairs = np.flatnonzero(same)
    if len(pairs):
        sizes = length[a[pairs]]
        first = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(first, sizes)
        equal = text[np.repeat(a[pairs], sizes) + inside] == text[np.repeat(b[pairs], sizes) + inside]
        same[pairs] = np.logical_and.reduceat(equal, first)
    names = np.zeros(len(text), dtype=np.int32)
    names[ranked] = np.concatenate(([0], np.cumsum(~same)))
    return names[marks]


def _sort_few(names: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``names`` by ranks of their first 1, 2, 4, ... names."""
    ranks, width = names.astype(np.int64), 1
    while True:
        follow = np.zeros(len(ranks), dtype=np.int64)
        follow[:-width] = ranks[width:] + 1
        pairs = ranks * (len(ranks) + 1) + follow
        order = np.argsort(pairs, kind="stable")
        steps = np.diff(pairs[order], prepend=-1) > 0
        if steps.all():
            return order
        ranks[order], width = np.cumsum(steps) - 1, 2 * width


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small whole numbers from 0) in rising order."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = _types(text)
    marks = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    order = _induce(text, smaller, marks)
    if len(marks) < 2:
        return order
    is_mark = np.zeros(len(text), dtype=bool)
    is_mark[marks] = True
    ranked = order[is_mark[order]]
    names = _names(text, marks, ranked)
    count = int(names.max()) + 1
    if count == len(marks):
        return _induce(text, smaller, ranked)
    if len(names) <= FEW_NAMES:
        inner = _sort_few(names)
    elif count <= MAX_LETTERS:
        inner = suffix_array(names.astype(np.uint16))
    else:
        base = int(np.ceil(count ** 0.5))
        inner = suffix_array(np.stack([names // base, names % base], axis=1).ravel().astype(np.uint16))
        inner = inner[inner % 2 == 0] // 2
    return _induce(text, smaller, marks[inner])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each suffix, by its start: the one before it in ``order`` (-1: none) and the length of
    the prefix they share.

    Where both are preceded by the same letter, the shared prefix is that of the suffix one to
    the left, less this letter. Only the others are compared letter by letter.
    """
    size = len(text)
    before = np.full(size, -1, dtype=np.int32)
    before[order[1:]] = order[:-1]
    at = np.arange(size)
    carried = (at > 0) & (before > 0)
    carried[carried] = text[at[carried] - 1] == text[before[carried] - 1]
    shared = np.zeros(size, dtype=np.int32)
    todo = np.flatnonzero(~carried & (before >= 0))
    while len(todo):
        left, right = todo + shared[todo], before[todo] + shared[todo]
        inside = np.maximum(left, right) < size
        todo, left, right = todo[inside], left[inside], right[inside]
        todo = todo[text[left] == text[right]]
        shared[todo] += 1
    last = np.maximum.accumulate(np.where(carried, 0, at))
    return before, shared[last] - (at - last)
